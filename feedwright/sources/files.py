"""Delimited text files: tab-separated feeds in, mapping CSVs in, CSV exports out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.text import computed_once, quote_name
from feedwright.sources import feedfiles as ff
from feedwright.sources.records import read_records

MAPPING_COLUMNS = ("product_colour", "generic_colour")

# CSV options for exports: quotes escaped by doubling, cells written exactly
# (no trimming), blanks and nulls as empty fields.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
}


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``feed_id, line_no, line``, one feed per file.

    ``line_no`` is 1 for the first line of each file and grows in file order
    (it is an order, not a count).  ``feed_id`` is a 64-bit hash of the file
    path.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.xxhash64(F.col("_metadata.file_path")).alias("feed_id"),
        F.monotonically_increasing_id().alias("_ord"),
    )
    first = raw.groupBy("feed_id").agg(F.min("_ord").alias("_first"))
    return raw.join(first, "feed_id").select(
        "feed_id", (F.col("_ord") - F.col("_first") + 1).alias("line_no"), "line"
    )


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read one tab-separated feed file with a header into a text-only DataFrame.

    Quoted fields may hold line breaks; a large file is still read in parallel.
    Columns are the header names (blank names become ``Unnamed: i``; repeats,
    also those that differ only in case, get ``.1``, ``.2``, ...), every cell is
    text and missing trailing cells are "".  Over-long records are skipped, short
    ones kept; ``NA`` and ``null`` stay literal text.  An ``_ord`` column carries
    file order.  Following the quotes and reading the header are eager steps.  A
    file without a header, or one that ends inside quotes, is an error.
    """
    header, records = read_records(spark, path)
    if header is None:
        raise ValueError(f"feed file has no header line: {path}")
    named = spark.range(1).select(ff.unique_names(ff.split_fields(F.lit(header)), ignore_case=True))
    names = named.head()[0]
    fields = records.select("_ord", computed_once(ff.split_fields(F.col("record"))).alias("fields"))
    return fields.where(F.size("fields") <= len(names)).select(
        *[F.coalesce(F.get("fields", F.lit(i)), F.lit("")).alias(n) for i, n in enumerate(names)], "_ord"
    )


def require_mapping_columns(df: DataFrame) -> DataFrame:
    """Keep product_colour and generic_colour, found in any letter case.

    A mapping without both columns is an error naming them.
    """
    by_lower = {}
    for c in df.columns:
        by_lower.setdefault(c.lower(), c)
    missing = [c for c in MAPPING_COLUMNS if c not in by_lower]
    if missing:
        raise ValueError(f"mapping must contain columns {', '.join(MAPPING_COLUMNS)}; missing {', '.join(missing)}")
    return df.select(*[F.col(quote_name(by_lower[c])).alias(c) for c in MAPPING_COLUMNS])


def read_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Read a colour mapping CSV: ``line_no, product_colour, generic_colour``.

    Header names match in any letter case; other columns are ignored; values
    stay literal (no NA detection) and may hold line breaks in quotes.
    ``line_no`` follows file order.
    """
    raw = spark.read.options(header="true", escape='"', multiLine="true", inferSchema="false").csv(path)
    return require_mapping_columns(raw).withColumn("line_no", F.monotonically_increasing_id())


def write_csv(
    df: DataFrame,
    path: str,
    headers: dict[str, str] | None = None,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> None:
    """Write UTF-8 CSV with a header, no index, cells written untrimmed.

    ``headers`` renames columns for display.  With ``partition_by`` each
    partition value gets its own folder.  With ``order_by`` rows are range
    partitioned and sorted, so reading the part files in name order gives rows
    in that order; big partitions are split across several files rather than
    funnelled into one task.
    """
    out = df
    if order_by:
        keys = [*partition_by, *order_by]
        out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
        out = out.drop(*[c for c in order_by if c not in partition_by and c.startswith("_")])
    if headers:
        out = out.select(*[F.col(quote_name(c)).alias(headers.get(c, c)) for c in out.columns])
    options = dict(CSV_OPTIONS)
    if len([c for c in out.columns if c not in partition_by]) == 1:
        # A one-column table with emptyValue "" would write a blank cell as an
        # empty line, which readers skip; keep the default quoted "" instead.
        options.pop("emptyValue")
        options.pop("nullValue")
        out = out.fillna("")
    writer = out.write.mode("error").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
