"""Per-feed reports kept current while offers rows arrive.

Each report is a Structured Streaming query over the offers landing folder
(any arrival order, any batch split).  Late rows are never dropped, so no
watermark is set: the state holds every group, and RocksDB state storage is
recommended for large state (``feedwright.session.ROCKSDB_STATE``).  Progress
and state live in the query's checkpoint, so a stopped query restarts where it
left off without counting a row twice.

Results are written with ``foreachBatch`` from the ``complete`` output: each
micro-batch rewrites the whole (small, per-feed) result table, so replaying a
batch after a failure rewrites the same table.  Exact distinct counts use a
streaming ``dropDuplicates`` followed by a count, run as a second query on the
same source, because a streaming aggregation cannot hold distinct aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from feedwright.functions.text import as_text, pct, strip
from feedwright.operators import mapping as mp


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of Parquet files landing in ``folder`` (optionally only names matching a glob)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _overwrite_with(path: str, finish: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(path)

    return write


def start_complete(
    df: DataFrame,
    table_path: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start a complete-mode query that rewrites ``table_path`` on every micro-batch."""
    writer = (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_with(table_path, finish))
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---------------------------------------------------------------- coverage


def coverage_stream(offers: DataFrame, merchants: DataFrame, mapping: DataFrame, out: str, checkpoint: str, **kw) -> list[StreamingQuery]:
    """Per-feed mapping coverage, table ``out/coverage``."""
    counts = (
        mp.keyed_rows(offers, merchants, mapping)
        .groupBy("feed_id")
        .agg(F.count("_target").alias("mapped_rows"), F.count(F.lit(1)).alias("total_rows"))
    )

    def finish(b: DataFrame) -> DataFrame:
        return b.withColumn("pct_mapped", pct("mapped_rows", "total_rows"))

    return [start_complete(counts, f"{out}/coverage", f"{checkpoint}/coverage", finish, **kw)]


def read_coverage(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/coverage").select("feed_id", "mapped_rows", "total_rows", "pct_mapped")


# ---------------------------------------------------------------- unmapped colours per mapping


def unmapped_by_mapping_stream(
    offers: DataFrame, merchants: DataFrame, mapping: DataFrame, out: str, checkpoint: str, **kw
) -> list[StreamingQuery]:
    """Per mapping, running counts of colour keys it lacks, table ``out/unmapped``.

    State is kept per (mapping, key, feed, merchant); each batch folds it into
    per-(mapping, key) rows with feed and merchant counts.
    """
    k = mp.keyed_rows(offers, merchants, mapping)
    state = (
        k.where(F.col("_mapping_id").isNotNull() & F.col("_target").isNull() & (F.col("_colour_key") != ""))
        .groupBy(
            F.col("_mapping_id").alias("mapping_id"),
            F.col("_colour_key").alias("unmapped_colour"),
            "feed_id",
            "merchant_id",
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def finish(b: DataFrame) -> DataFrame:
        return b.groupBy("mapping_id", "unmapped_colour").agg(
            F.sum("n").alias("product_count"),
            F.count_distinct("feed_id").alias("n_feeds"),
            F.count_distinct("merchant_id").alias("n_merchants"),
        )

    return [start_complete(state, f"{out}/unmapped", f"{checkpoint}/unmapped", finish, **kw)]


def read_unmapped_by_mapping(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/unmapped")


# ---------------------------------------------------------------- column profile


def profile_stream(
    offers: DataFrame, columns, keep_columns, out: str, checkpoint: str, **kw
) -> list[StreamingQuery]:
    """Per feed and column: fill counts (``out/fill``) and distinct counts (``out/distinct``).

    The state of distinct cells holds a 128-bit digest and the column's number for
    each, never the text, so long descriptions cost no more than sizes.
    """
    fill = offers.groupBy("feed_id").agg(
        *[F.count(F.when(as_text(c) != "", 1)).alias(f"_f{i}") for i, c in enumerate(columns)]
    )

    def finish_fill(b: DataFrame) -> DataFrame:
        pairs = [
            F.struct(F.lit(c).alias("column_name"), F.col(f"_f{i}").alias("non_empty"))
            for i, c in enumerate(columns)
        ]
        return b.select("feed_id", F.inline(F.array(*pairs))).withColumn(
            "keep", F.col("column_name").isin(list(keep_columns))
        )

    digests = F.array(*[F.unhex(F.md5(as_text(c))) for c in columns])
    distinct = (
        offers.select("feed_id", F.posexplode(digests).alias("column", "digest"))
        .dropDuplicates(["feed_id", "column", "digest"])
        .groupBy("feed_id", "column")
        .agg(F.count(F.lit(1)).alias("n_unique"))
    )

    def finish_distinct(b: DataFrame) -> DataFrame:
        names = F.array(*[F.lit(c) for c in columns])
        return b.select("feed_id", F.get(names, F.col("column")).alias("column_name"), "n_unique")

    return [
        start_complete(fill, f"{out}/fill", f"{checkpoint}/fill", finish_fill, **kw),
        start_complete(distinct, f"{out}/distinct", f"{checkpoint}/distinct", finish_distinct, **kw),
    ]


def read_profile(spark: SparkSession, out: str) -> DataFrame:
    fill = spark.read.parquet(f"{out}/fill")
    distinct = spark.read.parquet(f"{out}/distinct")
    return fill.join(distinct, ["feed_id", "column_name"]).select(
        "feed_id", "column_name", "non_empty", "n_unique", "keep"
    )


# ---------------------------------------------------------------- colour summary


def colour_summary_stream(offers: DataFrame, out: str, checkpoint: str, **kw) -> list[StreamingQuery]:
    """Per feed: rows per trimmed colour, table ``out/colours``."""
    counts = (
        offers.select("feed_id", strip(as_text("color")).alias("colour"))
        .where(F.col("colour") != "")
        .groupBy("feed_id", "colour")
        .agg(F.count(F.lit(1)).alias("product_count"))
    )

    def finish(b: DataFrame) -> DataFrame:
        total = F.sum("product_count").over(Window.partitionBy("feed_id"))
        return (
            b.withColumn("non_empty_rows", total)
            .withColumn("pct_products", pct("product_count", "non_empty_rows"))
            .select("feed_id", "colour", "product_count", "pct_products", "non_empty_rows")
        )

    return [start_complete(counts, f"{out}/colours", f"{checkpoint}/colours", finish, **kw)]


def read_colour_summary(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/colours")


# ---------------------------------------------------------------- arrivals


def arrival_stream(offers: DataFrame, out: str, checkpoint: str, **kw) -> list[StreamingQuery]:
    """Per feed: rows received, distinct lines, first and last arrival."""
    totals = offers.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    lines = offers.dropDuplicates(["feed_id", "line_no"]).groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    return [
        start_complete(totals, f"{out}/totals", f"{checkpoint}/totals", **kw),
        start_complete(lines, f"{out}/lines", f"{checkpoint}/lines", **kw),
    ]


def read_arrivals(spark: SparkSession, out: str) -> DataFrame:
    totals = spark.read.parquet(f"{out}/totals")
    lines = spark.read.parquet(f"{out}/lines")
    return totals.join(lines, "feed_id").select(
        "feed_id", "n_rows", "n_lines", "first_ingested_at", "last_ingested_at"
    )


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
