"""Column profiles, facets, feed shape, previews and fill reports.

Profiles work on cells in long form: one row per (group, column_name, value).
Feed rows are turned into that form with ``unpivot``, which scans every column
in one pass; raw feed files are already parsed into it.  Distinct counts are
exact and two-level: first (group, column, value) with map-side partial
aggregation, then per (group, column).  The value is part of the first shuffle
key, so a hot feed spreads over all reducers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.window import Window

from feedwright.functions.text import WHITESPACE, as_text, pct, quote_name


def unpivot_cells(rows: DataFrame, columns: Sequence[str], id_cols: Sequence[str]) -> DataFrame:
    """Long form of the given columns: ``*id_cols, column_name, value`` (null as "")."""
    id_cols = list(id_cols)
    text = rows.select(
        *[F.col(quote_name(c)) for c in id_cols],
        *[as_text(c).alias(f"_v{i}") for i, c in enumerate(columns)],
    )
    # Each column name is paired with its cell as a literal, so names holding
    # dots, spaces or backticks need no quoting.
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_v{i}").alias("value")) for i, c in enumerate(columns)]
    return text.select(*id_cols, F.inline(F.array(*pairs)))


def profile_cells(
    cells: DataFrame,
    group: Sequence[str],
    keep_columns: Sequence[str] | DataFrame = (),
) -> DataFrame:
    """Per group and column: non_empty (cells other than ""), n_unique (distinct, "" included).

    ``keep_columns`` flags columns as the default selection: either a list of
    names or a DataFrame of ``*group, column_name`` rows.
    """
    group = list(group)
    per_value = cells.groupBy(*group, "column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    prof = per_value.groupBy(*group, "column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value") != "", F.col("_n"))), F.lit(0)).alias("non_empty"),
        F.count(F.lit(1)).alias("n_unique"),
    )
    return flag_keep(prof, group, keep_columns)


def flag_keep(prof: DataFrame, group: Sequence[str], keep_columns: Sequence[str] | DataFrame) -> DataFrame:
    if isinstance(keep_columns, DataFrame):
        flags = keep_columns.select(*group, "column_name").distinct().withColumn("keep", F.lit(True))
        return prof.join(flags, [*group, "column_name"], "left").withColumn(
            "keep", F.coalesce("keep", F.lit(False))
        )
    return prof.withColumn("keep", F.col("column_name").isin(list(keep_columns)))


def profile_columns(
    rows: DataFrame, columns: Sequence[str], keep_columns: Sequence[str], group: Sequence[str] = ("feed_id",)
) -> DataFrame:
    """Exact column profile of every group of feed rows."""
    cells = unpivot_cells(rows, columns, group)
    return profile_cells(cells, group, keep_columns).select(
        *group, "column_name", "non_empty", "n_unique", "keep"
    )


SKETCH_SIZE_LOG2 = 13


def approx_profile_columns(
    rows: DataFrame,
    columns: Sequence[str],
    keep_columns: Sequence[str],
    group: Sequence[str] = ("feed_id",),
) -> DataFrame:
    """Exact fill counts and HyperLogLog distinct estimates per group and column.

    Cells are unpivoted and aggregated per (group, column) in the same map
    stage, so only one fixed-size sketch per group and column crosses the
    network; no distinct values are shuffled, which suits feeds too large for
    exact distinct counting.  Sketches are near exact for few values and have a
    relative error of about 1% for many.  (The sketch ignores empty text, hence
    the prefix.)
    """
    group = list(group)
    cells = unpivot_cells(rows, columns, group)
    return (
        cells.groupBy(*group, "column_name")
        .agg(
            F.count(F.when(F.col("value") != "", 1)).alias("non_empty"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col("value")), F.lit(SKETCH_SIZE_LOG2))).cast("double").alias("n_unique_approx"),
        )
        .withColumn("keep", F.col("column_name").isin(list(keep_columns)))
    )


# Values that a task holds before it passes them on.
HELD_VALUES = 200_000


def _few_values(n_group: int, columns: Sequence[str], max_values: int):
    """Each group's distinct trimmed values by column; a single null where a task finds more than max_values."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, set[str] | None] = defaultdict(set)
        held, schema = 0, None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            schema, names = table.schema, table.column_names
            for column, name in zip(columns, names[n_group:]):
                # One row for each different pair of group and cell.
                pairs = table.group_by([*names[:n_group], name]).aggregate([])
                cells = pairs.column(name).to_pylist()
                groups = zip(*[pairs.column(g).to_pylist() for g in names[:n_group]]) if n_group else repeat(())
                for group, cell in zip(groups, cells):
                    values = found[*group, column]
                    if values is not None and (value := cell.strip(WHITESPACE)) and value not in values:
                        values.add(value)
                        held += 1
                        if len(values) > max_values:
                            found[*group, column] = None
                            held -= len(values)
            if held > HELD_VALUES:
                yield _value_rows(found, schema, n_group)
                found, held = defaultdict(set), 0
        if found:
            yield _value_rows(found, schema, n_group)

    return collect


def _value_rows(found: dict[tuple, set[str] | None], schema: pa.Schema, n_group: int) -> pa.RecordBatch:
    rows = [(*key, value) for key, values in found.items() for value in ((None,) if values is None else values)]
    columns = list(zip(*rows)) or [()] * (n_group + 2)
    types = [*schema.types[:n_group], pa.string(), pa.string()]
    names = [*schema.names[:n_group], "column_name", "value"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def facets(
    rows: DataFrame, columns: Sequence[str], group: Sequence[str] = ("feed_id",), min_values: int = 2, max_values: int = 50
) -> DataFrame:
    """Per group and column with min_values..max_values distinct trimmed non-blank values: those values, sorted.

    Returns ``*group, column_name, options``.  One pass over the rows: each task
    stops collecting a column once it has too many values, so ids, titles and
    descriptions of large feeds never reach the shuffle.
    """
    group = list(group)
    text = rows.select(*[F.col(quote_name(g)) for g in group], *[as_text(c).alias(f"_v{i}") for i, c in enumerate(columns)])
    names = StructType([*text.schema.fields[: len(group)], StructField("column_name", StringType()), StructField("value", StringType())])
    values = text.mapInArrow(_few_values(len(group), columns, max_values), names).distinct()
    n_values = F.size("options")
    return (
        values.groupBy(*group, "column_name")
        .agg(F.array_sort(F.collect_list("value")).alias("options"), F.count("*").alias("_n"))
        # A null, which the list leaves out, says that some task found too many.
        .where((n_values == F.col("_n")) & n_values.between(min_values, max_values))
        .drop("_n")
    )


def facet_columns(
    rows: DataFrame, columns: Sequence[str], group: Sequence[str] = ("feed_id",), min_values: int = 2, max_values: int = 50
) -> DataFrame:
    """Columns usable as filters, with their number of options: ``*group, column_name, n_values``."""
    found = facets(rows, columns, group, min_values, max_values)
    return found.select(*group, "column_name", F.size("options").cast("long").alias("n_values"))


def facet_options(
    rows: DataFrame, columns: Sequence[str], group: Sequence[str] = ("feed_id",), min_values: int = 2, max_values: int = 50
) -> DataFrame:
    """The sorted distinct trimmed values of every facet column: ``*group, column_name, value``."""
    found = facets(rows, columns, group, min_values, max_values)
    return found.select(*group, "column_name", F.explode("options").alias("value")).orderBy(*group, "column_name", "value")


def preview(
    rows: DataFrame,
    n: int = 200,
    group: Sequence[str] = ("feed_id",),
    order: Sequence[str] = ("line_no",),
) -> DataFrame:
    """The first n rows of every group in ``order``; n is 1 to 2000.

    ``row_number() <= n`` is planned with a partial per-group limit before the
    shuffle, so at most n rows per group leave each map task.  A first pass over
    the ordering column alone finds how far into the groups previews reach;
    whole rows beyond that are skipped by the scan.
    """
    if not 1 <= n <= 2000:
        raise ValueError("preview size must be between 1 and 2000")
    if not group:
        return rows.orderBy(*order).limit(n)
    w = Window.partitionBy(*group).orderBy(*order)

    def first(some: DataFrame) -> DataFrame:
        return some.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")

    last = first(rows.select(*group, *order)).agg(F.max(order[0])).head()[0]
    # Nulls sort first, so they are among the rows of a preview.
    return first(rows if last is None else rows.where((F.col(order[0]) <= last) | F.col(order[0]).isNull()))


def fill_by_group(
    rows: DataFrame, columns: Sequence[str], group: Sequence[str] = ("merchant_id",)
) -> DataFrame:
    """Per group and column: n_rows, non_empty (cell other than ""), pct_filled.

    One wide aggregation, then the result (not the rows) is unpivoted.
    """
    group = list(group)
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count(F.when(as_text(c) != "", 1)).alias(f"_f{i}") for i, c in enumerate(columns)]
    wide = rows.groupBy(*group).agg(*aggs)
    pairs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_f{i}").alias("non_empty"))
        for i, c in enumerate(columns)
    ]
    return (
        wide.select(*group, F.col("_n").alias("n_rows"), F.inline(F.array(*pairs)))
        .select(*group, "column_name", "n_rows", "non_empty")
        .withColumn("pct_filled", pct("non_empty", "n_rows"))
    )


def feed_shape(flagged: DataFrame, n_columns: int, flag: str = "_passes", group: Sequence[str] = ("feed_id",)) -> DataFrame:
    """Rows passing ``flag`` and the kept column count, per group (0-row groups included)."""
    return flagged.groupBy(*group).agg(
        F.count(F.when(F.col(flag), 1)).alias("n_rows"),
    ).withColumn("n_columns", F.lit(n_columns).cast("int"))
