"""Training shards that all have the mixture of the whole collection.

Rows of each source are put in a seeded random order.  A row's fractional rank
is its place in that order divided by the source's size, so any interval of
fractional ranks holds the same share of every source.  All rows sorted by
fractional rank are then cut into shards of equal row count.

Ranks are counted in two levels (rows within small buckets, plus the number of
rows in earlier buckets), so neither a dominant source nor the global order
ever passes through one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.storage import materialise


def _uniform(*cols: Column) -> Column:
    """A seeded hash of the columns as a number in [0, 1)."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _ranked(rows: DataFrame, group: list[str], bucket: str, order: list[str], rank: str) -> DataFrame:
    """Add the 0-based rank of each row within its group; buckets ascend with the order."""
    counts = rows.groupBy(*group, bucket).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*group, bucket, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*group, bucket).orderBy(*order)
    return (
        rows.join(starts, [*group, bucket])
        .withColumn(rank, F.col("_start") + F.row_number().over(inside) - 1)
        .drop("_start", bucket)
    )


def assign_shards(rows: DataFrame, source: str, n_shards: int, seed: int = 0) -> DataFrame:
    """Add `shard` (0 to n_shards - 1) and `slot` (gapless from 0 in each shard).

    rows should be narrow (ids and sizes, not texts); every column takes part in
    the seeded order, so the result does not depend on how rows are partitioned.
    Shard sizes differ by at most one row, and each source's share of a shard
    differs from its overall share by at most about one row.  Null sources form
    a source of their own, fully equal rows are interchangeable, and an empty
    table gives an empty result.
    """
    columns = rows.columns
    data = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)])
    keyed = rows.select(
        data.alias("_row"),
        F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`").cast("string")), F.lit("")).alias("_source"),
    ).withColumn("_u", _uniform(F.lit(seed), F.col("_row")))
    total = rows.count()
    buckets = max(1, math.isqrt(total))
    sizes = keyed.groupBy("_source").agg(F.count("*").alias("_size"))

    by_source = _ranked(
        keyed.withColumn("_b", F.floor(F.col("_u") * buckets)), ["_source"], "_b", ["_u", "_row"], "_rank"
    )
    # The offset per source spreads the rows of many tiny sources over all shards.
    fraction = (F.col("_rank") + _uniform(F.lit(seed), F.col("_source"))) / F.col("_size")
    spread = materialise(
        by_source.join(sizes, "_source")
        .withColumn("_f", fraction)
        .select("_row", "_source", "_f", F.floor(F.col("_f") * buckets).alias("_b"))
    )
    placed = _ranked(spread, [], "_b", ["_f", "_source", "_row"], "_place")
    shard = F.expr(f"_place * {n_shards} div {max(1, total)}")
    first = F.expr(f"(_shard * {total} + {n_shards - 1}) div {n_shards}")
    return placed.withColumn("_shard", shard).select(
        *[F.col("_row")[f"c{i}"].alias(c) for i, c in enumerate(columns)],
        F.col("_shard").cast("int").alias("shard"),
        (F.col("_place") - first).alias("slot"),
    )


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write one `shard=N` subfolder of Parquet files per shard, rows in slot order."""
    (
        assigned.repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(folder)
    )
