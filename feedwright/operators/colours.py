"""Colour summaries and colour-key reports.

The summary counts trimmed colours case-sensitively ("Red" and "red" are two
rows), while mapping work uses the lower-cased key; both views are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedwright.functions.text import as_text, colour_key, pct, strip


def colour_summary(rows: DataFrame, group: Sequence[str] = ("feed_id",), column: str = "color") -> DataFrame:
    """Rows per trimmed non-blank colour, with the share of non-blank rows.

    Returns ``*group, colour, product_count, pct_products, non_empty_rows``,
    most frequent first, ties by colour.  ``group`` may be empty for a single
    feed.
    """
    group = list(group)
    counts = (
        rows.select(*group, strip(as_text(column)).alias("colour"))
        .where(F.col("colour") != "")
        .groupBy(*group, "colour")
        .agg(F.count(F.lit(1)).alias("product_count"))
    )
    if group:
        # Per-group totals over the aggregated counts (one row per distinct
        # colour of the group), never over the feed rows.
        total = F.sum("product_count").over(Window.partitionBy(*group))
    else:
        # One feed: the total is a single number, fetched as one.
        n = counts.agg(F.sum("product_count")).first()[0]
        total = F.lit(n or 0).cast("long")
    return (
        counts.withColumn("non_empty_rows", total)
        .withColumn("pct_products", pct("product_count", "non_empty_rows"))
        .select(*group, "colour", "product_count", "pct_products", "non_empty_rows")
        .orderBy(*group, F.desc("product_count"), "colour")
    )


def colour_key_variants(rows: DataFrame, column: str = "color") -> DataFrame:
    """For every colour key, the trimmed spellings that produce it, with row counts."""
    trimmed = strip(as_text(column))
    return (
        rows.select(F.lower(trimmed).alias("colour_key"), trimmed.alias("variant"))
        .where(F.col("colour_key") != "")
        .groupBy("colour_key", "variant")
        .agg(F.count(F.lit(1)).alias("product_count"))
    )


def top_colour_keys(
    rows: DataFrame, k: int = 10, group: Sequence[str] = ("merchant_id",), column: str = "color"
) -> DataFrame:
    """The k most frequent non-blank colour keys per group, ties by key.

    Counts are exact: colour keys are few per group, so the (group, key)
    aggregate is small after map-side partial aggregation and a per-group
    limit needs no sketch.  Exact counts meet any approximate-count bound.
    """
    group = list(group)
    counts = (
        rows.select(*group, colour_key(column).alias("colour_key"))
        .where(F.col("colour_key") != "")
        .groupBy(*group, "colour_key")
        .agg(F.count(F.lit(1)).alias("product_count"))
    )
    w = Window.partitionBy(*group).orderBy(F.desc("product_count"), "colour_key")
    return counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")
