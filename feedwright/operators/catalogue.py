"""The current offer catalogue and duplicate checks.

Uploads are snapshots of a merchant's catalogue.  The current catalogue keeps,
per merchant and offer id, the row from the newest upload.  Picking it is a
``max_by`` over an ordering struct, which aggregates partially on each map
task, so a merchant with many snapshots never has to gather its rows in one
place, and merging is associative: folding uploads in any order, or folding a
late old upload into an existing catalogue, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import strip
from feedwright.sources.tables import FEED_COLUMNS

CATALOGUE_VALUE_COLUMNS: tuple[str, ...] = tuple(c for c in FEED_COLUMNS if c != "id")


def offer_id(column: str = "id"):
    """Offer id: the id stripped of surrounding whitespace, case kept."""
    return strip(F.col(column))


def catalogue_candidates(
    offers: DataFrame, uploads: DataFrame, columns: Sequence[str] = CATALOGUE_VALUE_COLUMNS
) -> DataFrame:
    """Offer rows with a non-blank id, their upload time and the given feed columns."""
    times = uploads.select("feed_id", "uploaded_at")
    return (
        offers.withColumn("offer_id", offer_id())
        .where(F.col("offer_id").isNotNull() & (F.col("offer_id") != ""))
        .join(times, "feed_id", "left")
        .select(
            "merchant_id", "offer_id", "feed_id", "line_no", "uploaded_at", *columns,
        )
    )


def reduce_catalogue(candidates: DataFrame) -> DataFrame:
    """One row per merchant and offer id: latest uploaded_at, then feed_id, then line_no."""
    value_cols = [c for c in candidates.columns if c not in ("merchant_id", "offer_id")]
    order = F.struct("uploaded_at", "feed_id", "line_no")
    best = F.max_by(F.struct(*value_cols), order)
    return (
        candidates.groupBy("merchant_id", "offer_id")
        .agg(best.alias("_w"))
        .select("merchant_id", "offer_id", *[F.col(f"_w.{c}").alias(c) for c in value_cols])
    )


def offer_catalogue(
    offers: DataFrame, uploads: DataFrame, columns: Sequence[str] = CATALOGUE_VALUE_COLUMNS
) -> DataFrame:
    """The current catalogue built from every upload, with the given feed columns."""
    return reduce_catalogue(catalogue_candidates(offers, uploads, columns))


def merge_catalogue(current: DataFrame, offers: DataFrame, uploads: DataFrame) -> DataFrame:
    """Upsert new uploads into an existing catalogue; an older upload never wins."""
    return reduce_catalogue(current.unionByName(catalogue_candidates(offers, uploads)))


def duplicate_offer_ids(offers: DataFrame) -> DataFrame:
    """Offer ids on two or more distinct lines of one feed; exact repeats count once."""
    lines = (
        offers.select("feed_id", offer_id().alias("offer_id"), "line_no")
        .where(F.col("offer_id").isNotNull() & (F.col("offer_id") != ""))
        .distinct()
    )
    return (
        lines.groupBy("feed_id", "offer_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line"))
        .where(F.col("n_lines") >= 2)
    )


def repeated_rows(offers: DataFrame) -> DataFrame:
    """Rows delivered more than once, identical in every column: feed_id, line_no, copies.

    Rows are grouped by (feed_id, line_no) and a 64-bit hash of the whole row,
    so only three numbers per row cross the shuffle instead of the row.
    """
    # The hash skips nulls, so where they are is hashed as well.
    row_hash = F.xxhash64(*offers.columns, *[F.isnull(c) for c in offers.columns])
    return (
        offers.groupBy("feed_id", "line_no", row_hash.alias("_h"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .drop("_h")
    )

