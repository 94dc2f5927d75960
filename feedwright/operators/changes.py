"""What changed between a merchant's uploads.

Uploads are snapshots of a merchant's offers.  Every snapshot is compared with
the one before it: offers only in the new one were added, offers only in the old
one removed, others compared column by column.  Rows are first reduced to one per
upload and offer, with long cells as 128-bit digests, so the comparison moves
little more than ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedwright.functions.text import as_text
from feedwright.operators.catalogue import CATALOGUE_VALUE_COLUMNS, offer_id

# A digest has 32 characters, so shorter texts never equal one.
DIGEST_LENGTH = 32


def short_form(column: str) -> Column:
    """The cell's text (null as ""), or its digest if that is shorter; equal for equal cells only."""
    text = as_text(column)
    return F.when(F.octet_length(text) < DIGEST_LENGTH, text).otherwise(F.md5(text))


def upload_order(offers: DataFrame, uploads: DataFrame) -> DataFrame:
    """feed_id, previous_feed_id and next_feed_id of every upload with offers, by time within its merchant."""
    by_time = Window.partitionBy("merchant_id").orderBy("uploaded_at", "feed_id")
    return uploads.join(offers.select("feed_id").distinct(), "feed_id", "left_semi").select(
        "feed_id", F.lag("feed_id").over(by_time).alias("previous_feed_id"), F.lead("feed_id").over(by_time).alias("next_feed_id")
    )


def change_log(offers: DataFrame, uploads: DataFrame) -> DataFrame:
    """One row per upload and offer that was added, removed or changed since the merchant's previous upload.

    Offers are known by their trimmed id; of an id repeated within an upload the
    last line counts; rows without an id are left out, and so are first uploads.
    Returns feed_id, previous_feed_id, offer_id, change and changed_columns, which
    lists the columns of a changed offer in feed order.
    """
    order = upload_order(offers, uploads)
    cells = F.struct(*[short_form(c).alias(c) for c in CATALOGUE_VALUE_COLUMNS])
    snapshots = (
        offers.select("feed_id", offer_id().alias("offer_id"), "line_no", cells.alias("cells"))
        .where("offer_id <> ''")
        .groupBy("feed_id", "offer_id").agg(F.max_by("cells", "line_no").alias("cells"))
    )
    new = snapshots.join(order.where("previous_feed_id is not null").select("feed_id"), "feed_id", "left_semi")
    old = (
        snapshots.join(order.where("next_feed_id is not null").select("feed_id", "next_feed_id"), "feed_id")
        .select(F.col("next_feed_id").alias("feed_id"), "offer_id", F.col("cells").alias("old_cells"))
    )
    differing = F.concat_ws(
        ",", *[F.when(F.col(f"cells.{c}") != F.col(f"old_cells.{c}"), F.lit(c)) for c in CATALOGUE_VALUE_COLUMNS]
    )
    change = F.when(F.col("old_cells").isNull(), "added").when(F.col("cells").isNull(), "removed").otherwise("changed")
    return (
        new.join(old, ["feed_id", "offer_id"], "full")
        .select("feed_id", "offer_id", change.alias("change"), F.when(change == "changed", differing).alias("changed_columns"))
        .where("changed_columns is null or changed_columns <> ''")
        .join(order.select("feed_id", "previous_feed_id"), "feed_id")
        .select("feed_id", "previous_feed_id", "offer_id", "change", "changed_columns")
    )
