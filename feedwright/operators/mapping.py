"""Colour mappings: cleaning, matching feed colours, coverage, review and edits.

A colour mapping file maps free-text product colours to a small vocabulary of
generic colours.  Matching is on a key: the colour with null as "", stripped
of surrounding Unicode whitespace and lower-cased, compared as a whole value
("black/white" is one key).  Each merchant uses at most one mapping
(``merchants.mapping_id``); a merchant without one maps nothing.

Mappings, merchants and edits are dimensions: they are cleaned with small
aggregations and joined to the feed rows, which need no shuffle while Spark finds
the lookup small enough to broadcast.  Per-feed results aggregate
with map-side partial aggregation, which keeps a hot feed or merchant from
landing in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedwright.functions.text import colour_key, pct


def _keyed(df: DataFrame, src: str, dst: str) -> DataFrame:
    return df.withColumn(dst, colour_key(src))


def normalise_mapping(
    raw: DataFrame,
    group_cols: Sequence[str] = ("mapping_id",),
    order_col: str = "line_no",
) -> DataFrame:
    """Clean mapping files into one target per key, the first line winning.

    Both sides are keyed; rows where either side is blank (null, "" or only
    whitespace) are dropped, and placeholder text such as "n/a" stays a literal
    key.  Per mapping and key the row with the smallest ``order_col`` wins.
    Returns ``*group_cols, product_colour, generic_colour, <order_col>``.
    Cleaning a clean mapping changes nothing.
    """
    group_cols = list(group_cols)
    keyed = (
        raw.select(
            *group_cols,
            colour_key("product_colour").alias("product_colour"),
            colour_key("generic_colour").alias("generic_colour"),
            F.col(order_col),
        )
        .where((F.col("product_colour") != "") & (F.col("generic_colour") != ""))
    )
    first = F.min(F.struct(F.col(order_col).alias("o"), F.col("generic_colour").alias("t")))
    return (
        keyed.groupBy(*group_cols, "product_colour")
        .agg(first.alias("_w"))
        .select(
            *group_cols,
            "product_colour",
            F.col("_w.t").alias("generic_colour"),
            F.col("_w.o").alias(order_col),
        )
    )


def allowed_generics(mapping: DataFrame, group_cols: Sequence[str] = ("mapping_id",)) -> DataFrame:
    """Distinct targets of each cleaned mapping, in code-point order."""
    group_cols = list(group_cols)
    return (
        mapping.select(*group_cols, "generic_colour")
        .where(F.col("generic_colour").isNotNull())
        .distinct()
        .orderBy(*group_cols, "generic_colour")
    )


def mapping_conflicts(raw: DataFrame) -> DataFrame:
    """Keys that appear with more than one distinct target in a mapping file.

    Returns ``mapping_id, product_colour, winner, n_rows, n_targets`` where the
    winner is the target of the key's first line.
    """
    keyed = (
        raw.select(
            "mapping_id",
            "line_no",
            colour_key("product_colour").alias("product_colour"),
            colour_key("generic_colour").alias("generic_colour"),
        )
        .where((F.col("product_colour") != "") & (F.col("generic_colour") != ""))
    )
    return (
        keyed.groupBy("mapping_id", "product_colour")
        .agg(
            F.min(F.struct("line_no", "generic_colour")).getField("generic_colour").alias("winner"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("generic_colour").alias("n_targets"),
        )
        .where(F.col("n_targets") >= 2)
    )


def merchant_mappings(merchants: DataFrame) -> DataFrame:
    """merchant_id -> mapping_id (merchant_id is unique in the merchants table)."""
    return merchants.select("merchant_id", "mapping_id")


def keyed_rows(
    rows: DataFrame,
    merchants: DataFrame | None,
    mapping: DataFrame,
    column: str = "color",
) -> DataFrame:
    """Feed rows plus ``_mapping_id``, ``_colour_key`` and ``_target``.

    ``_target`` is the generic colour the merchant's mapping gives the row's
    colour key, null on a miss.  With ``merchants=None`` the mapping is one
    mapping for every row (no ``mapping_id`` column) and ``_mapping_id`` is
    null.  The row count is unchanged.
    """
    if merchants is None:
        lookup = (
            mapping.select(F.col("product_colour").alias("_m_key"), F.col("generic_colour").alias("_target"))
        )
        with_key = _keyed(rows, column, "_colour_key").withColumn("_mapping_id", F.lit(None).cast("long"))
        return with_key.join(lookup, with_key["_colour_key"] == lookup["_m_key"], "left").drop("_m_key")
    dims = (
        merchant_mappings(merchants).select(
            F.col("merchant_id").alias("_merchant_id"), F.col("mapping_id").alias("_mapping_id")
        )
    )
    lookup = (
        mapping.select(
            F.col("mapping_id").alias("_m_id"),
            F.col("product_colour").alias("_m_key"),
            F.col("generic_colour").alias("_target"),
        )
    )
    with_map = rows.join(dims, rows["merchant_id"] == dims["_merchant_id"], "left").drop("_merchant_id")
    with_key = _keyed(with_map, column, "_colour_key")
    return with_key.join(
        lookup,
        (with_key["_mapping_id"] == lookup["_m_id"]) & (with_key["_colour_key"] == lookup["_m_key"]),
        "left",
    ).drop("_m_id", "_m_key")


def apply_colour_mapping(
    rows: DataFrame,
    merchants: DataFrame,
    mapping: DataFrame,
    column: str = "color",
    out: str = "generic_colour",
) -> DataFrame:
    """Add the mapped generic colour as ``out`` (null on a miss); helpers dropped.

    An existing ``out`` column is replaced.  The row count is unchanged.
    """
    base = rows.drop(out) if out in rows.columns else rows
    return (
        keyed_rows(base, merchants, mapping, column)
        .withColumnRenamed("_target", out)
        .drop("_mapping_id", "_colour_key")
    )


def mapping_coverage(
    rows: DataFrame,
    merchants: DataFrame | None,
    mapping: DataFrame,
    by: Sequence[str] = ("feed_id",),
    column: str = "color",
) -> DataFrame:
    """Rows whose colour key the mapping covers, out of all rows, per group.

    Blank colours count in the denominator.  Returns
    ``*by, mapped_rows, total_rows, pct_mapped``.
    """
    k = keyed_rows(rows, merchants, mapping, column)
    return (
        k.groupBy(*by)
        .agg(
            F.count("_target").alias("mapped_rows"),
            F.count(F.lit(1)).alias("total_rows"),
        )
        .withColumn("pct_mapped", pct("mapped_rows", "total_rows"))
    )


def coverage_breakdown(
    rows: DataFrame,
    merchants: DataFrame,
    mapping: DataFrame,
    by: Sequence[str] = ("feed_id",),
    column: str = "color",
) -> DataFrame:
    """Split rows into mapped, unmapped and blank colours per group.

    mapped_rows + unmapped_rows + blank_rows = total_rows.  Placeholder text
    such as "n/a" is an ordinary (usually unmapped) colour, not a blank.
    """
    k = keyed_rows(rows, merchants, mapping, column)
    blank = F.col("_colour_key") == ""
    mapped = F.col("_target").isNotNull()
    return k.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(mapped, 1)).alias("mapped_rows"),
        F.count(F.when(~mapped & ~blank, 1)).alias("unmapped_rows"),
        F.count(F.when(blank, 1)).alias("blank_rows"),
    )


def unmapped_colours(
    rows: DataFrame,
    merchants: DataFrame,
    mapping: DataFrame,
    by: Sequence[str] = ("feed_id",),
    column: str = "color",
) -> DataFrame:
    """Non-blank colour keys the mapping lacks, with row counts, most frequent first.

    Blank colours are never listed, so a group can list nothing and still be
    under full coverage.
    """
    k = keyed_rows(rows, merchants, mapping, column)
    return (
        k.where(F.col("_target").isNull() & (F.col("_colour_key") != ""))
        .groupBy(*by, F.col("_colour_key").alias("unmapped_colour"))
        .agg(F.count(F.lit(1)).alias("product_count"))
        .orderBy(*by, F.desc("product_count"), "unmapped_colour")
    )


def unmapped_colours_by_mapping(rows: DataFrame, merchants: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per mapping, the colour keys it lacks across every merchant that uses it.

    Returns ``mapping_id, unmapped_colour, product_count, n_feeds,
    n_merchants``; merchants without a mapping are left out.  Counting goes
    through a (mapping, key, feed, merchant) partial aggregate first, so the
    distinct counts never see raw rows.
    """
    k = keyed_rows(rows, merchants, mapping)
    per_feed = (
        k.where(
            F.col("_mapping_id").isNotNull()
            & F.col("_target").isNull()
            & (F.col("_colour_key") != "")
        )
        .groupBy(
            F.col("_mapping_id").alias("mapping_id"),
            F.col("_colour_key").alias("unmapped_colour"),
            "feed_id",
            "merchant_id",
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_feed.groupBy("mapping_id", "unmapped_colour")
        .agg(
            F.sum("n").alias("product_count"),
            F.count_distinct("feed_id").alias("n_feeds"),
            F.count_distinct("merchant_id").alias("n_merchants"),
        )
        .orderBy("mapping_id", F.desc("product_count"), "unmapped_colour")
    )


def offer_colour_keys(rows: DataFrame, merchants: DataFrame, column: str = "color") -> DataFrame:
    """Distinct non-blank colour keys per mapping, over rows of merchants using it."""
    dims = merchant_mappings(merchants).where(F.col("mapping_id").isNotNull())
    return (
        rows.select("merchant_id", colour_key(column).alias("colour_key"))
        .where(F.col("colour_key") != "")
        .join(dims, "merchant_id")
        .select("mapping_id", "colour_key")
        .distinct()
    )


def unmapped_keys(rows: DataFrame, merchants: DataFrame, mapping: DataFrame, column: str = "color") -> DataFrame:
    """``mapping_id, colour_key`` of offer colours each mapping lacks."""
    keys = offer_colour_keys(rows, merchants, column)
    known = mapping.select("mapping_id", F.col("product_colour").alias("colour_key"))
    return keys.join(known, ["mapping_id", "colour_key"], "left_anti")


def mapping_unused_keys(rows: DataFrame, merchants: DataFrame, mapping: DataFrame) -> DataFrame:
    """Cleaned mapping keys no offer of the mapping's merchants has as its colour."""
    used = offer_colour_keys(rows, merchants).select(
        "mapping_id", F.col("colour_key").alias("product_colour")
    )
    return mapping.select("mapping_id", "product_colour", "generic_colour").join(
        used, ["mapping_id", "product_colour"], "left_anti"
    )


def generic_colour_distribution(rows: DataFrame, merchants: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per merchant, rows per mapped generic colour (null for unmapped and blank)."""
    k = keyed_rows(rows, merchants, mapping)
    counts = k.groupBy("merchant_id", F.col("_target").alias("generic_colour")).agg(
        F.count(F.lit(1)).alias("product_count")
    )
    # Totals over the aggregated (merchant, colour) counts, not over the rows.
    total = F.sum("product_count").over(Window.partitionBy("merchant_id"))
    return counts.withColumn("pct_rows", pct("product_count", total))


# Reasons an edit does not become a mapping row, in the order they are tested.
EDIT_REJECTION_REASONS: tuple[str, ...] = (
    "blank_target", "blank_key", "already_mapped", "not_unmapped",
    "target_not_allowed", "duplicate_key",
)


def _flag_matches(df: DataFrame, lookup: DataFrame, df_key: str, lookup_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether (mapping_id, df_key) appears in lookup's (mapping_id, lookup_key)."""
    keys = lookup.select(
        F.col("mapping_id").alias("_l_id"), F.col(lookup_key).alias("_l_key"), F.lit(True).alias(flag)
    ).distinct()
    small = keys
    cond = (df["mapping_id"] == small["_l_id"]) & (df[df_key] == small["_l_key"])
    return (
        df.join(small, cond, "left")
        .drop("_l_id", "_l_key")
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    )


def review_edits(edits: DataFrame, mapping: DataFrame, unmapped: DataFrame) -> DataFrame:
    """Classify reviewer edits: the winning valid edit per key, or one reason.

    ``unmapped`` holds ``mapping_id, colour_key`` of keys the mapping lacks.  An
    edit is valid when its keyed target is non-blank, its key is unmapped and
    its target is one of the mapping's targets; among valid edits of a mapping
    the smallest edit_id per key wins and later ones are duplicates.  Returns
    every edit with ``mapping_id, edit_id, product_colour, generic_colour`` (both
    keyed) and ``reason``, null for winners.
    """
    keyed = edits.select(
        "edit_id",
        "mapping_id",
        colour_key("product_colour").alias("product_colour"),
        colour_key("generic_colour").alias("generic_colour"),
    )
    flagged = _flag_matches(keyed, mapping, "product_colour", "product_colour", "_is_known")
    flagged = _flag_matches(flagged, unmapped, "product_colour", "colour_key", "_is_open")
    flagged = _flag_matches(flagged, mapping, "generic_colour", "generic_colour", "_is_allowed")
    first_reason = (
        F.when(F.col("generic_colour") == "", "blank_target")
        .when(F.col("product_colour") == "", "blank_key")
        .when(F.col("_is_known"), "already_mapped")
        .when(~F.col("_is_open"), "not_unmapped")
        .when(~F.col("_is_allowed"), "target_not_allowed")
    )
    # The first valid edit of each key wins; edits of one key are few, so a
    # window per (mapping, key) replaces a self-join.
    per_key = Window.partitionBy("mapping_id", "product_colour")
    winner = F.min(F.when(F.col("_pre").isNull(), F.col("edit_id"))).over(per_key)
    return (
        flagged.withColumn("_pre", first_reason)
        .withColumn(
            "reason",
            F.when(F.col("_pre").isNotNull(), F.col("_pre")).when(
                F.col("edit_id") != winner, F.lit("duplicate_key")
            ),
        )
        .select("mapping_id", "edit_id", "product_colour", "generic_colour", "reason")
    )


def clean_colour_edits(reviewed: DataFrame) -> DataFrame:
    """Winning valid edits as mapping rows: ``mapping_id, product_colour, generic_colour, edit_id``."""
    return reviewed.where(F.col("reason").isNull()).select(
        "mapping_id", "product_colour", "generic_colour", "edit_id"
    )


def rejected_colour_edits(reviewed: DataFrame) -> DataFrame:
    """Edits that do not become mapping rows: ``edit_id, mapping_id, reason``."""
    return reviewed.where(F.col("reason").isNotNull()).select("edit_id", "mapping_id", "reason")


def updated_mapping(mapping: DataFrame, clean_edits: DataFrame) -> DataFrame:
    """The cleaned mapping plus its winning valid edits.

    Valid edits only add keys the mapping lacks, so the union has one row per
    mapping and key.
    """
    return mapping.select("mapping_id", "product_colour", "generic_colour").unionByName(
        clean_edits.select("mapping_id", "product_colour", "generic_colour")
    )


def upsert_edits(mapping: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert keyed edits into a cleaned mapping; an edit replaces the mapping's target.

    New rows are edits with a non-blank key and target, the smallest edit_id
    per key winning, with no other check.  Returns ``mapping_id, product_colour,
    generic_colour, source`` where source is "edit" or "mapping".  Upserting the
    same edits again changes nothing.
    """
    new_rows = (
        edits.select(
            "mapping_id",
            "edit_id",
            colour_key("product_colour").alias("product_colour"),
            colour_key("generic_colour").alias("generic_colour"),
        )
        .where((F.col("product_colour") != "") & (F.col("generic_colour") != ""))
        .groupBy("mapping_id", "product_colour")
        .agg(F.min(F.struct("edit_id", "generic_colour")).getField("generic_colour").alias("generic_colour"))
        .withColumn("_priority", F.lit(0))
    )
    old_rows = mapping.select("mapping_id", "product_colour", "generic_colour").withColumn(
        "_priority", F.lit(1)
    )
    best = F.min(F.struct("_priority", "generic_colour"))
    return (
        new_rows.unionByName(old_rows)
        .groupBy("mapping_id", "product_colour")
        .agg(best.alias("_b"))
        .select(
            "mapping_id",
            "product_colour",
            F.col("_b.generic_colour").alias("generic_colour"),
            F.when(F.col("_b._priority") == 0, "edit").otherwise("mapping").alias("source"),
        )
    )


def coverage_before_after(
    rows: DataFrame, merchants: DataFrame, mapping: DataFrame, updated: DataFrame
) -> DataFrame:
    """Per feed: coverage by the mapping and by the updated mapping."""
    before = keyed_rows(rows, merchants, mapping).withColumnRenamed("_target", "_before")
    lookup = (
        updated.select(
            F.col("mapping_id").alias("_u_id"),
            F.col("product_colour").alias("_u_key"),
            F.col("generic_colour").alias("_after"),
        )
    )
    both = before.join(
        lookup,
        (before["_mapping_id"] == lookup["_u_id"]) & (before["_colour_key"] == lookup["_u_key"]),
        "left",
    )
    return (
        both.groupBy("feed_id")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count("_before").alias("mapped_before"),
            F.count("_after").alias("mapped_after"),
        )
        .withColumn("pct_before", pct("mapped_before", "total_rows"))
        .withColumn("pct_after", pct("mapped_after", "total_rows"))
    )


def best_mappings(rows: DataFrame, merchants: DataFrame, mapping: DataFrame, column: str = "color") -> DataFrame:
    """Per merchant of the rows: the mapping that covers most of them, beside its current one.

    Ties go to the smallest mapping_id; a merchant whose rows no mapping covers
    has a null best_mapping_id.  Rows are counted per merchant and colour key
    before they meet the mappings, so no row is copied for each mapping.
    """
    keys = _keyed(rows, column, "_key").groupBy("merchant_id", "_key").agg(F.count(F.lit(1)).alias("_rows"))
    current = merchant_mappings(merchants).withColumnRenamed("mapping_id", "current_mapping_id")
    covered = (
        keys.join(mapping.select("mapping_id", F.col("product_colour").alias("_key")), "_key")
        .groupBy("merchant_id", "mapping_id").agg(F.sum("_rows").alias("_covered"))
        .join(current, "merchant_id", "left").groupBy("merchant_id")
        .agg(
            F.max(F.struct("_covered", (-F.col("mapping_id")).alias("_order"))).alias("_best"),
            F.max(F.when(F.col("mapping_id") == F.col("current_mapping_id"), F.col("_covered"))).alias("_current"),
        )
    )
    totals = keys.groupBy("merchant_id").agg(F.sum("_rows").alias("total_rows"))
    return totals.join(covered, "merchant_id", "left").join(current, "merchant_id", "left").select(
        "merchant_id",
        (-F.col("_best._order")).alias("best_mapping_id"),
        F.coalesce("_best._covered", F.lit(0)).alias("best_rows"),
        "current_mapping_id",
        F.coalesce("_current", F.lit(0)).alias("current_rows"),
        "total_rows",
    )
