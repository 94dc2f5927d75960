"""Filling and standardising cells of whole feeds, rows kept one for one.

Supplement rows that merchants send later fill missing product numbers and
prices.  Spellings that differ only in case, spacing or punctuation become the
most frequent one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import as_text, name_norm_col, strip
from feedwright.operators.catalogue import offer_id
from feedwright.operators.profiling import unpivot_cells

SUPPLEMENTED = ("gtin", "price", "sale_price")
VOCABULARIES = ("availability", "condition", "language", "age_group", "gender")
# Spellings of a column that every task holds; any other one has less than a ten-thousandth of the rows.
COMMON_SPELLINGS = 10_000


def _is_blank(column: str) -> Column:
    return strip(as_text(column)) == ""


def complete_rows(rows: DataFrame, supplements: DataFrame, columns: Sequence[str] = SUPPLEMENTED) -> DataFrame:
    """Feed rows whose blank cells in the given columns come from the last supplement row that fills them.

    Supplement rows belong to the rows with their feed_id and trimmed id; a blank
    id matches nothing.  Filled cells never change.
    """
    last = [F.max_by(c, F.when(~_is_blank(c), F.col("line_no"))).alias(f"_new_{c}") for c in columns]
    found = supplements.groupBy("feed_id", F.nullif(offer_id(), F.lit("")).alias("_offer_id")).agg(*last)
    completed = rows.withColumn("_offer_id", F.nullif(offer_id(), F.lit(""))).join(found, ["feed_id", "_offer_id"], "left")
    cells = {c: F.when(_is_blank(c), F.coalesce(f"_new_{c}", c)).otherwise(F.col(c)) for c in columns}
    return completed.withColumns(cells).select(*rows.columns)


def unmatched_supplements(rows: DataFrame, supplements: DataFrame) -> DataFrame:
    """Supplement rows whose offer id their feed lacks."""
    known = rows.select("feed_id", offer_id().alias("_offer_id")).where("_offer_id <> ''").distinct()
    return supplements.withColumn("_offer_id", offer_id()).join(known, ["feed_id", "_offer_id"], "left_anti").drop("_offer_id")


def preferred_spellings(rows: DataFrame, columns: Sequence[str] = VOCABULARIES) -> DataFrame:
    """Every spelling in the given columns with its preferred one: column_name, value, form, preferred, n_rows.

    Spellings are alike when equal in lower case without anything but a-z and
    0-9.  The most frequent one after trimming is preferred, then the smallest.
    """
    counts = unpivot_cells(rows, columns, []).groupBy("column_name", "value").agg(F.count("*").alias("n_rows"))
    counts = counts.withColumn("spelling", strip("value")).withColumn("form", name_norm_col("spelling")).where("form <> ''")
    best = (
        counts.groupBy("column_name", "form", "spelling").agg(F.sum("n_rows").alias("n"))
        .groupBy("column_name", "form").agg(F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("preferred"))
    )
    return counts.join(best, ["column_name", "form"]).select("column_name", "value", "form", "preferred", "n_rows")


def standardise_rows(rows: DataFrame, spellings: DataFrame, columns: Sequence[str] = VOCABULARIES) -> DataFrame:
    """Feed rows with every cell of the given columns in its preferred spelling; cells without letters or digits stay.

    Counts the spellings, so store them first.  The most frequent ones are looked
    up where the rows are.  Only for columns with more spellings do rows move,
    and those without a rare one are then spread evenly, however alike they are.
    """
    sizes = {r["column_name"]: r["count"] for r in spellings.groupBy("column_name").count().collect()}
    out = rows
    for c in columns:
        known = spellings.where(F.col("column_name") == c)
        chosen = known.select(F.col("value").alias("_value"), F.col("preferred").alias("_preferred"))
        common = known.orderBy(F.desc("n_rows"), "value").limit(COMMON_SPELLINGS).select(
            F.col("value").alias("_common"), F.col("preferred").alias("_new")
        )
        out = out.join(F.broadcast(common), out[c] == F.col("_common"), "left")
        if sizes.get(c, 0) > COMMON_SPELLINGS:
            is_rare = F.col("_common").isNull() & F.col(c).isNotNull()
            placed = out.withColumn("_row_place", F.when(is_rare, F.xxhash64(c)).otherwise(F.xxhash64(*rows.columns)))
            chosen = chosen.withColumn("_place", F.xxhash64("_value"))
            found = placed.join(chosen, (F.col("_row_place") == F.col("_place")) & (placed[c] == F.col("_value")), "left")
            out = found.withColumn("_new", F.coalesce("_new", "_preferred"))
        out = out.withColumn(c, F.coalesce("_new", c)).select(*rows.columns)
    return out
