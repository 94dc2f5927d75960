"""Complete uploaded files, each held as one text: feeds to trim, colour mappings to land.

Headers differ from file to file, so every file is judged and read under its own
header.  Nothing but the file's row is needed for that, so files are never
shuffled; only their merchants' saved filters are joined to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import as_text, colour_key, computed_once, name_norm, name_norm_col
from feedwright.sources import feedfiles as ff
from feedwright.sources.records import ends_outside_quotes, split_records
from feedwright.sources.tables import RECOMMENDED_FIELDS

RECOMMENDED_NORMS = tuple(name_norm(f) for f in RECOMMENDED_FIELDS)


def opened_feed_files(feed_files: DataFrame) -> DataFrame:
    """Every file with its header's names, the columns to keep and its data records.

    ``problem`` says why a file gives nothing: it ends inside quotes, has no header
    or no recommended column.  ``kept`` lists position, column_name and norm of the recommended columns in
    file order; where two names stand for one field, the last counts.
    """
    content = as_text("content")
    opened = feed_files.select(
        "file_id", "merchant_id", "file_name",
        computed_once(F.when(ends_outside_quotes(content), split_records(content))).alias("found"),
    )
    opened = opened.withColumn("names", computed_once(ff.unique_names(ff.split_fields(F.get("found", F.lit(0))))))
    opened = opened.withColumn("columns", F.transform("names", lambda name, i: F.struct(
        i.alias("position"), name.alias("column_name"), name_norm_col(name).alias("norm")
    )))
    from_end = F.reverse("columns.norm")
    last = lambda c: c["position"] == F.size("columns") - F.array_position(from_end, c["norm"])
    opened = opened.withColumn("kept", F.filter("columns", lambda c: c["norm"].isin(*RECOMMENDED_NORMS) & last(c)))
    problem = (
        F.when(F.col("found").isNull(), "ends inside quotes")
        .when(F.size("found") == 0, "no header")
        .when(F.size("kept") == 0, "no recommended column")
    )
    return opened.select(
        "file_id", "merchant_id", "file_name", problem.alias("problem"), F.size("names").alias("n_names"),
        "kept", F.slice("found", 2, F.greatest(F.size("found") - 1, F.lit(0))).alias("records"),
    )


def trimmed_files(opened: DataFrame, feed_filters: DataFrame) -> DataFrame:
    """Data records of readable files that pass the merchant's saved filters: file_id, record_no, kept, cells.

    Filters on columns that a file does not keep are ignored.  Values of one
    column are alternatives; all filtered columns must hold; cells match exactly.
    Records longer than the header are left out but counted in record_no.
    """
    accepted = (
        feed_filters.groupBy("merchant_id", name_norm_col("column_name").alias("norm"))
        .agg(F.collect_set(as_text("value")).alias("accepted"))
        .groupBy("merchant_id").agg(F.collect_list(F.struct("norm", "accepted")).alias("filters"))
    )
    place = lambda rule: F.array_position("kept.norm", rule["norm"])
    # Filters as positions in the file with their accepted values; those on other columns go.
    rules = F.transform(
        F.filter("filters", lambda f: place(f) > 0),
        lambda f: F.named_struct(
            F.lit("position"), F.element_at("kept.position", place(f).cast("int")), F.lit("accepted"), f["accepted"]
        ),
    )
    records = (
        opened.where(F.col("problem").isNull())
        .join(accepted, "merchant_id", "left")
        .select(
            "file_id", "n_names", "kept", rules.alias("rules"),
            F.posexplode(F.transform("records", lambda r: ff.split_fields(r))).alias("at", "fields"),
        )
        .where(F.size("fields") <= F.col("n_names"))
    )
    cell = lambda position: F.coalesce(F.get("fields", position), F.lit(""))
    passes = F.forall("rules", lambda r: F.array_contains(r["accepted"], cell(r["position"])))
    return records.where(F.coalesce(passes, F.lit(True))).select(
        "file_id", (F.col("at") + 1).cast("long").alias("record_no"), "kept",
        F.transform("kept.position", cell).alias("cells"),
    )


def file_cells(trimmed: DataFrame) -> DataFrame:
    """One row per record and kept column: file_id, record_no, position, column_name, value."""
    cell = F.arrays_zip("kept", "cells")
    return trimmed.select("file_id", "record_no", F.explode(cell).alias("cell")).select(
        "file_id", "record_no", "cell.kept.position", "cell.kept.column_name", F.col("cell.cells").alias("value")
    )


# ---------------------------------------------------------------- colour mappings


def opened_mapping_files(mapping_files: DataFrame) -> DataFrame:
    """Every comma-separated mapping file with its verdict, reached before any of its rows lands.

    ``reason`` is null for an accepted file, whose ``records`` hold the fields of
    each record after the header; ``colour_at`` and ``generic_at`` are the places of
    the two columns, named in any letter case, the leftmost of equal names.
    """
    content = as_text("content")
    split = F.when(ends_outside_quotes(content, ","), split_records(content, ","))
    fields = F.transform(split, lambda r: ff.split_fields(r, ","))
    opened = mapping_files.select("file_id", "merchant_id", "file_name", computed_once(fields).alias("found"))
    header = F.get("found", F.lit(0))

    def place(name: str) -> Column:
        return F.array_position(F.transform(header, F.lower), name)

    too_long = F.exists("found", lambda r: F.size(r) > F.size(header))
    reason = (
        F.when(F.col("found").isNull(), "ends inside quotes")
        .when(F.size("found") == 0, "no header")
        .when(place("product_colour") == 0, "no column product_colour")
        .when(place("generic_colour") == 0, "no column generic_colour")
        .when(too_long, "a record has more fields than the header")
    )
    return opened.select(
        "file_id", "merchant_id", "file_name", reason.alias("reason"),
        (place("product_colour") - 1).cast("int").alias("colour_at"),
        (place("generic_colour") - 1).cast("int").alias("generic_at"),
        F.slice("found", 2, F.greatest(F.size("found") - 1, F.lit(0))).alias("records"),
    )


def landed_mappings(opened: DataFrame) -> DataFrame:
    """The clean mapping of every accepted file: file_id, product_colour, generic_colour.

    Both are trimmed and lower-cased.  Records with a blank side are dropped; of
    the others the first of each colour counts.
    """
    rows = opened.where(F.col("reason").isNull()).select(
        "file_id", "colour_at", "generic_at", F.posexplode("records").alias("at", "fields")
    ).select(
        "file_id", "at", colour_key(F.get("fields", F.col("colour_at"))).alias("product_colour"),
        colour_key(F.get("fields", F.col("generic_at"))).alias("generic_colour"),
    )
    return (
        rows.where("product_colour <> '' and generic_colour <> ''")
        .groupBy("file_id", "product_colour").agg(F.min_by("generic_colour", "at").alias("generic_colour"))
    )
