"""Reports over a feed store, one function per report.

Every function takes a SparkSession and the folder of landed tables and
returns a lazily defined DataFrame; nothing runs until the caller writes or
collects it.  Column names and types are part of each report's interface.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.text import as_text, pct
from feedwright.operators import catalogue as cat
from feedwright.operators import colours
from feedwright.operators import mapping as mp
from feedwright.operators import profiling as prof
from feedwright.operators import selection as sel
from feedwright.operators import uploads as up
from feedwright.operators import values as val
from feedwright.operators.changes import change_log
from feedwright.operators.completion import complete_rows, preferred_spellings, standardise_rows
from feedwright.session import materialise
from feedwright.sources import feedfiles as ff
from feedwright.sources.tables import FEED_COLUMNS, load_table

OFFER_ID_COLUMNS = ("feed_id", "line_no", "merchant_id")


def recommended_offer_columns() -> list[str]:
    """The offers columns that are recommended fields, in feed order."""
    return sel.resolve_recommended(list(FEED_COLUMNS))


def cleaned_mapping(spark: SparkSession, root: str) -> DataFrame:
    return mp.normalise_mapping(load_table(spark, root, "colour_mappings"))


def _offers(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "offers")


def _merchants(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "merchants")


# ---------------------------------------------------------------- colours


def colour_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: rows per trimmed colour (case-sensitive) and share of non-blank rows."""
    return colours.colour_summary(_offers(spark, root), ["feed_id"])


def colour_key_variants(spark: SparkSession, root: str) -> DataFrame:
    """Per colour key: the trimmed spellings that produce it and their row counts."""
    return colours.colour_key_variants(_offers(spark, root))


def approx_top_colours(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant: the ten most frequent colour keys."""
    return colours.top_colour_keys(_offers(spark, root), 10, ["merchant_id"])


# ---------------------------------------------------------------- mappings


def normalise_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Every mapping file cleaned to one lower-case target per key, first line winning."""
    return cleaned_mapping(spark, root)


def allowed_generics(spark: SparkSession, root: str) -> DataFrame:
    """Per mapping: the distinct targets reviewers may choose."""
    return mp.allowed_generics(cleaned_mapping(spark, root))


def mapping_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys written with more than one target in a mapping file, and the winner."""
    return mp.mapping_conflicts(load_table(spark, root, "colour_mappings"))


def apply_colour_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Every offer with the generic colour its merchant's mapping gives its colour."""
    offers = _offers(spark, root).select(*OFFER_ID_COLUMNS, *FEED_COLUMNS)
    return mp.apply_colour_mapping(offers, _merchants(spark, root), cleaned_mapping(spark, root))


def mapping_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: rows the merchant's mapping covers, out of all rows."""
    return mp.mapping_coverage(_offers(spark, root), _merchants(spark, root), cleaned_mapping(spark, root))


def colour_coverage_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: mapped, unmapped and blank colour rows."""
    return mp.coverage_breakdown(_offers(spark, root), _merchants(spark, root), cleaned_mapping(spark, root))


def unmapped_colours(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: non-blank colour keys the mapping lacks, most frequent first."""
    return mp.unmapped_colours(_offers(spark, root), _merchants(spark, root), cleaned_mapping(spark, root))


def unmapped_colours_by_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Per mapping: colour keys it lacks across all merchants using it."""
    return mp.unmapped_colours_by_mapping(
        _offers(spark, root), _merchants(spark, root), cleaned_mapping(spark, root)
    )


def mapping_unused_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per mapping: cleaned keys no offer of its merchants uses."""
    return mp.mapping_unused_keys(_offers(spark, root), _merchants(spark, root), cleaned_mapping(spark, root))


def generic_colour_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant: rows per mapped generic colour, the unmapped group included."""
    return mp.generic_colour_distribution(
        _offers(spark, root), _merchants(spark, root), cleaned_mapping(spark, root)
    )


def reviewed_edits(spark: SparkSession, root: str) -> DataFrame:
    """Every reviewer edit, keyed, with its rejection reason (null for winners)."""
    mapping = cleaned_mapping(spark, root)
    open_keys = mp.unmapped_keys(_offers(spark, root), _merchants(spark, root), mapping)
    return mp.review_edits(load_table(spark, root, "colour_edits"), mapping, open_keys)


def clean_colour_edits(spark: SparkSession, root: str) -> DataFrame:
    """Valid reviewer edits as new mapping rows, first edit per key."""
    return mp.clean_colour_edits(reviewed_edits(spark, root))


def rejected_colour_edits(spark: SparkSession, root: str) -> DataFrame:
    """Reviewer edits that do not become mapping rows, each with one reason."""
    return mp.rejected_colour_edits(reviewed_edits(spark, root))


def updated_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned mapping plus its winning valid edits."""
    mapping = cleaned_mapping(spark, root)
    return mp.updated_mapping(mapping, clean_colour_edits(spark, root))


def colour_mapping_update(spark: SparkSession, root: str) -> DataFrame:
    """The updated mapping of every mapping file (rows plus winning edits)."""
    return updated_mappings(spark, root)


def coverage_after_edits(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: coverage before and after merging valid edits into the mapping."""
    mapping = cleaned_mapping(spark, root)
    updated = mp.updated_mapping(mapping, clean_colour_edits(spark, root))
    return mp.coverage_before_after(_offers(spark, root), _merchants(spark, root), mapping, updated).select(
        "feed_id", "total_rows", "mapped_before", "mapped_after", "pct_before", "pct_after"
    )


def merge_mapping_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Raw reviewer edits upserted into each cleaned mapping."""
    return mp.upsert_edits(cleaned_mapping(spark, root), load_table(spark, root, "colour_edits"))


# ---------------------------------------------------------------- selection and filters


def select_non_recommended_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every offers row with only the columns that are not recommended fields."""
    offers = _offers(spark, root)
    others = [c for c in FEED_COLUMNS if c not in set(recommended_offer_columns())]
    return sel.as_text_columns(offers.select("feed_id", "line_no", *others), others)


def filter_by_values(spark: SparkSession, root: str) -> DataFrame:
    """Offers rows passing their merchant's saved filters, cells matched exactly."""
    offers = _offers(spark, root).select(*OFFER_ID_COLUMNS, *FEED_COLUMNS)
    return sel.apply_saved_filters(offers, load_table(spark, root, "feed_filters"))


def filter_by_values_trimmed(spark: SparkSession, root: str) -> DataFrame:
    """Offers rows passing their merchant's saved filters, surrounding whitespace ignored."""
    offers = _offers(spark, root).select(*OFFER_ID_COLUMNS, *FEED_COLUMNS)
    return sel.apply_saved_filters(offers, load_table(spark, root, "feed_filters"), trim=True)


def unused_filter_values(spark: SparkSession, root: str) -> DataFrame:
    """Saved filter values matching no cell of their column in the merchant's offers."""
    return sel.unused_filter_values(load_table(spark, root, "feed_filters"), _offers(spark, root))


def trimmed_filtered_feed(spark: SparkSession, root: str) -> DataFrame:
    """Recommended columns of the rows passing the merchant's saved filters on them.

    Returns ``feed_id, line_no, merchant_id`` and the 13 recommended columns as
    text with null as "".
    """
    keep = recommended_offer_columns()
    offers = _offers(spark, root).select(*OFFER_ID_COLUMNS, *keep)
    passed = sel.apply_saved_filters(offers, load_table(spark, root, "feed_filters"), columns=keep)
    return sel.as_text_columns(passed, keep)


def feed_trim_filter_export(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: recommended columns of the rows passing the saved filters."""
    return trimmed_filtered_feed(spark, root).drop("merchant_id")


def feed_shape(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: rows and columns left after keeping recommended columns and filtering."""
    keep = recommended_offer_columns()
    offers = _offers(spark, root).select(*OFFER_ID_COLUMNS, *keep)
    flagged = sel.with_saved_filters(offers, load_table(spark, root, "feed_filters"), columns=keep)
    return prof.feed_shape(flagged, len(keep))


def colour_summary_export(spark: SparkSession, root: str) -> DataFrame:
    """Per feed after saved filters: rows per trimmed colour with shares."""
    return colours.colour_summary(trimmed_filtered_feed(spark, root), ["feed_id"])


def colour_mapping_review(spark: SparkSession, root: str) -> DataFrame:
    """Per feed after saved filters: colour keys the merchant's mapping lacks."""
    rows = trimmed_filtered_feed(spark, root)
    return mp.unmapped_colours(rows, _merchants(spark, root), cleaned_mapping(spark, root))


def filtered_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per feed after saved filters: mapping coverage."""
    rows = trimmed_filtered_feed(spark, root)
    return mp.mapping_coverage(rows, _merchants(spark, root), cleaned_mapping(spark, root))


def mapped_feed_export(spark: SparkSession, root: str, updated: DataFrame | None = None) -> DataFrame:
    """The trimmed, filtered feed with each row's generic colour from the updated mapping.

    ``updated`` is the result of ``updated_mappings``, where it is already stored.
    """
    rows = trimmed_filtered_feed(spark, root)
    mapping = updated_mappings(spark, root) if updated is None else updated
    out = mp.apply_colour_mapping(rows, _merchants(spark, root), mapping)
    return out.drop("merchant_id")


# ---------------------------------------------------------------- profiles


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and feed column: non-empty cells, distinct values, recommended flag."""
    return prof.profile_columns(_offers(spark, root), FEED_COLUMNS, recommended_offer_columns())


def approx_profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and column: exact fill counts, approximate distinct counts."""
    return prof.approx_profile_columns(_offers(spark, root), FEED_COLUMNS, recommended_offer_columns())


def facet_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: columns with 2 to 50 distinct trimmed non-blank values."""
    return prof.facet_columns(_offers(spark, root), FEED_COLUMNS)


def facet_options(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and facet column: its sorted distinct trimmed values."""
    return prof.facet_options(_offers(spark, root), FEED_COLUMNS)


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: the first 200 rows in line order."""
    offers = _offers(spark, root).select(*OFFER_ID_COLUMNS, *FEED_COLUMNS)
    return prof.preview(offers, 200)


def recommended_fill_by_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant and recommended column: how often it is filled."""
    return prof.fill_by_group(_offers(spark, root), recommended_offer_columns(), ["merchant_id"])


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: size, recommended fields filled, blank colours and mapping coverage."""
    keep = recommended_offer_columns()
    k = mp.keyed_rows(_offers(spark, root), _merchants(spark, root), cleaned_mapping(spark, root))
    # 1 when any row of the feed fills the column, then added up over columns.
    filled = [F.max((as_text(c) != "").cast("int")) for c in keep]
    per_feed = k.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        reduce(operator.add, filled).cast("int").alias("n_fields_filled"),
        F.count(F.when(F.col("_colour_key") == "", 1)).alias("blank_colour_rows"),
        F.count("_target").alias("mapped_rows"),
    )
    return per_feed.withColumn("pct_mapped", pct("mapped_rows", "n_rows"))


# ---------------------------------------------------------------- catalogue and duplicates


def offer_catalogue_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current catalogue: one row per merchant and offer id from the newest upload."""
    return cat.offer_catalogue(_offers(spark, root), load_table(spark, root, "feed_uploads"))


def catalogue_colour_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant: current catalogue offers per trimmed colour with shares."""
    catalogue = cat.offer_catalogue(_offers(spark, root), load_table(spark, root, "feed_uploads"), ["color"])
    return colours.colour_summary(catalogue, ["merchant_id"]).drop("non_empty_rows")


def upload_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Per upload: offers added, removed or changed since the merchant's previous upload."""
    return change_log(_offers(spark, root), load_table(spark, root, "feed_uploads"))


def duplicate_offer_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: offer ids on more than one line."""
    return cat.duplicate_offer_ids(_offers(spark, root))


def repeated_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Offers rows delivered more than once, with their number of copies."""
    return cat.repeated_rows(_offers(spark, root))


# ---------------------------------------------------------------- completed and standardised feeds


def complete_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Every offers row, blank product numbers and prices filled from supplement rows."""
    offers = _offers(spark, root).select(*OFFER_ID_COLUMNS, *FEED_COLUMNS)
    return complete_rows(offers, load_table(spark, root, "feed_supplements"))


def standardise_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """Every offers row, with one spelling per availability, condition, language, age group and gender.

    The spellings are found and stored at once, since all five lookups read them.
    """
    offers = _offers(spark, root).select(*OFFER_ID_COLUMNS, *FEED_COLUMNS)
    return standardise_rows(offers, materialise(preferred_spellings(offers)))


# ---------------------------------------------------------------- complete uploaded files


def uploaded_file_cells(spark: SparkSession, root: str) -> DataFrame:
    """Per uploaded file: recommended cells of the records that pass the merchant's saved filters."""
    opened = up.opened_feed_files(load_table(spark, root, "feed_files"))
    return up.file_cells(up.trimmed_files(opened, load_table(spark, root, "feed_filters")))


def uploaded_mappings(spark: SparkSession, root: str) -> DataFrame:
    """The clean mapping of every uploaded mapping file that is fit for use."""
    return up.landed_mappings(up.opened_mapping_files(load_table(spark, root, "mapping_files")))


# ---------------------------------------------------------------- raw feed files


def parsed_feed_files(spark: SparkSession, root: str) -> ff.ParsedFeeds:
    return ff.parse_feed_lines(load_table(spark, root, "feed_lines"))


def feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every raw feed file parsed under its own header, as long-form cells."""
    return parsed_feed_files(spark, root).cells


def malformed_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per raw file: data lines kept, padded, skipped and dropped."""
    return ff.line_report(parsed_feed_files(spark, root))


def select_recommended_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per raw file: the header names chosen as recommended fields, with positions."""
    chosen = ff.chosen_recommended(parsed_feed_files(spark, root))
    return chosen.select("feed_id", "position", "column_name")


def audit_recommended_fields(spark: SparkSession, root: str) -> DataFrame:
    """Per raw file and recommended field: the matching header name and its fill count."""
    parsed = parsed_feed_files(spark, root)
    chosen = ff.chosen_recommended(parsed).select("feed_id", "field", "column_name")
    fields = parsed.headers.select(
        "feed_id", F.explode(F.array(*[F.lit(f) for f in ff.RECOMMENDED_FIELDS])).alias("field")
    )
    fills = (
        parsed.cells.where(F.col("value") != "")
        .groupBy("feed_id", "column_name")
        .agg(F.count(F.lit(1)).alias("non_empty"))
    )
    return (
        fields.join(chosen, ["feed_id", "field"], "left")
        .join(fills, ["feed_id", "column_name"], "left")
        .select(
            "feed_id",
            "field",
            "column_name",
            F.col("column_name").isNotNull().alias("present"),
            F.coalesce("non_empty", F.lit(0).cast("long")).alias("non_empty"),
        )
    )


def profile_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Per raw file and header column: non-empty cells, distinct values, default flag."""
    parsed = parsed_feed_files(spark, root)
    chosen = ff.chosen_recommended(parsed).select("feed_id", "column_name")
    stats = prof.profile_cells(parsed.cells, ["feed_id"]).drop("keep")
    zero = F.lit(0).cast("long")
    flags = chosen.withColumn("keep", F.lit(True))
    return (
        parsed.header_columns.select("feed_id", "column_name")
        .join(stats, ["feed_id", "column_name"], "left")
        .join(flags, ["feed_id", "column_name"], "left")
        .select(
            "feed_id",
            "column_name",
            F.coalesce("non_empty", zero).alias("non_empty"),
            F.coalesce("n_unique", zero).alias("n_unique"),
            F.coalesce("keep", F.lit(False)).alias("keep"),
        )
    )


def facet_columns_files(spark: SparkSession, root: str) -> DataFrame:
    """Per raw file: header columns with 2 to 50 distinct trimmed non-blank values."""
    cells = parsed_feed_files(spark, root).cells.withColumnRenamed("column_name", "name")
    found = prof.facet_columns(cells, ["value"], ["feed_id", "name"])
    return found.select("feed_id", F.col("name").alias("column_name"), "n_values")


def colour_summary_files(spark: SparkSession, root: str) -> DataFrame:
    """Per raw file with a colour column: rows per trimmed colour, case-sensitive."""
    cc = ff.colour_cells(parsed_feed_files(spark, root))
    summary = colours.colour_summary(cc, ["feed_id", "colour_column"], column="value")
    return summary.select("feed_id", "colour_column", "colour", "product_count", "pct_products")


def _file_colour_rows(spark: SparkSession, root: str):
    parsed = parsed_feed_files(spark, root)
    uploads = load_table(spark, root, "feed_uploads").select("feed_id", "merchant_id")
    cc = ff.colour_cells(parsed).join(uploads, "feed_id", "left")
    return parsed, cc


def mapping_coverage_files(spark: SparkSession, root: str) -> DataFrame:
    """Per raw file with a colour column: coverage by the merchant's mapping."""
    parsed, rows = _file_colour_rows(spark, root)
    cov = mp.mapping_coverage(rows, _merchants(spark, root), cleaned_mapping(spark, root), by=["feed_id"], column="value")
    zero = F.lit(0).cast("long")
    return (
        ff.colour_columns(parsed)
        .join(cov, "feed_id", "left")
        .select(
            "feed_id",
            "colour_column",
            F.coalesce("mapped_rows", zero).alias("mapped_rows"),
            F.coalesce("total_rows", zero).alias("total_rows"),
            "pct_mapped",
        )
    )


def unmapped_colours_files(spark: SparkSession, root: str) -> DataFrame:
    """Per raw file with a colour column: colour keys the merchant's mapping lacks."""
    _, rows = _file_colour_rows(spark, root)
    return mp.unmapped_colours(rows, _merchants(spark, root), cleaned_mapping(spark, root), by=["feed_id"], column="value")



def feed_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: rows and distinct lines received, first and last arrival time."""
    offers = _offers(spark, root)
    lines = offers.select("feed_id", "line_no").distinct().groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    totals = offers.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return totals.join(lines, "feed_id").select(
        "feed_id", "n_rows", "n_lines", "first_ingested_at", "last_ingested_at"
    )


def suggest_generic_colour(spark: SparkSession, root: str) -> DataFrame:
    """Per mapping and unmapped colour key: a suggested target with a score in [0, 1]."""
    from feedwright.operators import suggest

    mapping = cleaned_mapping(spark, root)
    keys = mp.unmapped_keys(_offers(spark, root), _merchants(spark, root), mapping)
    return suggest.suggest(keys, mapping, suggest.train(mapping))


def mapping_coverage_by_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant, across all its feeds: rows its colour mapping covers, out of all rows."""
    return mp.mapping_coverage(
        _offers(spark, root), _merchants(spark, root), cleaned_mapping(spark, root), by=["merchant_id"]
    )


def best_mapping_by_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant: the existing colour mapping that would cover most of its offers."""
    return mp.best_mappings(_offers(spark, root), _merchants(spark, root), cleaned_mapping(spark, root))


def filtered_facet_options(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: the filter options left after the merchant's saved filters."""
    return prof.facet_options(filter_by_values(spark, root), FEED_COLUMNS)


def _with_supplements(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The columns of all offers and of all rows that supplement them."""
    supplements = load_table(spark, root, "feed_supplements").select("feed_id", *columns)
    return _offers(spark, root).select("feed_id", *columns).unionByName(supplements)


def gtin_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: GTINs that are blank, damaged by a spreadsheet, not numeric or of wrong length."""
    return val.gtin_quality(_with_supplements(spark, root, "gtin"))


def price_parse_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: prices that are not an amount and a currency, with row counts."""
    columns = ("price", "sale_price")
    rows = _with_supplements(spark, root, *columns)
    return val.unparsed_prices(prof.unpivot_cells(rows, columns, ["feed_id"]))
