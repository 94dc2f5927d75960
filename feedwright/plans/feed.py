"""Working with one feed file: profile, select, filter, summarise, map and export.

These functions take a single feed as a wide DataFrame (any header, all text,
as returned by ``feedwright.sources.files.read_feed``) and a single colour
mapping, and cover the interactive workflow over one uploaded file:

A. profile the columns, keep a selection, filter on facet values, export;
B. summarise the colours of the filtered feed and export the summary;
C. match colours to a mapping, list unmapped colours for review, merge the
   reviewed edits into a new mapping, and measure coverage again.

The ``_ord`` column (file order), when present, is carried through but never
profiled, offered as a facet or exported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.text import as_text, colour_key, name_norm, quote_name
from feedwright.operators import colours
from feedwright.operators import mapping as mp
from feedwright.operators import profiling as prof
from feedwright.operators import selection as sel
from feedwright.sources.files import read_feed, read_mapping, write_csv
from feedwright.sources.tables import COLOUR_CANDIDATES, RECOMMENDED_FIELDS

ORDER_COLUMN = "_ord"


def feed_columns(feed: DataFrame) -> list[str]:
    """The feed's own columns (everything but the file-order column)."""
    return [c for c in feed.columns if c != ORDER_COLUMN]


def pick_colour_column(columns: Sequence[str], column: str | None = None) -> str:
    """The colour column: ``column`` if given, else the first exact candidate present."""
    if column is not None:
        if column not in columns:
            raise ValueError(f"column not in the feed: {column}")
        return column
    for c in COLOUR_CANDIDATES:
        if c in columns:
            return c
    raise ValueError(f"no colour column found; add one of: {', '.join(COLOUR_CANDIDATES)}")


def with_colour_key(feed: DataFrame, column: str | None = None, out: str = "_colour_key") -> DataFrame:
    """Add the colour column's match key (trimmed, lower-cased); the source is unchanged."""
    return feed.withColumn(out, colour_key(pick_colour_column(feed_columns(feed), column)))


def profile_feed(feed: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Per column of one feed: non_empty, n_unique ("" included) and the keep flag.

    The keep flag defaults to the recommended columns.  Every column is
    listed, with zeros when the feed has no rows.
    """
    spark = feed.sparkSession
    cols = feed_columns(feed)
    keep = sel.resolve_recommended(cols) if keep is None else list(keep)
    cells = prof.unpivot_cells(feed, cols, [])
    stats = prof.profile_cells(cells, []).drop("keep")
    names = spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "position int, column_name string")
    zero = F.lit(0).cast("long")
    return (
        names.join(stats, "column_name", "left")
        .select(
            "position",
            "column_name",
            F.coalesce("non_empty", zero).alias("non_empty"),
            F.coalesce("n_unique", zero).alias("n_unique"),
            F.col("column_name").isin(keep).alias("keep"),
        )
        .orderBy("position")
        .drop("position")
    )


def audit_fields(feed: DataFrame, fields: Sequence[str] = RECOMMENDED_FIELDS) -> DataFrame:
    """Per recommended field: the matching column (last one wins), presence and fill count."""
    spark = feed.sparkSession
    cols = feed_columns(feed)
    by_norm: dict[str, str] = {}
    for c in cols:
        by_norm[name_norm(c)] = c
    matches = [(i, f, by_norm.get(name_norm(f))) for i, f in enumerate(fields)]
    table = spark.createDataFrame(matches, "position int, field string, column_name string")
    present = sorted({m[2] for m in matches if m[2] is not None})
    if present:
        fills = feed.select(*[F.count(F.when(as_text(c) != "", 1)).alias(c) for c in present])
        pairs = [F.struct(F.lit(c).alias("column_name"), F.col(quote_name(c)).alias("non_empty")) for c in present]
        counts = fills.select(F.inline(F.array(*pairs)))
    else:
        counts = spark.createDataFrame([], "column_name string, non_empty long")
    return (
        table.join(counts, "column_name", "left")
        .select(
            "position",
            "field",
            "column_name",
            F.col("column_name").isNotNull().alias("present"),
            F.coalesce("non_empty", F.lit(0).cast("long")).alias("non_empty"),
        )
        .orderBy("position")
        .drop("position")
    )


def feed_shape(feed: DataFrame) -> DataFrame:
    """Rows and columns of a (selected, filtered) feed."""
    return feed.agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "n_columns", F.lit(len(feed_columns(feed))).cast("int")
    )


def preview(feed: DataFrame, n: int = 200) -> DataFrame:
    """The first n rows (1 to 2000) in file order, planned as a top-n, not a full sort."""
    if not 1 <= n <= 2000:
        raise ValueError("preview size must be between 1 and 2000")
    ordered = feed.orderBy(ORDER_COLUMN) if ORDER_COLUMN in feed.columns else feed
    return ordered.limit(n)


def facets(feed: DataFrame, max_values: int = 50) -> tuple[DataFrame, DataFrame]:
    """Filterable columns (2 to max_values trimmed non-blank values) and their options."""
    columns = feed_columns(feed)
    return (
        prof.facet_columns(feed, columns, [], 2, max_values),
        prof.facet_options(feed, columns, [], 2, max_values),
    )


# ---------------------------------------------------------------- journeys


def trim_filter_export(
    spark: SparkSession,
    feed_path: str,
    out: str,
    keep: Sequence[str] | None = None,
    invert: bool = False,
    filters: Mapping[str, Sequence[str]] | None = None,
    trim: bool = False,
) -> DataFrame:
    """Read a TSV feed, keep columns (default: recommended), filter, export as CSV."""
    feed = read_feed(spark, feed_path)
    cols = feed_columns(feed)
    chosen = sel.resolve_recommended(cols) if keep is None and not invert else keep
    kept = sel.select_columns(feed, chosen, invert=invert, carry=[ORDER_COLUMN])
    filtered = sel.filter_by_values(kept, filters or {}, trim=trim)
    write_csv(filtered, out, order_by=[ORDER_COLUMN])
    return filtered


def colour_summary_export(feed: DataFrame, out: str, column: str | None = None) -> DataFrame:
    """Summarise the feed's colours and export Colour, Product Count, % of Products.

    Returns the summary with its non-blank row count, which is not exported.
    """
    col = pick_colour_column(feed_columns(feed), column)
    summary = colours.colour_summary(feed, [], column=col)
    write_csv(
        summary.select("colour", "product_count", "pct_products").withColumn("_rank", -F.col("product_count")),
        out,
        headers={"colour": "Colour", "product_count": "Product Count", "pct_products": "% of Products"},
        order_by=["_rank", "colour"],
    )
    return summary


def map_review_remap(
    feed: DataFrame,
    mapping_path: str,
    edits: DataFrame | None,
    out: str,
    column: str | None = None,
) -> dict[str, DataFrame]:
    """Match colours to a mapping CSV, review unmapped colours, merge edits, remap.

    ``edits`` holds ``product_colour, generic_colour`` rows chosen by a
    reviewer (and optionally an ``edit_id`` order); only edits of unmapped
    colours to existing targets count, the first per key wins, and a blank or
    null target means no edit.  Writes the updated mapping to ``out/mapping``
    (never over the input) and the unmapped list to ``out/unmapped``.
    """
    if out.rstrip("/") == mapping_path.rstrip("/"):
        raise ValueError("the updated mapping must not overwrite the input mapping")
    spark = feed.sparkSession
    col = pick_colour_column(feed_columns(feed), column)
    mapping = mp.normalise_mapping(read_mapping(spark, mapping_path).withColumn("mapping_id", F.lit(0).cast("long")))
    own = "_own_merchant_id"  # a feed may have a column of the name that the lookup uses
    rows = feed.withColumnRenamed("merchant_id", own).withColumn("merchant_id", F.lit(0).cast("long"))
    merchants = spark.createDataFrame([(0, 0)], "merchant_id long, mapping_id long")
    before = mp.mapping_coverage(rows, merchants, mapping, by=[], column=col)
    unmapped = mp.unmapped_colours(rows, merchants, mapping, by=[], column=col)
    if edits is None:
        edits = spark.createDataFrame([], "product_colour string, generic_colour string")
    if "edit_id" not in edits.columns:
        edits = edits.withColumn("edit_id", F.monotonically_increasing_id())
    edits = edits.withColumn("mapping_id", F.lit(0).cast("long"))
    open_keys = mp.unmapped_keys(rows, merchants, mapping, col)
    reviewed = mp.review_edits(edits, mapping, open_keys)
    updated = mp.updated_mapping(mapping, mp.clean_colour_edits(reviewed))
    after = mp.mapping_coverage(rows, merchants, updated, by=[], column=col)
    mapped = mp.apply_colour_mapping(rows, merchants, updated, column=col).drop("merchant_id").withColumnRenamed(own, "merchant_id")
    write_csv(updated.drop("mapping_id"), f"{out}/mapping", order_by=["product_colour"])
    write_csv(unmapped.withColumn("_rank", -F.col("product_count")), f"{out}/unmapped", order_by=["_rank", "unmapped_colour"])
    return {
        "coverage_before": before,
        "unmapped": unmapped,
        "rejected": mp.rejected_colour_edits(reviewed).drop("mapping_id"),
        "mapping": updated.drop("mapping_id"),
        "coverage_after": after,
        "mapped_feed": mapped,
    }
