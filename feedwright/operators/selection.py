"""Column selection and row filters.

Selection works on column names, resolved on the driver from the schema (the
only driver-side step).  Filters are row predicates built from Spark
expressions.  Saved filters, stored as ``merchant_id, column_name, value``
rows, are pivoted into one row per merchant holding an array of accepted
values per column.  That row is joined to the feed rows, which are tested with
``array_contains``.  While the saved filters are small enough for Spark to
broadcast them, filtering needs no shuffle of the feed rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import as_text, name_norm, quote_name, strip
from feedwright.sources.tables import FEED_COLUMNS, RECOMMENDED_FIELDS


def resolve_recommended(columns: Sequence[str], fields: Sequence[str] = RECOMMENDED_FIELDS) -> list[str]:
    """Columns matching a recommended field after name normalisation, in column order.

    When two headers normalise alike the last one is the match, so of
    ``Age Group`` and ``age_group`` only ``age_group`` is chosen.
    """
    by_norm: dict[str, str] = {}
    for c in columns:
        by_norm[name_norm(c)] = c
    chosen = {by_norm[name_norm(f)] for f in fields if name_norm(f) in by_norm}
    return [c for c in columns if c in chosen]


def select_columns(
    feed: DataFrame,
    keep: Iterable[str] | None = None,
    invert: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Keep all columns, the given ones, or (``invert=True``) all others.

    Output columns follow feed order after the ``carry`` columns (row
    identifiers such as ``feed_id`` and ``line_no``, never counted as feed
    columns).  Selecting no column is an error.
    """
    carry = list(carry)
    feed_cols = [c for c in feed.columns if c not in carry]
    wanted = set(feed_cols if keep is None else keep)
    unknown = wanted - set(feed_cols)
    if unknown:
        raise ValueError(f"columns not in the feed: {sorted(unknown)}")
    chosen = [c for c in feed_cols if (c in wanted) != invert]
    if not chosen:
        raise ValueError("no columns selected")
    return feed.select(*[quote_name(c) for c in carry + chosen])


def select_recommended(
    feed: DataFrame, fields: Sequence[str] = RECOMMENDED_FIELDS, carry: Sequence[str] = ()
) -> DataFrame:
    """Keep the columns matching a recommended field; original names are kept."""
    cols = [c for c in feed.columns if c not in carry]
    return select_columns(feed, resolve_recommended(cols, fields), carry=carry)


def as_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each named column by its text with null as ""."""
    wanted = set(columns)
    return df.select(
        *[as_text(c).alias(c) if c in wanted else F.col(quote_name(c)) for c in df.columns]
    )


def filter_by_values(feed: DataFrame, filters: Mapping[str, Sequence[str]], trim: bool = False) -> DataFrame:
    """Keep rows whose cell is one of the accepted values, for every filtered column.

    Values of one column are alternatives; different columns must all hold.
    Cells match exactly (untrimmed, case-sensitive, null read as ""), unless
    ``trim=True`` strips both sides first.  An empty value list filters nothing.
    """
    cond: Column = F.lit(True)
    for col, values in filters.items():
        if not values:
            continue
        cell = as_text(col)
        vals = [v if v is not None else "" for v in values]
        if trim:
            cond = cond & strip(cell).isin([strip(F.lit(v)) for v in vals])
        else:
            cond = cond & cell.isin(vals)
    return feed.where(cond)


def _filter_col(c: str) -> str:
    return f"_accept_{c}"


def saved_filter_table(
    feed_filters: DataFrame, columns: Sequence[str] = FEED_COLUMNS, trim: bool = False
) -> DataFrame:
    """One row per merchant with an array of accepted values per filtered column.

    Filter rows on other columns are ignored; repeated rows change nothing.  A
    column the merchant does not filter on holds null.
    """
    value = strip(as_text("value")) if trim else as_text("value")
    rows = feed_filters.where(F.col("column_name").isin(list(columns))).select(
        "merchant_id", "column_name", value.alias("value")
    )
    return (
        rows.groupBy("merchant_id")
        .pivot("column_name", list(columns))
        .agg(F.array_distinct(F.collect_list("value")))
        .select(
            "merchant_id",
            # A pivot cell with no filter rows holds an empty list; make it null,
            # meaning "no filter on this column".
            *[
                F.when(F.size(F.col(quote_name(c))) > 0, F.col(quote_name(c))).alias(_filter_col(c))
                for c in columns
            ],
        )
    )


def _passes(columns: Sequence[str], trim: bool) -> Column:
    cond: Column = F.lit(True)
    for c in columns:
        accept = F.col(_filter_col(c))
        cell = strip(as_text(c)) if trim else as_text(c)
        cond = cond & (accept.isNull() | F.array_contains(accept, cell))
    return cond


def with_saved_filters(
    rows: DataFrame,
    feed_filters: DataFrame,
    columns: Sequence[str] = FEED_COLUMNS,
    trim: bool = False,
    flag: str = "_passes",
) -> DataFrame:
    """Rows plus a boolean ``flag``: whether the row passes its merchant's filters.

    A merchant without filter rows passes everything.
    """
    columns = [c for c in columns if c in rows.columns]
    table = saved_filter_table(feed_filters, columns, trim)
    table = table.withColumnRenamed("merchant_id", "_f_merchant_id")
    joined = rows.join(table, rows["merchant_id"] == table["_f_merchant_id"], "left")
    return joined.withColumn(flag, _passes(columns, trim)).drop(
        "_f_merchant_id", *[_filter_col(c) for c in columns]
    )


def apply_saved_filters(
    rows: DataFrame,
    feed_filters: DataFrame,
    columns: Sequence[str] = FEED_COLUMNS,
    trim: bool = False,
) -> DataFrame:
    """Keep the rows that pass their merchant's saved filters; rows are unchanged."""
    return with_saved_filters(rows, feed_filters, columns, trim).where("_passes").drop("_passes")


def unused_filter_values(
    feed_filters: DataFrame, rows: DataFrame, columns: Sequence[str] = FEED_COLUMNS
) -> DataFrame:
    """Saved filter values that match no cell of their column in the merchant's rows.

    Each row emits only the (column, value) pairs it matches, so the exploded
    data is at most one pair per filtered column and collapses in the partial
    aggregation before the shuffle.
    """
    columns = [c for c in columns if c in rows.columns]
    table = saved_filter_table(feed_filters, columns)
    table = table.withColumnRenamed("merchant_id", "_f_merchant_id")
    joined = rows.join(table, rows["merchant_id"] == table["_f_merchant_id"])
    hits = F.array_compact(
        F.array(
            *[
                F.when(
                    F.array_contains(F.col(_filter_col(c)), as_text(c)),
                    F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value")),
                )
                for c in columns
            ]
        )
    )
    used = (
        joined.select("merchant_id", F.explode(hits).alias("h"))
        .select("merchant_id", "h.column_name", "h.value")
        .distinct()
    )
    wanted = feed_filters.select("merchant_id", "column_name", "value").distinct()
    return wanted.join(used, ["merchant_id", "column_name", "value"], "left_anti")
