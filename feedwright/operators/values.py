"""Checks of single cells: product numbers (GTINs) and prices as merchants type them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import WHITESPACE, as_text, strip

GTIN_CLASSES = ("blank", "damaged", "non_numeric", "wrong_length", "valid")
GTIN_LENGTHS = (8, 12, 13, 14)

# A number in exponent notation, as spreadsheets write long ones.
_EXPONENT = "^[0-9]+([.,][0-9]+)?[Ee][+-]?[0-9]+$"

_AMOUNT, _CURRENCY, _GAP = "[0-9]+([.,][0-9]+)?", "[A-Za-z]{3}", f"[{WHITESPACE}]+"
_PRICE = f"^({_AMOUNT}{_GAP}{_CURRENCY}|{_CURRENCY}{_GAP}{_AMOUNT})$"


def gtin_class(column: str | Column) -> Column:
    """The first of GTIN_CLASSES that fits the stripped cell; check digits are not tested."""
    g = strip(as_text(column))
    return (
        F.when(g == "", "blank")
        .when(g.rlike(_EXPONENT), "damaged")
        .when(g.rlike("[^0-9]"), "non_numeric")
        .when(~F.length(g).isin(*GTIN_LENGTHS), "wrong_length")
        .otherwise("valid")
    )


def gtin_quality(rows: DataFrame, by: Sequence[str] = ("feed_id",)) -> DataFrame:
    """Rows per group, in total and in each class of GTIN."""
    counts = [F.count(F.when(F.col("_class") == c, 1)).alias(f"{c}_rows") for c in GTIN_CLASSES]
    classed = rows.select(*by, gtin_class("gtin").alias("_class"))
    return classed.groupBy(*by).agg(F.count(F.lit(1)).alias("total_rows"), *counts)


def is_price(column: str | Column) -> Column:
    """Whether a stripped cell is an amount and a three-letter currency, in either order."""
    return F.col(column).rlike(_PRICE) if isinstance(column, str) else column.rlike(_PRICE)


def unparsed_prices(cells: DataFrame, by: Sequence[str] = ("feed_id",)) -> DataFrame:
    """Row counts of the distinct non-blank prices that do not parse.

    `cells` has *by, column_name and value, one row for each price cell.
    """
    prices = cells.select(*by, "column_name", strip("value").alias("price_text"))
    return (
        prices.where((F.col("price_text") != "") & ~is_price("price_text"))
        .groupBy(*by, "column_name", "price_text").agg(F.count(F.lit(1)).alias("product_count"))
    )
