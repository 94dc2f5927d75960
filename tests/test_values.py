"""Classes of GTINs and prices, cell by cell."""

from __future__ import annotations

import pytest

from feedwright.operators.values import gtin_class, is_price


@pytest.mark.parametrize(
    ("cells", "expected"),
    [
        ([None, "", "  \t"], "blank"),
        (["1.23457E+12", "1,2e3", "5E-7", " 4e12 "], "damaged"),
        (["E12", "1.2.3E4", "978-3", "12 34", "٣" * 8], "non_numeric"),
        (["1234567", "123456789012345", "0"], "wrong_length"),
        (["00000000", "012345678905", "4006381333931\n", "10012345678902"], "valid"),
    ],
)
def test_gtin_class(spark, cells, expected):
    rows = spark.createDataFrame([(c,) for c in cells], "gtin string")
    assert [r[0] for r in rows.select(gtin_class("gtin")).collect()] == [expected] * len(cells)


def test_is_price(spark):
    good = ["12.99 GBP", "eur 12,99", "5 \tUSD"]
    bad = ["12.99", "£12.99", "12.99GBP", "1.299,00 EUR", "-5 GBP", "5. GBP", "5 GB", "GBP 5 GBP"]
    rows = spark.createDataFrame([(c,) for c in good + bad], "price string")
    assert [r[0] for r in rows.select(is_price("price")).collect()] == [True] * len(good) + [False] * len(bad)
