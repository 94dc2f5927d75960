"""Whitespace stripping, colour keys, rounding and header-name normalisation."""

from __future__ import annotations

import sys

from pyspark.sql import functions as F

from feedwright.functions.text import WHITESPACE, colour_key, name_norm, pct, strip


def test_whitespace_set_is_what_python_strips():
    expected = {chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()}
    assert set(WHITESPACE) == expected


def test_strip_and_key_match_python(spark):
    values = [" Red ", "　Navy ", "\x1cteal\x1f", "\tA B\r\n", "", "   ", "Rosé", "Rosé", "N/A", None]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = df.select(strip("c").alias("s"), colour_key("c").alias("k")).collect()
    for v, row in zip(values, got):
        if v is None:
            assert row.s is None and row.k == ""
        else:
            assert row.s == v.strip()
            assert row.k == v.strip().lower()


def test_pct_rounds_half_to_even_like_numpy(spark):
    import numpy as np

    pairs = [(1, 32), (1, 3), (2, 3), (1, 8), (3, 8), (5, 16), (0, 0), (0, 5), (7, 7), (1, 400)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(pct("a", "b")).collect()]
    for (a, b), g in zip(pairs, got):
        if b == 0:
            assert g is None
        else:
            assert g == float(np.round(a / b * 100, 2))
    assert got[0] == 3.12


def test_name_norm():
    assert name_norm("Age_Group") == name_norm("age group") == "agegroup"
    assert name_norm("Google Product Category") == "googleproductcategory"
    assert name_norm("colour") != name_norm("color")


def test_strip_keeps_inner_spaces(spark):
    row = spark.range(1).select(strip(F.lit("  Sky  Blue  ")).alias("s")).first()
    assert row.s == "Sky  Blue"
