"""Column selection, value filters and saved filters."""

from __future__ import annotations

import pytest

from feedwright.operators import selection as sel


def test_recommended_last_header_wins():
    cols = ["id", "Age Group", "age_group", "Title", "colour", "Color", "price "]
    assert sel.resolve_recommended(cols) == ["age_group", "Title", "Color", "price "]


def test_select_columns_invert_and_empty(spark):
    df = spark.createDataFrame([("1", "a", "b")], "id string, title string, x string")
    assert sel.select_columns(df, ["title"], invert=True).columns == ["id", "x"]
    assert sel.select_columns(df, ["x", "id"]).columns == ["id", "x"]
    with pytest.raises(ValueError):
        sel.select_columns(df, [])
    with pytest.raises(ValueError):
        sel.select_columns(df, ["nope"])


def test_dotted_names_are_selectable(spark):
    df = spark.createDataFrame([("1", "2")], "`x` string, `x.1` string")
    assert sel.select_columns(df, ["x.1"]).first()[0] == "2"


def test_filter_by_values_untrimmed_and_trimmed(spark):
    df = spark.createDataFrame(
        [("in stock", "A"), (" in stock ", "A"), ("preorder", "B"), (None, "A")], "availability string, t string"
    )
    assert sel.filter_by_values(df, {"availability": ["in stock"]}).count() == 1
    assert sel.filter_by_values(df, {"availability": ["in stock"]}, trim=True).count() == 2
    assert sel.filter_by_values(df, {"availability": []}).count() == 4
    assert sel.filter_by_values(df, {"availability": [""]}).count() == 1
    assert sel.filter_by_values(df, {"availability": ["in stock", "preorder"], "t": ["B"]}).count() == 1


def test_saved_filters(spark):
    rows = spark.createDataFrame(
        [(1, 1, "in stock", "new"), (1, 2, " in stock", "new"), (1, 3, "in stock", "used"),
         (2, 1, "gone", None), (3, 1, "in stock", "")],
        "merchant_id long, line_no long, availability string, condition string",
    )
    filters = spark.createDataFrame(
        [(1, "availability", "in stock"), (1, "availability", "in stock"), (1, "condition", "new"),
         (1, "condition", "refurbished"), (3, "condition", "")],
        "merchant_id long, column_name string, value string",
    )
    exact = sel.apply_saved_filters(rows, filters, ["availability", "condition"])
    assert sorted((r.merchant_id, r.line_no) for r in exact.collect()) == [(1, 1), (2, 1), (3, 1)]
    trimmed = sel.apply_saved_filters(rows, filters, ["availability", "condition"], trim=True)
    assert sorted((r.merchant_id, r.line_no) for r in trimmed.collect()) == [(1, 1), (1, 2), (2, 1), (3, 1)]
    unused = sel.unused_filter_values(filters, rows, ["availability", "condition"])
    assert [(r.merchant_id, r.column_name, r.value) for r in unused.collect()] == [(1, "condition", "refurbished")]
