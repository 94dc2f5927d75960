"""One feed file end to end: selection, profile, facets, colours, mapping, exports."""

from __future__ import annotations

import csv
import glob
import os

import pytest

from feedwright.plans import feed as fd
from feedwright.sources.files import read_feed


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def _csv_rows(folder: str) -> list[list[str]]:
    rows = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(part, newline="", encoding="utf-8") as f:
            rows.extend(list(csv.reader(f))[1:])
    return rows


def test_duplicate_and_blank_headers_are_selectable(spark, scratch_dir):
    feed = read_feed(spark, _write(scratch_dir, "f.tsv", "x\tx\t\tAge Group\tage_group\n1\t2\t3\t4\t5\n"))
    assert fd.feed_columns(feed) == ["x", "x.1", "Unnamed: 2", "Age Group", "age_group"]
    row = feed.select("`x.1`", "`Unnamed: 2`").first()
    assert (row[0], row[1]) == ("2", "3")
    prof = {r.column_name: r.keep for r in fd.profile_feed(feed).collect()}
    assert prof["age_group"] and not prof["Age Group"]


def test_colour_column_detection_is_exact(spark, scratch_dir):
    feed = read_feed(spark, _write(scratch_dir, "f.tsv", "id\tColor\n1\tRed\n"))
    with pytest.raises(ValueError):
        fd.with_colour_key(feed)
    assert fd.with_colour_key(feed, "Color").first()._colour_key == "red"


def test_header_only_feed(spark, scratch_dir):
    path = _write(scratch_dir, "f.tsv", "id\tcolor\n")
    mapping = _write(scratch_dir, "m.csv", "product_colour,generic_colour\nred,red\n")
    feed = read_feed(spark, path)
    assert [(r.column_name, r.non_empty, r.n_unique) for r in fd.profile_feed(feed).collect()] == [
        ("id", 0, 0), ("color", 0, 0)
    ]
    res = fd.map_review_remap(feed, mapping, None, os.path.join(scratch_dir, "out"))
    cov = res["coverage_before"].first()
    assert (cov.mapped_rows, cov.total_rows, cov.pct_mapped) == (0, 0, None)


def test_facets_and_summary(spark, scratch_dir):
    text = "a\tb\tcolor\n" + "a\ta\tRed\n a\tb\t Blue\n\ta\t\n" + "".join("x\ta\tBlue\n" for _ in range(30))
    feed = read_feed(spark, _write(scratch_dir, "f.tsv", text))
    cols, options = fd.facets(feed)
    assert sorted((r.column_name, r.n_values) for r in cols.collect()) == [("a", 2), ("b", 2), ("color", 2)]
    summary = fd.colour_summary_export(feed, os.path.join(scratch_dir, "summary"))
    got = [(r.colour, r.product_count, r.pct_products, r.non_empty_rows) for r in summary.collect()]
    assert got == [("Blue", 31, 96.88, 32), ("Red", 1, 3.12, 32)]
    assert _csv_rows(os.path.join(scratch_dir, "summary")) == [["Blue", "31", "96.88"], ["Red", "1", "3.12"]]


def test_map_review_remap(spark, scratch_dir):
    feed = read_feed(
        spark,
        _write(scratch_dir, "f.tsv", "id\tproduct_colour\n1\tNavy\n2\t\n3\tTeal\n4\tteal\n5\tBurgundy\n"),
    )
    mapping = _write(scratch_dir, "m.csv", "Product_Colour,GENERIC_COLOUR\nnavy,Blue\nred,red\n")
    # Reviewer choices made up for the test.
    edits = spark.createDataFrame(
        [("teal", " Blue "), ("burgundy", None), ("burgundy", "purple")], "product_colour string, generic_colour string"
    )
    res = fd.map_review_remap(feed, mapping, edits, os.path.join(scratch_dir, "out"))
    before, after = res["coverage_before"].first(), res["coverage_after"].first()
    assert (before.mapped_rows, before.total_rows, before.pct_mapped) == (1, 5, 20.0)
    assert (after.mapped_rows, after.pct_mapped) == (3, 60.0)
    assert sorted((r.unmapped_colour, r.product_count) for r in res["unmapped"].collect()) == [("burgundy", 1), ("teal", 2)]
    assert sorted(r.reason for r in res["rejected"].collect()) == ["blank_target", "target_not_allowed"]
    assert res["mapped_feed"].count() == 5
    assert "generic_colour" in res["mapped_feed"].columns and "product_colour" in res["mapped_feed"].columns
    assert _csv_rows(os.path.join(scratch_dir, "out", "mapping")) == [["navy", "blue"], ["red", "red"], ["teal", "blue"]]
    with pytest.raises(ValueError):
        fd.map_review_remap(feed, mapping, None, mapping)


def test_one_mapped_one_blank(spark, scratch_dir):
    feed = read_feed(spark, _write(scratch_dir, "f.tsv", "id\tcolour\n1\tRed\n2\t \n"))
    mapping = _write(scratch_dir, "m.csv", "product_colour,generic_colour\nred,red\n")
    res = fd.map_review_remap(feed, mapping, None, os.path.join(scratch_dir, "out"))
    assert res["unmapped"].count() == 0
    assert res["coverage_before"].first().pct_mapped == 50.0


def test_trim_filter_export_one_column_blank_row(spark, scratch_dir):
    path = _write(scratch_dir, "f.tsv", "title\tavailability\tother\nA\tin stock\tx\n\tin stock\ty\nC\t in stock \tz\n")
    out = os.path.join(scratch_dir, "out")
    fd.trim_filter_export(spark, path, out, keep=["title"], filters={})
    assert _csv_rows(out) == [["A"], [""], ["C"]]
    out2 = os.path.join(scratch_dir, "out2")
    rows = fd.trim_filter_export(spark, path, out2, filters={"availability": ["in stock"]})
    assert rows.count() == 2
    assert _csv_rows(out2) == [["A", "in stock"], ["", "in stock"]]


def test_preview_and_shape(spark, scratch_dir):
    text = "id\tcolor\n" + "".join(f"{i}\tRed\n" for i in range(300))
    feed = read_feed(spark, _write(scratch_dir, "f.tsv", text))
    assert [int(r.id) for r in fd.preview(feed, 5).collect()] == [0, 1, 2, 3, 4]
    with pytest.raises(ValueError):
        fd.preview(feed, 2001)
    shape = fd.feed_shape(feed).first()
    assert (shape.n_rows, shape.n_columns) == (300, 2)
    audit = {r.field: (r.column_name, r.present, r.non_empty) for r in fd.audit_fields(feed).collect()}
    assert audit["color"] == ("color", True, 300)
    assert audit["title"] == (None, False, 0)


def test_mapping_without_target_column(spark, scratch_dir):
    feed = read_feed(spark, _write(scratch_dir, "f.tsv", "id\tcolor\n1\tRed\n"))
    bad = _write(scratch_dir, "m.csv", "product_colour,colour\nred,red\n")
    with pytest.raises(ValueError):
        fd.map_review_remap(feed, bad, None, os.path.join(scratch_dir, "out"))
