"""Profiles, facets, previews and colour summaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedwright.operators import colours, profiling as prof


def _column(spark, values):
    return spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], "feed_id long, line_no long, c string")


@pytest.mark.parametrize("n,facet", [(1, False), (2, True), (50, True), (51, False)])
def test_facet_bounds(spark, n, facet):
    df = _column(spark, [f" v{i} " for i in range(n)] + ["", "  ", None])
    got = prof.facet_columns(df, ["c"]).collect()
    assert (len(got) == 1) == facet
    if facet:
        assert got[0].n_values == n


def test_facet_options_sorted_by_code_point(spark):
    df = _column(spark, ["2", "10", "b", "B", " a", "a", ""])
    assert [r.value for r in prof.facet_options(df, ["c"]).collect()] == ["10", "2", "B", "a", "b"]


def test_profile_counts_whitespace_as_non_empty(spark):
    df = _column(spark, ["a", " a", "", None, "  "])
    r = prof.profile_columns(df, ["c"], ["c"]).first()
    assert (r.non_empty, r.n_unique, r.keep) == (3, 4, True)


def test_only_second_column_is_a_facet(spark):
    df = spark.createDataFrame([(1, "a", "a"), (1, " a", "b"), (1, "", "a")], "feed_id long, x string, y string")
    assert [r.column_name for r in prof.facet_columns(df, ["x", "y"]).collect()] == ["y"]


def test_preview_bounds_and_plan(spark):
    df = spark.range(5000).select((F.col("id") % 3).alias("feed_id"), F.col("id").alias("line_no"))
    with pytest.raises(ValueError):
        prof.preview(df, 0)
    with pytest.raises(ValueError):
        prof.preview(df, 2001)
    out = prof.preview(df, 200)
    assert out.count() == 600
    assert out.where("feed_id = 0").agg(F.max("line_no")).first()[0] == 597
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_preview_skips_lines_beyond_every_preview(spark, scratch_dir):
    # The second group has gaps between its line numbers.
    rows = spark.range(3000).selectExpr("id % 2 as feed_id", "if(id % 2 = 0, id div 2, 3 * (id div 2)) as line_no", "'x' as wide")
    rows.write.parquet(f"{scratch_dir}/rows")
    rows = spark.read.parquet(f"{scratch_dir}/rows")
    out = prof.preview(rows, 10)
    assert sorted((r.feed_id, r.line_no) for r in out.collect()) == [(0, i) for i in range(10)] + [(1, 3 * i) for i in range(10)]
    assert "LessThanOrEqual(line_no,27)" in out._jdf.queryExecution().executedPlan().toString()


def test_colour_summary_share_of_non_blank(spark):
    values = ["Red"] + ["Blue"] * 31 + ["", "  ", None]
    df = _column(spark, values).withColumnRenamed("c", "color")
    rows = colours.colour_summary(df, ["feed_id"]).collect()
    assert [(r.colour, r.product_count, r.pct_products, r.non_empty_rows) for r in rows] == [
        ("Blue", 31, 96.88, 32), ("Red", 1, 3.12, 32)
    ]


def test_case_variants_are_separate_summary_rows(spark):
    df = _column(spark, ["Red", "red", " Red "]).withColumnRenamed("c", "color")
    rows = colours.colour_summary(df, []).collect()
    assert [(r.colour, r.product_count) for r in rows] == [("Red", 2), ("red", 1)]
    keys = colours.colour_key_variants(df).collect()
    assert sorted((r.colour_key, r.variant, r.product_count) for r in keys) == [("red", "Red", 2), ("red", "red", 1)]


def test_profile_scans_each_table_once(spark, sf001):
    from feedwright.plans import queries as q

    plan = q.profile_columns(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 or plan.count("Scan parquet") == 1


@pytest.mark.parametrize("held", [10, 200_000])
@pytest.mark.parametrize("sizes", [(1, 2, 50, 51, 53, 54, 60, 400), (49, 50, 52, 55)])
def test_facets_equal_exact_counts(spark, sizes, held, monkeypatch):
    """Also when tasks pass values on early, and when no single task sees too many."""
    monkeypatch.setattr(prof, "HELD_VALUES", held)
    rows = [(i % 3, *[f" x{(i // 3) % k} " for k in sizes]) for i in range(3 * max(sizes))]
    cols = [f"c.{k}" for k in sizes]
    df = spark.createDataFrame(rows, "feed_id long, " + ", ".join(f"`{c}` string" for c in cols)).repartition(16)
    expected = sorted((feed, c, k) for feed in range(3) for c, k in zip(cols, sizes) if 2 <= k <= 50)
    assert sorted(tuple(r) for r in prof.facet_columns(df, cols).collect()) == expected
    options = {(r.feed_id, r.column_name, r.value) for r in prof.facet_options(df, cols).collect()}
    assert options == {(feed, c, f"x{i}") for feed, c, k in expected for i in range(k)}


def test_facets_scan_offers_once(spark, sf001):
    from feedwright.plans import queries as q

    for report in (q.facet_columns, q.facet_options):
        assert report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_approximate_counts_of_small_sets(spark):
    """Thousands of columns with 2 to 20 values stay within a tenth."""
    cells = spark.range(60_000).selectExpr("id % 3000 as feed_id", "concat('v', id, '-', (id div 3000) % (2 + id % 19)) as v")
    cells = cells.selectExpr("feed_id", "if(v like '%-0', '', regexp_replace(v, '^v[0-9]+', concat(feed_id, '-'))) as a")
    exact = {r.feed_id: r.n for r in cells.groupBy("feed_id").agg(F.countDistinct("a").alias("n")).collect()}
    for r in prof.approx_profile_columns(cells, ["a"], []).collect():
        assert abs(r.n_unique_approx - exact[r.feed_id]) <= 0.1 * exact[r.feed_id]
