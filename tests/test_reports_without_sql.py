"""Reports that reference SQL cannot state exactly, checked against brute force."""

from __future__ import annotations

import pyarrow.parquet as pq

from feedwright.plans import queries as q
from feedwright.sources.tables import FEED_COLUMNS, table_path


def test_preview_rows_against_pandas(spark, sf001):
    got = q.preview_rows(spark, sf001).toPandas()
    offers = pq.read_table(table_path(sf001, "offers")).to_pandas()
    cols = ["feed_id", "line_no", "merchant_id", *FEED_COLUMNS]
    want = offers[cols].sort_values(["feed_id", "line_no"], kind="stable").groupby("feed_id").head(200)
    assert len(got) == len(want)

    def key(df):
        return sorted(tuple("\x00" if v is None else str(v) for v in r) for r in df[cols].itertuples(index=False))

    # Identical repeated rows are interchangeable, so compare as multisets.
    assert key(got) == key(want)
    per_feed = got.groupby("feed_id").size()
    sizes = offers.groupby("feed_id").size().clip(upper=200)
    assert (per_feed.sort_index() == sizes.sort_index()).all()


def test_approx_profile_within_ten_percent(spark, sf001):
    exact = {(r.feed_id, r.column_name): r for r in q.profile_columns(spark, sf001).collect()}
    approx = q.approx_profile_columns(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.feed_id, r.column_name)]
        assert r.non_empty == e.non_empty
        assert r.keep == e.keep
        assert abs(r.n_unique_approx - e.n_unique) <= 0.1 * e.n_unique


def test_top_colours_are_the_ten_most_frequent(spark, sf001):
    offers = pq.read_table(table_path(sf001, "offers"), columns=["merchant_id", "color"]).to_pandas()
    offers["key"] = offers["color"].fillna("").map(lambda v: v.strip().lower())
    exact = offers[offers["key"] != ""].groupby(["merchant_id", "key"]).size()
    rows = q.approx_top_colours(spark, sf001).collect()
    listed = {}
    for r in rows:
        assert r.product_count == exact[(r.merchant_id, r.colour_key)]
        listed.setdefault(r.merchant_id, set()).add(r.colour_key)
    for merchant, counts in exact.groupby(level=0):
        counts = counts.droplevel(0).sort_values(ascending=False)
        assert len(listed[merchant]) == min(10, len(counts))
        if len(counts) > 10:
            tenth = counts.iloc[9]
            assert set(counts[counts > tenth].index) <= listed[merchant]
