"""Colour mappings: cleaning, matching, coverage, edit review and upserts."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedwright.operators import mapping as mp

RAW = [
    (1, 0, " Red ", "RED"), (1, 1, "navy", "Blue"), (1, 2, "NAVY", "black"),
    (1, 3, "sky blue", "blue"), (1, 4, "charcoal", "grey"), (1, 5, "olive", "green"),
    (1, 6, "   ", "white"), (1, 7, "N/A", "multi"), (1, 8, "teal", None), (1, 9, None, "red"),
]
FEED = [
    (10, 1, 100, "red"), (10, 2, 100, " RED "), (10, 3, 100, "Navy"), (10, 4, 100, "Teal"),
    (10, 5, 100, "teal"), (10, 6, 100, ""), (10, 7, 100, None), (10, 8, 100, "Black/White"),
    (10, 9, 100, "n/a"), (11, 1, 200, "Red"), (12, 1, 300, "Navy"),
]
MERCHANTS = [(100, 1), (200, None), (300, 1)]


def _frames(spark):
    raw = spark.createDataFrame(RAW, "mapping_id long, line_no long, product_colour string, generic_colour string")
    feed = spark.createDataFrame(FEED, "feed_id long, line_no long, merchant_id long, color string")
    merchants = spark.createDataFrame(MERCHANTS, "merchant_id long, mapping_id long")
    return raw, feed, merchants


def test_normalise_first_line_wins_and_blanks_drop(spark):
    raw, _, _ = _frames(spark)
    m = {r.product_colour: (r.generic_colour, r.line_no) for r in mp.normalise_mapping(raw).collect()}
    assert m == {
        "red": ("red", 0), "navy": ("blue", 1), "sky blue": ("blue", 3),
        "charcoal": ("grey", 4), "olive": ("green", 5), "n/a": ("multi", 7),
    }


def test_normalise_is_idempotent(spark):
    raw, _, _ = _frames(spark)
    once = mp.normalise_mapping(raw)
    twice = mp.normalise_mapping(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_allowed_targets_come_after_dedupe(spark):
    raw, _, _ = _frames(spark)
    allowed = [r.generic_colour for r in mp.allowed_generics(mp.normalise_mapping(raw)).collect()]
    assert allowed == ["blue", "green", "grey", "multi", "red"]
    assert "black" not in allowed


def test_apply_keeps_rows_and_replaces_existing_column(spark):
    raw, feed, merchants = _frames(spark)
    mapping = mp.normalise_mapping(raw)
    with_old = feed.withColumn("generic_colour", F.lit("stale"))
    out = mp.apply_colour_mapping(with_old, merchants, mapping)
    assert out.count() == feed.count()
    got = {(r.feed_id, r.line_no): r.generic_colour for r in out.collect()}
    assert got[(10, 1)] == got[(10, 2)] == "red"
    assert got[(10, 3)] == "blue"
    assert got[(10, 8)] is None  # "black/white" is one key
    assert got[(10, 9)] == "multi"  # placeholder text is an ordinary key
    assert got[(11, 1)] is None  # merchant without a mapping
    assert out.columns.count("generic_colour") == 1


def test_coverage_laws(spark):
    raw, feed, merchants = _frames(spark)
    mapping = mp.normalise_mapping(raw)
    cov = {r.feed_id: r for r in mp.mapping_coverage(feed, merchants, mapping).collect()}
    assert (cov[10].mapped_rows, cov[10].total_rows, cov[10].pct_mapped) == (4, 9, 44.44)
    parts = mp.coverage_breakdown(feed, merchants, mapping).collect()
    for r in parts:
        assert r.mapped_rows + r.unmapped_rows + r.blank_rows == r.total_rows
    unmapped = {(r.feed_id, r.unmapped_colour): r.product_count for r in mp.unmapped_colours(feed, merchants, mapping).collect()}
    assert unmapped == {(10, "teal"): 2, (10, "black/white"): 1, (11, "red"): 1}


def test_empty_feed_gives_null_percentage(spark):
    raw, _, merchants = _frames(spark)
    empty = spark.createDataFrame([], "feed_id long, line_no long, merchant_id long, color string")
    cov = mp.mapping_coverage(empty, merchants, mp.normalise_mapping(raw), by=[]).first()
    assert (cov.mapped_rows, cov.total_rows, cov.pct_mapped) == (0, 0, None)


def test_review_edits_reasons_and_winners(spark):
    raw, feed, merchants = _frames(spark)
    mapping = mp.normalise_mapping(raw)
    open_keys = mp.unmapped_keys(feed, merchants, mapping)
    # Reviewer edits made up for the test.
    edits = spark.createDataFrame(
        [
            (1, 1, "teal", " Green "), (2, 1, "TEAL", "blue"), (3, 1, "black/white", ""),
            (4, 1, "black/white", "purple"), (5, 1, "navy", "grey"), (6, 1, "burgundy", "red"),
            (7, 1, "  ", "red"), (8, 1, "black/white", None),
        ],
        "edit_id long, mapping_id long, product_colour string, generic_colour string",
    )
    reviewed = {r.edit_id: r.reason for r in mp.review_edits(edits, mapping, open_keys).collect()}
    assert reviewed == {
        1: None, 2: "duplicate_key", 3: "blank_target", 4: "target_not_allowed",
        5: "already_mapped", 6: "not_unmapped", 7: "blank_key", 8: "blank_target",
    }
    clean = mp.clean_colour_edits(mp.review_edits(edits, mapping, open_keys)).collect()
    assert [(r.product_colour, r.generic_colour, r.edit_id) for r in clean] == [("teal", "green", 1)]
    updated = mp.updated_mapping(mapping, mp.clean_colour_edits(mp.review_edits(edits, mapping, open_keys)))
    after = mp.coverage_before_after(feed, merchants, mapping, updated).collect()
    for r in after:
        assert r.mapped_after >= r.mapped_before


def test_upsert_replaces_and_is_idempotent(spark):
    raw, _, _ = _frames(spark)
    mapping = mp.normalise_mapping(raw)
    edits = spark.createDataFrame(
        [(1, 1, "Navy", "Purple"), (2, 1, "new", "pink"), (3, 1, "new", "red"), (4, 1, "x", " ")],
        "edit_id long, mapping_id long, product_colour string, generic_colour string",
    )
    once = mp.upsert_edits(mapping, edits)
    got = {r.product_colour: (r.generic_colour, r.source) for r in once.collect()}
    assert got["navy"] == ("purple", "edit")
    assert got["new"] == ("pink", "edit")
    assert got["red"] == ("red", "mapping")
    assert "x" not in got
    twice = mp.upsert_edits(once.drop("source"), edits)
    assert sorted((r.product_colour, r.generic_colour) for r in twice.collect()) == sorted(
        (k, v[0]) for k, v in got.items()
    )
    no_edits = mp.upsert_edits(mapping, edits.limit(0))
    assert sorted((r.product_colour, r.generic_colour) for r in no_edits.collect()) == sorted(
        (r.product_colour, r.generic_colour) for r in mapping.collect()
    )


def test_conflicts(spark):
    raw, _, _ = _frames(spark)
    rows = mp.mapping_conflicts(raw).collect()
    assert [(r.product_colour, r.winner, r.n_rows, r.n_targets) for r in rows] == [("navy", "blue", 2, 2)]


def test_lookups_are_broadcast(spark, sf001):
    from feedwright.plans import queries as q

    plan = q.apply_colour_mapping(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
