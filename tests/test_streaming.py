"""Streaming reports restart without loss or double counting and end equal to batch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from feedwright.operators import mapping as mp
from feedwright.plans import queries as q
from feedwright.sources.tables import load_table
from feedwright.streaming import edits as ed
from feedwright.streaming import ingest
from feedwright.streaming import offers as so
from tests.compare import as_multiset


def _land_in_parts(df, folder: str, parts) -> None:
    for cond in parts:
        df.where(cond).coalesce(1).write.mode("append").parquet(folder)


def test_coverage_and_profile_streams_survive_restart(spark, sf001, scratch_dir):
    offers = load_table(spark, sf001, "offers")
    landing = os.path.join(scratch_dir, "landing")
    cut1, cut2 = "2026-03-01", "2026-05-01"
    _land_in_parts(offers, landing, [F.col("ingested_at") < cut1])
    merchants = load_table(spark, sf001, "merchants")
    mapping = q.cleaned_mapping(spark, sf001)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")

    def run():
        stream = so.file_stream(spark, landing, offers.schema, max_files_per_trigger=1)
        so.await_all(
            so.coverage_stream(stream, merchants, mapping, out, ck)
            + so.arrival_stream(stream, out, ck)
            + so.colour_summary_stream(stream, out, ck)
        )

    run()
    # More rows land, out of feed order, after the stop; a restart picks them up.
    _land_in_parts(offers, landing, [(F.col("ingested_at") >= cut2), F.col("ingested_at").between(cut1, cut2) & (F.col("ingested_at") < cut2)])
    run()
    run()  # nothing new: nothing may be counted twice
    want = as_multiset(q.mapping_coverage(spark, sf001).collect())
    assert as_multiset(so.read_coverage(spark, out).collect()) == want
    assert as_multiset(so.read_arrivals(spark, out).collect()) == as_multiset(q.feed_arrivals(spark, sf001).collect())
    assert as_multiset(so.read_colour_summary(spark, out).collect()) == as_multiset(q.colour_summary(spark, sf001).collect())


def test_ingest_stream_lines_before_header(spark, sf001, scratch_dir):
    lines = load_table(spark, sf001, "feed_lines")
    landing = os.path.join(scratch_dir, "lines")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    # Data lines of every file arrive first, headers last, over several batches.
    _land_in_parts(lines, landing, [F.col("line_no") > 100, F.col("line_no").between(2, 100)])

    def run():
        stream = so.file_stream(spark, landing, lines.schema, max_files_per_trigger=1)
        ingest.ingest_stream(stream, out, ck).awaitTermination()

    run()
    assert ingest.read_cells(spark, out).count() == 0  # still waiting for headers
    _land_in_parts(lines, landing, [F.col("line_no") == 1])
    run()
    run()
    want = as_multiset(q.feed_ingest(spark, sf001).collect())
    assert as_multiset(ingest.read_cells(spark, out).collect()) == want
    dropped = ingest.read_dropped(spark, out).select("feed_id", "line_no").collect()
    batch_dropped = q.parsed_feed_files(spark, sf001).dropped.select("feed_id", "line_no").collect()
    assert as_multiset(dropped) == as_multiset(batch_dropped)


def test_unmapped_stream_equals_batch(spark, sf001):
    from feedwright.streaming import reports

    got = reports.unmapped_colours_stream(spark, sf001)
    want = mp.unmapped_colours_by_mapping(
        load_table(spark, sf001, "offers"), load_table(spark, sf001, "merchants"), q.cleaned_mapping(spark, sf001)
    )
    assert as_multiset(got.collect()) == as_multiset(want.select(*got.columns).collect())


def test_profile_and_unmapped_streams_survive_restarts(spark, sf001, scratch_dir):
    from feedwright.sources.tables import FEED_COLUMNS

    offers, merchants = load_table(spark, sf001, "offers"), load_table(spark, sf001, "merchants")
    mapping = q.cleaned_mapping(spark, sf001)
    landing, out, ck = (os.path.join(scratch_dir, name) for name in ("landing", "out", "ck"))
    cut1, cut2 = "2026-03-01", "2026-05-01"
    # The last part holds rows that arrived before those of the second: they come late.
    parts = [F.col("ingested_at") < cut1, F.col("ingested_at") >= cut2, (F.col("ingested_at") >= cut1) & (F.col("ingested_at") < cut2)]
    for part in parts:
        _land_in_parts(offers, landing, [part])
        stream = so.file_stream(spark, landing, offers.schema, max_files_per_trigger=1)
        so.await_all(
            so.profile_stream(stream, FEED_COLUMNS, q.recommended_offer_columns(), out, ck)
            + so.unmapped_by_mapping_stream(stream, merchants, mapping, out, ck)
        )
    assert as_multiset(so.read_profile(spark, out).collect()) == as_multiset(q.profile_columns(spark, sf001).collect())
    found = so.read_unmapped_by_mapping(spark, out)
    assert as_multiset(found.collect()) == as_multiset(q.unmapped_colours_by_mapping(spark, sf001).select(*found.columns).collect())


def test_edit_coverage_survives_restarts_and_reads_offers_once(spark, sf001, scratch_dir):
    offers, merchants, all_edits = (load_table(spark, sf001, t) for t in ("offers", "merchants", "colour_edits"))
    mapping = q.cleaned_mapping(spark, sf001)
    landing, out, ck = (os.path.join(scratch_dir, name) for name in ("landing", "out", "ck"))
    cuts = [r.edit_id for r in all_edits.orderBy("edit_id").select("edit_id").collect()][:: all_edits.count() // 3]
    for low, high in zip(cuts, [*cuts[1:3], 2**62]):
        _land_in_parts(all_edits, landing, [F.col("edit_id").between(low, high - 1)])
        stream = so.file_stream(spark, landing, all_edits.schema, max_files_per_trigger=1)
        ed.edit_stream(stream, offers, merchants, mapping, out, ck).awaitTermination()
        offers = offers.limit(0)  # a restart needs the stored counts only
    winners = sorted(map(tuple, q.clean_colour_edits(spark, sf001).select("mapping_id", "edit_id", "product_colour").collect()))
    keys = mp.keyed_rows(load_table(spark, sf001, "offers"), merchants, mapping).where("_mapping_id is not null")
    rows = keys.select("_mapping_id", "_colour_key", F.col("_target").isNotNull()).collect()
    expected, gained = [], {}
    for m, edit, colour in winners:
        gained.setdefault(m, set()).add(colour)
        mapped = sum(1 for r in rows if r[0] == m and (r[2] or r[1] in gained[m]))
        expected.append((m, edit, colour, sum(1 for r in rows if r[:2] == (m, colour)), mapped, sum(1 for r in rows if r[0] == m)))
    found = ed.read_edit_coverage(spark, out).collect()
    assert found and sorted(tuple(r)[:6] for r in found) == expected
    after = {r.feed_id: (r.mapped_after, r.total_rows, r.pct_after) for r in q.coverage_after_edits(spark, sf001).collect()}
    feeds = ed.read_feed_coverage(spark, out).collect()
    assert feeds and all(after[r.feed_id] == (r.mapped_rows, r.total_rows, r.pct_mapped) for r in feeds)
