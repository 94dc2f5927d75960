"""Completed and standardised feeds: their reports, and that a second pass changes nothing."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedwright.operators import completion as comp
from feedwright.plans import jobs
from feedwright.sources.tables import load_table
from tests.compare import as_multiset


def test_written_feeds_and_reports(spark, sf001, scratch_dir):
    offers, supplements = load_table(spark, sf001, "offers"), load_table(spark, sf001, "feed_supplements")
    done = jobs.complete_feeds(spark, sf001, os.path.join(scratch_dir, "completed"))
    assert done.count() == offers.count()
    assert as_multiset(comp.complete_rows(done, supplements).collect()) == as_multiset(done.collect())
    ids = {(r.feed_id, r.id.strip()) for r in offers.select("feed_id", "id").collect() if r.id and r.id.strip()}
    unmatched = [r for r in supplements.collect() if (r.feed_id, (r.id or "").strip()) not in ids]
    assert spark.read.csv(f"{scratch_dir}/completed/unmatched", header=True, multiLine=True).count() == len(unmatched)

    done = jobs.standardise_vocabularies(spark, sf001, os.path.join(scratch_dir, "standard"))
    assert as_multiset(comp.standardise_rows(done, comp.preferred_spellings(done)).collect()) == as_multiset(done.collect())
    changed = spark.read.csv(f"{scratch_dir}/standard/replaced", header=True).selectExpr("sum(cast(n_rows as long))").head()[0]
    before, after = (comp.unpivot_cells(f, comp.VOCABULARIES, ["feed_id", "line_no"]).distinct() for f in (offers, done))
    assert changed >= before.exceptAll(after).count() > 0


@pytest.mark.parametrize("common", [10_000, 1])
def test_frequent_cells_stay_spread(spark, monkeypatch, common):
    """Most rows have one spelling or none, among many rare ones; no task gets them all."""
    monkeypatch.setattr(comp, "COMMON_SPELLINGS", common)
    rows = spark.range(0, 8000, 1, 8).selectExpr(
        "id",
        "case when id % 4 < 2 then 'in stock' when id % 4 = 2 then concat(if(id % 16 = 2, 'Size ', 'size '), id % 400) end as gender",
    )
    want = {i: None if i % 4 == 3 else "in stock" if i % 4 < 2 else f"size {i % 400}" for i in range(8000)}
    for i in range(2, 400, 16):
        want |= {k: f"Size {i}" for k in range(i, 8000, 400)}
    # As with large feeds, whose number of spellings is unknown beforehand.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        done = comp.standardise_rows(rows, comp.preferred_spellings(rows, ["gender"]), ["gender"])
        found = done.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r.id: r.gender for r in found} == want and len(found) == 8000
    assert max(Counter(r.task for r in found).values()) < 2000
