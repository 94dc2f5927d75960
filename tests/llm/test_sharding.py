"""Shards: exact counts, gapless slots and the same mixture everywhere."""

from __future__ import annotations

from collections import Counter, defaultdict

from feedwright.llm.sharding import assign_shards, write_shards


def check(rows, n_shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(n_shards)]
    assert sum(sizes) == len(rows)
    assert max(sizes) - min(sizes) <= 1
    for s in slots:
        assert sorted(slots[s]) == list(range(len(slots[s])))
    return slots


def test_every_shard_has_the_mixture(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"s{i % 7}") for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, source string").repartition(5)
    out = assign_shards(df, "source", 8).collect()
    check(out, 8)
    total = Counter(r.source for r in out)
    for s in range(8):
        part = Counter(r.source for r in out if r.shard == s)
        for source, n in total.items():
            assert abs(part[source] - n / 8) <= 2
    again = assign_shards(df.repartition(3), "source", 8).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in out} == {(r.doc_id, r.shard, r.slot) for r in again}


def test_odd_rows(spark):
    rows = [(None, None, "a"), (None, None, "a"), (1, "x", None), (1, "x", None), (2, "", "b")]
    df = spark.createDataFrame(rows, "doc_id long, source string, shard string")
    assert sorted(r.shard for r in assign_shards(df.drop("shard"), "source", 24).collect())
    check(assign_shards(df.drop("shard"), "source", 3).collect(), 3)
    assert assign_shards(df.filter("false").drop("shard"), "source", 3).count() == 0


def test_many_small_sources_spread(spark):
    df = spark.createDataFrame([(i, f"s{i}") for i in range(600)], "doc_id long, source string")
    out = assign_shards(df, "source", 6).collect()
    check(out, 6)
    assert max(sum(r.doc_id < 100 for r in out if r.shard == s) for s in range(6)) < 40


def test_written_shards_read_back(spark, scratch_dir):
    df = spark.createDataFrame([(i, f"s{i % 3}") for i in range(100)], "doc_id long, source string")
    out = assign_shards(df, "source", 4)
    write_shards(out, f"{scratch_dir}/shards")
    back = spark.read.parquet(f"{scratch_dir}/shards")
    assert {tuple(r) for r in back.select(out.columns).collect()} == {tuple(r) for r in out.collect()}
