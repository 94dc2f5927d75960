"""Quality scores on held-out documents and on odd rows."""

from __future__ import annotations

import os

import numpy as np

from feedwright.llm.quality import isotonic, keep_good, score_documents


def test_held_out_accuracy(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_documents(docs, labels)
    assert scored.count() == docs.count()
    rows = scored.filter("held_out").join(labels, "doc_id").select("score", "predicted", "quality").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert len(bad) > 50
    ranked = (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2
    print("AUC", ranked, "accuracy", np.mean([r.predicted == r.quality for r in rows]),
          "good kept", np.mean(good >= 0.3), "bad dropped", np.mean(bad < 0.3))
    assert ranked > 0.95
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, 1.0), (2, "", 2.0), (2, "", 2.0), (None, "some text", None), (3, "x " * 50_000, 0.0)],
        "doc_id long, text string, score double",
    )
    labels = spark.createDataFrame([(1, 1), (2, None), (2, 0), (3, 1), (None, 1)], "doc_id long, quality int")
    for known in (labels, labels.filter("false")):
        rows = score_documents(docs, known).collect()
        assert len(rows) == 5
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert keep_good(docs, labels.filter("false")).collect() == docs.collect()
    assert score_documents(docs.filter("false"), labels).count() == 0


def test_isotonic_pools_violators():
    x, y = isotonic(np.arange(4.0), np.array([0.0, 1.0, 0.5, 1.0]), np.ones(4))
    assert y.tolist() == [0.0, 0.75, 1.0] and x.tolist() == [0.0, 1.5, 3.0]
