"""Exact duplicates against a plain dictionary of normalised texts."""

from __future__ import annotations

import hashlib
import re

from feedwright.llm import exact_dedup
from feedwright.llm.exact_dedup import CHUNK_BYTES, Fingerprinter, combine, drop_duplicates, duplicate_groups
from pyspark.sql import functions as F

LONG = "word " * 40_000
ROWS = [
    (5, "a b"), (3, "a\t\n b"), (9, " a b"), (7, None), (8, ""), (6, "   "), (4, "\n"),
    (1, LONG + "x"), (2, LONG + "y"), (10, LONG + " x"), (11, "a b"), (12, "a b"), (12, "a b"), (None, "only"),
]


def expected(rows):
    groups = {}
    for doc, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc)
    return {
        (doc, min((d for d in docs if d is not None), default=None), len(docs), hashlib.sha256(t.encode()).hexdigest())
        for t, docs in groups.items() for doc in docs
    }


def found(rows):
    return {(r.id, r.keep_id, r.group_size, r.text_sha256) for r in rows}


def test_groups_of_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)
    rows = duplicate_groups(docs).collect()
    assert len(rows) == len(ROWS)
    assert found(rows) == expected(ROWS)
    kept = sorted((r.id for r in rows if r.kept), key=str)
    assert kept == sorted([3, 9, 7, 4, 1, 2, 11, None], key=str)


def test_groups_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    plain = [(r.doc_id, r.text) for r in docs.collect()]
    assert found(duplicate_groups(docs).collect()) == expected(plain)


def test_texts_with_one_fingerprint_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_fingerprints", _weak(exact_dedup._fingerprints))
    monkeypatch.setattr(exact_dedup, "_chunks", _weak(exact_dedup._chunks))
    rows = [(i, "abc"[i % 3]) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(duplicate_groups(docs).collect()) == expected(rows)


def _weak(function):
    """The function with the same fingerprint for every text."""

    def run(batches):
        import pyarrow as pa

        for batch in function(batches):
            yield batch.set_column(batch.schema.names.index("print"), "print", pa.array([1] * len(batch), pa.int64()))

    return run


def test_kept_documents_keep_their_columns(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("print", F.lit("x"))
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([3, 9, 7, 4, 1, 2, 11, None], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert duplicate_groups(docs).count() == 0
    assert drop_duplicates(docs).count() == 0


def test_chunk_fingerprints_combine():
    prints = Fingerprinter()
    a, b = b"first part, ", b"and the second"
    whole = combine(prints.chunk(a), prints.chunk(b), len(b))
    assert whole == prints.chunk(a + b)
    assert prints.text(a * CHUNK_BYTES) != prints.text(a * CHUNK_BYTES + b"\0")
