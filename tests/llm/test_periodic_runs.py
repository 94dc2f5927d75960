"""Periodic runs against a plain search over all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedwright.llm.periodic_runs import MIN_WORDS, periodic_runs, solve_tiles, tile_spans


def plain_runs(words, least=MIN_WORDS):
    """All runs as {(start, length, period)}, by walking every period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + period - start >= max(2 * period, least):
                    found.setdefault((start, i + period - start), period)
                start = None
    return {(s, n, p) for (s, n), p in found.items()}


def plain_collapse(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_words(rng, n):
    """Words from a small vocabulary, mostly with a passage said several times over."""
    words = [f"w{rng.randrange(rng.choice([1, 2, 3, 30]))}" for _ in range(n)]
    if n > 20 and rng.random() < 0.8:
        start = rng.randrange(n - 10)
        period = rng.randint(1, (n - start) // 2)
        words[start:] = [words[start + i % period] for i in range(n - start)]
    return words


def test_solver_finds_all_runs():
    rng = random.Random(5)
    for _ in range(150):
        docs = [made_words(rng, rng.choice([0, 1, 11, 12, 13, 40, 90])) for _ in range(4)]
        names = {w: i for i, w in enumerate(sorted({w for d in docs for w in d}))}
        found = [set() for _ in docs]
        for tiles, runs in solve_tiles([np.array([names[w] for w in d], np.int64) for d in docs]):
            for tile, (start, end, period) in zip(tiles, runs.tolist()):
                found[tile].add((start, end - start, period))
        assert found == [plain_runs(d) for d in docs]


@pytest.mark.parametrize("n_words", [129, 300, 1000, 5000])
def test_every_double_period_lies_in_one_tile(n_words):
    spans = list(tile_spans(n_words, 128))
    for period in range(1, n_words // 2 + 1):
        own = [(s, e) for first, last, s, e in spans if first <= period < last]
        length = max(2 * period, MIN_WORDS)
        for start in range(0, n_words - length + 1, 7):
            assert any(s <= start and start + length <= e for s, e in own), (period, start)


@pytest.mark.parametrize("tile_words", [128, 1 << 16])
def test_documents(spark, tile_words):
    rng = random.Random(9)
    rows = [(i, " ".join(made_words(rng, rng.choice([30, 200, 700])))) for i in range(40)]
    rows += [
        (100, None), (101, ""), (102, " \t\n"), (103, "a " * 12), (104, "a " * 11), (105, "\x0bno\xa0break " * 7),
        (106, "one two\nthree  four " * 500), (106, "one two\nthree  four " * 500), (106, "x"), (None, "b " * 20), (None, None),
        (107, " \n" * 200), (None, "c d " * 200), (None, "c d " * 200), (108, "e " * 300 + "f " * 300),
    ]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, runs string").repartition(3)
    found = sorted(
        ((r.id, [tuple(x) for x in r.runs or []], r.collapsed) for r in periodic_runs(docs, tile_words=tile_words).collect()), key=str
    )
    expected = []
    for doc, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = sorted(plain_runs(words), key=lambda r: (r[0], r[2]))
        expected.append((doc, runs, plain_collapse(words, runs)))
    assert found == sorted(expected, key=str)


def test_no_documents(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_texts_are_read_once_for_each_path(spark):
    computed = spark.sparkContext.accumulator(0)

    def text(number):
        computed.add(1)
        return f"{number} " * 20

    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.udf(text)("id").alias("text"))
    assert {(r.id, r.collapsed) for r in periodic_runs(docs).collect()} == {(i, str(i)) for i in range(50)}
    assert computed.value <= 2 * 50
