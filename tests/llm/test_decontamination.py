"""Benchmark passages against a search for every single window."""

from __future__ import annotations

import random

import pytest

from feedwright.llm import decontamination
from feedwright.llm.decontamination import PassageIndex, benchmark_hits, contamination, keep_clean, remove_spans, words_of


def expected(text, items, window=13):
    words = words_of(text)
    hit, found = set(), set()
    for name, item in items:
        item = words_of(item)
        n = min(window, len(item))
        for i in range(len(item) - n + 1 if n else 0):
            for j in range(len(words) - n + 1):
                if words[j : j + n] == item[i : i + n]:
                    hit.update(range(j, j + n))
                    found.add(name)
    return len(words), len(hit), sorted(found)


def test_against_every_window(spark):
    random.seed(3)

    def text(n):
        return " ".join(random.choice("abcd") for _ in range(n))

    items = [(str(i), text(random.randint(0, 9))) for i in range(12)] + [("x", None), ("y", "a b c"), ("z", "a b c")]
    docs = [(i, text(random.randint(0, 60))) for i in range(40)] + [(50, None), (51, ""), (52, "A-B, c!")]
    hits = benchmark_hits(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id string, text string"), window=5,
    )
    got = {r.doc_id: (r.n_words, r.n_hit, r.items) for r in contamination(hits).collect()}
    assert got == {doc: expected(t, items, 5) for doc, t in docs}


@pytest.mark.parametrize("block_words", [250_000, 500])
def test_documents(spark, sf001, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf001}/benchmark.parquet")
    items = [(str(r.item_id), r.text) for r in benchmark.collect()]
    windows = {}
    for name, item in items:
        w = words_of(item)
        for i in range(max(1, len(w) - 12)):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(name)
    short = [k for k in windows if len(k) < 13]
    rows = contamination(benchmark_hits(docs, benchmark)).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert any(r.contaminated for r in rows)
    for r in rows:
        w = words_of(texts[r.doc_id])
        hit, found = set(), set()
        for i in range(len(w)):
            for key in [tuple(w[i : i + 13]), *(k for k in short if tuple(w[i : i + len(k)]) == k)]:
                if key in windows:
                    hit.update(range(i, i + len(key)))
                    found |= windows[key]
        assert (r.n_words, r.n_hit, r.items) == (len(w), len(hit), sorted(found))


def test_clean_documents_stay(spark):
    item = " ".join(f"w{i}" for i in range(20))
    docs = [(1, item), (2, "other words"), (3, None), (4, item + " and more" * 300)]
    frame = spark.createDataFrame(docs, "items long, text string")
    kept = keep_clean(frame, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == frame.columns
    assert sorted(r[0] for r in kept.collect()) == [2, 3, 4]
    none = spark.createDataFrame([], "item_id long, text string")
    assert keep_clean(frame, none).count() == 4
    assert keep_clean(frame.filter("false"), none).count() == 0


def test_remove_spans():
    assert remove_spans("One two, three FOUR five.", [(1, 3)]) == "One  FOUR five."
    assert remove_spans(None, []) == ""


def test_words_stand_between_other_ascii_characters():
    assert words_of("A-B,  c!\x00\t9\x7f") == ["a", "b", "c", "9"]
    assert words_of("Ünï\xa0ΣÉ no\u2003break 😀") == ["Ünï\xa0ΣÉ", "no\u2003break", "😀"]
    assert words_of(None) == words_of("") == words_of(" \n") == []


class Seen(str):
    """A word that counts how often any is looked up."""

    times = 0

    def __hash__(self):
        Seen.times += 1
        return super().__hash__()


def test_documents_without_passages_are_mostly_skipped():
    item = [f"w{i}" for i in range(30)]
    index = PassageIndex.build([("x", item)])
    assert index.hits([Seen(f"v{i}") for i in range(1300)]) == ([], set())
    assert Seen.times <= 100
    for start in range(40):
        text = ["v"] * start + item[5:18] + ["v"] * (40 - start)
        assert index.hits(text) == ([(start, start + 13)], {"x"})
        assert index.hits(text[: start + 12] + text[start + 13 :]) == ([], set())


def test_short_items_are_found_anywhere():
    random.seed(4)
    items = [(str(i), [random.choice("abc") for _ in range(random.randint(1, 7))]) for i in range(4)]
    index = PassageIndex.build(items, window=4)
    for _ in range(300):
        words = [random.choice("abcdefgh") for _ in range(random.randint(0, 25))]
        spans, found = index.hits(words)
        _, n_hit, names = expected(" ".join(words), [(name, " ".join(item)) for name, item in items], 4)
        assert (sum(end - start for start, end in spans), sorted(found)) == (n_hit, names)
