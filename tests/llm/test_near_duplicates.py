"""Near-duplicate documents and lines against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedwright.llm import line_dedup, similarity
from feedwright.llm.components import connected_components
from feedwright.llm.line_dedup import BANDS, band_keys, drop_repeated_lines, line_shingles, normal_line, normal_lines
from feedwright.llm.near_duplicates import drop_near_duplicates, near_duplicates, shingles
from feedwright.llm.similarity import MinHasher


def components(nodes, links):
    label = {n: n for n in nodes}

    def root(n):
        while label[n] != n:
            n = label[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        label[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def similar_pairs(sets, threshold=0.8):
    keys = sorted(k for k in sets if sets[k])
    for i, a in enumerate(keys):
        for b in keys[:i]:
            shared = len(sets[a] & sets[b])
            if shared >= threshold * (len(sets[a]) + len(sets[b]) - shared):
                yield a, b


def edited(words, n):
    words = list(words)
    for _ in range(n):
        words[random.randrange(len(words))] = f"new{random.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block_rows", [512, 16])
def test_classes_and_links(spark, monkeypatch, block_rows):
    """A large family of near copies, split over blocks or not, among other texts."""
    monkeypatch.setattr(similarity, "BLOCK_ROWS", block_rows)
    random.seed(5)
    base = [f"w{i}" for i in range(250)]
    texts = [edited(base, random.choice([1, 3, 6, 9])) for _ in range(60)]
    texts += [edited([f"u{k}x{i}" for i in range(80)], 0) for k in range(20)]
    texts += [texts[3]] * 4 + [None, "", "...", "two words", "two words", "Two WORDS!"]
    docs = spark.createDataFrame([(i + 1, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    sets = {i + 1: set(shingles(t).tolist()) for i, t in enumerate(texts)}
    pairs = list(similar_pairs(sets))
    degree = Counter(x for pair in pairs for x in pair)
    label = components(sets, pairs)
    rows = near_duplicates(docs).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == {i: (label[i], degree[i]) for i in sets}
    if block_rows == 512:
        kept = drop_near_duplicates(docs)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label.values()))


def test_odd_tables(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f"), (2, "other text"), (3, "other text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), r.class_id, r.n_links) for r in near_duplicates(docs).collect())
    assert got == [("2", 2, 1), ("2", 2, 2), ("3", 2, 1), ("None", 2, 2), ("None", 2, 2)]
    assert near_duplicates(docs.filter("false")).count() == 0


def test_repeated_lines(spark):
    line = "This is a line that many of the documents share, word for word. "
    docs = [
        (1, "first\n" + line), (2, line.upper() + "\nsecond one\n\n"), (3, line.replace("word. ", "word!") + "\nfirst"),
        (4, None), (5, ""), (6, "x\nx\nx"), (7, "quite another line that stands alone here"),
    ]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, id int")
    rows = {r.doc_id: (r.text, r.removed) for r in drop_repeated_lines(frame).collect()}
    assert rows == {
        1: (docs[0][1], 0), 2: ("second one\n\n", 1), 3: ("", 2), 4: (None, 0), 5: ("", 0), 6: ("x", 2), 7: (docs[6][1], 0),
    }
    assert drop_repeated_lines(frame.filter("false")).count() == 0
    assert len(line_shingles("  \t")) == 0


def test_similar_lines_against_all_pairs(spark):
    """Edited copies of some lines, spread over documents, against a comparison of all pairs."""
    random.seed(8)
    bases = ["".join(random.choices("abcdefgh ", k=random.choice([30, 120, 400]))) + "." for _ in range(25)]
    lines = []
    for base in bases:
        for _ in range(8):
            line = list(base)
            for _ in range(random.choice([0, 1, 1, 2, 12])):
                line[random.randrange(len(line))] = random.choice("xyzäß")
            lines.append("".join(line))
    random.shuffle(lines)
    docs = ["\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)]
    label = components(range(len(lines)), similar_pairs({i: set(line_shingles(x).tolist()) for i, x in enumerate(lines)}))
    want = ["\n".join(lines[k] for k in range(i, i + 5) if label[k] == k) for i in range(0, len(lines), 5)]
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    assert [r.text for r in drop_repeated_lines(frame).sort("doc_id").collect()] == want


@pytest.mark.parametrize("bits", [64, 1 << 26])
def test_only_wanted_lines_are_fetched(spark, monkeypatch, bits):
    """Others come along only where they share a bit with a wanted one."""
    monkeypatch.setattr(line_dedup, "FILTER_BITS", bits)
    lines = [f"line {i}" for i in range(300)]
    ids = {line: line_dedup._line_id(line) for line in lines}
    wanted = spark.createDataFrame([(ids[line],) for line in lines[:20]], "line_id long")
    batch = pa.RecordBatch.from_pydict({"text": ["\n".join(lines), None, "LINE  3\n\nline 299"]})
    found = [line for _, some in line_dedup._new_lines(iter([batch]), line_dedup._filter_of(wanted)) for line in some]
    marked = {ids[line] % bits for line in lines[:20]}
    assert found == [line for line in lines if ids[line] % bits in marked]


def test_keys_of_many_lines():
    lines = [normal_line(x) for x in ("ab", "abcde", "The same line, the same line", "x", "ünï cödé \U0001f600 text")]
    alone = [MinHasher(16, 5).describe(line_shingles(x))[0] for x in lines]
    assert (band_keys(lines) == np.array(alone)).all()


def test_keys_are_dealt_many_to_a_row():
    """A row for each part of the keys, not for each key, and similar lines still meet at every key they share."""
    random.seed(3)
    lines = ["".join(random.choices("abcdefgh ", k=90)) + "." for _ in range(400)]
    lines += [line[:40] + "#" + line[41:] for line in lines[:100]]
    # The second task has some lines again; one line alone never shares a key with itself.
    tasks = [pa.RecordBatch.from_pydict({"text": ["\n".join(part)]}) for part in (lines, lines[150:250])]
    dealt = pa.Table.from_batches([rows for task in tasks for rows in line_dedup._keys(iter([task]))]).sort_by("task")
    assert dealt.num_rows <= 2 * line_dedup.KEY_PARTS < BANDS * len(lines) * 2
    found = {}
    for rows in line_dedup._sharing(iter(dealt.combine_chunks().to_batches(max_chunksize=1000))):
        for key, line in zip(rows["key"].to_pylist(), rows["line_id"].to_pylist()):
            found.setdefault(key, []).append(line)
    assert all(len(set(same)) == len(same) > 1 for same in found.values())
    texts = [normal_line(line) for line in lines]
    keys = band_keys(texts)
    for a, b in ((texts[i], texts[400 + i]) for i in range(100)):
        shared = int((keys[texts.index(a)] == keys[texts.index(b)]).sum())
        ids = {line_dedup._line_id(a), line_dedup._line_id(b)}
        assert sum(ids <= set(same) for same in found.values()) == shared


def test_lines_in_normal_form():
    for text in ("", " One two \n\nTHREE", "a  b\n c", "a\tb\r\nc", "x\u00a0y\n\u2003z ", "\x1c\nΑΣ\nΣ", "\u3000"):
        assert normal_lines(text) == [normal_line(line) for line in text.split("\n")]


def test_components(spark):
    random.seed(1)
    pairs = [(random.randrange(300), random.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)]
    want = components({n for p in pairs for n in p if p[0] != p[1]}, pairs)
    rows = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == want
    assert len(rows) == len(want)


def test_overlaps():
    sets = [np.unique(np.random.default_rng(i).integers(0, 9000, 3000).astype(np.uint64)) for i in range(6)]
    shared = similarity.overlaps(sets)
    for i in range(6):
        for j in range(i):
            assert shared[i, j] == len(np.intersect1d(sets[i], sets[j]))
