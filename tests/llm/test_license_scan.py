"""Licence notices against a plain comparison of every sentence with every notice."""

from __future__ import annotations

import random
import re

from feedwright.llm.license_scan import MIN_SHARE, NOTICES, PHRASES, SENTENCE_END, scan_licenses
from feedwright.llm.queries import license_notices

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def plain_phrases(text):
    words, found = re.findall(WORD, ascii_lower(text or "")), []
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        at = [i for i in range(len(words)) if words[i : i + len(parts)] == parts]
        if at:
            found.append((label, len(at), at[0], at[-1]))
    return len(words), found


def plain_notices(text):
    found = set()
    for block in re.split(SENTENCE_END, text or ""):
        words = set(re.findall(WORD, ascii_lower(block)))
        for label, notice in NOTICES:
            wanted = set(re.findall(WORD, ascii_lower(notice)))
            if (share := len(wanted & words) / len(wanted)) >= MIN_SHARE:
                found.add((label, share, block))
    return sorted(found)


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, words string").repartition(3)
    found = [
        (r.id, r.n_words, [tuple(p) for p in r.phrases or []], [tuple(n) for n in r.notices or []])
        for r in scan_licenses(docs).collect()
    ]
    assert sorted(found, key=str) == sorted(((i, *plain_phrases(t), plain_notices(t)) for i, t in rows), key=str)


def test_made_texts(spark):
    # Notices with words dropped, replaced or in another order, among other sentences; all made up for the test.
    rng = random.Random(2)
    rows = []
    for i in range(250):
        sentences = []
        for _ in range(rng.randint(1, 6)):
            words = rng.choice(NOTICES)[1].split() if rng.random() < 0.6 else ["under", "the", "general", "reserved", "cc"]
            words = [w if rng.random() < 0.95 else rng.choice(["other", "License", "by", "GNU"]) for w in words]
            if rng.random() < 0.3:
                rng.shuffle(words)
            sentences.append(" ".join(words))
        rows.append((i, rng.choice([". ", ".\n", "\n\n", " "]).join(sentences)))
    check(spark, rows)


def test_odd_texts(spark):
    check(spark, [
        (1, None), (2, ""), (3, "..."), (4, "CC-BY"), (5, "cc by cc by"), (6, "xcc by"), (7, "ccé by é"), (8, "cc by"),
        (9, "(ALL rights\treserved)" * 3), (9, "(ALL rights\treserved)" * 3), (None, "General Public License"), (None, None),
        (10, "word " * 30_000 + "released under the mit license"), (11, "general PUBLİC license"),
    ])


def test_no_documents(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_documents(spark, sf0001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = license_notices(spark, sf0001).collect()
    assert len(found) == len(docs)
    for row in found:
        n_words, phrases = plain_phrases(docs[row.doc_id])
        labels = {p[0] for p in phrases}
        assert (row.n_words, row.n_base) == (n_words, sum(p[1] for p in phrases))
        assert row.first_word == min((p[2] for p in phrases), default=None)
        assert row.last_word == max((p[3] for p in phrases), default=None)
        assert row.base_labels == ",".join(sorted(labels))
        notices = plain_notices(docs[row.doc_id])
        assert row.labels == ",".join(sorted(labels | {n[0] for n in notices}))
        assert row.score == (1.0 if labels else max((n[1] for n in notices), default=0.0))
