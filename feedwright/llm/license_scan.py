"""Finding licence notices in documents by an exact set-similarity join.

A notice matches a text block, one sentence of a document, when the block holds
at least a given share of the notice's different words.  Comparing every block
with every notice is avoided by three filters that lose no match.  Words are
ordered by how many documents hold them, rarest first:

* prefix: with at most m words missing, one of a notice's m + 1 rarest words is
  in the block, and likewise among the rarest words of the block;
* length: a block with fewer known words than must match cannot match;
* position: two words that meet bound the overlap by what follows them in both.

What passes is counted exactly.  Licence phrases are counted beside it, word for
word.  Everything here is DataFrame expressions, so texts never leave the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases whose places are counted, and the licence each points to.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Usual wording of licence notices, one sentence each.
NOTICES = (
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
)

# Short notices must be complete at this share; from ten words on, one may differ.
MIN_SHARE = 0.9

# Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A sentence ends at a full stop, mark or semicolon before white space, or at an empty line.
SENTENCE_END = r"[.!?;][)\x22']?\s+|\n\s*\n"


def lower_words(text: Column) -> Column:
    """The text's words in lower case; the first and last may be empty."""
    return F.split(F.lower(text), SEPARATORS)


def _distinct_words(notice: str) -> list[str]:
    return sorted(set(filter(None, re.split(SEPARATORS, notice.lower()))))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def phrase_places(words: Column, n_words: Column, phrases: Mapping[str, str]) -> Column:
    """For every phrase its label, the number of places and the first and last of them, in words from 0."""
    line = F.concat(F.lit(" "), F.array_join(F.array_remove(words, ""), " "), F.lit(" "))

    def places(phrase: str, label: str) -> Column:
        parts = F.split(line, f" {re.escape(phrase)}(?= )")
        found = F.size(parts) > 1
        last = n_words - (_spaces(F.element_at(parts, -1)) - 1) - len(phrase.split())
        return F.struct(
            F.lit(label).alias("label"), (F.size(parts) - 1).cast("long").alias("n"),
            F.when(found, _spaces(parts[0])).cast("long").alias("first"), F.when(found, last).cast("long").alias("last"),
        )

    # Most texts lack the phrases' words and are not searched.
    possible = F.lit(False)
    for phrase in phrases:
        present = F.lit(True)
        for word in phrase.split():
            present &= F.array_contains(words, word)
        possible |= present
    return F.when(possible, F.filter(F.array(*[places(*p) for p in phrases.items()]), lambda p: p["n"] > 0))


def _ordered_vocabulary(texts: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    """The notices' words, those that the fewest documents hold first."""
    known = F.array_intersect(F.array(*map(F.lit, vocabulary)), lower_words(F.col("text")))
    counts = dict(texts.select(F.explode(known).alias("word")).groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def matching_notices(texts: DataFrame, notices: Sequence[tuple[str, str]], min_share: float) -> DataFrame:
    """key and notices: for every text (key, text, words) with any, the label, share and block of each match."""
    sets = [(label, _distinct_words(notice)) for label, notice in notices]
    order = _ordered_vocabulary(texts, sorted({w for _, s in sets for w in s}))
    rank = {word: i for i, word in enumerate(order)}
    index = []
    for label, words in sets:
        words, least = sorted(words, key=rank.get), ceil(min_share * len(words) - 1e-9)
        index += [(label, words, least, place, word) for place, word in enumerate(words[: len(words) - least + 1])]
    rows = [
        F.struct(
            F.lit(label).alias("label"), F.array(*map(F.lit, words)).alias("notice"), F.lit(least).alias("least"),
            F.lit(place).alias("place"), F.lit(word).alias("word"),
        )
        for label, words, least, place, word in index
    ]
    # One row for each of a notice's rarest words; as large as the given notices.
    index_table = texts.sparkSession.range(1).select(F.inline(F.array(*rows)))
    prefix_words = F.array(*map(F.lit, sorted({i[-1] for i in index})))

    blocks = texts.where(F.arrays_overlap("words", prefix_words)).select("key", F.explode(F.split("text", SENTENCE_END)).alias("block"))
    known = F.array_intersect(F.array(*map(F.lit, order)), lower_words(F.col("block")))
    tokens = blocks.withColumn("known", known).where(F.arrays_overlap("known", prefix_words)).select(
        "key", "block", "known", F.posexplode("known").alias("at", "word")
    )
    size = F.size("known")
    reachable = F.least(F.size("notice") - F.col("place"), size - F.col("at"))
    shared = F.size(F.array_intersect("notice", "known"))
    matches = (
        tokens.join(F.broadcast(index_table), "word")
        .where((size >= F.col("least")) & (F.col("at") <= size - F.col("least")) & (reachable >= F.col("least")))
        .where(shared >= F.col("least"))
    )
    match = F.struct("label", (shared / F.size("notice")).alias("share"), "block")
    return matches.groupBy("key").agg(F.sort_array(F.collect_set(match)).alias("notices"))


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: Mapping[str, str] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES, min_share: float = MIN_SHARE,
) -> DataFrame:
    """One row per document: id, n_words, phrases and notices.

    `phrases` lists label, n, first and last of each phrase found: its places and
    the word numbers, from 0, where the first and last start.  `notices` lists
    label, share and block of each sentence that holds at least min_share of a
    notice's words.  Both are null or empty where there is nothing, as for null
    and empty texts.  Repeated rows and null ids each get their result; other
    columns of docs are not read.
    """
    # Results depend on the text alone, so rows that share id and text may share them.
    key = F.md5(F.concat_ws("\0", F.col(id_col).cast("string"), F.col(text_col)))
    texts = docs.select(
        key.alias("key"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).withColumn("words", lower_words(F.col("text")))
    counted = texts.withColumn("n_words", F.size(F.array_remove("words", "")).cast("long"))
    found = counted.select("key", "id", "n_words", phrase_places(F.col("words"), F.col("n_words"), phrases).alias("phrases"))
    return found.join(matching_notices(texts, notices, min_share), "key", "left").drop("key")
