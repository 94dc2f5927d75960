"""Near-duplicate documents: a similarity join on word shingles.

Two texts are linked when the Jaccard similarity of their sets of five
consecutive words is at least 0.8.  MinHash bands find candidates, Bayesian
pruning drops those whose sketches make such a similarity improbable, and the
rest are compared exactly.  Texts with the same set count as one until the
end, so copies cost no comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.decontamination import words_of
from feedwright.llm.similarity import MinHasher, candidate_groups, set_id, similar_sets
from feedwright.llm.storage import materialise

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A pair of similarity 0.8 shares a band with probability 0.99993.
BANDS, ROWS = 24, 5

_PLACES = np.random.default_rng(11).integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    """Hashes of words, each computed once."""

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


_HASHES = _WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Sorted unique hashes of all five-word shingles; a shorter text is one shingle, one without words none."""
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total += hashes[i : i + n] * _PLACES[i]
        total ^= total >> np.uint64(29)
    return np.unique(total)


@lru_cache(maxsize=1)
def _hasher() -> MinHasher:
    return MinHasher(BANDS, ROWS)


DESCRIBED = "doc_id long, row_key long, id long, n_elements long, keys array<long>, sketch array<long>"


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = _hasher()
    lists = pa.list_(pa.int64())
    for batch in batches:
        ids, sizes, keys, sketches = [], [], [], []
        for text in batch["text"]:
            elements = shingles(text.as_py())
            sizes.append(len(elements))
            if len(elements):
                key, sketch = hasher.describe(elements)
                ids.append(set_id(elements))
                keys.append(key)
                sketches.append(sketch)
            else:
                ids.append(None)
                keys.append(None)
                sketches.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["row_key"], pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
             pa.array(keys, lists), pa.array(sketches, lists)],
            ["doc_id", "row_key", "id", "n_elements", "keys", "sketch"],
        )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id, n_links and row_key.

    Documents are in one class when links connect them, directly or through
    others; class_id is the smallest doc_id in it.  n_links counts the other
    documents that a document is linked to, copies included.  Texts without any
    word, null and empty ones among them, have no links and a class of their
    own.  A text of which no row has an id is not compared.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row_key"), "text")
    described = materialise(texts.mapInArrow(_describe, DESCRIBED))
    sets = materialise(
        described.filter("id is not null").groupBy("id", "n_elements", "keys", "sketch")
        .agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"))
    )
    groups = candidate_groups(sets, THRESHOLD)
    members = (
        groups.join(sets.select("id", "n_elements", "first_doc", "copies"), "id")
        .join(texts.select(F.col("doc_id").alias("first_doc"), "text"), "first_doc")
    )
    links, components = similar_sets(members, shingles, THRESHOLD)
    classes = (
        sets.select("id", "first_doc", "copies")
        .join(components.withColumnRenamed("node", "id"), "id", "left").join(links, "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    first = classes.groupBy("component").agg(F.min("first_doc").alias("class_id"))
    found = classes.join(first, "component").select(
        "id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return described.select("doc_id", "row_key", "id").join(found, "id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "row_key"
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest doc_id, with all its columns."""
    dropped = near_duplicates(docs).filter("doc_id <> class_id or (doc_id is null and class_id is not null)")
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    return keyed.join(dropped.select(F.col("row_key").alias("_row_key")), "_row_key", "left_anti").drop("_row_key")
