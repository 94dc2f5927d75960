"""Exact duplicates by composable polynomial fingerprints.

A text's fingerprint is a polynomial of its bytes, modulo two primes.  Chunks
are hashed on their own and combined by shifting with a power of the base, so
a text of any length costs one pass with a small working set, and stored chunk
fingerprints of a text can be combined without reading it again.

Texts that share a fingerprint and a length are then compared chunk by chunk.
Each task passes on the chunks of equal texts once, so of a text with very many
copies the comparison sees no more than one from each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.storage import materialise

CHUNK_BYTES = 1 << 16
# Digests of texts that a task remembers.
SEEN_TEXTS = 200_000
PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_000_003_571, 1_402_024_309)


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    out, p = [], 1
    for _ in range(n):
        out.append(p)
        p = p * base % prime
    return np.array(out[::-1], dtype=np.uint64)


class Fingerprinter:
    """Fingerprints of byte strings, chunk by chunk."""

    def __init__(self, chunk_bytes: int = CHUNK_BYTES):
        self.chunk_bytes = chunk_bytes
        # Bytes below 2**8 times powers below 2**31, summed over a chunk, stay below 2**64.
        self.powers = np.stack([_powers(b, p, chunk_bytes) for b, p in zip(BASES, PRIMES)])

    def chunk(self, data: bytes) -> tuple[int, int]:
        """Fingerprint of at most chunk_bytes bytes."""
        x = np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
        sums = (self.powers[:, self.chunk_bytes - len(x):] * x).sum(axis=1) if len(x) else (0, 0)
        return int(sums[0]) % PRIMES[0], int(sums[1]) % PRIMES[1]

    def text(self, data: bytes) -> int:
        """Fingerprint of a whole text as one 62-bit number."""
        n = self.chunk_bytes
        value = (0, 0)
        for i in range(0, len(data), n):
            part = data[i : i + n]
            value = combine(value, self.chunk(part), len(part))
        return value[0] << 31 | value[1]


def combine(left: tuple[int, int], right: tuple[int, int], right_bytes: int) -> tuple[int, int]:
    """Fingerprint of a concatenation from the fingerprints of its two parts."""
    a, b = ((x * pow(base, right_bytes, p) + y) % p for x, y, base, p in zip(left, right, BASES, PRIMES))
    return a, b


def normalised(text: str | None) -> bytes:
    """UTF-8 bytes with every run of ASCII white space replaced by one space."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return b" " if data else b""
    out = b" ".join(words)
    return b" " * data[:1].isspace() + out + b" " * data[-1:].isspace()


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    prints = Fingerprinter()
    for batch in batches:
        rows = [normalised(t) for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                batch["row_key"],
                batch["id"],
                pa.array([prints.text(x) for x in rows], pa.int64()),
                pa.array([len(x) for x in rows], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in rows], pa.string()),
            ],
            ["row_key", "id", "print", "n_bytes", "text_sha256"],
        )


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of all texts; of those with one SHA-256 digest in this task mostly the first only."""
    prints = Fingerprinter()
    seen: set[bytes] = set()
    names = ["print", "n_bytes", "chunk_no", "chunk"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    for batch in batches:
        out: list[tuple[int, int, int, bytes]] = []
        held = 0
        for value in batch["text"]:
            data = normalised(value.as_py())
            digest = hashlib.sha256(data).digest()
            if digest in seen:
                continue
            if len(seen) >= SEEN_TEXTS:
                seen.clear()
            seen.add(digest)
            key = prints.text(data)
            for no, i in enumerate(range(0, len(data), CHUNK_BYTES)):
                out.append((key, len(data), no, data[i : i + CHUNK_BYTES]))
            held += len(data)
            if held > 16 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
                out, held = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Texts are equal when identical after each run of ASCII white space becomes
    one space; null counts as empty.  Of equal texts the row with the smallest
    id stays.  Returns id, keep_id, group_size, kept, text_sha256 and row_key,
    a hash of id and raw text that finds the row again.  Of rows repeated with
    the same id exactly one is kept; null ids sort after all others.
    """
    row_key = F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key")
    texts = docs.select(row_key, F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    prints = materialise(
        texts.mapInArrow(_fingerprints, "row_key long, id long, print long, n_bytes long, text_sha256 string")
    )
    shared = prints.groupBy("print", "n_bytes").count().filter("count > 1").drop("count")
    key = ["print", "n_bytes"]
    # More than one distinct chunk at a position: different texts with one fingerprint.
    mixed = (
        texts.select("text")
        .mapInArrow(_chunks, "print long, n_bytes long, chunk_no long, chunk binary")
        .join(shared, key, "left_semi")
        .groupBy(*key, "chunk_no", "chunk").agg(F.lit(1).alias("one"))
        .groupBy(*key, "chunk_no").count().filter("count > 1")
        .select(*key, F.lit(True).alias("mixed")).distinct()
    )
    classes = prints.join(mixed, key, "left").withColumn(
        "split", F.when(F.col("mixed"), F.col("text_sha256")).otherwise("")
    ).drop("mixed")
    key = [*key, "split"]
    classes = materialise(classes)
    groups = classes.groupBy(*key).agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    repeat = F.row_number().over(Window.partitionBy("id", *key).orderBy("row_key"))
    first = classes.join(groups.filter("group_size > 1"), key, "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return first.select(
        "id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("id").eqNullSafe(keep) & (repeat == 1)).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    groups = materialise(duplicate_groups(docs, id_col, text_col).select("row_key", "kept"))
    kept = groups.filter("kept").select(F.col("row_key").alias("_row_key"))
    keyed = docs.withColumn("_row_key", F.xxhash64(F.col(id_col), F.col(text_col)))
    if groups.groupBy("row_key").count().filter("count > 1").limit(1).count():
        keyed = keyed.dropDuplicates(["_row_key"])
    return keyed.join(kept, "_row_key", "left_semi").drop("_row_key")
