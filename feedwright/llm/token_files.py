"""Token-id files with bit-plane shuffled, compressed chunks.

A file holds the ids of many documents in order.  Ids are cut into chunks of
fixed size; each chunk is stored as byte planes (all lowest bytes, then all
second bytes, ...) that are compressed on their own, since the high planes of
ids are far more regular than the low ones.  A sparse plane is further split
into bit planes.  A footer lists the place of every plane and the documents.

Layout: MAGIC, planes, document table, index (JSON), length of the index as
eight bytes, MAGIC.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedwright.llm.rows import slices

MAGIC = b"TOKPLN01"
CHUNK_IDS = 1 << 16
END_ID = 0


def planes(ids: np.ndarray) -> list[bytes]:
    """Byte planes of 32-bit ids, lowest byte first; trailing all-zero planes are left out."""
    columns = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    while len(columns) and not columns[-1].any():
        columns = columns[:-1]
    return [c.tobytes() for c in columns]


def bit_planes(plane: bytes) -> bytes:
    """The eight bit planes of a byte plane, one after the other."""
    bits = np.unpackbits(np.frombuffer(plane, np.uint8).reshape(-1, 1), axis=1)
    return np.packbits(bits.T, axis=1).tobytes()


def from_bit_planes(data: bytes, n: int) -> bytes:
    """The byte plane of n bytes whose bit planes are given."""
    bits = np.unpackbits(np.frombuffer(data, np.uint8).reshape(8, -1), axis=1)[:, :n]
    return np.packbits(bits.T, axis=1).tobytes()


class TokenFileWriter:
    """Writes ids chunk by chunk; holds one chunk and the document table."""

    def __init__(self, out, chunk_ids: int = CHUNK_IDS):
        self.out, self.chunk_ids = out, chunk_ids
        self.compress = zstandard.ZstdCompressor(level=1).compress
        self.place = out.write(MAGIC)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = 0
        self.docs: list[int | None] = []
        self.sizes: list[int] = []
        self.chunks: list[dict] = []

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        self.docs.append(doc)
        self.sizes.append(len(ids))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        if self.n_waiting >= self.chunk_ids:
            self._flush(self.n_waiting - self.n_waiting % self.chunk_ids)

    def _flush(self, n: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, np.uint32)
        for i in range(0, n, self.chunk_ids):
            chunk = ids[i : min(i + self.chunk_ids, n)]
            stored = []
            for plane in planes(chunk):
                data, bits = self.compress(plane), False
                if len(data) < len(plane) // 4:
                    other = self.compress(bit_planes(plane))
                    if len(other) < len(data):
                        data, bits = other, True
                stored.append({"at": self._put(data), "size": len(data), "bits": bits})
            self.chunks.append({"n": len(chunk), "planes": stored})
        self.waiting, self.n_waiting = [ids[n:]], len(ids) - n

    def _put(self, data: bytes) -> int:
        at = self.place
        self.out.write(data)
        self.place += len(data)
        return at

    def close(self) -> None:
        self._flush(self.n_waiting)
        table = self.compress(json.dumps([self.docs, self.sizes]).encode())
        docs = {"at": self._put(table), "size": len(table)}
        index = json.dumps({"n_ids": self.n_ids, "docs": docs, "chunks": self.chunks}).encode()
        self._put(index + len(index).to_bytes(8, "little") + MAGIC)
        self.out.close()


def read_token_file(source) -> Iterator[tuple[int | None, np.ndarray]]:
    """(document, ids) in the order written, holding one chunk and one document at a time."""
    expand = zstandard.ZstdDecompressor().decompress
    end = source.size()

    def part(at: int, size: int) -> bytes:
        source.seek(at)
        return source.read(size)

    tail = part(end - 16, 16)
    if tail[8:] != MAGIC:
        raise ValueError("not a token file, or cut off")
    length = int.from_bytes(tail[:8], "little")
    index = json.loads(part(end - 16 - length, length))
    docs, sizes = json.loads(expand(part(index["docs"]["at"], index["docs"]["size"])))
    chunks = iter(index["chunks"])
    held = np.empty(0, np.uint32)
    for doc, size in zip(docs, sizes):
        parts, missing = [], size
        while missing > len(held):
            parts.append(held)
            missing -= len(held)
            chunk = next(chunks)
            columns = np.zeros((4, chunk["n"]), np.uint8)
            for column, plane in zip(columns, chunk["planes"]):
                data = expand(part(plane["at"], plane["size"]))
                column[:] = np.frombuffer(from_bit_planes(data, chunk["n"]) if plane["bits"] else data, np.uint8)
            held = np.ascontiguousarray(columns.T).view("<u4").ravel()
        yield doc, np.concatenate([*parts, held[:missing]])
        held = held[missing:]


# Splits a text before byte pairs are merged, as byte-level tokenizers do by default.
BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _token_bytes(token: str) -> bytes:
    """The bytes of a token of a byte-level vocabulary, where printable Latin-1 characters stand for
    themselves and the characters from U+0100 on for all other bytes in order."""
    return bytes(_BYTES[c] for c in token)


_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {chr(b): b for b in _PLAIN} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*_PLAIN}))}


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str) -> Callable[[str], np.ndarray]:
    """Ids of a text by a tokenizer's JSON; one encoder for each Python worker.

    Byte-level vocabularies numbered in the order of their merges need no list of
    merges.  An encoder that works on ranks gives the same ids for them in a
    sixth of the time.
    """
    library, parts = Tokenizer.from_str(tokenizer), json.loads(tokenizer)
    model, added = parts["model"], {t["content"]: t["id"] for t in parts["added_tokens"]}
    merges = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model.get("merges", ())]
    plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if (
        parts["normalizer"] is None
        and plain.items() <= (parts["pre_tokenizer"] or {}).items()
        and not any(model[k] for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"])
        and [model["vocab"][m] for m in merges] == list(range(256, 256 + len(merges)))
    ):
        ranks = {_token_bytes(t): i for t, i in model["vocab"].items() if t not in added}
        fast = tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens=added)
        return lambda text: fast.encode_to_numpy(text, allowed_special="all")
    return lambda text: np.array(library.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


def _storage_uri(spark: SparkSession, folder: str) -> str:
    """The folder's full address on the storage that Spark itself would use for it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    full = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", full))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode texts and write their ids, document after document, in ascending id order.

    `tokenizer` is the tokenizer's JSON.  Each document ends with END_ID; null
    and empty texts have that id only.  Special tokens written out in a text get
    their own ids, as the library does by default.  Null document ids come first,
    and rows that repeat an id are ordered by text.  `folder` gets one file for
    each range of ids and a table `files` that lists those of the tasks that
    succeeded, so what a lost executor left is never read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    target = _storage_uri(docs.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(shared.value)
        writer, name = None, ""
        for batch in batches:
            for rows in slices(batch):
                if writer is None:
                    store, path = pafs.FileSystem.from_uri(target)
                    store.create_dir(path, recursive=True)
                    name = f"ids-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.tokens"
                    writer = TokenFileWriter(store.open_output_stream(f"{path}/{name}"))
                for doc, text in zip(rows["id"].to_pylist(), rows["text"].to_pylist()):
                    writer.add(doc, np.append(encode(text or ""), np.uint32(END_ID)))
        if writer is not None:
            writer.close()
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "n_ids": writer.n_ids}])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(write, "part long, file string, n_ids long").write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the token files: `doc_id`, `start` (ids before it in the whole
    collection), `n_tokens` and `ids` (little-endian unsigned 32-bit integers)."""
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    target = _storage_uri(spark, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pafs.FileSystem.from_uri(target)
        for batch in batches:
            for row in batch.to_pylist():
                start, out, held = row["start"], [], 0
                with store.open_input_file(f"{path}/{row['file']}") as source:
                    for doc, ids in read_token_file(source):
                        out.append({"doc_id": doc, "start": start, "n_tokens": len(ids), "ids": ids.tobytes()})
                        start += len(ids)
                        held += len(ids)
                        if held > 1 << 20:
                            yield pa.RecordBatch.from_pylist(out, DOCUMENTS)
                            out, held = [], 0
                if out:
                    yield pa.RecordBatch.from_pylist(out, DOCUMENTS)

    spread = files.select("file", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
