"""Removing lines that repeat, exactly or nearly, anywhere in a collection.

Lines are sets of five-character shingles.  MinHash bands find the lines that
may resemble another, exact Jaccard similarity confirms them, and of each
connected component of similar lines only the first one stays.

Most lines of a collection resemble no other.  So all lines get their band keys
only, with 64 bits that rule out most chance matches.  A second reading of the
texts sketches the lines that are left, and a third one fetches the texts of
those whose sketches agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.similarity import MinHasher, candidate_groups, least_agreement, similar_sets, whole_tasks
from feedwright.llm.storage import materialise

SHINGLE_CHARS = 5
THRESHOLD = 0.8
# A pair of similarity 0.8 shares a band with probability 0.998, one of 0.9 practically always.
BANDS, ROWS = 16, 5
# Characters of the lines whose keys are computed together.
CHUNK_CHARS = 60_000
# Size of the filter for lines whose texts are fetched (8 MB); a fuller one lets more lines through, none is lost.
FILTER_BITS = 1 << 26

# Parts that the keys are dealt into; a task sorts one part after the other.
KEY_PARTS = 4096
# Keys that a task holds before it passes them on.
HELD_KEYS = 1 << 20
# Lines that share a key are compared by 64 bits right away, unless more of them do.
COMPARED_LINES = 16

_OTHER_SPACES = [chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \n"]
_PLACES = np.random.default_rng(12).integers(0, 1 << 63, SHINGLE_CHARS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = np.uint64(29)


def normal_line(line: str) -> str:
    """The line in lower case with single spaces."""
    return " ".join(line.lower().split())


def _shingles(text: str) -> np.ndarray:
    """Hashes of all shingles in order."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    n = len(chars) - SHINGLE_CHARS + 1
    total = np.full(n, SHINGLE_CHARS, np.uint64)
    part = np.empty_like(total)
    for i in range(SHINGLE_CHARS):
        total += np.multiply(chars[i : i + n], _PLACES[i], out=part)
        total ^= np.right_shift(total, _SHIFT, out=part)
    return total


def line_shingles(line: str) -> np.ndarray:
    """Sorted unique hashes of the shingles of a line in normal form.

    A shorter line is one shingle; a blank one has none.
    """
    text = normal_line(line)
    if not text:
        return np.empty(0, np.uint64)
    found = np.sort(_shingles(text.ljust(SHINGLE_CHARS, "\n")))
    return found[np.append(True, found[1:] != found[:-1])]


@lru_cache(maxsize=1)
def _hasher() -> MinHasher:
    return MinHasher(BANDS, ROWS)


def _runs(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of all lines in a row, and the borders between which those of each line lie."""
    # Characters that fill up a short line become part of its one shingle.
    padded = [line.ljust(SHINGLE_CHARS, "\n") for line in lines]
    ends = np.cumsum([len(line) for line in padded])
    starts = np.concatenate([[0], ends[:-1]])
    # Shingles that span two lines lie between the borders of both.
    borders = np.column_stack([starts, ends - SHINGLE_CHARS + 1]).ravel()[:-1]
    return _shingles("".join(padded)), borders


def band_keys(lines: list[str]) -> np.ndarray:
    """Band keys of non-blank lines in normal form, a row for each."""
    return _hasher().keys_of_runs(*_runs(lines)) if lines else np.empty((0, BANDS), np.int64)


def normal_lines(text: str) -> list[str]:
    """All lines of a text in normal form."""
    lines = text.lower().split("\n")
    if "  " in text or any(space in text for space in _OTHER_SPACES):
        return [" ".join(line.split()) for line in lines]
    return [line.strip(" ") for line in lines]


def _line_id(line: str) -> int:
    return xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass")) - (1 << 63)


def _line_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The id of every line of the texts, null for blank ones."""
    for batch in batches:
        ids = [[_line_id(line) if line else None for line in normal_lines(text or "")] for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["row_key"], batch["doc_id"], pa.array(ids, pa.list_(pa.int64()))], ["row_key", "doc_id", "line_ids"]
        )


def _new_lines(batches: Iterator[pa.RecordBatch], wanted: bytes | None = None) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts of non-blank lines when new to the task; with `wanted`, only of those whose bit is set there."""
    seen: set[int] = set()
    new: dict[int, str] = {}
    held = 0
    for batch in batches:
        for text in batch["text"]:
            for line in normal_lines(text.as_py() or ""):
                if not line or (line_id := _line_id(line)) in seen:
                    continue
                if wanted is not None:
                    place = line_id & 8 * len(wanted) - 1
                    if not wanted[place >> 3] >> (place & 7) & 1:
                        continue
                if len(seen) > 500_000:
                    seen.clear()
                seen.add(line_id)
                new[line_id] = line
                held += len(line)
                if held > CHUNK_CHARS:
                    yield list(new), list(new.values())
                    new, held = {}, 0
    if new:
        yield list(new), list(new.values())


def _binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of the values between one cut and the next."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


@lru_cache(maxsize=1)
def _least_agreement() -> int:
    """Fewest equal bits of 64 for lines to be looked at further; the tolerance is low, as every key is one more test."""
    return least_agreement(THRESHOLD, 1e-7)[0]


def _dealt(keys: list[np.ndarray], marks: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
    """A row for each part of the keys: the lower halves of its keys, and the lines that have them with their bits."""
    key = np.concatenate(keys).ravel().view(np.uint64)
    mark, line = (np.repeat(np.concatenate(x), BANDS) for x in (marks, ids))
    part = (key >> np.uint64(32)).astype(np.uint16) % np.uint16(KEY_PARTS)
    order = np.argsort(part, kind="stable")
    there, cuts = np.unique(part[order], return_index=True)
    cuts = np.append(cuts, len(order))
    return pa.RecordBatch.from_arrays(
        [pa.array(there, pa.int64()), *(_binary(x[order], cuts) for x in (key.astype(np.uint32), mark, line))],
        ["task", "keys", "marks", "lines"],
    )


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every band key of every line, many to a row."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for ids, lines in _new_lines(batches):
        held.append((*_hasher().marked_keys_of_runs(*_runs(lines)), np.array(ids, np.int64)))
        if sum(len(ids) for *_, ids in held) * BANDS > HELD_KEYS:
            yield _dealt(*zip(*held))
            held = []
    if held:
        yield _dealt(*zip(*held))


def _repeats(key: np.ndarray) -> np.ndarray:
    """Which of the sorted keys occur more than once."""
    same = key[1:] == key[:-1]
    return (np.append(same, False) | np.append(False, same))[: len(key)]


def _may_resemble(key: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """Which lines, sorted by key, may resemble another one with their key."""
    found = np.zeros(len(key), bool)
    first = np.arange(len(key))
    for step in range(1, COMPARED_LINES + 1):
        first = first[: np.searchsorted(first, len(key) - step)]
        first = first[key[first] == key[first + step]]
        equal = 64 - np.bitwise_count((mark[first] ^ mark[first + step]).view(np.uint64))
        close = first[equal >= _least_agreement()]
        found[close] = found[close + step] = True
    # Where more lines have a key than are compared, all of them stay.
    return found | np.isin(key, key[first])


def _sharing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of lines that may resemble each other, with these lines, from rows sorted by part."""
    for table in whole_tasks(batches):
        task = table["task"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(task)) + 1).tolist(), len(task)]
        for start, end in zip(cuts, cuts[1:]):
            rows = table.slice(start, end - start)
            key, mark, line = (
                np.frombuffer(b"".join(rows[name].to_pylist()), kind)
                for name, kind in (("keys", np.uint32), ("marks", np.int64), ("lines", np.int64))
            )
            order = np.argsort(key)
            # Most keys occur once; only the others are sorted by line.
            order = order[_repeats(key[order])]
            order = order[np.lexsort((line[order], key[order]))]
            key, mark, line = key[order], mark[order], line[order]
            new = np.append(True, (key[1:] != key[:-1]) | (line[1:] != line[:-1]))[: len(key)]
            key, mark, line = key[new], mark[new], line[new]
            close = _may_resemble(key, mark)
            whole = key[close].astype(np.int64) | int(task[start]) << 32
            yield pa.RecordBatch.from_arrays([pa.array(whole), pa.array(line[close])], ["key", "line_id"])


def _filter_of(lines: DataFrame) -> bytes:
    """A bit for the last digits of each line_id; other lines may share it."""
    place = F.col("line_id").bitwiseAND(FILTER_BITS - 1)
    words = (
        lines.select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, int(line_id & 63))").alias("bit"))
        .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    )
    bits = np.zeros(FILTER_BITS // 64, "<i8")
    bits[words["word"].to_numpy(np.int64)] = words["bits"]
    return bits.tobytes()


def _fetched(
    texts: DataFrame, wanted: DataFrame, describe: Callable[[list[str]], dict[str, pa.Array]], schema: str
) -> DataFrame:
    """The wanted lines (line_id) with the columns that `describe` makes of their texts."""
    bits = texts.sparkSession.sparkContext.broadcast(_filter_of(wanted))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, lines in _new_lines(batches, bits.value):
            yield pa.RecordBatch.from_pydict({"line_id": pa.array(ids, pa.int64()), **describe(lines)})

    found = texts.mapInArrow(described, f"line_id long, {schema}")
    fetched = materialise(found.join(wanted, "line_id").dropDuplicates(["line_id"]))
    bits.destroy()
    return fetched


def _sketched(lines: list[str]) -> dict[str, pa.Array]:
    sketches = _hasher().sketches_of_runs(*_runs(lines))
    return {"sketch": pa.array(sketches.tolist(), pa.list_(pa.int64()))}


def _measured(lines: list[str]) -> dict[str, pa.Array]:
    return {"n_elements": pa.array(map(len, lines), pa.int64()), "text": pa.array(lines, pa.string())}


def _similar_lines(texts: DataFrame) -> DataFrame:
    """Component of every line (line_id) that resembles a different one."""
    dealt = texts.mapInArrow(_keys, "task long, keys binary, marks binary, lines binary").repartition("task").sortWithinPartitions("task")
    sharing = dealt.mapInArrow(_sharing, "key long, line_id long")
    wanted = materialise(sharing.groupBy("line_id").agg(F.collect_set("key").alias("keys")))
    sets = _fetched(texts, wanted, _sketched, "sketch array<long>")
    groups = materialise(candidate_groups(sets.withColumnRenamed("line_id", "id"), THRESHOLD).withColumnRenamed("id", "line_id"))
    members = _fetched(texts, groups, _measured, "n_elements long, text string").withColumnRenamed("line_id", "id")
    _, components = similar_sets(
        members.withColumn("copies", F.lit(1).cast("long")), line_shingles, THRESHOLD, set_ids=False
    )
    return components.withColumnRenamed("node", "line_id")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to remove, as row_key (hash of doc_id and text) and line_no (from 0).

    All similar lines but the first in order of doc_id and line_no are listed.
    Blank lines are never listed; null texts have no lines to remove.  Rows
    repeated with one id and text share their fate, so the first of their lines
    stay in each.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long"), "text")
    similar = _similar_lines(texts.select("text"))
    ids = materialise(texts.mapInArrow(_line_ids, "row_key long, doc_id long, line_ids array<long>"))
    lines = ids.select("row_key", "doc_id", F.posexplode("line_ids").alias("line_no", "line_id")).filter("line_id is not null")
    place = F.struct("doc_id", "row_key", "line_no")
    # A line that resembles no other is a component of its own.
    several = materialise(
        lines.groupBy("line_id").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .join(similar, "line_id", "left").filter("component is not null or last <> first")
        .withColumn("component", F.coalesce("component", "line_id"))
    )
    kept = several.groupBy("component").agg(F.min("first").alias("kept"))
    repeated = several.join(kept, "component").filter("last <> kept").select("line_id", "kept")
    return (
        lines.select("line_id", "row_key", "line_no").join(repeated, "line_id")
        .filter((F.col("row_key") != F.col("kept.row_key")) | (F.col("line_no") != F.col("kept.line_no")))
        .select("row_key", "line_no")
    )


def _without_lines(texts: pd.Series, removed: pd.Series) -> pd.Series:
    out = []
    for text, gone in zip(texts, removed):
        if gone is not None and text is not None:
            gone = set(gone.tolist())
            text = "\n".join(line for no, line in enumerate(text.split("\n")) if no not in gone)
        out.append(text)
    return pd.Series(out, dtype=object)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with repeated lines removed from `text`, and `removed`, how many were."""
    removed = repeated_lines(docs).groupBy(F.col("row_key").alias("_row_key")).agg(F.collect_set("line_no").alias("_removed"))
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "removed")]
    without_lines = F.pandas_udf(_without_lines, "string")
    return (
        docs.withColumn("_row_key", F.xxhash64("doc_id", "text")).join(removed, "_row_key", "left")
        .select(
            *columns, without_lines("text", "_removed").alias("text"),
            F.coalesce(F.array_size("_removed"), F.lit(0)).alias("removed"),
        )
    )
