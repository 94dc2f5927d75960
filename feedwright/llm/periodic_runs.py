"""Periodic runs of words: passages that repeat themselves back to back.

A run is a stretch of words that equals itself shifted by some period, at least
twice as long as that period, and not extendable.  Periods are handled by
octave: those from P to 2P-1 together, on overlapping tiles of a document that
are long enough for them.  Every run with such a period crosses a multiple of P
in a way that both sides can be read off there: the Z-function of the words
from that boundary on says how far they agree with themselves one period later,
the Z-function of the words before it says how far they agree backwards.  So a
tile costs time in proportion to its words for each octave.

Tiles are solved independently.  A document that fits one tile is solved and
shortened where it is read.  Tiles of longer ones are spread over the cluster;
their fragments of runs are shuffled by document and period and stitched where
they overlap.

Words are compared by 64-bit hashes of stretches of random numbers, one for
each different word, so false matches are not expected in any real collection.
Only a text made against it, like a Thue-Morse sequence of two words and some
thousand words in length, could mislead it.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedwright.llm.rows import slices

TILE_WORDS = 1 << 16
MIN_WORDS = 12
FRAGMENTS = "key string, period long, start long, end long"
RUNS = "array<struct<start:long,length:long,period:long>>"

# An odd multiplier and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _random_numbers(ids: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit number for each id, always the same."""
    x = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(4)
def _least_factors(limit: int) -> np.ndarray:
    """The least prime factor of every number up to limit."""
    least = np.arange(limit + 1)
    for p in range(2, math.isqrt(limit) + 1):
        if least[p] == p:
            multiples = np.arange(p * p, limit + 1, p)
            least[multiples[least[multiples] == multiples]] = p
    return least


class Stretches:
    """Comparing stretches of one long sequence by their hashes, many pairs at once."""

    def __init__(self, ids: np.ndarray):
        self.n = len(ids)
        powers, self.inverses = (
            np.cumprod(np.r_[np.ones(1, np.uint64), np.full(self.n, x, np.uint64)]) for x in (BASE, INVERSE)
        )
        self.sums = np.r_[np.zeros(1, np.uint64), np.cumsum(_random_numbers(ids) * powers[:-1])]

    def hashes(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.inverses[start]

    def all_hashes(self, end: int, length: int) -> np.ndarray:
        """Hashes of all stretches of one length that end by `end`."""
        return (self.sums[length : end + 1] - self.sums[: end + 1 - length]) * self.inverses[: end + 1 - length]

    def agreement(self, a: np.ndarray, b: np.ndarray, longest: int, backwards: bool = False) -> np.ndarray:
        """How many words from places a on equal those from b on (or before them), for a < b."""
        found = np.zeros(len(a), np.int64)
        for bit in reversed(range(longest.bit_length())):
            step = 1 << bit
            if backwards:
                x, y = a - found - step, b - found - step
                inside = x >= 0
            else:
                x, y = a + found, b + found
                inside = y + step <= self.n
            x, y = np.where(inside, x, 0), np.where(inside, y, 0)
            size = np.where(inside, step, 0)
            found += step * (inside & (self.hashes(x, size) == self.hashes(y, size)))
        return found


def _octave(words: Stretches, period: int, end: int, longest: int, min_words: int) -> np.ndarray:
    """Start, end and period of the runs before `end` with a period from `period` to twice that.

    Where a run of period q crosses boundary c, the words from c and from c + q
    on agree for r words, and those before them for l words, with l + r as long
    as the run without its last period.  So r or l is at least half of it, which
    one comparison of hashes for each boundary and period shows.
    """
    periods = np.arange(period, 2 * period)
    half = (int(np.maximum(periods, min_words - periods).min()) + 1) // 2
    after = words.all_hashes(end, half)
    n_boundaries = -(-end // period)
    hits = np.zeros((n_boundaries, period), bool)
    for shift in (0, half):
        placed = np.zeros((n_boundaries + 1) * period, np.uint64)
        room = min(len(after), len(placed) - shift)
        placed[shift : shift + room] = after[:room]
        hits |= placed[: n_boundaries * period : period, None] == placed[period:].reshape(n_boundaries, period)
    row, column = np.nonzero(hits)
    c, q = row * period, column + period
    # A run is found at every boundary it crosses, and the first of them is enough.
    again = np.nonzero((row > 0) & hits[row - 1, column] & (c + q < end))[0]
    before = c[again] - period
    again = again[words.hashes(before, period) == words.hashes(before + q[again], period)]
    first = c + q < end
    first[again] = False
    c, q = c[first], q[first]
    right = words.agreement(c, c + q, longest)
    left = words.agreement(c, c + q, longest, backwards=True)
    run = left + right >= np.maximum(q, min_words - q)
    runs = np.stack([c - left, c + q + right, q], 1)[run]
    return runs[_smallest_period(words, *runs.T)]


def _smallest_period(words: Stretches, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether no part of the period is a period too; such a part always divides it."""
    smallest = np.ones(len(period), bool)
    if not len(period):
        return smallest
    least = _least_factors(1 << int(period.max()).bit_length())
    rest = period.copy()
    while (rest > 1).any():
        factor = least[rest]
        part = np.where(rest > 1, period // factor, 0)
        length = np.where(part > 0, end - start - part, 0)
        smallest &= (part == 0) | (words.hashes(start, length) != words.hashes(start + part, length))
        rest = np.where(rest > 1, rest // factor, 1)
    return smallest


def solve_tiles(
    tiles: list[np.ndarray], periods: tuple[int, int] = (1, 1 << 62), min_words: int = MIN_WORDS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs within tiles of word ids, for octaves that begin in the given range of periods.

    Yields the tiles' numbers and an array of start, end and period, octave by
    octave.  Tiles are laid end to end, longest first, each followed by an id of
    its own that no run can hold, so each octave works on those long enough.
    """
    order = sorted(range(len(tiles)), key=lambda i: -len(tiles[i]))
    sizes = np.array([len(tiles[i]) for i in order], np.int64)
    if not len(sizes) or not sizes[0]:
        return
    own = max(int(t.max()) for t in tiles if len(t)) + 1
    words = Stretches(np.concatenate([part for k, i in enumerate(order) for part in (tiles[i], [own + k])]))
    starts = np.concatenate(([0], np.cumsum(sizes + 1)))
    period = periods[0]
    while period < periods[1]:
        fitting = int((sizes >= max(2 * period, min_words)).sum())
        if not fitting:
            return
        runs = _octave(words, period, int(starts[fitting]), int(sizes[0]), min_words)
        place = np.searchsorted(starts, runs[:, 0], "right") - 1
        runs[:, :2] -= starts[place][:, None]
        yield np.array(order)[place], runs
        period *= 2


def _words(texts: pa.Array) -> pa.ListArray:
    """Each text's words, which ASCII white space parts; a text without words has one empty word."""
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))


def _word_ids(words: pa.ListArray) -> list[np.ndarray]:
    """Each text's words as numbers, equal for equal words."""
    ids = words.flatten().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    return np.split(ids, np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))[:-1])


def _collapsed(words: pa.ListArray, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Each text's words joined by one space, without those from start to end of the numbered texts."""
    if len(text):
        bounds = np.r_[0, np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))]
        cuts = np.zeros(bounds[-1] + 1, np.int32)
        np.add.at(cuts, bounds[text] + start, 1)
        np.subtract.at(cuts, bounds[text] + end, 1)
        kept = np.cumsum(cuts[:-1]) == 0
        offsets = np.r_[0, np.cumsum(kept)][bounds]
        words = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.flatten().filter(pa.array(kept)))
    return pc.binary_join(words, " ")


def _solve_documents(min_words: int):
    """Runs and collapsed texts of the documents that are one tile for every octave."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                part = part.filter(part["one_tile"])
                words = _words(part["text"])
                found = [np.column_stack(x) for x in solve_tiles(_word_ids(words), min_words=min_words)]
                runs = np.concatenate([np.empty((0, 4), np.int64), *found])
                text, start, end, period = runs[np.lexsort(runs.T[[3, 2, 1, 0]])].T
                n_runs = np.bincount(text, minlength=len(part))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.r_[0, np.cumsum(n_runs)], pa.int32()),
                    pa.StructArray.from_arrays([pa.array(x) for x in (start, end - start, period)], ["start", "length", "period"]),
                    mask=pa.array(n_runs == 0),
                )
                yield pa.RecordBatch.from_arrays(
                    [part["id"], lists, _collapsed(words, text, start + period, end)], ["id", "runs", "collapsed"]
                )

    return solve


def _with_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pc.is_valid(batch["text"]))


def tile_spans(n_words: int, tile_words: int) -> Iterator[tuple[int, int, int, int]]:
    """First period, end of periods, start and end of every tile of a document.

    Octaves of short periods share tiles; longer ones have tiles of 16 times
    their period.  Tiles overlap by a quarter, which holds two of any period.
    """
    first, end = 1, tile_words // 8
    while 2 * first <= n_words:
        size = max(tile_words, 8 * end)
        for start in range(0, max(n_words - size // 4, 1), size - size // 4):
            yield first, end, start, min(start + size, n_words)
        first, end = end, 2 * end


def _cut_tiles(tile_words: int):
    """Tiles of long documents, to be spread over the cluster."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                ids = _word_ids(_words(part["text"]))[0]
                for first, end, start, stop in tile_spans(len(ids), tile_words):
                    yield pa.RecordBatch.from_pylist(
                        [{"key": part["key"][0].as_py(), "first": first, "last": end, "start": start,
                          "ids": ids[start:stop].astype("<i4").tobytes()}],
                        pa.schema({"key": pa.string(), "first": pa.int64(), "last": pa.int64(), "start": pa.int64(), "ids": pa.binary()}),
                    )

    return cut


def _solve_tiles(min_words: int):
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in slices(batch, 1):
                row = tile.to_pylist()[0]
                for _, runs in solve_tiles([np.frombuffer(row["ids"], "<i4")], (row["first"], row["last"]), min_words):
                    start, end, period = runs.T
                    columns = [pa.array(x) for x in (period, start + row["start"], end + row["start"])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(row["key"], len(runs)), *columns], ["key", "period", "start", "end"]
                    )

    return solve


def stitched(fragments: DataFrame) -> DataFrame:
    """Whole runs from fragments: two with one period that share a period of words are one run."""
    by_start = Window.partitionBy("key", "period").orderBy("start", "end")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") + F.col("period") > before, F.lit(True)).cast("int")
    return (
        fragments.withColumn("begins", begins)
        .withColumn("run", F.sum("begins").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("key", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("key", "start", (F.col("end") - F.col("start")).alias("length"), "period")
    )


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 1):
            runs = part["runs"].flatten()
            start, length, period = (runs.field(x).to_numpy() for x in ("start", "length", "period"))
            short = _collapsed(_words(part["text"]), np.zeros(len(runs), np.int64), start + period, start + length)
            yield pa.RecordBatch.from_arrays([part["id"], part["runs"], short], ["id", "runs", "collapsed"])


def periodic_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_words: int = MIN_WORDS, tile_words: int = TILE_WORDS,
) -> DataFrame:
    """One row per document: id, runs, and its text with every run cut to one period.

    Words are what ASCII white space parts.  A run is a longest stretch of at
    least min_words words and two periods, named by its smallest period; runs
    may overlap.  `runs` holds start, length and period in words, by start, then
    period, and is null where there is none, as for null and empty texts.
    `collapsed` joins the words left by one space.  Rows that repeat an id, and
    null ids, each get their own result.  Other columns of docs are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType([texts.schema["id"], *StructType.fromDDL(f"runs {RUNS}, collapsed string")])
    # A text of at most 2n bytes has at most n words.  Each path blanks the other's
    # texts: Spark would push a filter on their length below the columns they are
    # computed from, and compute them again for it.
    one_tile = F.coalesce(F.octet_length("text") <= 2 * tile_words, F.lit(True))
    short = (
        texts.select("id", F.when(one_tile, F.col("text")).alias("text"), one_tile.alias("one_tile"))
        .mapInArrow(_solve_documents(min_words), schema)
    )
    # Runs depend on the text alone, so rows that share id and text may share them.
    long = (
        texts.select("id", F.when(~one_tile, F.col("text")).alias("text")).mapInArrow(_with_text, texts.schema)
        .withColumn("key", F.md5(F.concat_ws("\0", F.col("id").cast("string"), "text"))).repartition("key")
    )
    tiles = (
        long.mapInArrow(_cut_tiles(tile_words), "key string, first long, last long, start long, ids binary")
        .repartition("key", "first", "start")
    )
    runs = (
        stitched(tiles.mapInArrow(_solve_tiles(min_words), FRAGMENTS))
        .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    )
    return short.union(long.join(runs, "key", "left").select("id", "text", "runs").mapInArrow(_collapse, schema))
