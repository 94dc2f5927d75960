"""Pairs of similar sets, without listing the pairs of a large group.

A set is known by a 64-bit id and described by MinHash values: bands of them
find candidates, and one bit of each of a further 256 makes a sketch.  The
steps are

1. `candidate_groups`: sets that share a band are compared by their sketches,
   and those that may be similar enough are connected into groups;
2. `similar_sets`: within a group, the sets themselves are compared exactly.

A large band or group is cut into blocks, and every pair of blocks is a task
of bounded size.  Tasks return the links of each set as a count and a few edges
that connect what is similar, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.components import connected_components
from feedwright.llm.storage import materialise

SKETCH_WORDS = 4
BLOCK_ROWS = 512
# Elements of all sets in a block.
BLOCK_ELEMENTS = 200_000
# Tasks of so few rows are compared together, so many rows at once.
SMALL_ROWS, BUNDLE_ROWS = 16, 128


def set_id(elements: np.ndarray) -> int:
    """A 64-bit id of a set given as sorted unique 64-bit hashes."""
    weights = elements * np.uint64(0x9E3779B97F4A7C15) ^ elements >> np.uint64(29)
    mixed = weights * (weights | np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    total = int((mixed ^ mixed >> np.uint64(32)).sum(dtype=np.uint64)) * 0x2545F4914F6CDD1D + len(elements)
    return (total & (1 << 64) - 1) - (1 << 63)


class MinHasher:
    """Band keys and sketches of sets of 64-bit hashes."""

    def __init__(self, bands: int, rows: int, seed: int = 1):
        random = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        n = bands * rows + 64 * SKETCH_WORDS
        self.factors = random.integers(0, 1 << 32, n, dtype=np.uint32) | np.uint32(1)
        self.mix = random.integers(0, 1 << 63, (bands, rows), dtype=np.uint64) | np.uint64(1)

    def minima(self, elements: np.ndarray) -> np.ndarray:
        """Smallest hash value of the set under each function."""
        low = (elements ^ elements >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factors), 0xFFFFFFFF, np.uint32)
        for i in range(0, len(low), 256):
            np.minimum(least, (low[i : i + 256, None] * self.factors).min(axis=0), out=least)
        return least

    def describe(self, elements: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(band keys, sketch) of a non-empty set."""
        least = self.minima(elements)[None]
        return self._band_keys(least[:, : self.bands * self.rows])[0], self._sketches(least[:, self.bands * self.rows :])[0]

    def keys_of_runs(self, elements: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Band keys of many sets at once, a row for each.

        Set k has the elements from borders[2k] up to borders[2k + 1], in any
        order and with repeats; the last set ends with the elements.
        """
        return self._band_keys(self._minima_of_runs(elements, borders, self.factors[: self.bands * self.rows]))

    def marked_keys_of_runs(self, elements: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Band keys as `keys_of_runs` gives them, and a sketch of 64 bits from the same values."""
        least = self._minima_of_runs(elements, borders, self.factors[: self.bands * self.rows])
        return self._band_keys(least), self._sketches(least[:, :64])[:, 0]

    def sketches_of_runs(self, elements: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Sketches of many sets at once, given as for their keys."""
        return self._sketches(self._minima_of_runs(elements, borders, self.factors[self.bands * self.rows :]))

    def _minima_of_runs(self, elements: np.ndarray, borders: np.ndarray, factors: np.ndarray) -> np.ndarray:
        low = (elements ^ elements >> np.uint64(32)).astype(np.uint32)
        starts, ends = borders[::2], np.append(borders[1::2], len(elements))
        # What lies between two sets is left out once, not skipped for every function.
        change = np.zeros(len(elements) + 1, np.int8)
        change[starts] += 1
        change[ends] -= 1
        low = low[np.cumsum(change[:-1], dtype=np.int8).view(bool)]
        firsts = np.cumsum(ends - starts) - (ends - starts)
        least = np.empty((len(factors), len(starts)), np.uint32)
        product = np.empty_like(low)
        for factor, row in zip(factors, least):
            np.multiply(low, factor, out=product)
            np.minimum.reduceat(product, firsts, out=row)
        return np.ascontiguousarray(least.T)

    def _sketches(self, least: np.ndarray) -> np.ndarray:
        return np.packbits((least >> np.uint32(7) & 1).astype(np.uint8), axis=1).view(np.int64)

    def _band_keys(self, least: np.ndarray) -> np.ndarray:
        banded = least.reshape(-1, self.bands, self.rows).astype(np.uint64)
        keys = (banded * self.mix).sum(axis=2, dtype=np.uint64)
        keys = (keys ^ keys >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + np.arange(self.bands, dtype=np.uint64)
        return keys.view(np.int64)


def least_agreement(threshold: float, tolerance: float) -> list[int]:
    """Fewest equal bits after 64, 128, ... compared ones that keep a pair.

    A bit agrees with probability (1 + J) / 2.  With J uniform beforehand, the
    pair is dropped once the posterior probability of J >= threshold is below
    the tolerance.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    agree = np.log((1 + grid) / 2), np.log((1 - grid) / 2)
    limits = []
    for n in range(64, 64 * SKETCH_WORDS + 1, 64):
        for k in range(n + 1):
            likelihood = k * agree[0] + (n - k) * agree[1]
            weight = np.exp(likelihood - likelihood.max())
            if weight[grid >= threshold].sum() >= tolerance * weight.sum():
                limits.append(k)
                break
    return limits


def plausible(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, limits: list[int]) -> np.ndarray:
    """Places in i, j of the pairs that survive the comparison of sketches, 64 bits at a time."""
    alive = np.arange(len(i))
    equal = np.zeros(len(i), np.int64)
    for word, limit in enumerate(limits):
        equal = equal + 64 - np.bitwise_count((a[i[alive], word] ^ b[j[alive], word]).view(np.uint64))
        keep = equal >= limit
        alive, equal = alive[keep], equal[keep]
    return alive


def spanning_edges(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each of n nodes the smallest node that the pairs (i, j) connect it to."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        np.minimum.at(new, label[i], least)
        np.minimum.at(new, label[j], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def in_block_pairs(rows: DataFrame, group: list[str], blocks: Column, member: str) -> DataFrame:
    """Copy each row to every pair of blocks its own block takes part in.

    Adds `task`, a hash of the group and the pair, and `side`: 0 for rows of
    the first block, 1 for the second.  Pairs are formed between the sides, and
    within side 0 where there is no side 1.
    """
    numbered = rows.withColumn("_n", F.greatest(blocks.cast("int"), F.lit(1))).withColumn(
        "_own", F.pmod(F.xxhash64(F.lit(5), F.col(member)), F.col("_n")).cast("int")
    )
    other = numbered.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    return other.select(
        *rows.columns,
        F.xxhash64(*group, F.least("_own", "_other"), F.greatest("_own", "_other")).alias("task"),
        (F.col("_own") > F.col("_other")).cast("int").alias("side"),
        (F.col("_own") != F.col("_other")).alias("apart"),
    )


def whole_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that hold all rows of their tasks, from batches sorted by task."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        task = batch["task"].to_numpy()
        cut = int(np.searchsorted(task, task[-1]))
        if held and (cut or held[-1]["task"][-1].as_py() != task[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _candidate_edges(limits: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tasks(batches):
            task, side, ids = (table[c].to_numpy() for c in ("task", "side", "id"))
            apart = table["apart"].to_numpy()
            sketch = np.column_stack([table[f"s{i}"].to_numpy() for i in range(SKETCH_WORDS)])
            pairs: list[tuple[np.ndarray, np.ndarray]] = []
            held, step = 0, 1
            first = np.arange(len(task) - 1)
            while len(first):
                first = first[first + step < len(task)]
                first = first[task[first] == task[first + step]]
                fit = first[~apart[first] | (side[first] != side[first + step])]
                kept = fit[plausible(sketch, sketch, fit, fit + step, limits)]
                pairs.append((kept, kept + step))
                held += len(kept)
                step += 1
                if held > 1_000_000 or not len(first):
                    i, j = (np.concatenate(x) for x in zip(*pairs))
                    root = spanning_edges(i, j, len(task))
                    moved = np.flatnonzero(root != np.arange(len(task)))
                    yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])
                    pairs, held = [], 0

    return run


def candidate_groups(sets: DataFrame, threshold: float, tolerance: float = 1e-4) -> DataFrame:
    """Groups within which all similar sets lie: id and component.

    `sets` has a unique `id`, `keys` (band keys) and `sketch`.  Sets without
    any candidate are left out.
    """
    words = [F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH_WORDS)]
    banded = sets.select(F.explode("keys").alias("key"), "id", *words)
    large = materialise(banded.groupBy("key").count().filter(f"count > {BLOCK_ROWS}"))
    # The bound holds for the count, so the broadcast stays below 16 MB.
    few = large.count() <= 500_000
    counted = banded.join(F.broadcast(large) if few else large, "key", "left")
    tasks = in_block_pairs(counted, ["key"], F.ceil(F.coalesce("count", F.lit(1)) / BLOCK_ROWS), "id")
    ordered = tasks.select("task", "side", "apart", "id", *[f"s{i}" for i in range(SKETCH_WORDS)]).repartition("task")
    edges = ordered.sortWithinPartitions("task").mapInArrow(
        _candidate_edges(least_agreement(threshold, tolerance)), "a long, b long"
    )
    return connected_components(edges).select(F.col("node").alias("id"), "component")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    n = len(sets)
    shared = np.zeros((n, n))
    values, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    # Elements of one set only add nothing off the diagonal.
    common = np.cumsum(count > 1) - 1
    keep = count[place] > 1
    owner, place = owner[keep], common[place[keep]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    width = 4096
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, width):
        low, high = np.searchsorted(place, [start, start + width])
        table = np.zeros((n, width), np.float32)
        table[owner[low:high], place[low:high] - start] = 1
        shared += table @ table.T
    return shared


def _shared_in_small_tasks(sets: list[np.ndarray], task: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of sets i < j of one task; others count as disjoint."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    # Elements of different tasks differ by the task's hash.
    values = np.concatenate(sets) + task.view(np.uint64)[owner] * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    shared = np.zeros(n * n, np.int64)
    first, step = np.arange(len(values) - 1), 1
    while len(first):
        first = first[: np.searchsorted(first, len(values) - step)]
        first = first[values[first] == values[first + step]]
        shared += np.bincount(owner[first] * n + owner[first + step], minlength=n * n)
        step += 1
    return shared.reshape(n, n) * (task[:, None] == task)


def _bundles(task: np.ndarray) -> Iterator[tuple[int, int, bool]]:
    """Start and end of tasks in a row that are compared at once, and whether they are small ones."""
    cuts = [0, *(np.flatnonzero(np.diff(task)) + 1).tolist(), len(task)]
    begin = 0
    for start, end in zip(cuts, cuts[1:]):
        large = end - start > SMALL_ROWS
        if begin < start and (large or end - begin > BUNDLE_ROWS):
            yield begin, start, True
            begin = start
        if large:
            yield start, end, False
            begin = end
    if begin < len(task):
        yield begin, len(task), True


def _exact_links(elements_of: Callable[[str], np.ndarray], threshold: float, set_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tasks(batches):
            out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for start, end, small in _bundles(table["task"].to_numpy()):
                part = table.slice(start, end - start)
                task, ids, side, copies, apart = (part[c].to_numpy() for c in ("task", "id", "side", "copies", "apart"))
                sets = [elements_of(t) for t in part["text"].to_pylist()]
                # A repeated row id may have brought another text along, or the same one twice.
                right = np.flatnonzero([len(s) > 0 and (not set_ids or set_id(s) == i) for s, i in zip(sets, ids)])
                right = right[np.lexsort((ids[right], task[right]))]
                again = (np.diff(ids[right]) == 0) & (np.diff(task[right]) == 0)
                right = right[np.append(True, ~again)[: len(right)]]
                if len(right) < 2:
                    continue
                sets = [sets[k] for k in right]
                task, ids, side, copies, apart = (x[right] for x in (task, ids, side, copies, apart))
                size = np.array([len(s) for s in sets])
                shared = _shared_in_small_tasks(sets, task) if small else np.triu(overlaps(sets), 1)
                i, j = np.nonzero(shared)
                linked = shared[i, j] >= threshold * (size[i] + size[j] - shared[i, j]) - 1e-9
                linked &= ~apart[i] | (side[i] != side[j])
                i, j = i[linked], j[linked]
                if len(i):
                    root = spanning_edges(i, j, len(ids))
                    links = np.zeros(len(ids), np.int64)
                    np.add.at(links, i, copies[j])
                    np.add.at(links, j, copies[i])
                    some = np.unique(np.concatenate([i, j]))
                    out.append((ids[some], ids[root[some]], links[some]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["a", "b", "links"])

    return run


def similar_sets(
    members: DataFrame,
    elements_of: Callable[[str], np.ndarray],
    threshold: float,
    set_ids: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Exact links within candidate groups.

    `members` has component, id, copies (how often the set occurs), n_elements
    and text, from which `elements_of` makes the set again.  With `set_ids`, ids
    are those of `set_id`, and texts that do not fit theirs are skipped.  Returns the links
    of each set (id, links: copies of similar other sets) and the components
    that similar sets form (node, component).
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("_rows"), F.sum("n_elements").alias("_elements"))
    blocks = F.ceil(F.greatest(F.col("_rows") / BLOCK_ROWS, F.col("_elements") / BLOCK_ELEMENTS))
    tasks = in_block_pairs(members.join(sizes, "component"), ["component"], blocks, "id")
    ordered = tasks.select("task", "side", "apart", "id", "copies", "text").repartition("task").sortWithinPartitions("task")
    links = materialise(ordered.mapInArrow(_exact_links(elements_of, threshold, set_ids), "a long, b long, links long"))
    return links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links")), connected_components(links)
