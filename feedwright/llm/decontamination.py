"""Finding benchmark passages in training documents with a suffix automaton.

A generalised suffix automaton holds every passage of the test items as a path
of words.  Reading a document word by word, the automaton keeps the longest
passage ending at the current word that also occurs in some item.  Whenever
that length reaches the window, the words of the window are hit.  The cost is
one step per word, whatever the number of items.

Most documents hold no passage.  The same automaton shows that from about one
word in a window: a few words that no item has in a row rule out every window
around them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.rows import packed, unpacked
from feedwright.llm.storage import materialise

WINDOW_WORDS = 13
# Words of test items in one automaton; larger benchmarks are matched in several passes.
BLOCK_WORDS = 250_000

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")
# The same for UTF-8: letters lower-cased, and a space for every ASCII character between words.
_SPACED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[str]:
    """Words of a text: runs of digits, letters and all non-ASCII characters, A-Z lower-cased."""
    return list(filter(None, (text or "").encode().translate(_SPACED).decode().split(" ")))


@dataclass
class PassageIndex:
    """Suffix automaton over the words of test items.

    State 0 is the start.  `window_items[s]` lists the items with the window
    that ends every match of at least `window` words in state s;
    `short_items[s]` lists (length, item) of items shorter than a window.
    `shortest` is the least number of words that can be hit.
    """

    window: int = WINDOW_WORDS
    shortest: int = WINDOW_WORDS
    steps: list[dict[str, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    window_items: dict[int, tuple[str, ...]] = field(default_factory=dict)
    short_items: dict[int, tuple[tuple[int, str], ...]] = field(default_factory=dict)

    def _state(self, steps: dict[str, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.steps) - 1

    def _split(self, p: int, word: str) -> int:
        """The state of p's passages followed by word, split off when it also holds longer ones."""
        q = self.steps[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(dict(self.steps[q]), self.link[q], self.length[p] + 1)
        self.link[q] = copy
        while p >= 0 and self.steps[p].get(word) == q:
            self.steps[p][word] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, word: str) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        new = self._state({}, 0, self.length[last] + 1)
        p = last
        while p >= 0 and word not in self.steps[p]:
            self.steps[p][word] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, word)
        return new

    @classmethod
    def build(cls, items: Iterable[tuple[str, list[str]]], window: int = WINDOW_WORDS) -> PassageIndex:
        """Index items given as (name, words)."""
        items = [(name, words) for name, words in items if words]
        index = cls(window, min([window, *(len(words) for _, words in items)]))
        for _, words in items:
            last = 0
            for word in words:
                last = index._extend(last, word)
        windows: dict[int, set[str]] = {}
        whole: dict[int, set[tuple[int, str]]] = {}
        for name, words in items:
            for end, state, matched in index.matches(words):
                if matched >= window:
                    windows.setdefault(index._window_state(state), set()).add(name)
                elif len(words) < window and end == len(words) - 1:
                    whole.setdefault(state, set()).add((len(words), name))
        # Every state passes on what the shorter passages it ends with stand for.
        for s in sorted(range(1, len(index.steps)), key=index.length.__getitem__):
            short = whole.get(s, set()) | set(index.short_items.get(index.link[s], ()))
            if short:
                index.short_items[s] = tuple(sorted(short))
            if index.length[s] >= window:
                index.window_items[s] = tuple(sorted(windows.get(index._window_state(s), ())))
        return index

    def _window_state(self, s: int) -> int:
        """The state that holds the last `window` words of the matches of s."""
        while self.length[self.link[s]] >= self.window:
            s = self.link[s]
        return s

    def matches(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """(position, state, length) of the longest item passage ending at each word, if any."""
        steps, link, length = self.steps, self.link, self.length
        state = matched = 0
        for i, word in enumerate(words):
            step = steps[state].get(word)
            while step is None and state:
                state = link[state]
                matched = length[state]
                step = steps[state].get(word)
            if step is not None:
                state = step
                matched += 1
                yield i, state, matched

    def may_hit(self, words: list[str]) -> bool:
        """Whether any words are hit; true for some documents without a hit, if there are short items.

        From places taken from the end of the document, words are read until no
        item has them in a row.  No hit holds all of these, so the next place is
        the last one from which a hit can end before the word that failed.
        """
        steps, short_items, n = self.steps, self.short_items, len(words)
        start = n - self.shortest
        while start >= 0:
            state, at, end = 0, start, min(start + self.window, n)
            while at < end and (state := steps[state].get(words[at])) is not None:
                if state in short_items:
                    return True
                at += 1
            if at - start == self.window:
                return True
            start = min(start - 1, at - self.shortest)
        return False

    def hits(self, words: list[str]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans [start, end) of hit words, and the items whose windows occur."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        if not self.may_hit(words):
            return spans, found
        window, short_items = self.window, self.short_items
        for i, state, matched in self.matches(words):
            if matched >= window:
                size = window
                found.update(self.window_items[state])
            elif state not in short_items:
                continue
            else:
                size = 0
            for n, item in short_items.get(state, ()):
                if n <= matched:
                    found.add(item)
                    size = max(size, n)
            if size:
                start = i + 1 - size
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i + 1))
        return spans, found


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[str, list[str]]]]:
    """Test items in blocks of bounded size, read one partition at a time."""
    block: list[tuple[str, list[str]]] = []
    held = 0
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col)).toLocalIterator()
    for name, text in rows:
        words = words_of(text)
        if held and held + len(words) > BLOCK_WORDS:
            yield block
            block, held = [], 0
        block.append((name or "", words))
        held += len(words)
    yield block


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Add to each document its words that occur in test items.

    Replaces the text by `n_words`, `spans` (word positions [start, end) that
    are hit, ascending) and `items` (ids of the items found, sorted as
    strings); the other columns stay, but for any of these names.  A window is
    `window` consecutive words of an item; a shorter item is one window.  Null
    and empty texts have no words; items without words match nothing.
    """
    keep = [c for c in docs.columns if c not in (text_col, "n_words", "spans", "items")]
    spark = docs.sparkSession
    rows = docs.select(
        packed(keep).alias("row"), F.col(text_col).alias("text"),
        F.expr("array(named_struct('start', 0L, 'end', 0L))").alias("spans"), F.expr("array('')").alias("items"),
    ).withColumns({"spans": F.slice("spans", 1, 0), "items": F.slice("items", 1, 0)})
    blocks = _blocks(benchmark, item_col, item_text_col)
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string, n_words long, spans array<struct<start:long,end:long>>, items array<string>"
    following = next(blocks)
    while following is not None:
        index = spark.sparkContext.broadcast(PassageIndex.build(following, window))
        following = next(blocks, None)
        rows = rows.mapInArrow(_matcher(index, last=following is None), schema)
        if following is not None:
            rows = materialise(rows)
    return rows.select(*unpacked(keep), "n_words", "spans", "items")


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _matcher(index, last: bool):
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = index.value
        for batch in batches:
            counts, spans, items = [], [], []
            earlier = zip(batch["spans"].to_pylist(), batch["items"].to_pylist())
            for text, (old_spans, old_items) in zip(batch["text"], earlier):
                words = words_of(text.as_py())
                new_spans, found = passages.hits(words)
                if old_spans:
                    new_spans = _merged(new_spans + [(s["start"], s["end"]) for s in old_spans])
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in new_spans])
                items.append(sorted(found.union(old_items)))
            text_out = pa.nulls(len(batch), pa.string()) if last else batch["text"]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], text_out, pa.array(counts, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(items, pa.list_(pa.string()))],
                ["row", "text", "n_words", "spans", "items"],
            )

    return run


def contamination(hits: DataFrame, words_per_hit: int = 20) -> DataFrame:
    """Add `n_hit` (words hit) and `contaminated` (at least one word in words_per_hit is hit)."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return hits.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words"))
    )


def items_digest(items: str = "items") -> F.Column:
    """SHA-256 of the item ids, comma-joined."""
    return F.sha2(F.array_join(F.col(items), ","), 256)


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans and what stands between them."""
    text = text or ""
    places = [m.span() for m in _WORD.finditer(text.translate(_LOWER))]
    out, at = [], 0
    for start, end in spans:
        out.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return "".join([*out, text[at:]])


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    documents = docs.select(packed(docs.columns).alias("document"), "text")
    hits = contamination(benchmark_hits(documents, benchmark))
    return hits.filter("not contaminated").select(*unpacked(docs.columns, "document"))
