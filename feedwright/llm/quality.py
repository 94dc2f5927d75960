"""Quality scores from document statistics.

Random Fourier features approximate a Gaussian kernel over a few statistics of
a text, so a linear fit on them separates classes that no single statistic
does.  Spark sums the normal equations of the ridge fit over partitions; only
sums of fixed size reach the driver.  Isotonic regression on labelled rows
that the fit has not seen turns the raw scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.rows import packed, unpacked
from feedwright.llm.storage import materialise

STATISTICS = (
    "log_bytes", "upper", "lower", "digit", "space", "punctuation", "symbol", "non_ascii",
    "word_length", "distinct_words", "top_word", "repeated_next", "distinct_lines", "words_with_symbols",
)


def _bytes_in(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(chars.encode(), np.uint8))


_CLASSES = np.stack([
    _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    _bytes_in("abcdefghijklmnopqrstuvwxyz"),
    _bytes_in("0123456789"),
    _bytes_in(" \t\r\n"),
    _bytes_in(".,;:!?'\"()-"),
    _bytes_in("#$%&*+/<=>@[\\]^_`{|}~"),
    np.arange(256) >= 128,
]).astype(np.float64)
# Documents that score less are rejected.
THRESHOLD = 0.3
_SYMBOLS = str.maketrans("", "", "#$%&*+/<=>@[\\]^_`{|}~!")


def statistics_of(text: str | None) -> list[float]:
    """The STATISTICS of a whole text; all zero for null and empty texts."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return [0.0] * len(STATISTICS)
    classes = _CLASSES @ np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data)
    words = text.split()
    n = max(1, len(words))
    counts = Counter(words)
    lines = text.split("\n")
    return [
        np.log1p(len(data)) / 10,
        *classes.tolist(),
        min(len(data) / n, 40) / 10,
        len(counts) / n**0.9,
        max(counts.values(), default=0) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        (len(data) - len(text.translate(_SYMBOLS).encode("utf-8", "surrogatepass"))) / n,
    ]


def with_statistics(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns `keep` and an array `stats` with the statistics of the whole text."""
    rows = docs.select(packed(keep).alias("row"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics_of(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(stats, pa.list_(pa.float64()))], ["row", "stats"])

    out = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, stats array<double>")
    return out.select(*unpacked(keep), "stats")


@dataclass
class QualityModel:
    """A fitted scorer; `steps` and `levels` are the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        waves = np.cos((stats - self.mean) / self.scale @ self.directions + self.offsets)
        return np.hstack([waves * np.sqrt(2 / waves.shape[1]), np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1."""
        return np.interp(self.raw(stats), self.steps, self.levels)


def _stats_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing fit by pooling neighbours that violate the order; x must ascend."""
    pools: list[list[float]] = []
    for a, b, w in zip(x, y, weight):
        pools.append([a * w, b * w, w])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            last = pools.pop()
            pools[-1] = [p + q for p, q in zip(pools[-1], last)]
    fit = np.array(pools)
    return fit[:, 0] / fit[:, 2], fit[:, 1] / fit[:, 2]


def fit(
    labelled: DataFrame,
    calibrating: Column,
    n_features: int = 256,
    width: float = 4.0,
    ridge: float = 1.0,
    bins: int = 1000,
    seed: int = 7,
) -> QualityModel:
    """Fit on rows with `stats` and a 0/1 `label`.

    Rows where `calibrating` holds fit the calibration curve, the others the
    weights.  What reaches the driver has a fixed size: the means, the normal
    equations of n_features + 1 unknowns, and sums over `bins` score bins.
    Rows with a null label are left out; without any usable row every document
    scores 0.5.
    """
    labelled = labelled.filter("label is not null").select("stats", F.col("label").cast("double"), calibrating.alias("late"))
    n_stats = len(STATISTICS)
    moments = labelled.agg(
        *[F.avg(F.col("stats")[i]).alias(f"m{i}") for i in range(n_stats)],
        *[F.stddev_pop(F.col("stats")[i]).alias(f"s{i}") for i in range(n_stats)],
    ).first()
    random = np.random.default_rng(seed)
    model = QualityModel(
        mean=np.array([moments[f"m{i}"] or 0.0 for i in range(n_stats)]),
        scale=np.array([max(moments[f"s{i}"] or 0.0, 1e-3) for i in range(n_stats)]),
        directions=random.normal(size=(n_stats, n_features)) / width,
        offsets=random.uniform(0, 2 * np.pi, n_features),
        weights=np.zeros(n_features + 1),
        steps=np.array([0.0]),
        levels=np.array([0.5]),
    )

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_features + 1, n_features + 2))
        for batch in batches:
            if batch.num_rows:
                x = model.features(_stats_matrix(batch["stats"]))
                total += x.T @ np.column_stack([x, batch["label"].to_numpy()])
        place = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel())], ["place", "value"])

    early = labelled.filter("not late").select("stats", "label")
    rows = early.mapInArrow(sums, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    if not rows:
        return model
    total = np.zeros((n_features + 1) * (n_features + 2))
    for place, value in rows:
        total[place] = value
    total = total.reshape(n_features + 1, n_features + 2)
    model.weights = np.linalg.solve(total[:, :-1] + ridge * np.eye(n_features + 1), total[:, -1])

    # Raw scores are fitted to labels of 0 and 1, so these bins cover all that matters.
    low, high = -0.5, 1.5

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw = np.clip(model.raw(_stats_matrix(batch["stats"])), low, high)
                place = ((raw - low) / (high - low) * bins).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(place), batch["label"]], ["place", "label"])

    curve = (
        labelled.filter("late").select("stats", "label").mapInArrow(binned, "place long, label double")
        .groupBy("place").agg(F.avg("label").alias("label"), F.count("*").alias("n")).orderBy("place").collect()
    )
    if curve:
        place, label, n = np.array(curve, dtype=np.float64).T
        model.steps, model.levels = isotonic(low + (place + 0.5) / bins * (high - low), label, n)
    return model


def with_scores(stats: DataFrame, model: QualityModel) -> DataFrame:
    """Replace `stats` by `score`, the probability of label 1."""
    keep = [c for c in stats.columns if c != "stats"]
    shared = stats.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(_stats_matrix(batch["stats"])) if batch.num_rows else np.empty(0)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(scores, pa.float64())], [*keep, "score"])

    schema = ", ".join(f"`{c}` {stats.schema[c].dataType.simpleString()}" for c in keep)
    return stats.mapInArrow(run, f"{schema}, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """The fifth of all rows whose labels are never learned."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit_documents(docs: DataFrame, labels: DataFrame, label_col: str = "quality") -> tuple[DataFrame, QualityModel]:
    """Statistics of all documents (doc_id, stats) and the model learned from their labels.

    Labels are learned from rows that are not held out; one further fifth of
    the rows calibrates the scores.  Where an id repeats in `labels`, all its
    labels count.
    """
    stats = materialise(with_statistics(docs, ["doc_id"]))
    known = labels.select("doc_id", F.col(label_col).alias("label"))
    late = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return stats, fit(stats.join(known, "doc_id").filter(~held_out()), late)


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted (1 from threshold on).

    Only the text decides a score; null and empty texts are scored like others.
    """
    scored = with_scores(*fit_documents(docs, labels))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least threshold, with all their columns.

    Texts are scored again where they are read, so none is shuffled.
    """
    _, model = fit_documents(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                stats = np.array([statistics_of(t.as_py()) for t in batch.column(place)])
                yield batch.filter(pa.array(shared.value.score(stats) >= threshold))

    return docs.mapInArrow(run, docs.schema)
