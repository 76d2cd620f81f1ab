"""Text quality by a generalised additive model with pairwise interactions.

Every feature of a text is cut into bins. Boosting goes round the features in
turn: a shallow tree over one feature's bins corrects what the model still gets
wrong, and its leaves are added to that feature's lookup table. The pairs of
features that explain most of the rest get tables of two dimensions in the same
way. A score is then the sum of one table entry for each feature and pair, which
array look-ups give for a whole batch, and each table can be read on its own.

Null and empty texts have zeros for features. Without labelled rows of both
kinds, every score is the share of good rows (0 without any).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.text_arrays import LOWER, NOT_SPACE, byte_table, rolling, text_bytes, text_slices, word_spans
from docflow.plans.tables import read_table

TRAINING_ROWS = 40_000
BINS = 32
PAIR_BINS = 8
PAIRS = 8
ROUNDS = 150
RATE = 0.1
THRESHOLD = 0.3

_LETTER = byte_table([*range(97, 123), *range(128, 256)])
_DIGIT = byte_table(range(48, 58))
_STOP = byte_table(b".,;:!?")
_SIGN = ~(_LETTER | _DIGIT | _STOP | ~NOT_SPACE)
_SIGN[65:91] = False
_IN_LINE = ~byte_table(b"\n")
FEATURES = [
    "words", "word length", "signs", "digits", "stops", "capitals", "other letters", "distinct words", "repeated neighbours", "repeated phrases",
    "words a line", "distinct lines", "longest word",
]


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text: counts as logarithms, the others as shares."""
    raw, offsets = text_bytes(texts)
    data, n = LOWER[raw], len(texts)
    size = np.maximum(np.diff(offsets), 1)

    def share(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marks))[offsets]) / size

    starts, ends, docs = word_spans(data, offsets)
    words = np.bincount(docs, minlength=n)
    least = np.maximum(words, 1)
    hashes = rolling(data, starts, ends)

    def distinct(values: np.ndarray, owners: np.ndarray) -> np.ndarray:
        mixed = np.unique((values >> np.uint64(24)) ^ (owners.astype(np.uint64) << np.uint64(40)))
        return np.bincount((mixed >> np.uint64(40)).astype(np.int64), minlength=n)[:n]

    same = docs[1:] == docs[:-1]
    pairs = rolling(hashes, np.flatnonzero(same), np.flatnonzero(same) + 2)
    line_starts, line_ends, line_docs = word_spans(raw, offsets, _IN_LINE)
    lines = np.maximum(np.bincount(line_docs, minlength=n), 1)
    longest = np.zeros(n)
    np.maximum.at(longest, docs, ends - starts)
    return np.column_stack([
        np.log1p(words), np.bincount(docs, ends - starts, minlength=n) / least, share(_SIGN[raw]), share(_DIGIT[raw]), share(_STOP[raw]), share(raw != data), share(raw >= 128),
        distinct(hashes, docs) / least, np.bincount(docs[1:][same & (hashes[1:] == hashes[:-1])], minlength=n) / least,
        distinct(pairs, docs[:-1][same]) / least, np.log1p(words / lines),
        distinct(rolling(raw, line_starts, line_ends), line_docs) / lines, np.log1p(longest),
    ])


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values for a row of bins, from a tree of ``depth`` splits that best fits the summed gradients."""
    value = np.full(len(gradient), gradient.sum() / (weight.sum() + 1))
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = g**2 / (w + 1) + (gradient.sum() - g) ** 2 / (weight.sum() - w + 1)
        k = int(np.argmax(gain)) + 1
        if gain[k - 1] > gradient.sum() ** 2 / (weight.sum() + 1) + 1e-9:
            value = np.concatenate((_tree(gradient[:k], weight[:k], depth - 1), _tree(gradient[k:], weight[k:], depth - 1)))
    return value


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values for a square of bins, split once along one feature and each half along the other; and how well they fit."""
    best, fit = np.zeros_like(gradient), -1.0
    for turned in (False, True):
        g, w = (gradient.T, weight.T) if turned else (gradient, weight)
        for k in range(1, len(g)):
            value = np.vstack([np.tile(_tree(g[part].sum(axis=0), w[part].sum(axis=0), 1), (len(g[part]), 1)) for part in (slice(None, k), slice(k, None))])
            gain = float((2 * value * g - value**2 * w).sum())
            if gain > fit:
                best, fit = (value.T if turned else value), gain
    return best, fit


@dataclass
class AdditiveModel:
    """Bin edges, a lookup table for each feature, tables for pairs of features, and the intercept."""

    intercept: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, features[:, k], side="right") for k, edges in enumerate(self.edges)]

    def score(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = np.full(len(features), self.intercept)
        for table, own in zip(self.tables, bins):
            total += table[own]
        for (a, b), table in self.pairs.items():
            total += table[bins[a] * PAIR_BINS // BINS, bins[b] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_additive(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boost lookup tables for ``x`` towards the labels ``y`` (0 or 1)."""
    share = y.mean() if len(y) else 0.0
    if share in (0, 1):
        return AdditiveModel(60 * share - 30)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    model.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    model.tables = [np.zeros(BINS) for _ in model.edges]
    bins = model.bins(x)
    total = np.full(len(y), model.intercept)

    def left() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for table, own in zip(model.tables, bins):
            gradient, weight = (np.bincount(own, v, minlength=BINS) for v in left())
            change = RATE * _tree(gradient, weight, 2)
            table += change
            total += change[own]
    squares = {(a, b): (bins[a] * PAIR_BINS // BINS) * PAIR_BINS + bins[b] * PAIR_BINS // BINS for a, b in combinations(range(len(bins)), 2)}

    def pair_tree(own: np.ndarray) -> tuple[np.ndarray, float]:
        return _pair_tree(*(np.bincount(own, v, minlength=PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for v in left()))

    chosen = sorted(squares, key=lambda pair: -pair_tree(squares[pair])[1])[:PAIRS]
    model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in chosen}
    for _ in range(ROUNDS // 5):
        for pair, table in model.pairs.items():
            change = RATE * pair_tree(squares[pair])[0]
            table += change
            total += change.reshape(-1)[squares[pair]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Learn from ``labels`` (doc_id, quality) of at most ``training_rows`` documents, those first by a hash of their id."""
    chosen = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = text_features(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("quality"), *map(pa.array, rows.T)], names=names)

    names = ["quality", *(f"f{k}" for k in range(len(FEATURES)))]
    schema = "quality int, " + ", ".join(f"{name} double" for name in names[1:])
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text").mapInArrow(measure, schema).toPandas().to_numpy(float)
    return fit_additive(rows[:, 1:], rows[:, 0])


def score_quality(docs: DataFrame, model: AdditiveModel, column: str = "text", out: str = "quality") -> DataFrame:
    """``docs`` without ``column``, with ``out``: the text's quality from 0 to 1. An earlier column ``out`` is replaced."""
    docs = docs.drop(out)
    kept = [c for c in docs.columns if c != column]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, column):
            yield part.select(kept).append_column(out, pa.array(model.score(text_features(part.column(column)))))

    return docs.mapInArrow(score, docs.drop(column).withColumn(out, F.lit(0.0)).schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of the ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    model = fit_quality(docs, read_table(spark, tables_dir, "labels").where(fold != 0))
    return score_quality(docs, model).select("doc_id", (fold == 0).alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"))
