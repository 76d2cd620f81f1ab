"""Toxicity of texts that may disguise their insults.

Insults hide behind look-alike characters (``1d10t``), gaps (``i d i o t``) and
repeated letters (``stuuupid``). Such a token is read as a lattice of the
letters each character may stand for and of gaps between words, and the
likeliest path under a character trigram model of the whole corpus and the
frequent words of the labelled texts restores it (Viterbi). A logistic model over
words and word beginnings, learned from labelled documents, scores the restored
text. Word beginnings let one weight cover the inflected forms of a stem.

Null and empty texts score as a text without any listed word. Without labelled
rows of both kinds, every score is the share of toxic rows (0 without any).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.stored import stored
from docflow.llm.text_arrays import LOWER, byte_table, rolling, text_bytes, text_slices, word_spans
from docflow.plans.tables import read_table

FEATURES = 1_024
LEAST_DOCUMENTS = 5
THRESHOLD = 0.3

#: Letters that a look-alike character may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "+": "t"}

_LETTERS = byte_table([*range(97, 123), *range(128, 256)])
_SIGNS = byte_table("".join(LOOK_ALIKES).encode())
_SYMBOLS = 28  # 0: outside words, 1-26: a-z, 27: part of any other letter
_CODE = np.zeros(256, np.int64)
_CODE[97:123] = np.arange(1, 27)
_CODE[128:] = 27
_PREFIXES = (4, 5, 6)
_DROPPED = math.log(0.05)  # price of leaving out a repeated letter, or of a sign that stands for itself

_SPACED = re.compile(r"(?<![a-z0-9@$!+])[a-z0-9@$!+]([ ._*-])[a-z0-9@$!+](?:\1[a-z0-9@$!+]){2,}(?![a-z0-9@$!+])")
_SHOWN = frozenset("abcdefghijklmnopqrstuvwxyz0123456789@$!+")
_DISGUISED = re.compile(r"[01345789@$!+]|([a-z])\1")
_CACHED = 40  # longest token whose reading is remembered
VOCABULARY = 20_000
FILTER_BITS = 24


def character_counts(docs: DataFrame, column: str = "text") -> np.ndarray:
    """How often each three characters follow one another, over every text; one row of counts per task is added up."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SYMBOLS**3, np.int64)
        for part in text_slices(batches, column):
            data, _ = text_bytes(part.column(column))
            codes = np.concatenate(([0, 0], _CODE[LOWER[data]], [0]))
            total += np.bincount((codes[:-2] * _SYMBOLS + codes[1:-1]) * _SYMBOLS + codes[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["trigram", "n"])

    counts = np.zeros(_SYMBOLS**3)
    for row in docs.select(column).mapInArrow(count, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n")).collect():
        counts[row["trigram"]] = row["n"]
    return counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)


class Restorer:
    """Restores disguised words of lower-cased text under a character trigram model."""

    def __init__(self, counts: np.ndarray, words: dict[str, float] | None = None):
        """``words`` holds the log probability of frequent words."""
        self.counts, self.words = counts, words or {}
        smoothed = counts + 0.1
        self.log_p = np.log(smoothed / smoothed.sum(axis=2, keepdims=True)).tolist()
        self.beginnings = {word[:k] for word in self.words for k in range(len(word) + 1)}
        self.remembered = lru_cache(maxsize=100_000)(self._word)

    def __reduce__(self):
        return Restorer, (self.counts, self.words)  # the cache stays behind

    def word(self, token: str) -> str:
        if token in self.words:
            return token
        return self.remembered(token) if len(token) <= _CACHED else self._word(token)

    def _word(self, token: str) -> str:
        """The likeliest text behind ``token``: each character is a letter it may stand for, a repeat left out, or a gap between words.

        A state is the last two symbols and the word so far, while that begins a
        frequent word. Its value is the score, the score where the word began,
        and the text as a chain of characters.
        """
        paths = {(0, 0, ""): (0.0, 0.0, None)}
        last = ""
        for char in token:
            following: dict[tuple, tuple] = {}
            letters = LOOK_ALIKES.get(char, char if char.isalpha() else "")
            repeat = char == last
            for state, (score, begun, said) in paths.items():
                a, b, word = state
                row = self.log_p[a][b]
                steps = []
                for x in letters:
                    longer = None if word is None or word + x not in self.beginnings else word + x
                    code = ord(x) - 96
                    steps.append(((b, code, longer), (score + row[code], begun, (said, x))))
                if char == " ":
                    steps.append((state, (score, begun, said)))
                elif repeat or not letters:
                    steps.append((state, (score + _DROPPED, begun, said)))
                if not char.isalpha():
                    value = self._ended(state, score, begun) + (0 if char == " " else _DROPPED)
                    steps.append(((b, 0, ""), (value, value, (said, char))))
                for key, value in steps:
                    if key not in following or value[0] > following[key][0]:
                        following[key] = value
            paths = following
            last = last if char == " " else char
        said = max(((self._ended(state, score, begun), said) for state, (score, begun, said) in paths.items()), key=lambda path: path[0])[1]
        text = []
        while said:
            said, char = said
            text.append(char)
        return "".join(reversed(text))

    def _ended(self, state: tuple, score: float, begun: float) -> float:
        """Score of a path whose word ends here: a frequent word counts by its own probability if that is higher."""
        a, b, word = state
        if b == 0 and score == begun:
            return score  # between words already
        score += self.log_p[a][b][0]
        return max(score, begun + self.words[word]) if word in self.words else score

    def text(self, text: str) -> str:
        """Lower-cased ``text`` with its disguised words restored."""
        text = _SPACED.sub(lambda m: self.word(" ".join(m[0][::2])), text.lower())
        parts, done = [], 0
        for found in _DISGUISED.finditer(text):
            start, end = found.span()
            if start < done:
                continue
            while start > done and text[start - 1] in _SHOWN:
                start -= 1
            while end < len(text) and text[end] in _SHOWN:
                end += 1
            token = text[start:end]
            parts += [text[done:start], self.word(token)]
            done = end
        return "".join([*parts, text[done:]])


def _disguised_rows(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Numbers of the texts that may hold a disguised word: a look-alike, a letter twice, or single letters in a row."""
    if not len(data):
        return np.zeros(0, np.int64)
    letter, sign = _LETTERS[data], _SIGNS[data]
    found = [np.flatnonzero(sign), np.flatnonzero(letter[1:] & (data[1:] == data[:-1]))]
    if len(data) > 7:
        shown = letter | sign
        n = len(data) - 6
        run = shown[:n].copy()
        for k in range(1, 7):
            run &= shown[k:n + k] if k % 2 == 0 else ~shown[k:n + k]
        found.append(np.flatnonzero(run))
    return np.unique(np.searchsorted(offsets, np.concatenate(found), side="right") - 1)


def _restored(texts: pa.Array, restorer: Restorer) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes and offsets of ``texts`` with disguised words restored."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    rows = _disguised_rows(data, offsets)
    if not len(rows):
        return data, offsets
    parts, sizes, done = [], np.diff(offsets), 0
    for row in rows.tolist():
        clear = np.frombuffer(restorer.text(data[offsets[row]:offsets[row + 1]].tobytes().decode("utf-8", "replace")).encode(), np.uint8)
        parts += [data[done:offsets[row]], clear]
        sizes[row], done = len(clear), offsets[row + 1]
    return np.concatenate([*parts, data[done:]]), np.concatenate(([0], np.cumsum(sizes)))


def _features(texts: pa.Array, restorer: Restorer) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Document numbers and feature hashes: each word, and each word's first 4, 5 and 6 bytes."""
    data, offsets = _restored(texts, restorer)
    starts, ends, docs = word_spans(data, offsets, _LETTERS)
    for k, size in enumerate((None, *_PREFIXES)):
        whole = size is None
        fits = slice(None) if whole else ends - starts >= size
        begin = starts[fits]
        hashes = rolling(data, begin, ends if whole else begin + size)
        yield docs[fits], (hashes ^ np.uint64(k)).view(np.int64)


@dataclass
class ToxicityModel:
    """A restorer, sorted feature hashes, their weights and the intercept."""

    restorer: Restorer
    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def matches(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (document number, feature number), each once."""
        pairs = [np.zeros(0, np.int64)]
        size = max(1, len(self.features))
        for docs, hashes in _features(texts, self.restorer) if len(self.features) else ():
            at = np.searchsorted(self.features, hashes)
            at[at == size] = 0
            hit = self.features[at] == hashes
            pairs.append(docs[hit] * size + at[hit])
        return np.divmod(np.unique(np.concatenate(pairs)), size)

    def score(self, texts: pa.Array) -> np.ndarray:
        docs, features = self.matches(texts)
        total = np.bincount(docs, self.weights[features], minlength=len(texts)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_logistic(rows: DataFrame, width: int, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge-penalised logistic model of ``toxic`` (0 or 1).

    ``found`` lists the numbers, below ``width``, of a row's features. Rows that
    are alike are learned from once, with their number as weight.
    """
    alike = stored(rows.groupBy("toxic", F.col("found").cast("array<string>").alias("found")).agg(F.count(F.lit(1)).cast("double").alias("n")), "toxicity-patterns")
    vectors = CountVectorizerModel.from_vocabulary([str(k) for k in range(width)], inputCol="found", outputCol="features")
    total = alike.agg(F.sum("n")).first()[0]
    learner = LogisticRegression(labelCol="toxic", weightCol="n", regParam=ridge / total, standardization=False, maxIter=200)
    fitted = learner.fit(vectors.transform(alike))
    return fitted.coefficients.toArray(), fitted.intercept


def frequent_words(texts: DataFrame, most: int = VOCABULARY) -> dict[str, float]:
    """Log probability of the ``most`` frequent words in ``text``, of those that occur LEAST_DOCUMENTS times."""
    words = texts.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).where("word != ''").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rows = words.where(F.col("n") >= LEAST_DOCUMENTS).orderBy(F.col("n").desc(), "word").limit(most).collect()
    total = sum(row["n"] for row in rows)
    return {row["word"]: math.log(row["n"] / total) for row in rows}


def likely_marked(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """The ``docs`` whose ``doc_id`` is in ``marks``, and few others, found without moving a text.

    An id is looked up by its hash in a filter of two megabytes, however many ids there are.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS))
    taken = marks.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("row")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for batch in taken.toArrow().to_batches():
        bits[batch.column(0).to_numpy()] = batch.column(1).to_numpy()

    @F.pandas_udf("boolean")
    def marked(slots: pd.Series) -> pd.Series:
        return (bits[slots.to_numpy() >> 6] >> (slots & 63)) & 1 == 1

    return docs.where(marked(slot))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn the character model from all ``docs`` and the weights from every document in ``labels`` (doc_id, toxic)."""
    model = ToxicityModel(Restorer(character_counts(docs)), np.zeros(0, np.int64), np.zeros(0), -30.0)
    marks = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    labelled = stored(likely_marked(docs.select("doc_id", "text"), marks).join(marks, "doc_id"), "toxicity-labelled")
    totals = {row["toxic"]: row["n"] for row in labelled.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        model.intercept = 30.0 if toxic else -30.0
        return model
    model.restorer = Restorer(model.restorer.counts, frequent_words(labelled))

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            label = part.column("toxic").to_numpy()
            for docs_, hashes in _features(part.column("text"), model.restorer):
                order = np.lexsort((docs_, hashes))
                d, h = docs_[order], hashes[order]
                once = np.ones(len(h), bool)
                once[1:] = (h[1:] != h[:-1]) | (d[1:] != d[:-1])
                d, h = d[once], h[once]
                first = np.flatnonzero(np.append(True, h[1:] != h[:-1])) if len(h) else np.zeros(0, int)
                if len(first):
                    yield pa.RecordBatch.from_arrays([pa.array(h[first]), pa.array(np.add.reduceat(label[d].astype(np.int64), first)), pa.array(np.diff(np.append(first, len(h))))], names=["feature", "toxic", "n"])

    share = toxic / (toxic + clean)
    counted = labelled.mapInArrow(listed, "feature long, toxic long, n long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    gain = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * (share * (1 - share)))
    best = counted.where(F.col("toxic") >= LEAST_DOCUMENTS).orderBy(gain.desc(), "feature").limit(FEATURES).collect()
    model.features = np.sort(np.array([row["feature"] for row in best], np.int64))
    if not len(best):
        model.intercept = math.log(share / (1 - share))
        return model

    def marked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows, found = model.matches(part.column("text"))
            cuts = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.ListArray.from_arrays(cuts, found.astype(np.int32))], names=["toxic", "found"])

    rows = labelled.select("toxic", "text").mapInArrow(marked, "toxic int, found array<int>")
    model.weights, model.intercept = fit_logistic(rows, len(model.features))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "text", out: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``out``: the toxicity of the restored text, from 0 to 1. A column of that name is replaced."""
    docs = docs.drop(out)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, column):
            yield part.append_column(out, pa.array(model.score(part.column(column))))

    return docs.mapInArrow(score, docs.withColumn(out, F.lit(0.0)).schema)


def _learned_from(labels: DataFrame) -> DataFrame:
    """Labelled rows outside the held-out quarter."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of the ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, _learned_from(read_table(spark, tables_dir, "labels")))
    return score_toxicity(docs, model).select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that score below the threshold."""
    model = fit_toxicity(docs, _learned_from(read_table(spark, tables_dir, "labels")))
    return score_toxicity(docs, model, out="_toxicity").where(F.col("_toxicity") < THRESHOLD).drop("_toxicity")
