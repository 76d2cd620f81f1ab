"""Passages that documents share, found with a sparse suffix array.

Of all word positions only minimisers are kept: positions whose hash of five
words is the least in some window of 20. They depend on the text alone, so any
two copies of a passage keep the same positions, and a passage of 50 words has
one among its first 20. The suffixes that begin there are sorted by their next 30
words and what follows. Copies then lie side by side: each suffix is compared
with its neighbours, and a match is extended left and right word by word. The
copy that agrees furthest to the left may sort elsewhere, so the suffixes are
sorted once more by the 30 words and what precedes them, nearest word first. What
the matches of a document cover together, from ``least_words`` on, is returned.

The suffixes are dealt out by range, so a passage that a third of all documents
hold is sorted by many tasks; the first and last rows of each task are compared
once more on their own. Only suffixes whose 30 words occur twice are sorted.

Words are runs of letters and digits, in lower case. Null and short texts have
no passages. Repeats within one document alone don't count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.stored import stored
from docflow.llm.text_arrays import LOWER, byte_table, rolling, text_bytes, text_slices, word_spans
from docflow.plans.tables import read_table

LEAST_WORDS = 50
SHINGLE = 5
WINDOW = 20
PREFIX = LEAST_WORDS - WINDOW

_WORD = byte_table([*range(48, 58), *range(97, 123), *range(128, 256)])
_FILTER_BITS = 24
_SUFFIX = "key long, follows binary, precedes binary, doc_id long, place int"


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each ``width`` neighbours, by windows of doubled width."""
    size = 1
    while 2 * size <= width:
        values, size = best(values[:-size], values[size:]), 2 * size
    return best(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def minimisers(words: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Positions kept of documents' word hashes; those without PREFIX words to follow are left out."""
    if len(words) < SHINGLE + WINDOW:
        return np.zeros(0, np.int64)
    places = np.arange(len(words) - SHINGLE + 1)
    shingles = rolling(words, places, places + SHINGLE) | np.uint64(1)
    least = _sliding(shingles, WINDOW, np.minimum)
    reach = WINDOW + SHINGLE - 2
    least[docs[:len(least)] != docs[reach:reach + len(least)]] = 0  # the window runs into the next document
    edge = np.zeros(WINDOW - 1, np.uint64)
    kept = np.flatnonzero(_sliding(np.concatenate((edge, least, edge)), WINDOW, np.maximum) == shingles)
    kept = kept[kept + PREFIX <= len(words)]
    return kept[docs[kept] == docs[kept + PREFIX - 1]]


def _around(words: np.ndarray, docs: np.ndarray, begins: np.ndarray, step: int, own: np.ndarray) -> pa.Array:
    """The WINDOW words from each position on, forwards or backwards, as 32-bit hashes; zero beyond the document."""
    at = begins[:, None] + step * np.arange(WINDOW)
    inside = (at >= 0) & (at < len(words))
    at = np.where(inside, at, 0)
    found = np.where(inside & (docs[at] == own[:, None]), (words[at] >> np.uint64(32)).astype(np.uint32) | np.uint32(1), np.uint32(0))
    raw = np.ascontiguousarray(found.astype(">u4"))
    return pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(np.arange(len(begins) + 1, dtype=np.int32) * np.int32(4 * WINDOW)), pa.py_buffer(raw.tobytes())])


def suffixes(docs: DataFrame, sought: np.ndarray | None = None) -> DataFrame:
    """Keys of all kept suffixes, or all of ``_SUFFIX`` for those whose key's bit is set in ``sought``."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = None if sought is None else np.unpackbits(sought).view(bool)
        for part in text_slices(batches):
            data, offsets = text_bytes(part.column("text"))
            data = LOWER[data]
            starts, ends, owners = word_spans(data, offsets, _WORD)
            words = rolling(data, starts, ends)
            kept = minimisers(words, owners)
            keys = rolling(words, kept, kept + PREFIX)
            if wanted is None:
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], names=["key"])
                continue
            hit = wanted[keys >> np.uint64(64 - _FILTER_BITS)]
            kept, keys = kept[hit], keys[hit]
            own = owners[kept]
            first = np.searchsorted(owners, own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), _around(words, owners, kept + PREFIX, 1, own), _around(words, owners, kept - 1, -1, own),
                 part.column("doc_id").take(pa.array(own)), pa.array((kept - first).astype(np.int32))],
                names=["key", "follows", "precedes", "doc_id", "place"],
            )

    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(find, "key long" if sought is None else _SUFFIX)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from the first on are equal in each row."""
    return np.logical_and.accumulate((a == b) & (a != 0), axis=1).sum(axis=1)


def _matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that each sorted suffix shares with the nearest suffix of another document on either side; then, with no ``stop``, the suffixes that other tasks may extend.

    Suffixes of one document and key that lie side by side are a run. A run is
    compared with the last suffix of the run before it and the first of the run
    after it. Each task's first and last run are open at one end, so they are
    handed on with their inner neighbour.
    """
    names = ["key", "follows", "precedes", "doc_id", "place", "stop"]

    def words(rows: pa.RecordBatch, column: str) -> np.ndarray:
        return np.frombuffer(b"".join(rows.column(column).to_pylist()), ">u4").reshape(-1, WINDOW)

    def spans(rows: pa.RecordBatch, others: pa.RecordBatch) -> pa.RecordBatch:
        left, right = (_common(words(rows, c), words(others, c)) for c in ("precedes", "follows"))
        none, places = pa.nulls(len(left), pa.binary()), rows.column("place").to_numpy()
        return pa.RecordBatch.from_arrays(
            [pa.nulls(len(left), pa.int64()), none, none, rows.column("doc_id"), pa.array(places - left, pa.int32()), pa.array(places + PREFIX + right, pa.int32())], names=names
        )

    def handed_on(rows: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*rows.columns, pa.nulls(rows.num_rows, pa.int32())], names=names)

    def of(row: pa.RecordBatch) -> tuple[int, int]:
        return row.column("key")[0].as_py(), row.column("doc_id")[0].as_py()

    before, run, first = None, [], True  # last suffix of the run before; the run that may go on; whether it is the first
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, docs = batch.column("key").to_numpy(), batch.column("doc_id").to_numpy()
        begins = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])))
        ends = np.append(begins[1:], len(keys))
        own = np.repeat(np.arange(len(begins)), ends - begins)
        goes_on = bool(run) and of(run[0]) == (keys[0], docs[0])
        if run and (not goes_on or len(begins) > 1):  # the run ends here
            after = batch.slice(begins[1] if goes_on else 0, 1)
            whole = [*run, batch.slice(0, ends[0])] if goes_on else run
            for part in whole:
                if of(after)[0] == of(part)[0]:
                    yield spans(part, after.take(pa.array(np.zeros(part.num_rows, int))))
                if first:
                    yield handed_on(part)
            if first:
                yield handed_on(after)
            if not goes_on:
                before = run[-1].slice(run[-1].num_rows - 1)
            run, first = [], False
        if before and of(before)[0] == keys[0]:
            yield spans(batch.slice(0, ends[0]), before.take(pa.array(np.zeros(ends[0], int))))
        at = np.flatnonzero(own > 0)
        at = at[keys[begins[own[at]] - 1] == keys[at]]
        if len(at):
            yield spans(batch.take(pa.array(at)), batch.take(pa.array(begins[own[at]] - 1)))
        at = np.flatnonzero((own < len(begins) - 1) & ((own > 0) | (not goes_on)))
        at = at[keys[ends[own[at]]] == keys[at]] if len(at) else at
        if len(at):
            yield spans(batch.take(pa.array(at)), batch.take(pa.array(ends[own[at]])))
        if first and len(begins) > 1:
            yield handed_on(batch.slice(0, ends[0] + 1))
            first = False
        if len(begins) > 1:
            before = batch.slice(begins[-1] - 1, 1)
        run.append(batch.slice(begins[-1]))
    for part in [before, *run] if before else run:
        yield handed_on(part)


def _merged(batches: Iterable[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            passages: list[list[int]] = []
            for start, stop in sorted((s["place"], s["stop"]) for s in row["spans"]):
                if passages and start <= passages[-1][1]:
                    passages[-1][1] = max(stop, passages[-1][1])
                else:
                    passages.append([start, stop])
            passages = [p for p in passages if p[1] - p[0] >= least_words]
            if passages:
                yield pa.RecordBatch.from_pylist(
                    [{"doc_id": row["doc_id"], "passages": [{"start": a, "stop": b} for a, b in passages], "repeated_words": sum(b - a for a, b in passages)}],
                    pa.schema([("doc_id", pa.int64()), ("passages", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))), ("repeated_words", pa.int64())]),
                )


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``passages`` (first word and the word after the last, from 0) and ``repeated_words`` of each document that shares text.

    ``least_words`` may be LEAST_WORDS or more; shorter passages may go unseen.
    """
    twice = suffixes(docs).groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    slot = F.shiftrightunsigned("key", 64 - _FILTER_BITS)
    bits = np.zeros(1 << (_FILTER_BITS - 5), np.int64)  # 32 slots a row: four megabytes at most
    marked = twice.groupBy(F.shiftright(slot, 5).alias("row")).agg(F.bit_or(F.expr("shiftleft(1L, cast(31 - (shiftrightunsigned(key, 40) & 31) as int))")).alias("bits"))
    for batch in marked.toArrow().to_batches():
        bits[batch.column(0).to_numpy()] = batch.column(1).to_numpy()
    found = suffixes(docs, bits.astype(">u4").view(np.uint8))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    matches = []
    for side in ("follows", "precedes"):
        order = ["key", side, "doc_id", "place"]
        spans = stored(found.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(_matches, _SUFFIX + ", stop int"), f"shared-spans-{side}")
        edges = spans.where("stop is null").drop("stop").coalesce(1).sortWithinPartitions(*order).mapInArrow(_matches, _SUFFIX + ", stop int")
        matches.append(spans.unionByName(edges).where(F.col("stop") - F.col("place") >= LEAST_WORDS).select("doc_id", "place", "stop"))
    joined = matches[0].unionByName(matches[1]).groupBy("doc_id").agg(F.collect_set(F.struct("place", "stop")).alias("spans"))
    return joined.mapInArrow(lambda batches: _merged(batches, least_words), "doc_id long, passages array<struct<start:int,stop:int>>, repeated_words long")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with another."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
