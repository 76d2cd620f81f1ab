"""Finds documents that hold passages of a benchmark, also when their parts are reordered.

Greedy string tiling: document and test item are compared as sequences of
words. Karp-Rabin hashes of five words give the shared seeds; seeds in a row
make up matches, and the longest match that no earlier tile overlaps is marked
again and again. A document is contaminated by an item if its tiles cover at
least 0.8 of the item's words, in whatever order they stand.

Words are runs of letters and digits, in lower case. Null texts count as empty;
an item with fewer than five words has no seed and matches nothing. Every row is
tiled on its own, so repeated rows and rows without an id don't mix; the best
coverage of each document id and item is returned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.stored import numbered, stored
from docflow.llm.text_arrays import LOWER, byte_table, rolling, text_bytes, text_slices, word_spans
from docflow.plans.tables import read_table

TILE_WORDS = 5
COVERAGE = 0.8

_WORD = byte_table([*range(48, 58), *range(97, 123), *range(128, 256)])
_SLOT_BITS = 22


def _seeds(table: DataFrame, id_column: str, tile_words: int, sought: np.ndarray | None = None) -> DataFrame:
    """``row`` (a number of its own for each row), ``id``, ``place``, ``seed`` and ``words`` (in the text) for each run of ``tile_words`` words, or for those whose bit in ``sought`` is set."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = None if sought is None else np.unpackbits(sought).view(bool)
        for part in text_slices(batches):
            data, offsets = text_bytes(part.column("text"))
            data = LOWER[data]
            starts, ends, docs = word_spans(data, offsets, _WORD)
            hashes = rolling(data, starts, ends)
            first = np.flatnonzero(docs[tile_words - 1:] == docs[:len(docs) - tile_words + 1]) if len(docs) >= tile_words else np.zeros(0, np.int64)
            seeds = rolling(hashes, first, first + tile_words)
            if slots is not None:
                kept = slots[seeds >> np.uint64(64 - _SLOT_BITS)]
                first, seeds = first[kept], seeds[kept]
            begins = np.searchsorted(docs, np.arange(part.num_rows + 1))
            at = docs[first]
            yield pa.RecordBatch.from_arrays(
                [part.column("row").take(pa.array(at)), part.column("id").take(pa.array(at)), pa.array((first - begins[at]).astype(np.int32)), pa.array(seeds.view(np.int64)), pa.array(np.diff(begins)[at].astype(np.int32))],
                names=["row", "id", "place", "seed", "words"],
            )

    rows = table.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"), "text")
    return rows.mapInArrow(find, "row long, id long, place int, seed long, words int")


def tiles(places: np.ndarray, item_places: np.ndarray, tile_words: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiling from seed matches: (place in document, place in item, words), longest first, none overlapping in either text."""
    if not len(places):
        return []
    order = np.lexsort((places, places - item_places))
    a, b = places[order].astype(np.int64), item_places[order].astype(np.int64)
    breaks = np.flatnonzero((np.diff(a) != 1) | (np.diff(a - b) != 0)) + 1
    begins = np.append(0, breaks)
    lengths = np.diff(np.append(begins, len(a))) + tile_words - 1
    waiting: dict[int, list[tuple[int, int]]] = {}
    for i, j, n in zip(a[begins].tolist(), b[begins].tolist(), lengths.tolist()):
        waiting.setdefault(n, []).append((i, j))
    marked: list[tuple[int, int, int]] = []
    in_document: set[int] = set()
    in_item = np.zeros(int(b.max()) + tile_words, bool)
    while waiting:
        length = max(waiting)
        for i, j in sorted(waiting.pop(length)):
            free = np.array([not in_item[j + k] and i + k not in in_document for k in range(length)])
            if free.all():
                marked.append((i, j, length))
                in_document.update(range(i, i + length))
                in_item[j:j + length] = True
                continue
            edges = np.flatnonzero(np.diff(np.concatenate(([0], free, [0]))))
            for start, stop in edges.reshape(-1, 2).tolist():  # what is left of it waits for its turn
                if stop - start >= tile_words:
                    waiting.setdefault(stop - start, []).append((i + start, j + start))
    return marked


def contaminated(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE, tile_words: int = TILE_WORDS) -> DataFrame:
    """Pairs (doc_id, item_id) with ``covered``, the share of the item's words that tiles cover, where it reaches ``coverage``.

    A filter with one bit for each possible beginning of a hash (four million
    bits) spares the shuffle nearly all seeds that no item has.
    """
    listed = stored(_seeds(items.where("item_id is not null"), "item_id", tile_words), "benchmark-seeds")
    slots = np.zeros(1 << _SLOT_BITS, bool)
    for batch in listed.select(F.shiftrightunsigned("seed", 64 - _SLOT_BITS).cast("int").alias("slot")).distinct().toArrow().to_batches():
        slots[batch.column(0).to_numpy()] = True
    sought = listed.select("seed", F.col("row").alias("item_row"), F.col("id").alias("item_id"), F.col("place").alias("item_place"), F.col("words").alias("item_words"))
    pairs = (
        _seeds(docs, "doc_id", tile_words, np.packbits(slots)).join(sought, "seed")
        .groupBy("row", F.col("id").alias("doc_id"), "item_row", "item_id")
        .agg(F.max("item_words").alias("item_words"), F.collect_list("place").alias("places"), F.collect_list("item_place").alias("item_places"))
    )

    def tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("places"), batch.column("item_places"))
            marked = [sum(n for _, _, n in tiles(a.values.to_numpy(), b.values.to_numpy(), tile_words)) for a, b in rows]
            covered = np.array(marked, float) / batch.column("item_words").to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), pa.array(covered)], names=["doc_id", "item_id", "covered"])

    found = pairs.mapInArrow(tile, "doc_id long, item_id long, covered double").where(F.col("covered") >= coverage)
    return found.groupBy("doc_id", "item_id").agg(F.max("covered").alias("covered"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it that was found."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def without_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = numbered(docs, "numbered-documents")
    found = stored(contaminated(rows, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct(), "contaminated-documents")
    return rows.join(found, "doc_id", "left_anti").select("row.*")
