"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits form one group.

Fingerprints are compared by the generalised pigeonhole principle. The bits are
dealt into parts, and part i gets a threshold t_i of its own, with
sum(t_i) = (allowed distance) - (parts) + 1: two fingerprints within the
allowed distance then differ by at most t_i bits in some part i. Bits that go
together share a part, and dynamic programming picks the thresholds (-1 skips a
part) with the fewest estimated keys and candidates. Estimates come from a
bounded sample; they change the cost of the search, never its result.

Equal fingerprints are compared once. A text without words has fingerprint
zero, as has a null text, and is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.components import connected_components
from docflow.llm.stored import numbered, stored
from docflow.llm.text_arrays import WHITE_SPACE, text_slices
from docflow.plans.tables import read_table

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
PLAN_SAMPLE = 4_096

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BLOCK = 1 << 16


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's shingles: a bit is set if it is set in over half of their XXH64 values."""
    words = text.translate(_LOWER).split()  # bytes.split() parts at the six ASCII white-space characters only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for k in range(0, len(ends), _BLOCK):
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[k:k + _BLOCK], ends[k:k + _BLOCK])])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a signed long) of each document."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            values = [text_fingerprint(t or b"", shingle_words) for t in part.column("text").cast(pa.large_binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.array(values, np.uint64).view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sign, "doc_id long, fingerprint long")


def _grouped_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Deal 64 bits into ``parts`` equal parts, each grown from a free bit by those most correlated with the part."""
    centred = bits - bits.mean(axis=0)
    scale = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    related = np.abs((centred / scale).T @ (centred / scale))
    free, groups = list(range(64)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        group = [free.pop(0)]
        while len(group) < size:
            group.append(free.pop(int(np.argmax(related[np.ix_(group, free)].sum(axis=0)))))
        groups.append(sorted(group))
    return groups


def search_plan(sample: np.ndarray, total: int, most_bits: int = MOST_BITS) -> list[tuple[list[int], int]]:
    """Parts as (bits, threshold) with the least estimated work to link ``total`` fingerprints like those in ``sample``."""
    bits = np.unpackbits(sample.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="big")[:, ::-1].astype(np.float32)
    total = max(1, total)
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for parts in range(1, most_bits + 2):
        plans = {0: (0.0, [])}  # thresholds given out so far, each plus one -> cost and parts
        for group in _grouped_bits(bits, parts) if len(bits) else np.array_split(range(64), parts):
            own = bits[:, list(group)]
            apart = np.rint(own @ (1 - own).T + (1 - own) @ own.T)
            counts = np.bincount(apart[np.triu_indices(len(own), 1)].astype(int), minlength=len(group) + 1)
            following: dict[int, tuple[float, list]] = {}
            for used, (cost, chosen) in plans.items():
                for t in range(-1, most_bits + 1):
                    keys = sum(comb(len(group), k) for k in range(t + 1))
                    share = (counts[:t + 1].sum() / max(1, counts.sum()) + keys / 2.0 ** len(group)) if t >= 0 else 0
                    new = cost + total * keys * 20 + share * float(total) ** 2
                    if used + t + 1 not in following or new < following[used + t + 1][0]:
                        following[used + t + 1] = (new, [*chosen, (list(map(int, group)), t)])
            plans = following
        # sum(t + 1) = most_bits + 1 is the least that loses no pair
        if most_bits + 1 in plans and plans[most_bits + 1][0] < best[0]:
            best = plans[most_bits + 1]
    return [part for part in best[1] if part[1] >= 0]


def near_links(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Pairs (a, b) of ``node`` values whose ``fingerprint`` values, each of which occurs once, differ in ``most_bits`` bits or fewer."""
    sample = np.array([r["fingerprint"] for r in distinct.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(PLAN_SAMPLE).collect()], np.int64).view(np.uint64)
    homes, probes = [], []
    for number, (group, threshold) in enumerate(search_plan(sample, distinct.count(), most_bits)):
        mask = sum(1 << b for b in group)
        flips = [sum(1 << b for b in chosen) for k in range(threshold + 1) for chosen in combinations(group, k)]
        signed = [x - (1 << 64) if x >> 63 else x for x in (mask, *flips)]
        home = F.col("fingerprint").bitwiseAND(F.lit(signed[0]))
        homes.append(F.struct(F.lit(number).alias("part"), home.alias("value")))
        probes += [F.struct(F.lit(number).alias("part"), home.bitwiseXOR(F.lit(x)).alias("value")) for x in signed[1:]]
    left = distinct.select(F.col("node").alias("a"), F.col("fingerprint").alias("fa"), F.explode(F.array(*homes)).alias("key")).select("a", "fa", "key.part", "key.value")
    right = distinct.select(F.col("node").alias("b"), F.col("fingerprint").alias("fb"), F.explode(F.array(*probes)).alias("key")).select("b", "fb", "key.part", "key.value")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= most_bits)
    return left.join(right, ["part", "value"]).where(near).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the least doc_id that links of ``most_bits`` differing bits or fewer reach."""
    signed = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct, most_bits))
    classes = stored(
        distinct.join(roots, "node", "left").select(F.col("fingerprint").alias("_fingerprint"), F.coalesce("root", "node").alias("component_id")), "fingerprint-classes"
    )
    return signed.join(classes, F.col("fingerprint") == F.col("_fingerprint")).drop("_fingerprint")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the first, of each near-duplicate group; of repeated rows one stays as well.

    Most documents stay, so the numbers of those that go make the smaller side of the join.
    """
    rows = numbered(docs, "numbered-documents")
    copies = stored(near_duplicates(rows).where("doc_id != component_id").select("doc_id"), "copies")
    return rows.join(copies, "doc_id", "left_anti").select("row.*")
