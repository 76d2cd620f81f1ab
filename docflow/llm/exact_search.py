"""Exact nearest vectors by inner product, with Fagin's threshold algorithm.

A block of vectors keeps a sorted list for each dimension. A query reads all
lists side by side from their favourable ends and scores each vector it meets.
No unread vector can score more than the query's product with the values at
the current depth; once that bound is below the kth best score, the search of
the block ends. Queries of a block go down together, so lists are read and
vectors scored by array operations.

Queries are sent in blocks to every group of candidate blocks; each pair of
blocks yields at most k rows a query, and the best k of them remain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docflow.plans.tables import read_table

NEIGHBOURS = 20
SCALE = 64
BLOCK_ROWS = 4_096

_PACKED = "dimensions int, ids binary, vectors binary"


def integer_vector(vector: Column | str, scale: int = SCALE) -> Column:
    """floor(scale * x) of each component; null for a vector that is null, empty or holds a null or non-finite component."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(sound & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("double")))


def _packed(vectors: DataFrame) -> DataFrame:
    """Rows (id, vector) of one size packed by up to BLOCK_ROWS into one row."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("vector")).to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                for k in range(0, own.num_rows, BLOCK_ROWS):
                    part = own.slice(k, BLOCK_ROWS)
                    ids = part.column("id").to_numpy()
                    values = part.column("vector").flatten().to_numpy().reshape(len(ids), size)
                    order = np.argsort(ids, kind="stable")
                    yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.array([ids[order].tobytes()]), pa.array([values[order].tobytes()])], names=["dimensions", "ids", "vectors"])

    return vectors.mapInArrow(pack, _PACKED)


def threshold_search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best (query number, vector number, score) of each query; ties go to the earlier vector, and equal ids don't meet.

    ``vectors`` and ``queries`` hold whole numbers as doubles, their products at most 2**40 in size.
    """
    rows = len(ids)
    lists = np.argsort(vectors, axis=0, kind="stable")
    ordered = np.take_along_axis(vectors, lists, axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    best = np.full((len(queries), k), -np.inf)  # score * BLOCK_ROWS + (how early the vector is)
    unread = np.ones(rows, bool)
    active = np.arange(len(queries))
    depth, step = 0, max(1, rows // 64)
    while depth < rows and len(active):
        last = min(rows, depth + step)
        met = np.unique(np.concatenate((lists[depth:last].ravel(), lists[rows - last:rows - depth].ravel())))
        met = met[unread[met]]
        unread[met] = False
        if len(met):
            scores = (queries[active] @ vectors[met].T) * BLOCK_ROWS + (BLOCK_ROWS - 1 - met)
            scores[query_ids[active, None] == ids[met]] = -np.inf
            both = np.hstack((best[active], scores))
            best[active] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
        bound = up[active] @ ordered[rows - last] + down[active] @ ordered[last - 1]
        kth = np.floor(best[active].min(axis=1) / BLOCK_ROWS)
        active = active[~(kth > bound)]
        if not unread.any():
            break
        depth = last
    query, place = np.nonzero(best > -np.inf)
    found = best[query, place]
    scores = np.floor(found / BLOCK_ROWS)
    return query, (BLOCK_ROWS - 1 - (found - scores * BLOCK_ROWS)).astype(np.int64), scores.astype(np.int64)


def nearest(candidates: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the k best candidates of each query.

    Both sides have ``id`` (long) and ``vector`` (whole numbers as doubles, or
    null to take no part). Vectors of different sizes don't meet, nor do equal ids.
    """
    groups = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sought = _packed(queries.where("vector is not null")).select(
        F.col("dimensions"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
    )
    blocks = _packed(candidates.where("vector is not null")).withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                vectors, wanted = (np.frombuffer(row[c]).reshape(-1, row["dimensions"]) for c in ("vectors", "queries"))
                query, found, scores = threshold_search(ids, vectors, query_ids, wanted, k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(ids[found]), pa.array(scores)], names=["query_id", "vec_id", "score"])

    hits = blocks.join(sought, ["dimensions", "group"]).mapInArrow(search, "query_id long, vec_id long, score long")
    ranked = hits.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth vector, among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), integer_vector(F.col("embedding")).alias("vector"))
    return nearest(vectors, vectors.where("id % 20 = 0"))
