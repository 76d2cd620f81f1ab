"""Clusters vectors around centroids, in whole numbers, so that every run gives the same clusters.

Each component x becomes floor(64 * x). Distances to all centroids are built-in
array expressions over literal centroid arrays, and one grouped sum for each
component moves the centroids, so vectors never leave the JVM and a cluster that
holds most vectors is summed where they lie. Only the sums of the clusters, a
row each, reach the driver.

Vectors that are null, of another length, or hold a null or non-finite component
take no part. Repeated rows each count. Equal distances go to the lower cluster
number. With fewer vectors than clusters there are as many clusters as vectors;
an empty table gives an empty result. A component beyond 2**21 makes distances
too large for 64 bits and is an error.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.stored import stored
from docflow.plans.tables import read_table

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
SCALE = 64


def whole_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``v``, the components as whole numbers, of the vectors that take part."""
    finite = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).cast("array<double>").alias("x"))
    kept = kept.where((F.size("x") == dimensions) & F.coalesce(finite, F.lit(False)))
    return kept.select("vec_id", F.transform("x", lambda x: F.floor(x * SCALE)).alias("v"))


def _literal(centroid: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{x}L' for x in centroid)})")


def _nearest(centroids: list[list[int]]) -> Column:
    """``distance`` (squared) and ``cluster`` of the nearest centroid to ``v``, the first among equals."""
    def distance(centroid: list[int]) -> Column:
        squares = F.zip_with("v", _literal(centroid), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(k).alias("cluster")) for k, c in enumerate(centroids)]))


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS) -> list[list[int]]:
    """The vectors whose ids have the least SHA-256 values, so the choice depends on no order of rows."""
    draw = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    return [row["v"] for row in vectors.orderBy(draw.asc_nulls_last(), "v").select("v").limit(clusters).collect()]


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid replaced by the rounded-down mean of the vectors nearest to it; one without vectors stays."""
    nearest = vectors.select("v", _nearest(centroids)["cluster"].alias("cluster"))
    sums = [F.sum(F.get("v", F.lit(i))).alias(str(i)) for i in range(len(centroids[0]))]
    after = list(centroids)
    for row in nearest.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
        after[row["cluster"]] = [row[str(i)] // row["n"] for i in range(len(centroids[0]))]
    return after


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id``, ``cluster`` and squared ``distance`` of each row of ``whole_vectors``, and the centroids."""
    centroids = first_centroids(vectors, clusters)
    if not centroids:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    found = vectors.select("vec_id", _nearest(centroids).alias("nearest"))
    return found.select("vec_id", "nearest.cluster", "nearest.distance"), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, with the inertia of its cluster and of all, and a digest of its centroid."""
    found, centroids = clustered(stored(whole_vectors(read_table(spark, tables_dir, "embeddings")), "whole-vectors"))
    found = stored(found, "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return found.select(
        "vec_id", "cluster", "distance",
        F.get(F.lit([inertia.get(k, 0) for k in range(len(centroids))]).cast("array<bigint>"), F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.get(F.lit(digests).cast("array<string>"), F.col("cluster")).alias("centroid_sha256"),
    )
