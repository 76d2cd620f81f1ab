"""Connected components of a graph kept as a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.llm.stored import stored


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its greater node to its lesser one."""
    turned = links.where("a < b").select(F.col("b").alias("a"), F.col("a").alias("b"))
    return links.where("a > b").select("a", "b").unionByName(turned).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's greater neighbours on the least node among it and its neighbours."""
    seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    roots = seen.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("root"))
    return seen.join(roots, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its lesser neighbours on the least of them."""
    roots = links.groupBy("a").agg(F.min("b").alias("root"))
    lesser = links.join(roots, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return lesser.unionByName(roots.select("a", F.col("root").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it can reach, for every node of ``links`` (long columns a, b) that isn't its own root.

    Repeated links and links of a node to itself change nothing. Each round is
    written to the shared work folder, so a lost executor costs one round.
    """
    links = stored(_downward(links), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = stored(_small_star(stored(_large_star(links), "stars")), "links")
