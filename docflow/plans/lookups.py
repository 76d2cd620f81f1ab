"""Fetching documents by id.

Requests are matched to stored documents by exact text: no trimming, case
matters, and null or empty ids never match. The document table has one row per
key, so the join is many-to-one; a hot id that a third of requests ask for is
split across tasks by adaptive execution's skew-join handling rather than
landing in one reducer, and the table side is never broadcast unless its size
is known to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _matchable(requests: DataFrame, id_col: str) -> F.Column:
    return F.coalesce(F.col(id_col) != F.lit(""), F.lit(False))


def lookup_documents(requests: DataFrame, documents: DataFrame, id_col: str = "item_id") -> DataFrame:
    """One row per request: ``found`` and the stored ``value`` (null when not found).

    Null and empty ids never match, so they are answered without the join: sent
    through the shuffle they would all hash to one partition.
    """
    docs = documents.select(F.col("key").alias("_doc_key"), F.col("value").alias("_doc_value"))
    matchable = requests.where(_matchable(requests, id_col))
    joined = matchable.join(docs, matchable[id_col] == docs["_doc_key"], "left").select(
        "request_id", id_col, F.col("_doc_key").isNotNull().alias("found"), F.col("_doc_value").alias("value")
    )
    unmatchable = requests.where(~_matchable(requests, id_col)).select(
        "request_id", id_col, F.lit(False).alias("found"), F.lit(None).cast("string").alias("value")
    )
    return joined.unionByName(unmatchable)


def fetch_fields(requests: DataFrame, typed_documents: DataFrame, fields: list[tuple[str, str]],
                 id_col: str = "item_id") -> DataFrame:
    """One row per request whose id is stored, with the chosen fields of the typed document.

    ``fields`` lists (output name, field path) pairs; a path under a null struct gives null.
    """
    docs = typed_documents.select(F.col("key").alias("_doc_key"), *[F.col(p).alias(n) for n, p in fields])
    req = requests.where(_matchable(requests, id_col))
    joined = req.join(docs, req[id_col] == docs["_doc_key"], "inner")
    return joined.select("request_id", *[n for n, _ in fields])
