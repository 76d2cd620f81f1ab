"""Intermediate tables written to the shared work folder, which cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.workspace import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the session's checkpoint folder and read again."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its ``text`` and a number of its own as ``doc_id``.

    So repeated rows and rows without an id can be told apart. The rows are
    written, because a number given while reading may change with the cluster.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("row")), name).select("doc_id", "row.text", "row")
