"""Snapshots and scans of the document table.

A snapshot stores the resolved table (one row per key) so that reads need not
resolve the whole change log. Compaction builds the next snapshot from the
previous one plus only the changes that arrived since: per key the newest
change wins, else the previous snapshot's row. A late change whose record is
older than the stored one, by the order both carry, doesn't replace it. The new snapshot is written as
a new version beside the previous one, which stays readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docflow.operators.latest import latest_per_key
from docflow.streaming.consumer import MESSAGE_ORDER, RAW, changes, current_documents
from docflow.tables.document_table import DocumentTable
from docflow.tables.saves import saved_documents

SNAPSHOT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in ("key", "value", "record_order")])

MESSAGE = "message"
SAVE = "save"
SNAPSHOT = "snapshot"


def write_snapshot(table: DocumentTable, version: int) -> DataFrame:
    """Resolve the table's current raw documents and store them as snapshot ``version``."""
    table.write_snapshot(current_documents(table, RAW, with_order=True).select(*SNAPSHOT_SCHEMA.names), version)
    return read_snapshot(table, version)


def read_snapshot(table: DocumentTable, version: int) -> DataFrame:
    """``key`` and ``value`` of every document in snapshot ``version``."""
    return table.read_snapshot(version, SNAPSHOT_SCHEMA).select("key", "value")


def changes_since(table: DocumentTable, after_batch_id: int) -> DataFrame:
    """Raw changes of micro-batches after ``after_batch_id`` (older batch folders are pruned unread)."""
    return changes(table, RAW, after_batch_id=after_batch_id).select("key", "value", *MESSAGE_ORDER)


def compact(table: DocumentTable, base_version: int, after_batch_id: int, new_version: int) -> DataFrame:
    """Snapshot ``new_version`` = snapshot ``base_version`` overlaid with the changes after ``after_batch_id``."""
    base = table.read_snapshot(base_version, SNAPSHOT_SCHEMA).withColumn("layer", F.lit(0))
    newer = changes_since(table, after_batch_id).withColumn("layer", F.lit(1))
    merged = latest_per_key(newer.unionByName(base, allowMissingColumns=True), "key", ["record_order", "layer", "offset", "partition"], ["value", "record_order"])
    table.write_snapshot(merged, new_version)
    return read_snapshot(table, new_version)


def scan_with_saves(table: DocumentTable) -> DataFrame:
    """Every current document: a streamed message when the id has one, else the latest batch save.

    Streamed messages count as later than every save. The message layer is the
    table's current raw documents (read from the newest resolved copy and the
    batches after it); per id it then overlays the latest save, so the final
    aggregation sees at most two rows per id. Returns ``_id``, ``value`` and ``origin``.
    """
    saves = saved_documents(table).select(
        F.col("id").alias("_id"), "value", F.lit(SAVE).alias("origin"), F.lit(0).alias("layer")
    )
    messages = current_documents(table, RAW).select(
        F.col("key").alias("_id"), "value", F.lit(MESSAGE).alias("origin"), F.lit(1).alias("layer")
    )
    return latest_per_key(saves.unionByName(messages), "_id", ["layer"], ["value", "origin"])
