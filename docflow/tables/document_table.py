"""The document table: JSON or typed documents addressed by id, one current row per id.

A table is a folder with separate areas, each a set of Parquet files:

* ``changes`` - the consumer's log, one sub-folder per micro-batch
  (``batch_id=N``) split into ``outcome=kept`` (stored documents) and
  ``outcome=refused`` (refused messages with their reason). A replayed
  micro-batch overwrites its own sub-folder, so every message is logged exactly
  once however often a batch runs; per-batch counts come from the log itself.
* ``saves`` - documents saved by batch jobs, with the save's time and order.
* ``resolved`` - resolved copies of the table (``version=N``): one row per key
  through a given micro-batch, with the row's offset, so that a read takes the
  newest copy plus only the batches after it.
* ``snapshots`` - compacted tables (``version=N``), written beside, never over,
  the previous one.
* ``rejects_saves`` - batch-saved rows refused for want of an id.

The current table is not updated in place: a read resolves the latest change
per id with ``max_by``, which Spark pre-aggregates before the shuffle. Streamed
changes, batch saves and snapshots never share a folder, so a reader of one
never sees a half-written other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from docflow.tables import fs

CHANGES = "changes"
SAVES = "saves"
SNAPSHOTS = "snapshots"
RESOLVED = "resolved"
SAVE_REJECTS = "rejects_saves"
MARKER = "_document_table"


class TableNotFoundError(FileNotFoundError):
    """Raised when writing to a document table that was never created."""


class DocumentTable:
    """A document table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> "DocumentTable":
        """Create the table folder (idempotent)."""
        fs.mkdirs(spark, f"{path.rstrip('/')}/{MARKER}")
        return cls(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str, create: bool = False) -> "DocumentTable":
        """The table at ``path``; created only when ``create`` is set, else it must exist."""
        table = cls.create(spark, path) if create else cls(spark, path)
        table.require()
        return table

    def exists(self) -> bool:
        return fs.exists(self.spark, f"{self.path}/{MARKER}")

    def require(self) -> None:
        if not self.exists():
            raise TableNotFoundError(f"document table does not exist: {self.path}")

    def area(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write_batch(self, df: DataFrame, area: str, batch_id: int, partition_by: list[str] | None = None) -> None:
        """Write one micro-batch's rows to ``area``, replacing an earlier attempt of the same batch."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.area(area)}/batch_id={batch_id}")

    def append(self, df: DataFrame, area: str) -> None:
        df.write.mode("append").parquet(self.area(area))

    def write_snapshot(self, df: DataFrame, version: int) -> str:
        """Write a snapshot as a new version beside earlier ones; returns its folder."""
        target = f"{self.area(SNAPSHOTS)}/version={version}"
        if fs.exists(self.spark, target):
            raise FileExistsError(f"snapshot version already exists: {target}")
        df.write.mode("errorifexists").parquet(target)
        return target

    def read_snapshot(self, version: int, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.area(SNAPSHOTS)}/version={version}")

    def read_partitioned(self, area: str, schema: T.StructType) -> DataFrame:
        """Rows of ``area`` with its folder partition columns (named in ``schema``); empty when nothing was written."""
        path = self.area(area)
        if not fs.has_files(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def versions(self, area: str, name: str = "version", require_data: bool = True) -> list[int]:
        """The ``name=N`` sub-folder numbers of ``area``, ascending (only those holding data by default)."""
        return fs.child_numbers(self.spark, self.area(area), name, require_data)

    def read(self, area: str, schema: T.StructType) -> DataFrame:
        """All rows of ``area`` with ``schema``; empty when nothing was written yet."""
        path = self.area(area)
        if not fs.has_files(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
