"""Batch jobs over a landing folder of CSV item exports: read, reshape, quarantine, audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow import schemas
from docflow.operators.items import item_documents, record_rejects, typed_records
from docflow.operators.reshape import document_flat_view, payload_flat_view
from docflow.plans.documents import resolved_documents
from docflow.sources.landing import landed_files, read_item_exports
from docflow.streaming.consumer import PARSED
from docflow.workspace import new_run_dir


def item_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every record of every export: ``path`` and the 51 typed item columns, malformed records kept."""
    records = typed_records(read_item_exports(spark, landing_dir), keep=["path"])
    return records.select("path", *schemas.COLUMN_NAMES)


def item_document_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every record reshaped into the item document, shown flat (33 fields, 12 nested leaves), with its path."""
    records = typed_records(read_item_exports(spark, landing_dir), keep=["path"])
    return document_flat_view(item_documents(records, keep=["path"]), keep=["path"])


def quarantined_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Malformed records with the first reason that applies: field_count, bad_number or missing_id."""
    return record_rejects(typed_records(read_item_exports(spark, landing_dir), keep=["path"]))


def write_exports(documents: DataFrame, landing_dir: str) -> None:
    """Write parsed documents as CSV exports that the producer can load again, to move or restore a catalogue.

    ``documents`` has ``key`` and the payload's fields; the key becomes the ``_id``. Documents
    whose key or type is null or empty are left out, as a reader would quarantine them.
    """
    whole = documents.where("key <> '' AND type <> ''")
    flat = payload_flat_view(whole, keep=["key"]).drop(schemas.ID_COLUMN).withColumnRenamed("key", schemas.ID_COLUMN)
    flat.select(*schemas.COLUMN_NAMES).write.csv(
        landing_dir, header=True, quote='"', escape='"', quoteAll=True, lineSep="\n", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )


def file_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landed file: its record count, how many were quarantined, and its distinct non-null ids."""
    records = typed_records(read_item_exports(spark, landing_dir), keep=["path"])
    per_file = records.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_distinct(F.col(schemas.ID_COLUMN)).alias("distinct_ids"),
    )
    files = landed_files(spark, landing_dir)
    return files.join(per_file, "path", "left").select(
        "path",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids"),
    )


def catalogue_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the exports written for the topic's current documents, as the producer would read them."""
    landing = f"{new_run_dir(spark, 'export')}/landing"
    write_exports(resolved_documents(spark, tables_dir, PARSED, "exported"), landing)
    return item_records(spark, landing).drop("path")
