"""Item records, documents and messages, from the text rows of a CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow import schemas
from docflow.functions.typing import typed_item_columns
from docflow.operators.rejects import record_reason
from docflow.operators.reshape import document_columns, keyed_envelope

# Columns that order records: when the file landed, its path, the record's place in it.
RECORD_ORDER = ["landed_at", "path", "record_seq"]


def typed_records(text_rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed item records with their quarantine ``reason`` (null for a clean record).

    ``text_rows`` has the 51 item columns as text and a ``malformed`` flag, as
    ``docflow.sources.landing.read_item_exports`` returns them.
    """
    keep = keep or []
    return text_rows.select(
        *typed_item_columns(),
        record_reason("malformed").alias("reason"),
        *[F.col(c) for c in keep],
    )


def item_documents(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Nested 35-field item documents, one per record, with ``keep`` columns carried along."""
    return records.select(*document_columns(), *[F.col(c) for c in (keep or [])])


def item_messages(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One keyed message per record: ``key`` is the ``_id`` (null when empty), ``value`` the document as JSON."""
    keep = keep or []
    docs = item_documents(records, keep)
    return keyed_envelope(docs, key=schemas.ID_COLUMN, fields=[f.name for f in schemas.document_schema().fields], keep=keep)


def record_rejects(records: DataFrame) -> DataFrame:
    """Quarantined records: ``path``, ``_id`` as parsed, and the first ``reason`` that applies."""
    return records.where(F.col("reason").isNotNull()).select("path", schemas.ID_COLUMN, "reason")
