"""Reshaping item records into documents, messages and flat views.

All functions are projections, so Catalyst collapses a chain of them into one
``Project`` and prunes unread columns down to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflow import schemas
from docflow.functions.json import json_encode, parse_json_column
from docflow.functions.messages import as_text
from docflow.functions.reuse import reused


def drop_columns(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Remove the columns the producer does not publish (six by default)."""
    return df.drop(*(names if names is not None else schemas.DROPPED_COLUMNS))


def dimension_struct() -> Column:
    return F.struct(*[F.col(c) for c in schemas.DIMENSION_COLUMNS]).alias("dimension")


def options_struct() -> Column:
    return F.struct(
        F.struct(*[F.col(c) for c in schemas.ATTRIBUTE1_COLUMNS]).alias("attribute1"),
        F.struct(*[F.col(c) for c in schemas.ATTRIBUTE2_COLUMNS]).alias("attribute2"),
    ).alias("options")


@reused
def document_columns() -> tuple[Column, ...]:
    """The 35 document fields built from the typed record columns, in document order.

    ``dimension`` and ``options`` are never null, even when every field inside is.
    """
    return tuple([F.col(c) for c in schemas.DOCUMENT_SCALARS] + [dimension_struct(), options_struct()])


def nest_document(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed item records to nested item documents; ``keep`` names extra columns carried along."""
    return df.select(*document_columns(), *[F.col(c) for c in (keep or [])])


@reused
def document_json() -> Column:
    """The item document (built from typed record columns) as one JSON object."""
    return json_encode(*document_columns())


def keyed_envelope(df: DataFrame, key: str = schemas.ID_COLUMN, fields: list[str] | None = None,
                   keep: list[str] | None = None) -> DataFrame:
    """Reduce rows to ``key`` (the key column as text) and ``value`` (the row as JSON).

    ``fields`` selects the columns encoded into the value (all but ``keep`` by default);
    the key column stays inside the value.
    """
    keep = keep or []
    encoded = fields if fields is not None else [c for c in df.columns if c not in keep]
    return df.select(
        F.col(key).cast("string").alias("key"),
        json_encode(*[F.col(c) for c in encoded]).alias("value"),
        *[F.col(c) for c in keep],
    )


def decode_messages(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Kafka-style message rows to ``key`` and ``value`` text, with ``keep`` columns carried along."""
    return df.select(as_text("key").alias("key"), as_text("value").alias("value"), *[F.col(c) for c in (keep or [])])


def parse_payload(df: DataFrame, value: str = "value", alias: str = "payload") -> DataFrame:
    """Add the payload parsed from ``value`` against the 41-field item payload schema."""
    return parse_json_column(df, value, schemas.payload_schema(), alias)


def flatten_payload(df: DataFrame, payload: str = "payload", keep: list[str] | None = None) -> DataFrame:
    """Expand the payload one level beside ``keep`` columns; ``dimension`` and ``options`` stay structs."""
    return df.select(*[F.col(c) for c in (keep or [])], f"{payload}.*")


def leaf_columns(struct_prefix: str = "") -> list[Column]:
    """The twelve leaves of ``dimension`` and ``options`` under their own names (null under a null struct)."""
    p = struct_prefix
    return (
        [F.col(f"{p}dimension.{c}").alias(c) for c in schemas.DIMENSION_COLUMNS]
        + [F.col(f"{p}options.attribute1.{c}").alias(c) for c in schemas.ATTRIBUTE1_COLUMNS]
        + [F.col(f"{p}options.attribute2.{c}").alias(c) for c in schemas.ATTRIBUTE2_COLUMNS]
    )


def payload_flat_view(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flattened payload rows shown with scalar fields, then the twelve nested leaves."""
    return df.select(*[F.col(c) for c in (keep or [])], *[F.col(c) for c in schemas.PAYLOAD_SCALARS], *leaf_columns())


def document_flat_view(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Nested documents shown as their 33 scalar fields, then the twelve nested leaves, then ``keep``."""
    return df.select(*[F.col(c) for c in schemas.DOCUMENT_SCALARS], *leaf_columns(), *[F.col(c) for c in (keep or [])])
