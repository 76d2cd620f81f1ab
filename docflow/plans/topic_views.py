"""Bounded views of a topic: dump, decode, parse, id flags and refusals.

Each function takes Kafka-style message rows (``key``/``value`` bytes,
``topic``, ``partition``, ``offset``, ``timestamp``) and is a single map-only
stage: no shuffle, filters and projections fused into one codegen span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docflow import schemas
from docflow.functions.json import parse_json_column
from docflow.functions.messages import as_text, has_id_marker, null_flag
from docflow.operators.reshape import decode_messages, parse_payload, payload_flat_view
from docflow.plans.tables import read_table
from docflow.streaming.consumer import PARSED, classify_messages, refused


def dump(messages: DataFrame) -> DataFrame:
    """Every message with key and value decoded to text; nothing filtered."""
    return messages.select(
        "topic", "partition", "offset", as_text("key").alias("key"), as_text("value").alias("value"), "timestamp"
    )


def decoded_with_marker(messages: DataFrame) -> DataFrame:
    """The consumer's first step: messages whose value text contains the literal ``_id``."""
    decoded = decode_messages(messages, keep=["partition", "offset"])
    return decoded.where(has_id_marker(F.col("value"))).select("partition", "offset", "key", "value")


def parsed_payloads(messages: DataFrame) -> DataFrame:
    """Every message with a value, parsed against the item payload schema and flattened one level."""
    decoded = decode_messages(messages, keep=["partition", "offset"]).where(F.col("value").isNotNull())
    parsed = parse_payload(decoded).select("partition", "offset", "key", "payload.*")
    return payload_flat_view(parsed, keep=["partition", "offset", "key"])


def id_flags(messages: DataFrame) -> DataFrame:
    """Per message 1 when its parsed payload carries an ``_id``, else 0."""
    id_only = T.StructType([f for f in schemas.payload_schema().fields if f.name == schemas.ID_COLUMN])
    decoded = decode_messages(messages, keep=["partition", "offset"])
    parsed = parse_json_column(decoded, "value", id_only, "payload")
    return parsed.select("partition", "offset", null_flag(F.col(f"payload.{schemas.ID_COLUMN}")).alias("id_present"))


def parsed_refusals(messages: DataFrame) -> DataFrame:
    """Messages the parsed consumer refuses, each with the first reason that applies."""
    return refused(classify_messages(messages, PARSED))


def topic_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump(read_table(spark, tables_dir, "topic_messages"))


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_with_marker(read_table(spark, tables_dir, "topic_messages"))


def payload_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_payloads(read_table(spark, tables_dir, "topic_messages"))


def id_null_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return id_flags(read_table(spark, tables_dir, "topic_messages"))


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_refusals(read_table(spark, tables_dir, "topic_messages"))


# DuckDB SQL over the topic table stating what the views above return.

TOPIC_DUMP_SQL = """
SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value, "timestamp"
FROM topic_messages
"""

ID_MARKER_MESSAGES_SQL = """
SELECT "partition", "offset", decode(key) AS key, decode(value) AS value
FROM topic_messages
WHERE contains(decode(value), '_id')
"""

ID_PRESENT_FLAGS_SQL = """
WITH docs AS (
  SELECT "partition", "offset",
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END AS doc
  FROM topic_messages
)
SELECT "partition", "offset",
       CASE WHEN json_type(doc) = 'OBJECT' AND coalesce(json_type(doc, '$._id'), 'NULL') <> 'NULL'
            THEN 1 ELSE 0 END AS id_present
FROM docs
"""

PARSED_REFUSALS_SQL = """
WITH m AS (
  SELECT "partition", "offset", decode(key) AS key, decode(value) AS value FROM topic_messages
), j AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) THEN value END AS doc FROM m
), r AS (
  SELECT "partition", "offset", key,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN NOT contains(value, '_id') THEN 'no_id_text'
              WHEN key IS NULL THEN 'null_key'
              WHEN NOT (json_type(doc) = 'OBJECT' AND coalesce(json_type(doc, '$._id'), 'NULL') <> 'NULL')
                   OR doc IS NULL THEN 'no_parsed_id'
         END AS reason
  FROM j
)
SELECT "partition", "offset", key, reason FROM r WHERE reason IS NOT NULL
"""
