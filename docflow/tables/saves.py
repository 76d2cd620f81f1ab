"""Batch saves into the document table.

A save stores whole documents by id beside the streamed changes. Per id the
save with the greatest (saved time, save order) wins; an id compares as exact
text, so case and spaces matter. Rows without an id are refused into the
table's rejects area instead of being stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docflow.functions.json import parse_json_column
from docflow.operators.latest import latest_per_key
from docflow.tables.document_table import SAVE_REJECTS, SAVES, DocumentTable

SAVE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("saved_at", T.TimestampNTZType()),
        T.StructField("save_order", T.LongType()),
    ]
)
SAVE_ORDER = ["saved_at", "save_order"]
SAVE_REJECT_SCHEMA = T.StructType(
    [T.StructField("save_order", T.LongType()), T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())]
)

NULL_ID = "null_id"
NOT_A_DOCUMENT = "no_document_id"


def save_documents(table: DocumentTable, rows: DataFrame, id_col: Column, value_col: Column, source_col: Column,
                   saved_at_col: Column, order_col: Column, reject_reason: str = NULL_ID) -> None:
    """Append a batch save: rows with a null id are refused, the others stored by id."""
    shaped = rows.select(
        id_col.cast("string").alias("id"),
        value_col.cast("string").alias("value"),
        source_col.cast("string").alias("source"),
        saved_at_col.cast("timestamp_ntz").alias("saved_at"),
        order_col.cast("long").alias("save_order"),
    ).persist()
    try:
        table.append(shaped.where(F.col("id").isNotNull()), SAVES)
        table.append(
            shaped.where(F.col("id").isNull()).select("save_order", "value", F.lit(reject_reason).alias("reason")), SAVE_REJECTS
        )
    finally:
        shaped.unpersist()


def id_as_written(body: str, parsed: str) -> Column:
    """The ``_id`` parsed from a JSON body; a number is spelled as in the body, while a JSON parse turns ``7.10`` into ``7.1``.

    Texts are taken out of the body, so that only brackets and ids remain to be
    told apart; the last ``_id`` inside one bracket is the document's own.
    """
    bare = F.regexp_replace(F.col(body), r'("_id"(?=\s*:))|"(?:[^"\\]|\\.)*+"', "$1")
    marks = F.regexp_extract_all(bare, F.lit(r'[{}\[\]]|"_id"\s*:\s*(?:-?[0-9][0-9.eE+-]*)?'), F.lit(0))

    def follow(seen: Column, mark: Column) -> Column:
        step = F.when(mark.isin("{", "["), 1).when(mark.isin("}", "]"), -1).otherwise(0)
        own = F.when((step == 0) & (seen["depth"] == 1), mark).otherwise(seen["own"])
        return F.struct((seen["depth"] + step).alias("depth"), own.alias("own"))

    own = F.aggregate(marks, F.struct(F.lit(0).alias("depth"), F.lit("").alias("own")), follow, lambda seen: seen["own"])
    number = F.when(F.col(body).rlike(r'"_id"\s*:\s*-?[0-9]'), F.regexp_extract(own, r"-?[0-9].*", 0))
    return F.when(F.col(parsed).isNotNull() & (number != ""), number).otherwise(F.col(parsed))


def load_json_documents(table: DocumentTable, rows: DataFrame, body_col: Column, source_col: Column,
                        saved_at_col: Column, order_col: Column) -> None:
    """Save JSON documents of any shape, each under the top-level ``_id`` it carries.

    A body that is not one JSON object, or whose ``_id`` is absent or null, is refused.
    A string id is kept unchanged, a number as written.
    """
    with_body = rows.withColumn("_body", body_col)
    id_only = T.StructType([T.StructField("_id", T.StringType(), True)])
    with_id = parse_json_column(with_body, "_body", id_only, "_parsed_id")
    save_documents(table, with_id, id_as_written("_body", "_parsed_id._id"), F.col("_body"), source_col, saved_at_col, order_col,
                   reject_reason=NOT_A_DOCUMENT)


def saved_documents(table: DocumentTable) -> DataFrame:
    """Per id the latest save: ``id``, ``value``, ``source``, ``saved_at``."""
    saves = table.read(SAVES, SAVE_SCHEMA)
    return latest_per_key(saves, "id", SAVE_ORDER, ["value", "source", "saved_at", "save_order"])


def save_rejects(table: DocumentTable) -> DataFrame:
    return table.read(SAVE_REJECTS, SAVE_REJECT_SCHEMA)
