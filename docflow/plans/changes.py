"""The catalogue's change feed: messages that really changed their item, for systems that follow it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow import schemas
from docflow.operators.in_order import with_previous
from docflow.operators.rejects import parsed_message_reason
from docflow.operators.reshape import decode_messages, leaf_columns, parse_payload
from docflow.plans.tables import read_table
from docflow.workspace import written

#: Offsets that one task compares at most for a key.
OFFSETS_PER_PART = 1_000_000


def message_documents(messages: DataFrame) -> DataFrame:
    """Messages that the parsed consumer keeps, each with its published fields as one flat struct, ``document``."""
    parsed = parse_payload(decode_messages(messages, keep=["topic", "partition", "offset", "timestamp"]))
    kept = parsed.where(parsed_message_reason(F.col("key"), F.col("value"), F.col(f"payload.{schemas.ID_COLUMN}")).isNull())
    scalars = [F.col(f"payload.{name}") for name in schemas.DOCUMENT_SCALARS]
    return kept.select("topic", "partition", "offset", "timestamp", "key", F.struct(*scalars, *leaf_columns("payload.")).alias("document"))


def changed_items(documents: DataFrame, offsets_per_part: int = OFFSETS_PER_PART) -> DataFrame:
    """The messages that are their key's first or differ from the one before, with the names of the ``changed_fields``.

    Messages of a key follow one another by offset, partition and topic. One that is
    delivered again gives no row; a return to earlier values does.
    """
    part = F.floor(F.col("offset") / F.lit(offsets_per_part))
    rows = with_previous(documents, ["key"], ["offset", "partition", "topic"], part, "document")
    fields = documents.schema["document"].dataType.names
    differing = [F.when(~F.col(f"document.{f}").eqNullSafe(F.col(f"previous.{f}")), F.lit(f)) for f in fields]
    first = F.col("previous").isNull()
    return rows.select(
        "topic", "partition", "offset", "key", "timestamp", F.when(first, "new").otherwise("changed").alias("change"),
        F.when(~first, F.concat_ws(",", *differing)).alias("changed_fields"),
    ).where("change = 'new' OR changed_fields <> ''")


def item_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change feed of the whole topic."""
    return changed_items(written(message_documents(read_table(spark, tables_dir, "topic_messages")), "change-feed"))
