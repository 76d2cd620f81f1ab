"""Generic publisher jobs: stream a table's rows out as keyed JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docflow.sources.topic import MessageTable
from docflow.streaming.producer import read_published
from docflow.streaming.publisher import start_publisher, table_stream
from docflow.workspace import new_run_dir


# Messages per file of a publisher's topic: large files for write throughput. A consumer of such a
# topic takes micro-batches of at least this many messages.
PUBLISHED_RECORDS_PER_FILE = 100_000


def publish_table(spark: SparkSession, tables_dir: str, table: str, key: str,
                  records_per_file: int = PUBLISHED_RECORDS_PER_FILE) -> DataFrame:
    """Publish every row of ``table`` keyed by ``key`` with a bounded streaming run; returns the messages."""
    run = new_run_dir(spark, f"publish-{table}")
    topic = MessageTable(f"{run}/topic", records_per_file=records_per_file)
    stream = table_stream(spark, tables_dir, f"{table}.parquet")
    query = start_publisher(stream, key, topic, f"{run}/checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_published(spark, topic)


def feed_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_table(spark, tables_dir, "product_feed", "PRODUCTID")


def lineitem_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_table(spark, tables_dir, "lineitem", "l_partkey")
