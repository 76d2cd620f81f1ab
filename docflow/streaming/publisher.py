"""The generic publisher: any stream to keyed JSON messages.

Every row becomes one message: ``key`` is the chosen key column as text (null
when null) and ``value`` the whole row as one JSON object, null fields left
out, times written as ISO-8601 with microseconds. The query is started and
returned without waiting; its checkpoint lets a restart pick up where it
stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docflow.functions.json import json_encode
from docflow.sources.landing import MAX_FILE_AGE
from docflow.sources.topic import KafkaTopic, MessageTable
from docflow.streaming.producer import write_messages
from docflow.tables.fs import is_folder


def table_stream(spark: SparkSession, folder: str, file_glob: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """A Parquet table in ``folder`` read as a stream of its rows: one file, or a folder of part files, named ``file_glob``."""
    if is_folder(spark, f"{folder}/{file_glob}"):
        folder, file_glob = f"{folder}/{file_glob}", "*"
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_publisher(stream: DataFrame, key: str, target: MessageTable | KafkaTopic, checkpoint: str,
                    trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Publish every row of ``stream`` as a message keyed by ``key``; returns the running query."""
    columns = list(stream.columns)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_messages(batch, F.col(key), json_encode(*[F.col(c) for c in columns]), target, batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
