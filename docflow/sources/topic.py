"""Keyed message topics: a Kafka topic, or a Parquet message table.

Both routes yield Kafka's source columns (``key`` and ``value`` as bytes,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``,
``headers``), so the consumer code is the same for either.

A message may carry its record's place among all records in the header
``record_order``: text that sorts as the records do. A consumer then finds the
latest record in whatever order messages were published.

A message table is a folder of Parquet files written by
``docflow.streaming.producer`` (or any writer with the same columns), one
sub-folder per producer micro-batch. Its files hold at most
``records_per_file`` messages, so a stream that takes ``n`` files per trigger
reads at most ``n * records_per_file`` messages per micro-batch: the file-based
form of Kafka's ``maxOffsetsPerTrigger``.

A table for several ``readers`` has its files spread over a sub-folder for each,
as a Kafka topic spreads its partitions over a consumer group. So a topic of many
small micro-batches is not read one after another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docflow.sources.landing import MAX_FILE_AGE

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampNTZType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]
HEADERS_TYPE = T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))
STORED_SCHEMA = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("headers", HEADERS_TYPE, True)])
RECORD_ORDER_HEADER = "record_order"

# The consumer's batch cap: at most this many messages per micro-batch.
DEFAULT_MAX_MESSAGES_PER_TRIGGER = 1000
#: Readers of a long topic: enough to keep a cluster busy with batches of that size.
SIDE_BY_SIDE = 16


@dataclass(frozen=True)
class MessageTable:
    """A Parquet message table: where it lives, its topic name, partitions and file size, and how many streams read it side by side."""

    path: str
    topic: str = "items"
    partitions: int = 64
    records_per_file: int = DEFAULT_MAX_MESSAGES_PER_TRIGGER
    readers: int = 1


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic and the client options to reach it."""

    topic: str
    bootstrap_servers: str
    client_options: tuple[tuple[str, str], ...] = ()


def kafka_source_options(topic: KafkaTopic, max_messages_per_trigger: int | None = DEFAULT_MAX_MESSAGES_PER_TRIGGER,
                         starting_offsets: str = "earliest", fail_on_data_loss: bool = False) -> dict[str, str]:
    """Reader options for a Kafka topic: start at the oldest retained message, tolerate lost ones, cap batches."""
    opts = {
        "kafka.bootstrap.servers": topic.bootstrap_servers,
        "subscribe": topic.topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true" if fail_on_data_loss else "false",
        "includeHeaders": "true",
    }
    if max_messages_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_messages_per_trigger)
    opts.update(dict(topic.client_options))
    return opts


def kafka_sink_options(topic: KafkaTopic) -> dict[str, str]:
    """Writer options for publishing to a Kafka topic."""
    return {"kafka.bootstrap.servers": topic.bootstrap_servers, "topic": topic.topic, **dict(topic.client_options)}


def order_headers(order: Column | None) -> Column:
    """Message headers that carry a record's sortable ``order`` text; null without one."""
    if order is None:
        return F.lit(None).cast(HEADERS_TYPE)
    return F.array(F.struct(F.lit(RECORD_ORDER_HEADER).alias("key"), order.cast("binary").alias("value")))


def carried_order(messages: DataFrame) -> Column:
    """The ``record_order`` header of each message as text, null where it has none."""
    if "headers" not in messages.columns:
        return F.lit(None).cast("string")
    mine = F.filter("headers", lambda h: h["key"] == RECORD_ORDER_HEADER)
    return F.get(mine, F.lit(0))["value"].cast("string")


def write_message_files(messages: DataFrame, table: MessageTable, batch_id: int, mode: str = "overwrite") -> None:
    """Write ``messages`` as the batch's files of at most ``records_per_file`` messages, in turn for each of the table's readers.

    The tasks that hold the messages write them, in full files whatever the number of readers.
    """
    writer = messages.write
    if table.readers > 1:
        place = F.monotonically_increasing_id()  # the task above bit 33, the row below
        file = F.shiftright(place, 33) + F.floor(place.bitwiseAND(F.lit((1 << 33) - 1)) / table.records_per_file)
        writer = messages.withColumn("reader", (file % table.readers).cast("int")).write.partitionBy("reader")
    writer.mode(mode).option("maxRecordsPerFile", str(table.records_per_file)).parquet(f"{table.path}/batch_id={batch_id}")


def files_per_trigger(table: MessageTable, max_messages_per_trigger: int | None) -> int | None:
    """How many message files one micro-batch may take without exceeding the message cap.

    A cap smaller than the table's file size cannot be honoured by a file stream and is refused.
    """
    if not max_messages_per_trigger:
        return None
    if max_messages_per_trigger < table.records_per_file:
        raise ValueError(
            f"cap of {max_messages_per_trigger} messages per batch is below the {table.records_per_file} "
            f"messages per file of {table.path}"
        )
    return max_messages_per_trigger // table.records_per_file


def read_topic(spark: SparkSession, source: MessageTable | KafkaTopic, streaming: bool = False,
               max_messages_per_trigger: int | None = DEFAULT_MAX_MESSAGES_PER_TRIGGER,
               fail_on_data_loss: bool = False, reader_number: int | None = None) -> DataFrame:
    """Messages of a topic with Kafka's columns; a bounded scan, or a stream from the earliest message.

    ``reader_number`` limits a stream to that reader's files of a message table for several readers.
    """
    if isinstance(source, KafkaTopic):
        reader = spark.readStream if streaming else spark.read
        opts = kafka_source_options(source, max_messages_per_trigger if streaming else None,
                                    fail_on_data_loss=fail_on_data_loss)
        if not streaming:
            opts["endingOffsets"] = "latest"
        return reader.format("kafka").options(**opts).load().select(*MESSAGE_COLUMNS, "headers")
    if streaming:
        reader = (
            spark.readStream.schema(STORED_SCHEMA)
            .option("latestFirst", "false")
            .option("maxFileAge", MAX_FILE_AGE)
            .option("ignoreMissingFiles", "false" if fail_on_data_loss else "true")
            .option("recursiveFileLookup", "true")
        )
        n = files_per_trigger(source, max_messages_per_trigger)
        if n:
            reader = reader.option("maxFilesPerTrigger", str(n))
        return reader.parquet(source.path if reader_number is None else f"{source.path}/*/reader={reader_number}")
    return spark.read.schema(STORED_SCHEMA).option("recursiveFileLookup", "true").parquet(source.path)
