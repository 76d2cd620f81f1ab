"""The consumer job: keyed messages to the document table.

``start_consumer`` reads a topic as a stream from its earliest message, at most
1,000 messages per micro-batch by default, and keeps a message when its value
contains the literal ``_id`` and its key is not null. In ``raw`` mode the value
is stored as text, whatever its shape; in ``parsed`` mode it is parsed against
the 41-field item payload schema and stored as typed columns, and messages
whose parsed ``_id`` is null are refused.

Each micro-batch is written, in one pass, into the batch's own sub-folder of
the table's change log, so that a replay replaces rather than repeats it: kept
messages under ``outcome=kept`` and refused ones, with their reason, under
``outcome=refused`` (the rejects output). Per-batch counts are read back from
the log. The table's current rows are resolved from the kept changes by
greatest record order per key, where messages carry one in their headers, then
by greatest offset (ties by partition).

With ``dedup_first`` the consumer keeps, per key, the first stored message
instead: a streaming aggregation holds the smallest (offset, partition) per key
in the state store, so it survives restarts through the checkpoint, and only
keys whose first message changed are written. Refused messages are logged beside
it and leave nothing in the state.

A cap of 1,000 messages makes a long topic many micro-batches, most of whose time
is Spark's bookkeeping. ``run_consumers`` therefore reads a message table by
several streams at once, each with its own files, checkpoint and numbers of
micro-batches in the one change log.

A publisher that is restarted may send a batch twice to Kafka. With
``drop_repeats_within`` a record that comes again within that time is dropped. It
is known by its key and the order in its header; the state forgets it afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from docflow import schemas
from docflow.functions.reuse import reused
from docflow.operators.latest import first_per_key, latest_per_key
from docflow.operators.rejects import parsed_message_reason, raw_message_reason
from docflow.operators.reshape import decode_messages, parse_payload
from docflow.sources.topic import DEFAULT_MAX_MESSAGES_PER_TRIGGER, KafkaTopic, MessageTable, carried_order, read_topic
from docflow.tables.document_table import CHANGES, RESOLVED, DocumentTable
from docflow.tables.fs import exists, is_local, matching_numbers

RAW = "raw"
PARSED = "parsed"
MESSAGE_ORDER = ["record_order", "offset", "partition"]
KEPT = "kept"
REFUSED = "refused"
#: The change log numbers the micro-batches of reader ``r`` from ``r`` times this.
READER_BATCHES = 1 << 32
CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"
#: In local folders Spark's usual way to write checkpoint files starts some thirty processes for each micro-batch; this one starts few.
LOCAL_CHECKPOINT_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@contextmanager
def _session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings that streams started meanwhile keep; the session gets its own back."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _checkpoint_files(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """The setting for a ``checkpoint`` in a local folder, unless the session has its own."""
    plain = is_local(spark, checkpoint) and spark.conf.get(CHECKPOINT_FILES, None) is None
    return {CHECKPOINT_FILES: LOCAL_CHECKPOINT_FILES} if plain else {}


def classify_messages(messages: DataFrame, mode: str = RAW) -> DataFrame:
    """Decoded messages with the consumer's refusal ``reason`` (null when kept); parsed mode adds ``payload``."""
    ordered = messages.withColumn("record_order", carried_order(messages))
    decoded = decode_messages(ordered, keep=MESSAGE_ORDER)
    if mode == PARSED:
        parsed = parse_payload(decoded)
        return parsed.withColumn(
            "reason", parsed_message_reason(F.col("key"), F.col("value"), F.col(f"payload.{schemas.ID_COLUMN}"))
        )
    return decoded.withColumn("reason", raw_message_reason(F.col("key"), F.col("value")))


@reused
def _log_columns(mode: str) -> tuple[Column, ...]:
    kept = F.col("reason").isNull()
    outcome = F.when(kept, F.lit(KEPT)).otherwise(F.lit(REFUSED)).alias("outcome")
    if mode == PARSED:
        body = [F.when(kept, F.col(f"payload.{f.name}")).alias(f.name) for f in schemas.payload_schema().fields]
    else:
        body = [F.when(kept, F.col("value")).alias("value")]
    return (*[F.col(c) for c in MESSAGE_ORDER], F.col("key"), *body, F.col("reason"), outcome)


def message_log(classified: DataFrame, mode: str = RAW) -> DataFrame:
    """Every message of a batch with its ``outcome``: kept ones carry their document, refused ones a ``reason``."""
    return classified.select(*_log_columns(mode))


def refused(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("partition", "offset", "key", "reason")


def store_batch(table: DocumentTable, batch: DataFrame, batch_id: int, mode: str = RAW) -> None:
    """Write one micro-batch of messages into the table's change log, in one pass and one job.

    Kept and refused messages land in ``outcome=kept`` and ``outcome=refused``
    sub-folders of the batch's folder, so readers of either prune the other.
    """
    table.write_batch(message_log(classify_messages(batch, mode), mode), CHANGES, batch_id, partition_by=["outcome"])


def without_repeats(stream: DataFrame, within: str) -> DataFrame:
    """A stream of messages without those that repeat a record sent at most ``within`` (such as ``1 day``) before.

    The time is when a message is read, so that none is too late to be kept. Messages
    without a record order in their headers are all kept.
    """
    place = F.concat_ws("\0", "topic", "partition", "offset")
    marked = stream.withColumns({
        "_read_at": F.current_timestamp(), "_record": F.struct("key", F.coalesce(carried_order(stream), place)),
    })
    return marked.withWatermark("_read_at", within).dropDuplicatesWithinWatermark(["_record"]).drop("_read_at", "_record")


def start_consumer(spark: SparkSession, source: MessageTable | KafkaTopic, table: DocumentTable, checkpoint: str,
                   mode: str = RAW, max_messages_per_trigger: int | None = DEFAULT_MAX_MESSAGES_PER_TRIGGER,
                   trigger: dict | None = None, dedup_first: bool = False, fail_on_data_loss: bool = False,
                   query_name: str | None = None, drop_repeats_within: str | None = None,
                   reader_number: int | None = None) -> StreamingQuery:
    """Start the consumer stream into an existing document table; returns the running query.

    A missing table is an error: the table must be created before the consumer starts.
    With ``reader_number`` it reads that reader's files only.
    """
    table.require()
    stream = read_topic(spark, source, streaming=True, max_messages_per_trigger=max_messages_per_trigger,
                        fail_on_data_loss=fail_on_data_loss, reader_number=reader_number)
    first_batch = (reader_number or 0) * READER_BATCHES
    if drop_repeats_within:
        stream = without_repeats(stream, drop_repeats_within)
    # Columns are made once for the stream, not again for every micro-batch.
    log = message_log(classify_messages(stream, mode), mode)
    if dedup_first:
        log = (
            log.where(F.col("outcome") == KEPT).groupBy("key")
            .agg(F.min(F.struct(*[F.col(c) for c in MESSAGE_ORDER], F.struct("*").alias("row"))).alias("first"))
            .select("first.row.*")
            .unionByName(log.where(F.col("outcome") == REFUSED))
        )

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, CHANGES, first_batch + batch_id, partition_by=["outcome"])

    writer = log.writeStream.outputMode("update" if dedup_first else "append").foreachBatch(handle)
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    with _session_settings(spark, _checkpoint_files(spark, checkpoint)):
        return writer.start()


def run_consumer(spark: SparkSession, source: MessageTable | KafkaTopic, table: DocumentTable, checkpoint: str,
                 **kwargs) -> StreamingQuery:
    """Bounded consumer run: read every message available now, then stop."""
    with _session_settings(spark, _checkpoint_files(spark, checkpoint)):  # the log of files read takes it from the session while it runs
        query = start_consumer(spark, source, table, checkpoint, trigger={"availableNow": True}, **kwargs)
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def start_consumers(spark: SparkSession, source: MessageTable, table: DocumentTable, checkpoint: str, **kwargs) -> list[StreamingQuery]:
    """Start a consumer for each reader of a message table that has files, each with its own checkpoint; see ``start_consumer``.

    The readers share the cluster's cores, so the state of each is cut into its share of them.
    """
    table.require()
    if source.readers == 1:
        return [start_consumer(spark, source, table, checkpoint, **kwargs)]
    with _session_settings(spark, {"spark.sql.shuffle.partitions": str(-(-spark.sparkContext.defaultParallelism // source.readers))}):
        return [
            start_consumer(spark, source, table, f"{checkpoint}/reader={number}", reader_number=number, **kwargs)
            for number in matching_numbers(spark, f"{source.path}/*/reader=*")
        ]


def run_consumers(spark: SparkSession, source: MessageTable, table: DocumentTable, checkpoint: str, **kwargs) -> None:
    """Bounded run of all readers side by side: read every message available now, then stop."""
    with _session_settings(spark, _checkpoint_files(spark, checkpoint)):
        queries = start_consumers(spark, source, table, checkpoint, trigger={"availableNow": True}, **kwargs)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def consume_bounded(table: DocumentTable, messages: DataFrame, mode: str = RAW, batch_id: int = 0) -> None:
    """Store a bounded set of messages (a batch read of a topic) as one batch of changes."""
    table.require()
    store_batch(table, messages, batch_id, mode)


def _log(table: DocumentTable, mode: str) -> DataFrame:
    body = schemas.payload_schema().fields if mode == PARSED else [T.StructField("value", T.StringType())]
    schema = T.StructType(
        [
            T.StructField("record_order", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("key", T.StringType()),
            *body,
            T.StructField("reason", T.StringType()),
            T.StructField("batch_id", T.LongType()),
            T.StructField("outcome", T.StringType()),
        ]
    )
    return table.read_partitioned(CHANGES, schema)


def _through(batch_ids: int | list[int]) -> Column:
    """Whether a batch is, among those of its reader, at or before the one in ``batch_ids``."""
    last = [batch_ids] if isinstance(batch_ids, int) else batch_ids
    ranges = [F.col("batch_id").between(b // READER_BATCHES * READER_BATCHES, b) for b in last]
    return reduce(Column.__or__, ranges, F.lit(False))


def changes(table: DocumentTable, mode: str = RAW, after_batch_id: int | list[int] | None = None,
            through_batch_id: int | list[int] | None = None) -> DataFrame:
    """Kept messages of the change log, of the batches after one and through another where given (a list names one for each reader)."""
    log = _log(table, mode).where(F.col("outcome") == KEPT)
    if after_batch_id is not None:
        log = log.where(~_through(after_batch_id))
    if through_batch_id is not None:
        log = log.where(_through(through_batch_id))
    return log.drop("reason", "batch_id", "outcome")


def newest_batches(table: DocumentTable, finished: bool = False) -> list[int]:
    """The newest micro-batch of each reader in the change log, or the newest that is ``finished``."""
    newest: dict[int, int] = {}
    for batch in reversed(table.versions(CHANGES, "batch_id", require_data=False)):
        reader = batch // READER_BATCHES
        # A running consumer is still writing a batch without this file.
        if reader not in newest and (not finished or exists(table.spark, f"{table.area(CHANGES)}/batch_id={batch}/_SUCCESS")):
            newest[reader] = batch
    return sorted(newest.values())


def _resolved_schema(mode: str) -> T.StructType:
    body = schemas.payload_schema().fields if mode == PARSED else [T.StructField("value", T.StringType())]
    return T.StructType(
        [T.StructField("key", T.StringType()), *body, T.StructField("record_order", T.StringType()), T.StructField("offset", T.LongType()),
         T.StructField("partition", T.IntegerType()), T.StructField("through_batches", T.ArrayType(T.LongType()))]
    )


def _resolved_copy(table: DocumentTable, mode: str) -> tuple[DataFrame | None, list[int]]:
    """The newest resolved copy and the micro-batch of each reader it runs through; (None, []) without one."""
    versions = table.versions(RESOLVED)
    if not versions:
        return None, []
    copy = table.spark.read.schema(_resolved_schema(mode)).parquet(f"{table.area(RESOLVED)}/version={versions[-1]}")
    through = copy.select("through_batches").first()
    return (copy.drop("through_batches"), through[0]) if through and through[0] else (None, [])


def write_resolved(table: DocumentTable, mode: str = RAW) -> int | None:
    """Store the table resolved through its newest finished micro-batch as a new ``resolved`` version.

    It is made of the copy before it and the batches since; older batches are not
    read again. Rows keep their offset and partition, so a later read that overlays
    newer batches on this copy resolves exactly as if it read the whole log. Each
    file is sorted by key and has bloom filters on it, so a search for a few ids
    reads few row groups. Returns the batch id the copy runs through (None for an
    empty table), the last reader's if there are several.
    """
    finished = newest_batches(table, finished=True)
    if not finished:
        return None
    copy, before = _resolved_copy(table, mode)
    last = {batch // READER_BATCHES: batch for batch in sorted(before + finished)}
    through = sorted(last.values())
    if before == through:
        return through[-1]
    log = changes(table, mode, after_batch_id=before, through_batch_id=through)
    values = [c for c in log.columns if c not in ("key", *MESSAGE_ORDER)]
    rows = latest_per_key(log if copy is None else copy.unionByName(log), "key", MESSAGE_ORDER, values + MESSAGE_ORDER)
    version = (table.versions(RESOLVED, require_data=False) or [-1])[-1] + 1
    (
        rows.withColumn("through_batches", F.array(*[F.lit(batch).cast("long") for batch in through])).sortWithinPartitions("key").write.mode("errorifexists")
        .option("parquet.bloom.filter.enabled#key", "true").parquet(f"{table.area(RESOLVED)}/version={version}")
    )
    return through[-1]


def current_documents(table: DocumentTable, mode: str = RAW, keep_first: bool = False, with_order: bool = False) -> DataFrame:
    """The table's current rows: per key the change with the greatest (record order, offset, partition).

    When a resolved copy exists, only the batches after it are read from the
    log; when there are none, the copy is returned as it is stored. With ``keep_first`` the smallest instead, for tables filled by a
    de-duplicating consumer. ``with_order`` adds each row's ``record_order``.
    """
    log = changes(table, mode)
    values = [c for c in log.columns if c not in ("key", *MESSAGE_ORDER)] + ["record_order"] * with_order
    if keep_first:
        return first_per_key(log, "key", MESSAGE_ORDER, values)
    copy, through = _resolved_copy(table, mode)
    if copy is not None:
        if set(newest_batches(table)) <= set(through):
            return copy.select("key", *values)
        log = copy.unionByName(changes(table, mode, after_batch_id=through))
    return latest_per_key(log, "key", MESSAGE_ORDER, values)


def rejects(table: DocumentTable) -> DataFrame:
    """Refused messages with their reason."""
    return _log(table, RAW).where(F.col("outcome") == REFUSED).select("partition", "offset", "key", "reason")


def batch_stats(table: DocumentTable) -> DataFrame:
    """Per micro-batch: messages read and messages kept (counted from the log's partition folders)."""
    return _log(table, RAW).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("messages_read"),
        F.count_if(F.col("outcome") == KEPT).alias("messages_written"),
    )


def cap_report(table: DocumentTable, cap: int = DEFAULT_MAX_MESSAGES_PER_TRIGGER) -> DataFrame:
    """One row over all micro-batches: messages read and kept, the largest batch, and whether each met ``cap``."""
    stats = batch_stats(table)
    return stats.agg(
        F.coalesce(F.sum("messages_read"), F.lit(0)).cast("long").alias("messages_read"),
        F.coalesce(F.sum("messages_written"), F.lit(0)).cast("long").alias("messages_written"),
        F.coalesce(F.max("messages_read"), F.lit(0)).cast("long").alias("max_batch_read"),
        F.coalesce(F.max("messages_read") <= F.lit(cap), F.lit(True)).alias("within_cap"),
    )
