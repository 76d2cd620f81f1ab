"""Run the catalogue's jobs from the command line (for ``spark-submit``).

    python -m docflow producer --landing DIR --topic DIR --checkpoint DIR [--quarantine DIR] [--ledger DIR] [--keep-first]
    python -m docflow ledger --landing DIR --checkpoint DIR --ledger DIR
    python -m docflow publish --input TABLE --key COLUMN --topic DIR --checkpoint DIR
    python -m docflow consumer --topic DIR --table DIR --checkpoint DIR [--mode raw|parsed] [--keep-first] [--drop-repeats-within "1 day"]
    python -m docflow backfill --landing DIR [--mode raw|parsed] --output DIR
    python -m docflow resolve --table DIR [--mode raw|parsed]
    python -m docflow save --table DIR --input TABLE --key COLUMN
    python -m docflow load --table DIR --input DIR
    python -m docflow scan --table DIR --output DIR
    python -m docflow find --table DIR --id ID [ID ...]

Streaming jobs (producer, publish, consumer) run until stopped; ``--available-now``
processes what is there and stops. Kafka is used instead of a message table when
``--kafka-servers`` is given (``--topic`` is then the topic name).

``save`` stores each row of a Parquet table as a JSON document under its key
column, ``load`` stores files of JSON documents, one a line, under the ``_id``
each carries. ``ledger`` lists how many messages each file gave that the producer saw, and
which files vanished before they were read. ``scan`` writes every current document as Parquet; ``find`` prints
those with the given ids. ``--create-table`` creates a table that doesn't exist.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.functions.json import json_encode
from docflow.plans.flows import backfill
from docflow.sources.topic import DEFAULT_MAX_MESSAGES_PER_TRIGGER, KafkaTopic, MessageTable
from docflow.streaming.consumer import start_consumer, write_resolved
from docflow.streaming.producer import file_ledger, start_producer
from docflow.streaming.publisher import start_publisher, table_stream
from docflow.tables.document_table import DocumentTable
from docflow.tables.saves import load_json_documents, save_documents
from docflow.tables.snapshots import scan_with_saves

JOBS = ("producer", "ledger", "publish", "consumer", "backfill", "resolve", "save", "load", "scan", "find")


def _topic(args) -> MessageTable | KafkaTopic:
    if args.kafka_servers:
        return KafkaTopic(args.topic, args.kafka_servers)
    return MessageTable(args.topic, partitions=args.topic_partitions)


def _save(table: DocumentTable, rows: DataFrame, key: str, source: str) -> None:
    body = json_encode(*[F.col(f"`{c}`") for c in rows.columns])
    save_documents(table, rows, F.col(key), body, F.lit(source), F.localtimestamp(), F.monotonically_increasing_id())


def _load(table: DocumentTable, lines: DataFrame, source: str) -> None:
    load_json_documents(table, lines, F.col("value"), F.lit(source), F.localtimestamp(), F.monotonically_increasing_id())


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="docflow")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in JOBS:
        p = sub.add_parser(name)
        p.add_argument("--landing")
        p.add_argument("--topic")
        p.add_argument("--table")
        p.add_argument("--checkpoint")
        p.add_argument("--quarantine")
        p.add_argument("--input")
        p.add_argument("--output")
        p.add_argument("--key")
        p.add_argument("--id", nargs="+", default=[])
        p.add_argument("--mode", default="raw", choices=["raw", "parsed"])
        p.add_argument("--kafka-servers")
        p.add_argument("--topic-partitions", type=int, default=64)
        p.add_argument("--max-messages-per-trigger", type=int, default=DEFAULT_MAX_MESSAGES_PER_TRIGGER)
        p.add_argument("--keep-first", action="store_true")
        p.add_argument("--ledger")
        p.add_argument("--drop-repeats-within")
        p.add_argument("--available-now", action="store_true")
        p.add_argument("--create-table", action="store_true")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"docflow-{args.job}").getOrCreate()
    trigger = {"availableNow": True} if args.available_now else None
    table = DocumentTable.open(spark, args.table, create=args.create_table) if args.table else None
    if args.job == "producer":
        start_producer(spark, args.landing, _topic(args), args.checkpoint, rejects_dir=args.quarantine, trigger=trigger,
                       dedup_first=args.keep_first, ledger_dir=args.ledger).awaitTermination()
    elif args.job == "publish":
        folder, _, name = args.input.rstrip("/").rpartition("/")
        start_publisher(table_stream(spark, folder or ("/" if args.input.startswith("/") else "."), name), args.key, _topic(args),
                        args.checkpoint, trigger).awaitTermination()
    elif args.job == "consumer":
        start_consumer(spark, _topic(args), table, args.checkpoint, mode=args.mode, trigger=trigger, dedup_first=args.keep_first,
                       max_messages_per_trigger=args.max_messages_per_trigger,
                       drop_repeats_within=args.drop_repeats_within).awaitTermination()
    elif args.job == "backfill":
        backfill(spark, args.landing, args.mode).write.mode("errorifexists").parquet(args.output)
    elif args.job == "ledger":
        for row in file_ledger(spark, args.landing, args.checkpoint, args.ledger).orderBy("path").toLocalIterator():
            print(row["status"], row["messages"], row["path"], sep="\t")
    elif args.job == "resolve":
        write_resolved(table, args.mode)
    elif args.job == "save":
        _save(table, spark.read.parquet(args.input), args.key, args.input)
    elif args.job == "load":
        _load(table, spark.read.text(args.input), args.input)
    elif args.job == "scan":
        scan_with_saves(table).write.mode("errorifexists").parquet(args.output)
    else:
        for row in scan_with_saves(table).where(F.col("_id").isin(args.id)).orderBy("_id").collect():
            print(row["value"])


if __name__ == "__main__":
    main()
