"""Producer and consumer streams on small landed files and messages built here."""

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from docflow.sources.topic import MESSAGE_SCHEMA, MessageTable, write_message_files
from docflow.streaming import consumer as cons
from docflow.tables.document_table import DocumentTable, TableNotFoundError
from docflow.workspace import new_run_dir

HEADER = "ID,Type,SKU,Name," + ",".join(f"c{i}" for i in range(47))


def record(item_id: str, name: str, price: str = "", extra: int = 0) -> str:
    fields = [item_id, "simple", f"sku-{item_id}", name] + [""] * 47
    fields[24] = price
    return ",".join(fields + ["x"] * extra)


def land(folder: str, name: str, lines: list[str], mtime: float) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        for line in [HEADER, ""] + lines:
            fh.write(line + "\n")
    os.utime(path, (mtime, mtime))


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


@pytest.fixture()
def run(spark):
    root = new_run_dir(spark, "stream-test")
    os.makedirs(local(root), exist_ok=True)
    return root


def _docs(table):
    return {r["key"]: json.loads(r["value"]) for r in cons.current_documents(table).collect()}


def _messages(spark, rows):
    data = [(None if k is None else k.encode(), None if v is None else v.encode(), "t", p, o, None, 0)
            for k, v, p, o in rows]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def test_consumer_refuses_missing_table(spark, run):
    with pytest.raises(TableNotFoundError):
        cons.start_consumer(spark, MessageTable(f"{run}/topic"), DocumentTable(spark, f"{run}/nowhere"), f"{run}/c")


def test_consumer_dedup_keeps_first_across_restarts(spark, run):
    topic = MessageTable(f"{run}/topic", records_per_file=2)
    # Made-up messages: key k updated later, a null key, a value without the marker.
    _messages(spark, [("k", '{"_id":"k","v":1}', 0, 5), ("j", '{"_id":"j"}', 1, 3), (None, '{"_id":"x"}', 0, 6),
                      ("k", '{"_id":"k","v":0}', 0, 4)]).write.parquet(f"{topic.path}/batch_id=0")
    table = DocumentTable.create(spark, f"{run}/table")
    ckpt = f"{run}/ckpt"
    cons.run_consumer(spark, topic, table, ckpt, dedup_first=True)
    _messages(spark, [("k", '{"_id":"k","v":2}', 0, 9), ("m", "no marker", 0, 10)]).write.parquet(
        f"{topic.path}/batch_id=1")
    query = cons.run_consumer(spark, topic, table, ckpt, dedup_first=True)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2  # one for each key kept, none for refused messages
    got = {r["key"]: r["value"] for r in cons.current_documents(table, keep_first=True).collect()}
    assert got == {"k": '{"_id":"k","v":0}', "j": '{"_id":"j"}'}
    assert sorted((r["key"] or "", r["reason"]) for r in cons.rejects(table).collect()) == [("", "null_key"), ("m", "no_id_text")]


def test_consumer_batches_respect_cap(spark, run):
    topic = MessageTable(f"{run}/topic", records_per_file=3)
    rows = [(f"k{i % 4}", f'{{"_id":"k{i % 4}","n":{i}}}', i % 2, i) for i in range(20)]
    _messages(spark, rows).coalesce(1).write.option("maxRecordsPerFile", 3).parquet(f"{topic.path}/batch_id=0")
    table = DocumentTable.create(spark, f"{run}/table")
    cons.run_consumer(spark, topic, table, f"{run}/ckpt", max_messages_per_trigger=3)
    stats = cons.batch_stats(table).collect()
    assert sum(r["messages_read"] for r in stats) == 20
    assert max(r["messages_read"] for r in stats) <= 3
    docs = _docs(table)
    assert {k: v["n"] for k, v in docs.items()} == {"k0": 16, "k1": 17, "k2": 18, "k3": 19}
    report = cons.cap_report(table, 3).first()
    assert (report["messages_read"], report["messages_written"], report["max_batch_read"], report["within_cap"]) == (
        20, 20, 3, True)


def test_command_line_jobs(spark, run):
    from docflow.__main__ import main

    landing = f"{local(run)}/landing"
    land(landing, "items.csv", [record("1", "a"), record("2", "b"), record("1", "c")], 1_700_000_000)
    main(["producer", "--landing", landing, "--topic", f"{run}/topic", "--checkpoint", f"{run}/p",
          "--available-now"])
    main(["consumer", "--topic", f"{run}/topic", "--table", f"{run}/table", "--checkpoint", f"{run}/c",
          "--available-now", "--create-table", "--mode", "parsed"])
    table = DocumentTable(spark, f"{run}/table")
    got = {r["key"]: r["name"] for r in cons.current_documents(table, cons.PARSED).collect()}
    assert got == {"1": "c", "2": "b"}
    main(["resolve", "--table", f"{run}/table", "--mode", "parsed"])
    got = {r["key"]: r["name"] for r in cons.current_documents(table, cons.PARSED).collect()}
    assert got == {"1": "c", "2": "b"}
    main(["backfill", "--landing", landing, "--output", f"{run}/backfill"])
    assert sorted(r["_id"] for r in spark.read.parquet(f"{run}/backfill").collect()) == ["1", "2"]


def test_reads_overlay_new_batches_on_the_resolved_copy(spark, run):
    table = DocumentTable.create(spark, f"{run}/table")
    first = [("a", '{"_id":"a","n":1}', 0, 5), ("b", '{"_id":"b","n":1}', 1, 2), ("a", '{"_id":"a","n":0}', 0, 3)]
    cons.consume_bounded(table, _messages(spark, first), batch_id=0)
    assert cons.write_resolved(table) == 0
    # A later batch: a newer "a", an older "b" that must not win, and a new key.
    later = [("a", '{"_id":"a","n":2}', 0, 9), ("b", '{"_id":"b","n":0}', 1, 1), ("c", '{"_id":"c"}', 0, 10)]
    cons.consume_bounded(table, _messages(spark, later), batch_id=1)
    got = {r["key"]: json.loads(r["value"]) for r in cons.current_documents(table).collect()}
    assert got == {"a": {"_id": "a", "n": 2}, "b": {"_id": "b", "n": 1}, "c": {"_id": "c"}}
    assert cons.write_resolved(table) == 1
    assert {r["key"] for r in cons.current_documents(table).collect()} == {"a", "b", "c"}


def test_a_second_resolve_reads_only_new_batches(spark, run):
    table = DocumentTable.create(spark, f"{run}/table")

    def store(batch_id, *rows):
        cons.store_batch(table, _messages(spark, rows), batch_id)

    store(0, *[(f"k{n:05}", f'{{"_id":"k{n}"}}', 0, n) for n in range(3_000)])
    assert cons.write_resolved(table) == 0
    shutil.move(f"{local(run)}/table/changes/batch_id=0", f"{local(run)}/moved")  # whoever reads it again fails to find its keys
    store(1, ("k00001", '{"_id":"k1","v":2}', 0, 9_000), ("new", '{"_id":"new"}', 0, 9_001))
    assert cons.write_resolved(table) == 1 == cons.write_resolved(table)
    assert table.versions("resolved") == [0, 1]
    found = cons.current_documents(table)
    assert found.count() == 3_001
    one = found.where(F.col("key").isin("k00001"))
    assert [r["value"] for r in one.collect()] == ['{"_id":"k1","v":2}']
    assert "PushedFilters: [IsNotNull(key), EqualTo(key,k00001)]" in one._jdf.queryExecution().toString()


def test_readers_side_by_side_read_each_message_once_under_the_cap(spark, run):
    topic = MessageTable(f"{run}/topic", records_per_file=3, readers=4)
    table = DocumentTable.create(spark, f"{run}/table")

    def publish(batch_id, numbers):
        rows = [(f"k{i % 5}", f'{{"_id":"k{i % 5}","n":{i}}}', i % 2, i) for i in numbers]
        write_message_files(_messages(spark, rows).coalesce(1), topic, batch_id)
        cons.run_consumers(spark, topic, table, f"{run}/ckpt", max_messages_per_trigger=3)

    publish(0, range(30))
    assert {r["batch_id"] // cons.READER_BATCHES for r in cons.batch_stats(table).collect()} == {0, 1, 2, 3}
    publish(1, range(30, 37))
    assert cons.cap_report(table, 3).first()["max_batch_read"] == 3
    assert sorted(r["offset"] for r in cons.changes(table).collect()) == list(range(37))
    assert {k: v["n"] for k, v in _docs(table).items()} == {"k0": 35, "k1": 36, "k2": 32, "k3": 33, "k4": 34}


def test_first_message_of_a_key_stays_whichever_reader_meets_it(spark, run):
    topic = MessageTable(f"{run}/topic", records_per_file=1, readers=2)
    table = DocumentTable.create(spark, f"{run}/table")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    for batch_id, offsets in enumerate([(5, 6, 7), (8, 4, 9)]):
        rows = [("k", f'{{"_id":"k","n":{n}}}', 0, n) for n in offsets]
        write_message_files(_messages(spark, rows).coalesce(1), topic, batch_id)
        cons.run_consumers(spark, topic, table, f"{run}/ckpt", dedup_first=True, max_messages_per_trigger=1)
    assert [json.loads(r["value"])["n"] for r in cons.current_documents(table, keep_first=True).collect()] == [4]
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions


def test_resolved_copy_leaves_out_no_batch_of_a_slower_reader(spark, run):
    table = DocumentTable.create(spark, f"{run}/table")

    def store(batch_id, key, n):
        cons.store_batch(table, _messages(spark, [(key, f'{{"_id":"{key}","n":{n}}}', 0, n)]), batch_id)

    store(0, "a", 1)
    store(cons.READER_BATCHES + 7, "b", 2)
    assert cons.write_resolved(table) == cons.READER_BATCHES + 7
    store(1, "a", 3)  # a lower number than the other reader's, but written later
    assert {k: v["n"] for k, v in _docs(table).items()} == {"a": 3, "b": 2}
    cons.write_resolved(table)
    assert {k: v["n"] for k, v in _docs(table).items()} == {"a": 3, "b": 2}
    assert cons.newest_batches(table) == [1, cons.READER_BATCHES + 7]


def test_local_checkpoints_are_written_without_a_process_for_each_file(spark, run, monkeypatch):
    from pyspark.sql.streaming import DataStreamWriter

    used, original = [], DataStreamWriter.start

    def start(self, *args, **kwargs):
        used.append(spark.conf.get(cons.CHECKPOINT_FILES, None))
        return original(self, *args, **kwargs)

    monkeypatch.setattr(DataStreamWriter, "start", start)
    topic = MessageTable(f"{run}/topic")
    write_message_files(_messages(spark, [("k", '{"_id":"k"}', 0, 1)]), topic, 0)
    table = DocumentTable.create(spark, f"{run}/table")
    cons.run_consumer(spark, topic, table, f"{run}/ckpt")
    assert used == [cons.LOCAL_CHECKPOINT_FILES] and spark.conf.get(cons.CHECKPOINT_FILES, None) is None
    cons.run_consumer(spark, topic, table, f"{run}/ckpt")  # a restart finds what was written
    assert sorted(_docs(table)) == ["k"] and cons.batch_stats(table).count() == 1
