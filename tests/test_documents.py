"""Document-table jobs against SQL, and the typed fetch against the brute-force model."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from docflow.streaming.consumer import consume_bounded
from docflow.tables.document_table import DocumentTable
from docflow.tables.snapshots import compact, write_snapshot
from docflow.workspace import new_run_dir


def _parsed_table(d):
    m = pd.read_parquet(f"{d}/topic_messages.parquet")
    best = {}
    for r in m.itertuples():
        if r.key is None or r.value is None:
            continue
        value = r.value.decode("utf-8")
        if "_id" not in value:
            continue
        payload = bf.parse_payload(value)
        if payload["_id"] is None:
            continue
        key = r.key.decode("utf-8")
        if key not in best or (r.offset, r.partition) > best[key][0]:
            best[key] = ((r.offset, r.partition), payload)
    return {k: v[1] for k, v in best.items()}


def test_json_load_refuses_bodies_without_id(spark):
    from pyspark.sql import functions as F

    from docflow.tables.document_table import DocumentTable
    from docflow.tables.saves import load_json_documents, save_rejects, saved_documents
    from docflow.workspace import new_run_dir

    # Made-up inserts for the test: valid, numeric id, array root, truncated, no id, null id, case variant.
    rows = [
        (1, '{"_id":"a","x":1}', "2026-03-01 00:00:00"),
        (2, '{"_id":7,"x":2}', "2026-03-01 00:00:01"),
        (3, '[{"_id":"b"}]', "2026-03-01 00:00:02"),
        (4, '{"_id":"c",', "2026-03-01 00:00:03"),
        (5, '{"title":"no id"}', "2026-03-01 00:00:04"),
        (6, '{"_id":null}', "2026-03-01 00:00:05"),
        (7, '{"_id":"A","x":3}', "2026-03-01 00:00:06"),
        (8, '{"_id":"a","x":9}', "2026-03-01 00:00:06"),
        (9, '{"_id":"a","x":10} trailing', "2026-03-01 00:00:07"),
        (10, '{"in":{"_id":1},"_id":7.10}', "2026-03-01 00:00:08"),
        (11, '{"_id": 1e3}', "2026-03-01 00:00:08"),
        (12, '{"_id":"7.1","in":{"_id":7.100}}', "2026-03-01 00:00:08"),
    ]
    df = spark.createDataFrame(rows, "insert_id long, body string, ts string").withColumn(
        "inserted_at", F.col("ts").cast("timestamp_ntz"))
    table = DocumentTable.open(spark, new_run_dir(spark, "json-load-test"), create=True)
    load_json_documents(table, df, F.col("body"), F.lit("shell"), F.col("inserted_at"), F.col("insert_id"))
    got = {r["id"]: json.loads(r["value"]) for r in saved_documents(table).collect()}
    assert [got.pop(spelled)["_id"] for spelled in ("7.10", "1e3", "7.1")] == [7.1, 1000.0, "7.1"]
    assert got == {"a": {"_id": "a", "x": 9}, "7": {"_id": 7, "x": 2}, "A": {"_id": "A", "x": 3}}
    assert sorted(r["save_order"] for r in save_rejects(table).collect()) == [3, 4, 5, 6, 9]


def test_batch_save_requires_table_unless_created(spark):
    from docflow.tables.document_table import DocumentTable, TableNotFoundError
    from docflow.workspace import new_run_dir

    path = new_run_dir(spark, "missing-table")
    with pytest.raises(TableNotFoundError):
        DocumentTable.open(spark, path)
    assert DocumentTable.open(spark, path, create=True).exists()


def test_compaction_writes_beside_the_previous_snapshot(spark):
    from docflow.sources.topic import MESSAGE_SCHEMA
    from docflow.streaming.consumer import consume_bounded
    from docflow.tables.document_table import DocumentTable
    from docflow.tables.snapshots import SNAPSHOT_SCHEMA, compact, write_snapshot
    from docflow.workspace import new_run_dir

    table = DocumentTable.create(spark, new_run_dir(spark, "compaction-test"))
    old = [(b"a", b'{"_id":"a","v":1}', "t", 0, 5, None, 0), (b"b", b'{"_id":"b","v":1}', "t", 0, 6, None, 0)]
    consume_bounded(table, spark.createDataFrame(old, MESSAGE_SCHEMA), batch_id=0)
    write_snapshot(table, version=0)
    # A change that arrives later but carries a smaller offset still replaces the snapshot's row.
    new = [(b"a", b'{"_id":"a","v":2}', "t", 0, 3, None, 0)]
    consume_bounded(table, spark.createDataFrame(new, MESSAGE_SCHEMA), batch_id=1)
    got = {r["key"]: json.loads(r["value"])["v"] for r in compact(table, 0, 0, 1).collect()}
    assert got == {"a": 2, "b": 1}
    assert {r["key"] for r in table.read_snapshot(0, SNAPSHOT_SCHEMA).collect()} == {"a", "b"}
    with pytest.raises(FileExistsError):
        compact(table, 0, 0, 1)


def test_lookup_splits_an_id_that_many_requests_ask_for(spark, run_settings):
    from pyspark.sql import functions as F

    from docflow.plans.lookups import lookup_documents
    from docflow.sources.topic import MESSAGE_SCHEMA
    from docflow.streaming.consumer import consume_bounded, current_documents, write_resolved
    from docflow.tables.document_table import DocumentTable
    from docflow.workspace import new_run_dir

    table = DocumentTable.create(spark, new_run_dir(spark, "hot-lookup"))
    messages = spark.range(2000).selectExpr(
        "encode(string(id), 'UTF-8') AS key", """encode('{"_id":1}', 'UTF-8') AS value""", "'t' AS topic", "0 AS partition", "id AS offset",
        "timestamp_ntz'2026-01-01' AS timestamp", "0 AS timestampType")
    consume_bounded(table, messages.select(*MESSAGE_SCHEMA.names))
    write_resolved(table)
    # Made-up requests: half of them ask for one id.
    requests = spark.range(0, 200_000, numPartitions=20).select(
        F.col("id").alias("request_id"), F.when(F.col("id") % 2 == 0, "7").otherwise((F.col("id") % 2000).cast("string")).alias("item_id"))
    run_settings({"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                  "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"})
    found = lookup_documents(requests, current_documents(table))
    assert found.where("found").count() == 200_000
    rows = found.select("request_id", "found", "value")
    rows.collect()
    assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()


def test_number_ids_keep_the_spelling_of_the_documents_own_id(spark):
    from pyspark.sql import functions as F

    from docflow.tables.saves import id_as_written

    bodies = {
        '{"_id":7.10,"in":{"_id":7.100}}': "7.10", '{"in":[{"_id":7.100}],"_id" : 7.10}': "7.10", '{"_id":-0}': "-0", '{"_id":"7.1","in":{"_id":7.100}}': "7.1",
        '{"a":"{ \\"_id\\":3.00","_id":3.0}': "3.0", '{"_id":12}': "12", '{"_id":"_id","x":"_id"}': "_id", '{"_id":null,"in":{"_id":1.0}}': None,
    }
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").withColumn("parsed", F.from_json("body", "_id string")["_id"])
    assert {r["body"]: r["id"] for r in rows.select("body", id_as_written("body", "parsed").alias("id")).collect()} == bodies


def test_a_late_older_record_does_not_replace_a_newer_one_at_compaction(spark):
    from docflow.sources.topic import order_headers

    table = DocumentTable.create(spark, f"{new_run_dir(spark, 'late')}/table")
    for batch, (order, value) in enumerate([("2", "new"), ("1", "old"), ("3", "newest")]):
        row = spark.createDataFrame([("k", f'{{"_id":"{value}"}}', 0, batch)], "key string, value string, partition int, offset long")
        consume_bounded(table, row.withColumn("headers", order_headers(F.lit(order))), batch_id=batch)
        if batch == 0:
            write_snapshot(table, 0)
        else:
            kept = compact(table, batch - 1, batch - 1, batch).collect()
            assert [tuple(r) for r in kept] == [("k", '{"_id":"new"}' if batch == 1 else '{"_id":"newest"}')]
