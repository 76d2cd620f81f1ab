"""Input that readers once skipped: old file dates, other file names, half-written batches, tables stored as folders."""

import os
import shutil
import time

import pytest
from docflow.sources.landing import export_lines, item_exports
from docflow.sources.topic import MessageTable
from docflow.streaming import consumer as cons
from docflow.tables.document_table import CHANGES, DocumentTable
from docflow.workspace import new_run_dir
from test_streaming import land, local, record


def test_resolved_copy_leaves_out_a_batch_still_being_written(spark):
    table = DocumentTable.create(spark, new_run_dir(spark, "half-written"))
    columns = "partition int, offset long, key string, value string, reason string, outcome string"
    for batch, key in enumerate("ab"):
        table.write_batch(spark.createDataFrame([(0, batch, key, "{}", None, cons.KEPT)], columns), CHANGES, batch, ["outcome"])
    done = local(f"{table.area(CHANGES)}/batch_id=1/_SUCCESS")
    os.rename(done, done + "-later")  # batch 1 as it looks before its write has ended
    assert cons.write_resolved(table) == 0
    shutil.copy(done + "-later", done)
    assert {r["key"] for r in cons.current_documents(table).collect()} == {"a", "b"}


def test_stream_goes_on_when_a_listed_file_has_vanished(spark):
    run = new_run_dir(spark, "vanished")
    landing, seen = f"{local(run)}/landing", []
    for number in (1, 2, 3):
        land(landing, f"{number}.csv", [record(str(number), "a")], 1_700_000_000 + number)

    def handle(batch, batch_id):
        seen.extend(r["_id"] for r in item_exports(batch).collect())
        if batch_id == 0:  # the stream has listed all three files by now
            os.rename(f"{landing}/2.csv", f"{local(run)}/moved.csv")

    stream = export_lines(spark, landing, streaming=True, max_files_per_trigger=1)
    stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{run}/ckpt").trigger(availableNow=True).start().awaitTermination()
    assert seen == ["1", "3"]


def test_state_of_dropped_repeats_stays_flat(spark):
    run = new_run_dir(spark, "flat-state")
    topic, table, states = MessageTable(f"{run}/topic"), DocumentTable.create(spark, f"{run}/table"), []
    for batch in range(4):
        row = spark.createDataFrame([(f"k{batch}", '{"_id":"x"}', 0, batch)], "key string, value string, partition int, offset long")
        row.selectExpr("cast(key AS binary) AS key", "cast(value AS binary) AS value", "'items' AS topic", "partition", "offset").write.parquet(f"{topic.path}/batch_id={batch}")
        query = cons.run_consumer(spark, topic, table, f"{run}/consumer", drop_repeats_within="1 second")
        states.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
        time.sleep(2.2)  # longer than a record is remembered
    assert max(states) <= 2
    assert cons.changes(table).count() == 4
