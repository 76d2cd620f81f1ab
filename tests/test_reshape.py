"""Reshaping steps on a few typed records built here."""

import json

from pyspark.sql import functions as F

from docflow import schemas
from docflow.operators.items import item_messages, record_rejects, typed_records
from docflow.operators.reshape import (
    decode_messages,
    drop_columns,
    flatten_payload,
    keyed_envelope,
    nest_document,
    parse_payload,
)


def _text_rows(spark, rows):
    cols = ", ".join(f"{n} string" for n in schemas.COLUMN_NAMES)
    return spark.createDataFrame(rows, f"{cols}, malformed boolean, path string")


def _row(**values):
    base = {n: None for n in schemas.COLUMN_NAMES}
    base.update(values)
    return tuple(base[n] for n in schemas.COLUMN_NAMES)


def test_widths_and_nesting(spark):
    # Made-up records: a clean one, one with a bad integer, one without an id, one with a wrong field count.
    rows = [
        _row(_id="1", type="simple", isPublished="1", weightInLbs=".5", attribute1Name="Color", Position="3") + (False, "a.csv"),
        _row(_id="2", type="simple", isPublished="yes") + (False, "a.csv"),
        _row(type="simple") + (False, "b.csv"),
        _row(_id="4", type="simple") + (True, "b.csv"),
    ]
    records = typed_records(_text_rows(spark, rows), keep=["path"])
    assert len(records.columns) == 51 + 2
    assert len(drop_columns(records.select(*schemas.COLUMN_NAMES)).columns) == 45
    docs = nest_document(records)
    assert len(docs.columns) == 35
    first = docs.where(F.col("_id") == "1").first()
    assert first["dimension"]["weightInLbs"] == 0.5
    assert first["options"]["attribute1"]["attribute1Name"] == "Color"
    third = docs.where(F.col("_id").isNull()).first()
    assert third["dimension"] is not None and third["options"]["attribute2"] is not None
    reasons = {(r["path"], r["_id"], r["reason"]) for r in record_rejects(records).collect()}
    assert reasons == {("a.csv", "2", "bad_number"), ("b.csv", None, "missing_id"), ("b.csv", "4", "field_count")}

    messages = item_messages(records)
    assert messages.columns == ["key", "value"]
    values = {r["key"]: json.loads(r["value"]) for r in messages.collect()}
    assert values["1"]["isPublished"] == 1 and "Position" not in values["1"]
    assert values["2"]["options"] == {"attribute1": {}, "attribute2": {}}


def test_decode_parse_flatten_is_42_wide(spark):
    envelope = keyed_envelope(spark.createDataFrame([("9", "n")], "_id string, name string"))
    raw = envelope.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    decoded = decode_messages(raw)
    flat = flatten_payload(parse_payload(decoded), keep=["key"])
    assert len(flat.columns) == 42
    row = flat.first()
    assert (row["key"], row["_id"], row["name"], row["dimension"]) == ("9", "9", "n", None)
