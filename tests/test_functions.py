"""Scalar functions and reshaping on small rows built here, odd ones included."""

import pytest
from pyspark.sql import functions as F

from docflow import schemas
from docflow.functions.json import json_decode, json_encode
from docflow.functions.messages import has_id_marker, null_flag
from docflow.sources.topic import KafkaTopic, MessageTable, files_per_trigger, kafka_source_options


def test_schema_widths():
    assert len(schemas.csv_schema().fields) == 51
    assert len(schemas.document_schema().fields) == 35
    assert len(schemas.payload_schema().fields) == 41
    leaves = sum(len(f.dataType.fields) if f.name == "dimension" else 8 if f.name == "options" else 1
                 for f in schemas.payload_schema().fields)
    assert leaves == 51


def test_marker_and_null_flag(spark):
    # Made-up message values for the test.
    rows = [('{"_id":"1"}',), ('{"user_id":5}',), ('{"_ID":"3"}',), ("",), (None,), ("a%id",)]
    got = spark.createDataFrame(rows, "v string").select(
        has_id_marker(F.col("v")).alias("m"), null_flag(F.col("v")).alias("f")
    ).collect()
    assert [r["m"] for r in got] == [True, True, False, False, None, False]
    assert [r["f"] for r in got] == [1, 1, 1, 1, 0, 1]


def test_json_round_trip_keeps_nested_and_empty_structs(spark):
    from docflow.operators.reshape import document_columns

    cols = ", ".join(f"CAST(NULL AS {t}) AS {n}" for n, t in schemas.ITEM_COLUMNS)
    df = spark.sql(f"SELECT {cols}").withColumn("_id", F.lit("9")).withColumn("weightInLbs", F.lit(1.5))
    doc = df.select(*document_columns())
    text = doc.select(json_encode().alias("j")).first()["j"]
    assert text == '{"_id":"9","dimension":{"weightInLbs":1.5},"options":{"attribute1":{},"attribute2":{}}}'
    back = spark.createDataFrame([(text,)], "j string").select(json_decode(F.col("j"), schemas.payload_schema()).alias("p"))
    row = back.select("p._id", "p.dimension.weightInLbs", "p.options.attribute1.attribute1Name").first()
    assert tuple(row) == ("9", 1.5, None)


def test_kafka_option_mapping():
    topic = KafkaTopic("items", "broker:9092", (("kafka.security.protocol", "SSL"),))
    opts = kafka_source_options(topic)
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "items", "startingOffsets": "earliest",
        "failOnDataLoss": "false", "includeHeaders": "true", "maxOffsetsPerTrigger": "1000", "kafka.security.protocol": "SSL",
    }
    assert files_per_trigger(MessageTable("/x", records_per_file=1000), 1000) == 1
    assert files_per_trigger(MessageTable("/x", records_per_file=250), 1000) == 4
    assert files_per_trigger(MessageTable("/x", records_per_file=1000), None) is None
    with pytest.raises(ValueError):
        files_per_trigger(MessageTable("/x", records_per_file=5000), 1000)
