"""Edge cases of the CSV reader, the payload parser, empty input and replayed messages, on input built here."""

import os

from pyspark.sql import functions as F

from docflow import schemas
from docflow.plans import exports
from docflow.plans.topic_views import parsed_payloads
from docflow.sources.topic import MESSAGE_SCHEMA
from docflow.streaming import consumer as cons
from docflow.tables.document_table import DocumentTable
from docflow.workspace import new_run_dir

def line(extra: str = "", **fields: str) -> str:
    """A 51-field export line with the given raw field texts by column name, the others empty."""
    return ",".join(fields.get(c, "") for c in schemas.COLUMN_NAMES) + extra


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _land(spark, text):
    root = _local(new_run_dir(spark, "edge"))
    os.makedirs(f"{root}/landing", exist_ok=True)
    with open(f"{root}/landing/items.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return root


def test_csv_reader_cases(spark):
    # Made-up export lines, one per case; fields after the fourth are empty unless the case needs them.
    lines = [
        line(_id="ID", type="Type", SKU="SKU", name="Name"),
        "",
        line(_id="1", type="simple", SKU="s1", name="a"),
        line(",extra,more", _id="2", type="simple", SKU="s2", name="b"),
        "3,c",
        line(_id="4", type="simple", SKU="s4", name="d", isPublished="oops"),
        line(type="simple", SKU="s5", name="e"),
        line(_id=" 6 ", type="  simple  ", SKU=" s6 ", name="  f  "),
        line(_id="7", type="simple", SKU="s7", name='"  g  "'),
        line(_id="8", type="simple", SKU="s8", name='""'),
        line(_id="9", type="simple", SKU="s9", name='"say ""hi"", ok"'),
        line(_id="10", type="simple", SKU="s10", name='"two\nlines"'),
        line(_id="11", type="simple", SKU="s11", name="k", isPublished="1.0"),
        line(_id="12", type="simple", SKU="s12", name="l", weightInLbs=".8"),
        "13,simple,s13,m\r",
    ]
    root = _land(spark, "\n".join(lines) + "\n")
    rows = {r["_id"]: r for r in exports.item_records(spark, f"{root}/landing").collect()}
    assert set(rows) == {"1", "2", "3", "4", None, "6", "7", "8", "9", "10", "11", "12", "13"}
    assert rows["6"]["type"] == "simple" and rows["6"]["SKU"] == "s6" and rows["6"]["name"] == "f"
    assert rows["7"]["name"] == "  g  "
    assert rows["8"]["name"] is None
    assert rows["9"]["name"] == 'say "hi", ok'
    assert rows["10"]["name"] == "two\nlines"
    assert rows["4"]["isPublished"] is None and rows["11"]["isPublished"] is None
    assert rows["12"]["weightInLbs"] == 0.8
    assert rows["13"]["name"] == "m"
    reasons = {(r["_id"], r["reason"]) for r in exports.quarantined_records(spark, f"{root}/landing").collect()}
    assert reasons == {("2", "field_count"), ("3", "field_count"), ("4", "bad_number"), (None, "missing_id"),
                       ("11", "bad_number"), ("13", "field_count")}


def test_payload_cases(spark):
    # Made-up message values: well formed, wrong types, wrong case, truncated, substring only,
    # array at the root, unknown field, empty, null.
    values = [
        '{"_id":"1","isPublished":1,"RegularPrice":2,"dimension":{}}',
        '{"_id":2,"isPublished":"x","RegularPrice":2.5,"IsFeatured":1.0}',
        '{"_ID":"3","isPublished":1}',
        '{"_id":"4",',
        '{"user_id":5}',
        '[{"_id":"6"}]',
        '{"_id":"7","zzz":1}',
        "",
        None,
        '{"_id":"9","SalePrice":"NaN"}',
        '{"_id":"10","name":{"a":1},"options":{"attribute1":{"attribute1Name":["x"]}}}',
        '{"_id":{"x":1},"name":"{not json"}',
        '{"_id":"12","name":"[kept]","SKU":true,"Tags":12.50}',
        '{"_id":"13"} x',
        '{"_id":"14"}{"_id":"15"}',
        '{"_id":"16","name":"} x"}  ',
    ]
    rows = [(b"k", None if v is None else v.encode(), "t", 0, i, None, 0) for i, v in enumerate(values)]
    parsed = {r["offset"]: r for r in parsed_payloads(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}
    assert set(parsed) == {0, 1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 12, 13, 14, 15}
    assert (parsed[13]["_id"], parsed[14]["_id"]) == (None, None)
    assert (parsed[15]["_id"], parsed[15]["name"]) == ("16", "} x")
    assert (parsed[10]["_id"], parsed[10]["name"], parsed[10]["attribute1Name"]) == ("10", '{"a":1}', '["x"]')
    assert (parsed[11]["_id"], parsed[11]["name"]) == ('{"x":1}', "{not json")
    assert (parsed[12]["name"], parsed[12]["SKU"], parsed[12]["Tags"]) == ("[kept]", "true", "12.5")
    assert (parsed[9]["_id"], parsed[9]["SalePrice"]) == ("9", None)
    assert (parsed[0]["_id"], parsed[0]["isPublished"], parsed[0]["RegularPrice"]) == ("1", 1, 2.0)
    assert parsed[0]["weightInLbs"] is None
    assert (parsed[1]["_id"], parsed[1]["isPublished"], parsed[1]["RegularPrice"], parsed[1]["IsFeatured"]) == (
        "2", None, 2.5, None)
    assert (parsed[2]["_id"], parsed[2]["isPublished"]) == (None, 1)
    for i in (3, 4, 5, 7):
        assert all(parsed[i][c] is None for c in schemas.PAYLOAD_SCALARS), i
    assert parsed[6]["_id"] == "7"


def test_replayed_messages_leave_the_table_unchanged(spark):
    root = new_run_dir(spark, "replay")
    rows = [(b"a", b'{"_id":"a","n":1}', "t", 0, 1, None, 0), (b"a", b'{"_id":"a","n":2}', "t", 0, 2, None, 0)]
    table = DocumentTable.create(spark, f"{root}/table")
    cons.consume_bounded(table, spark.createDataFrame(rows, MESSAGE_SCHEMA), batch_id=0)
    once = sorted(map(tuple, cons.current_documents(table).collect()))
    # The same messages delivered again in a later batch, as an at-least-once topic may do.
    cons.consume_bounded(table, spark.createDataFrame(rows, MESSAGE_SCHEMA), batch_id=1)
    assert sorted(map(tuple, cons.current_documents(table).collect())) == once == [("a", '{"_id":"a","n":2}')]
    assert cons.changes(table).where(F.col("key") == "a").count() == 4


def test_audit_paths_with_spaces_plus_and_non_ascii(spark):
    root = _local(new_run_dir(spark, "paths"))
    os.makedirs(f"{root}/landing/sub dir", exist_ok=True)
    with open(f"{root}/landing/sub dir/a+b Ü.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write("header\n" + line(_id="1", type="simple") + "\n" + line(_id="1", type="simple") + "\n3,x\n")
    open(f"{root}/landing/empty.CSV", "w").close()
    audit = {r["path"]: tuple(r)[1:] for r in exports.file_audit(spark, f"{root}/landing").collect()}
    assert audit == {"sub dir/a+b Ü.csv": (3, 1, 2), "empty.CSV": (0, 0, 0)}
    paths = {r["path"] for r in exports.item_records(spark, f"{root}/landing").collect()}
    assert paths == {"sub dir/a+b Ü.csv"}
