"""The change feed and field profiles, against plain Python on small made-up messages."""

import json
import random

from pyspark.sql import functions as F

from docflow.functions.json_fields import field_profile
from docflow.operators.in_order import with_previous, with_running_totals
from docflow.plans.changes import changed_items, message_documents


def test_only_messages_that_change_their_item_are_reported(spark):
    bodies = [
        ("k", {"_id": "k", "name": "a", "RegularPrice": 1}), ("k", {"RegularPrice": 1.0, "_id": "k", "name": "a", "options": {}}),
        ("k", {"_id": "k", "name": "A", "dimension": {"weightInLbs": 2}}), ("j", {"_id": "j", "Stock": "1"}), ("j", {"_id": "j", "Stock": "2"}),
        ("k", {"_id": "k", "name": "a", "RegularPrice": 1}), ("k", {"name": "no id"}), (None, {"_id": "x"}),
    ]
    rows = [(k, json.dumps(v), "items", 0, n) for n, (k, v) in enumerate(bodies)]
    messages = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long").withColumn("timestamp", F.localtimestamp())
    for size in (1, 2, 100):
        found = changed_items(message_documents(messages), offsets_per_part=size).orderBy("offset").collect()
        assert [(r["offset"], r["change"], r["changed_fields"]) for r in found] == [
            (0, "new", None), (2, "changed", "name,RegularPrice,weightInLbs"), (3, "new", None), (5, "changed", "name,RegularPrice,weightInLbs"),
        ]


def test_rows_before_are_found_across_parts(spark):
    rng = random.Random(5)
    places = rng.sample(range(1000), 200)
    rows = [(rng.choice("aab"), place, rng.randrange(9)) for place in places]
    df = spark.createDataFrame(rows, "k string, at int, v int")
    part = F.floor(F.col("at") / 70)
    previous = {(r["k"], r["at"]): r["previous"] for r in with_previous(df, ["k"], ["at"], part, "v").collect()}
    totals = {(r["k"], r["at"]): r["v"] for r in with_running_totals(df, ["k"], ["at"], part, ["v"]).collect()}
    for k, at, v in rows:
        before = sorted((a, w) for key, a, w in rows if key == k and a < at)
        assert previous[k, at] == (before[-1][1] if before else None)
        assert totals[k, at] == sum(w for _, w in before) + v


def test_field_profile_counts_documents_not_values(spark):
    texts = ['{"a":[{"b":1},{"b":"x"},{"b":2}],"a.b":null}', ' {"a":[],"\\u0061":true} ', "[1]", "NaN", "{} {}", "", None, "01", '"\\ud800"', '{"\\ud800":1}', "9" * 5000]
    rows = field_profile(spark.createDataFrame([(t,) for t in texts], "value string")).collect()
    assert {(r["path"], r["type"]): r["documents"] for r in rows} == {
        ("", "object"): 3, ("", "array"): 1, ("", "invalid"): 5, ("", "string"): 1, ("", "number"): 1, ("a", "array"): 2, ("a[]", "object"): 1,
        ("a[].b", "number"): 1, ("a[].b", "string"): 1, ("a.b", "null"): 1, ("a", "boolean"): 1, ("[]", "number"): 1, ("?", "number"): 1,
    }
