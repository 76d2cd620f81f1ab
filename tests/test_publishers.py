"""Generic publisher: every row becomes one message whose JSON equals the row."""

import collections
import datetime
import json
import math

import pandas as pd

from docflow.plans import publishers


def _row_json(row: dict) -> str:
    out = {}
    for k, v in row.items():
        if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
            continue
        if isinstance(v, (pd.Timestamp, datetime.datetime)):
            v = pd.Timestamp(v).isoformat()
        elif hasattr(v, "item"):
            v = v.item()
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            v = float(v)
        out[k] = v
    return json.dumps(out, sort_keys=True)


def _message_json(text: str) -> str:
    obj = json.loads(text)
    for k, v in list(obj.items()):
        if isinstance(v, str) and len(v) >= 19 and v[4] == "-" and v[10] == "T":
            obj[k] = pd.Timestamp(v).isoformat()
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            obj[k] = float(v)
    return json.dumps(obj, sort_keys=True)


def _check(spark, d, job, table, key):
    src = pd.read_parquet(f"{d}/{table}.parquet")
    want = collections.Counter()
    for row in src.to_dict("records"):
        k = row[key]
        key_text = None if k is None or (isinstance(k, float) and math.isnan(k)) else str(int(k))
        want[(key_text, _row_json(row))] += 1
    got = collections.Counter((r["key"], _message_json(r["value"])) for r in job(spark, d).collect())
    assert got == want


def test_feed_publisher(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        _check(spark, d, publishers.feed_publisher, "product_feed", "PRODUCTID")


def test_lineitem_publisher(spark, sf001):
    _check(spark, sf001, publishers.lineitem_publisher, "lineitem", "l_partkey")
