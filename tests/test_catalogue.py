"""Reports on documents, on small made-up documents, feed rows and exports."""

import json
import os

from docflow.operators.reshape import parse_payload
from docflow.plans.exports import item_records, quarantined_records, write_exports
from docflow.workspace import new_run_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_exported_documents_read_back_as_they_were(spark):
    # Made-up documents with everything that CSV text could lose.
    texts = ['a,"b"', " edge ", "line\nbreak\r\nand\rmore", '"', "\\", 'x\\"', "é日  ", "#1", "null", "\t", '",\n"']
    rows = [(f"{k}", json.dumps({"_id": "other", "type": "simple", "name": t, "PurchaseNote": t, "RegularPrice": 1e-7 * k, "Position": k})) for k, t in enumerate(texts)]
    rows += [("", '{"_id":"x","type":"simple"}'), ("no type", '{"_id":"x"}'), (" 9 ", '{"_id":"x","type":" t","name":""}')]
    docs = parse_payload(spark.createDataFrame(rows, "key string, value string")).select("key", "payload.*")
    landing = f"{new_run_dir(spark, 'exported')}/landing"
    write_exports(docs, landing)
    got = {r["_id"]: (r["type"], r["name"], r["PurchaseNote"], r["RegularPrice"], r["Position"]) for r in item_records(spark, landing).collect()}
    assert got == {str(k): ("simple", t, t, 1e-7 * k, k) for k, t in enumerate(texts)} | {" 9 ": (" t", None, None, None, None)}
    assert quarantined_records(spark, landing).count() == 0
