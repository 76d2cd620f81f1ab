"""Records of CSV files that are split across tasks, compared with Python's own CSV reader."""

import csv
import io
import os
import random

import pytest

from docflow import schemas
from docflow.sources.csv_records import crossings, ends_quoted
from docflow.sources.landing import export_lines, read_item_exports
from docflow.workspace import new_run_dir

HEADER = ",".join(schemas.COLUMN_NAMES)


def landed(spark, **files):
    folder = new_run_dir(spark, "csv-records").removeprefix("file:") + "/landing"
    os.makedirs(folder)
    for name, text in files.items():
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return folder


@pytest.mark.parametrize("line, outside, inside", [
    ("a,b", False, True), ('"a",b', False, False), ('a,"b', True, False), ('b",c', False, False), ('b","c', True, True), ('5" pipe,x', False, False),
    ('say ""hi"",x', False, True), ('a, "b', True, False), ('""', False, True), ('a,""', False, True), ('",', True, False),
])
def test_quoting_of_a_line(line, outside, inside):
    assert (ends_quoted(line, False), ends_quoted(line, True)) == (outside, inside)


@pytest.mark.parametrize("bytes_a_task", [700, 5_000, 1 << 27])
def test_a_large_export_is_read_by_many_tasks(spark, run_settings, bytes_a_task):
    run_settings({"spark.sql.files.maxPartitionBytes": str(bytes_a_task), "spark.sql.files.openCostInBytes": "100"})
    rng = random.Random(7)
    pieces = ["plain", "with, comma", 'with "quotes"', "two\nlines", "\n\n", "\r\nx", "é😀", 'a\n"b",\n"c', "", "long " * 60 + "\n" + "line\n" * 300]
    whole = io.StringIO()
    writer = csv.writer(whole, lineterminator="\n")
    for k in range(150):
        writer.writerow([str(k), "simple", *rng.choices(pieces, weights=[9, 3, 3, 3, 1, 1, 3, 2, 9, 0.3], k=2), *[""] * 47])
        whole.write(rng.choice(["", "", "\n", " \t\n"]))
    text = whole.getvalue()
    folder = landed(spark, large=f"{HEADER}\n{text}", small=f'{HEADER}\n7,simple,5" pipe,x\n', open=f'{HEADER}\n8,simple,"never closed,x\n9,y')
    found = read_item_exports(spark, folder)
    assert found.rdd.getNumPartitions() > 20 or bytes_a_task > 700
    rows = found.orderBy("path", "record_seq").select("path", "_id", "SKU", "name").collect()
    expected = [(r[0], r[2] or None, r[3] or None) for r in csv.reader(io.StringIO(text, newline="")) if len(r) > 1]
    assert [tuple(r)[1:] for r in rows if r["path"] == "large.csv"] == expected
    assert [tuple(r)[1:] for r in rows if r["path"] == "small.csv"] == [("7", '5" pipe', "x")]
    assert [r["_id"] for r in rows if r["path"] == "open.csv"] == ["8"]
    begin, end = crossings(export_lines(spark, folder))
    assert begin and len(begin) == len(end)


def test_the_first_line_is_the_header_even_if_blank(spark):
    folder = landed(spark, blank="\n1,simple,a\n  \t\n2,simple,b\n", empty="", header=HEADER)
    assert sorted(r["_id"] for r in read_item_exports(spark, folder).collect()) == ["1", "2"]
