"""Bounded topic views: dump, decode, id flags and refusals against SQL; payload parse against the model."""

import collections

import pandas as pd
import pytest

import bruteforce as bf
from docflow import schemas
from docflow.plans import topic_views as tv
from sqlcheck import assert_matches_sql

CASES = [
    (tv.topic_dump, tv.TOPIC_DUMP_SQL),
    (tv.message_decode, tv.ID_MARKER_MESSAGES_SQL),
    (tv.id_null_flags, tv.ID_PRESENT_FLAGS_SQL),
    (tv.message_rejects, tv.PARSED_REFUSALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_views_match_sql(spark, sf001, odd_dir, job, sql):
    for d in (sf001, odd_dir):
        assert_matches_sql(job(spark, d), sql, d)


def test_payload_parse_matches_model(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        m = pd.read_parquet(f"{d}/topic_messages.parquet")
        want = collections.Counter()
        for r in m.itertuples():
            if r.value is None:
                continue
            text = r.value.decode("utf-8")
            key = None if r.key is None else r.key.decode("utf-8")
            flat = bf.flat_payload(bf.parse_payload(text))
            want[(r.partition, r.offset, key) + tuple(bf.norm_value(v) for v in flat)] += 1
        df = tv.payload_parse(spark, d)
        leaves = schemas.DIMENSION_COLUMNS + schemas.ATTRIBUTE1_COLUMNS + schemas.ATTRIBUTE2_COLUMNS
        assert df.columns == ["partition", "offset", "key"] + schemas.PAYLOAD_SCALARS + leaves
        got = collections.Counter(tuple(bf.norm_value(v) for v in r) for r in df.collect())
        assert got == want
