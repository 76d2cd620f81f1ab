"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def sorted_rows(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in r) for r in cur.fetchall()]


def assert_matches_sql(df, sql: str, tables_dir: str) -> None:
    cols, want = duckdb_rows(sql, tables_dir)
    assert df.columns == cols
    got = sorted_rows(tuple(r) for r in df.collect())
    want = sorted_rows(want)
    assert len(got) == len(want)
    assert got == want
