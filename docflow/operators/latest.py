"""Latest (or first) row per key.

A document table holds one row per id: the change with the greatest order.
``max_by`` is a declarative aggregate, so Spark combines it map-side before the
shuffle: a hot key that holds a third of the input sends at most one partial
row per map task, never its whole group, into one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: str, order: list[str], values: list[str], latest: bool) -> DataFrame:
    payload = F.struct(*[F.col(c) for c in values])
    rank = F.struct(*[F.col(c) for c in order])
    agg = F.max_by(payload, rank) if latest else F.min_by(payload, rank)
    return df.groupBy(key).agg(agg.alias("_row")).select(key, *[F.col(f"_row.{c}").alias(c) for c in values])


def latest_per_key(df: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """One row per ``key`` (nulls included as a group): the ``values`` of the row with the greatest ``order``."""
    return _pick(df, key, order, values, latest=True)


def first_per_key(df: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """One row per ``key``: the ``values`` of the row with the smallest ``order``."""
    return _pick(df, key, order, values, latest=False)
