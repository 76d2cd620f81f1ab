"""What came before a row, for keys of any size.

A window over all rows of a key runs in one task, however many there are. Here a
key's rows are cut into parts along their order. Each part is summed up to one
row, a window over these few rows tells each part what came before it, and a
second window works within the parts. ``part`` is a column expression that never
falls as the order rises, such as the month of a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _before_parts(rows: DataFrame, keys: list[str], summary: Column, over_parts) -> DataFrame:
    """``rows`` with ``_earlier``: ``over_parts`` of the summaries of the parts before theirs."""
    parts = rows.groupBy(*keys, "_part").agg(summary.alias("_summary"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(parts.select(*keys, "_part", over_parts("_summary").over(earlier).alias("_earlier")), [*keys, "_part"], "left")


def with_previous(rows: DataFrame, keys: list[str], order: list[str], part: Column, value: str) -> DataFrame:
    """``rows`` with ``previous``: ``value`` of the row before, null for a key's first. Keys and values are never null."""
    rows = rows.withColumn("_part", part)
    joined = _before_parts(rows, keys, F.max_by(value, F.struct(*order)), lambda c: F.last(c, ignorenulls=True))
    within = F.lag(value).over(Window.partitionBy(*keys, "_part").orderBy(*order))
    return joined.withColumn("previous", F.coalesce(within, "_earlier")).drop("_part", "_earlier")


def with_running_totals(rows: DataFrame, keys: list[str], order: list[str], part: Column, amounts: list[str]) -> DataFrame:
    """``rows`` with each of ``amounts`` replaced by its total up to the row, rows of equal order included. Keys are never null."""
    rows = rows.withColumn("_part", part)
    for amount in amounts:
        joined = _before_parts(rows, keys, F.sum(amount), F.sum)
        within = F.sum(amount).over(Window.partitionBy(*keys, "_part").orderBy(*order))
        rows = joined.withColumn("_total", within + F.coalesce("_earlier", F.lit(0))).drop("_earlier", amount).withColumnRenamed("_total", amount)
    return rows.drop("_part")
