"""Scalar functions on keyed messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text a value must contain for the consumer to keep it (case-sensitive, literal).
ID_MARKER = "_id"


def as_text(col: Column | str) -> Column:
    """Message bytes decoded as UTF-8 text; null stays null, empty stays empty."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def has_id_marker(value: Column) -> Column:
    """True when the value contains the literal ``_id``; null for a null value."""
    return value.contains(ID_MARKER)


def null_flag(col: Column) -> Column:
    """0 where the column is null, 1 elsewhere."""
    return F.when(col.isNull(), F.lit(0)).otherwise(F.lit(1))
