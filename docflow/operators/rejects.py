"""Reasons why a message or a CSV record is refused, as built-in expressions.

Each classifier returns the first reason that applies, or null for a row that
passes; rejects are routed to their own output instead of being dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docflow.functions.messages import has_id_marker
from docflow.functions.reuse import reused
from docflow.functions.typing import bad_number_flag

NULL_VALUE = "null_value"
NO_ID_TEXT = "no_id_text"
NULL_KEY = "null_key"
NO_PARSED_ID = "no_parsed_id"

FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"
MISSING_ID = "missing_id"


def raw_message_reason(key: Column, value: Column) -> Column:
    """Why the raw consumer refuses a decoded message, or null when it keeps it."""
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(~has_id_marker(value), F.lit(NO_ID_TEXT))
        .when(key.isNull(), F.lit(NULL_KEY))
    )


def parsed_message_reason(key: Column, value: Column, parsed_id: Column) -> Column:
    """Why the parsed consumer refuses a message, or null when it keeps it."""
    return raw_message_reason(key, value).otherwise(F.when(parsed_id.isNull(), F.lit(NO_PARSED_ID)))


@reused
def record_reason(malformed: str = "malformed", prefix: str = "") -> Column:
    """Why a CSV record is quarantined: wrong field count (``malformed`` flag), bad number, or missing ``_id``/``type``."""
    return (
        F.when(F.col(malformed), F.lit(FIELD_COUNT))
        .when(bad_number_flag(prefix), F.lit(BAD_NUMBER))
        .when(F.col(f"{prefix}_id").isNull() | F.col(f"{prefix}type").isNull(), F.lit(MISSING_ID))
    )
