"""JSON encoding and decoding of rows with built-in expressions.

``to_json`` writes nested JSON and leaves null fields out; empty structs are
written as ``{}``. Timestamps are written with microseconds so that a decoded
time equals the stored one. ``from_json`` parses against a fixed schema: fields
match by exact name, absent fields and values of the wrong type are null (a
text field takes every type), and text that is not one JSON object gives null in
every field.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docflow.functions.reuse import reused

# Writer options: ISO-8601 date-times keeping microseconds.
JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Reader options: strict JSON text - no single quotes, unquoted names, leading zeros, or NaN/Infinity.
JSON_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
}


def json_encode(*cols: Column | str) -> Column:
    """The given columns (all when none given) as one JSON object, null fields left out."""
    target = F.struct(*cols) if cols else F.struct("*")
    return F.to_json(target, JSON_WRITE_OPTIONS)


def json_decode(text: Column, schema: T.StructType) -> Column:
    """Spark's parse of JSON text against ``schema``: malformed text gives a struct of nulls, null text null."""
    return F.from_json(text, schema, JSON_READ_OPTIONS)


@reused
def _parse_columns(text: str, schema_json: str, out: str) -> tuple[Column, Column]:
    """The parse and the check of its text for one (text column, schema, output) - built once."""
    # Spark parses the first JSON value and ignores what follows it; wrapped in brackets, text after
    # the object makes an invalid array, so exactly one element means exactly one complete value.
    complete = F.coalesce(F.json_array_length(F.concat(F.lit("["), F.col(text), F.lit("]"))) == 1, F.lit(False))
    return json_decode(F.col(text), T.StructType.fromJson(json.loads(schema_json))), F.when(complete, F.col(out))


def parse_json_column(df: DataFrame, text: str, schema: T.StructType, out: str) -> DataFrame:
    """Add ``out``: ``text`` parsed against ``schema`` by the strict rules.

    Fields match by exact name; absent fields and values of the wrong type are
    null. A text field takes every type: objects and arrays as JSON text, numbers
    and booleans as their text. Text holding anything but one complete value is
    not one JSON object and gives null.
    """
    parse, checked = _parse_columns(text, schema.json(), out)
    return df.withColumn(out, parse).withColumn(out, checked)
