"""The fields that JSON documents of any shape hold."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _Object(list):
    """An object's name and value pairs, repeated names included."""


class _Number:
    def __init__(self, text: str):
        if text in ("NaN", "Infinity", "-Infinity"):  # Python's parser takes these, JSON doesn't have them
            raise ValueError(text)


_TYPES = {_Object: "object", list: "array", str: "string", _Number: "number", bool: "boolean", type(None): "null"}
_parse = json.JSONDecoder(object_pairs_hook=_Object, parse_int=_Number, parse_float=_Number, parse_constant=_Number).decode


def json_fields(text: str) -> set[tuple[str, str]]:
    """Path and type of every value in ``text``; only ``('', 'invalid')`` for anything but one complete JSON text.

    Texts nested deeper than Python's parser goes (some thousand levels) count as invalid.
    """
    try:
        open_values = [("", _parse(text))]
    except (ValueError, RecursionError):
        return {("", "invalid")}
    found = set()
    while open_values:
        path, value = open_values.pop()
        found.add((path, _TYPES[type(value)]))
        if type(value) is _Object:
            open_values += [(f"{path}.{name}" if path else name, inner) for name, inner in value]
        elif type(value) is list:
            open_values += [(f"{path}[]", inner) for inner in value]
    return found


def field_profile(documents: DataFrame, column: str = "value") -> DataFrame:
    """In how many documents each path holds a value of each JSON type.

    Every batch of documents is summed up before rows move. Null texts are invalid.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter(field for text in batch.column(0) for field in json_fields(text.as_py() or ""))
            # A name may hold half of a surrogate pair, which no text column can.
            paths = [path.encode("utf-8", "replace").decode() for path, _ in seen]
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array([kind for _, kind in seen], pa.string()), pa.array(seen.values(), pa.int64())],
                                             names=["path", "type", "documents"])

    return documents.select(column).mapInArrow(count, "path string, type string, documents long").groupBy("path", "type").agg(F.sum("documents").alias("documents"))
