"""Reuse of built Column expressions within one Spark context.

Column expressions name their inputs and are not tied to a DataFrame, so a
stream can build them once and use them for every micro-batch; building a few
hundred of them through the JVM gateway takes about a second. The cache is
keyed by the active Spark context, so a new session never sees expressions of
a stopped one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import TypeVar

from pyspark import SparkContext

R = TypeVar("R")


def _context_id() -> int:
    sc = SparkContext._active_spark_context
    return id(sc._jsc) if sc is not None else 0


def reused(fn: Callable[..., R]) -> Callable[..., R]:
    """Cache ``fn``'s result per (Spark context, arguments); arguments must be hashable."""
    cache: dict = {}

    @wraps(fn)
    def wrapper(*args):
        key = (_context_id(), args)
        if key not in cache:
            cache[key] = fn(*args)
        return cache[key]

    return wrapper
