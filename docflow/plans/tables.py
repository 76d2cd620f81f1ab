"""Locations of the input tables in a tables folder (one Parquet file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_file(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_file(tables_dir, name))
