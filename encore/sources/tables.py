"""Typed reads of the stored tables under one warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Tables are stored as `<root>/<name>.parquet` (a file or a folder of parts)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema, so filters and projections reach the scan."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))
