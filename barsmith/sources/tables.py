"""Scans of the stored tables, always with a declared schema.

Reading with the declared schema keeps the column types stable whatever the
files hold and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barsmith.schemas import BAR_SCHEMA, FEED_SCHEMA, HISTORY_SCHEMA, WATCH_SCHEMA


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    columns: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a stored table, optionally with a schema and a column list."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df.select(*columns) if columns else df


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """The stored bar table (SYMBOL, DATE, OPEN, CLOSE, MIN, MAX, VOLUME)."""
    return read_table(spark, path, BAR_SCHEMA)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Landed provider rows with their batch information, as landed."""
    return read_table(spark, path, FEED_SCHEMA)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The correction history: one row per version of a bar."""
    return read_table(spark, path, HISTORY_SCHEMA)


def read_watch_entries(spark: SparkSession, path: str) -> DataFrame:
    """Watch-list entries as users typed them."""
    return read_table(spark, path, WATCH_SCHEMA)
