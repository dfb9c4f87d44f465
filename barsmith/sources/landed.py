"""Landed provider files and CSV exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barsmith.schemas import FEED_SCHEMA

_TYPE_NAMES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampNTZType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "double": T.DoubleType(),
    "float": T.DoubleType(),
    "bigint": T.LongType(),
    "long": T.LongType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "boolean": T.BooleanType(),
}


def read_landed_files(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType = FEED_SCHEMA,
) -> DataFrame:
    """Read landed provider files (Parquet, CSV or JSON) with a fixed schema.

    The schema is never inferred. Text formats read in ``PERMISSIVE`` mode, so
    a malformed line becomes a row of NULLs that validation then rejects
    instead of failing the load.
    """
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("mode", "PERMISSIVE")
    elif fmt == "json":
        reader = reader.option("mode", "PERMISSIVE")
    return reader.format(fmt).load(path)


def _as_type(t) -> T.DataType:
    if isinstance(t, T.DataType):
        return t
    name = str(t).strip().lower()
    if name.startswith("decimal"):
        return T._parse_datatype_string(name)
    return _TYPE_NAMES[name]


def read_typed_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, object] | None = None,
    default_type: object = "string",
) -> DataFrame:
    """Load a headed CSV table, typing columns by override, others as text.

    The header is read first (a one-line scan) so the schema lists the file's
    columns in order; columns named in ``column_types`` get that type and the
    rest ``default_type``. Values that do not parse become NULL.
    """
    header = spark.read.option("header", True).csv(path).columns
    overrides = {k.lower(): v for k, v in (column_types or {}).items()}
    schema = T.StructType(
        [T.StructField(c, _as_type(overrides.get(c.lower(), default_type))) for c in header]
    )
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
