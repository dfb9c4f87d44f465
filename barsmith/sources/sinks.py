"""Writers for derived tables, views and check failures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

# Name of the table-level description stored with every written table.
TABLE_COMMENT_KEY = "comment"


def with_descriptions(df: DataFrame, columns: Mapping[str, str] | None) -> DataFrame:
    """Attach column descriptions as field metadata (kept in Parquet footers)."""
    for name, text in (columns or {}).items():
        if name in df.columns:
            df = df.withMetadata(name, {TABLE_COMMENT_KEY: text})
    return df


def write_table(
    df: DataFrame,
    path: str,
    description: str | None = None,
    column_descriptions: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> DataFrame:
    """Replace a derived table in full and return it, read back from storage.

    Column descriptions travel as field metadata inside the Parquet schema;
    the table description is written to a ``_DESCRIPTION`` file beside the
    data. Returning the stored table cuts the lineage, so later steps read
    files instead of recomputing the plan.

    Doubles are stored plainly: nearly all differ, so looking each one up in a
    dictionary takes long and saves little.
    """
    spark = df.sparkSession
    out = with_descriptions(df, column_descriptions)
    plain = {f"parquet.enable.dictionary#{name}": "false" for name, kind in df.dtypes if kind == "double"}
    writer = out.write.mode(mode).option("partitionOverwriteMode", "static").options(**plain)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if description:
        describe_table(spark, path, description)
    stored = spark.read.parquet(path)
    return stored.select(*df.columns)


def table_description(spark: SparkSession, path: str) -> str | None:
    """The table description written by :func:`write_table`, if any."""
    if not path_exists(spark, f"{path}/_DESCRIPTION"):
        return None
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(f"{path}/_DESCRIPTION")
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def describe_table(spark: SparkSession, path: str, text: str) -> None:
    """Store a table's description in its folder."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(f"{path}/_DESCRIPTION")
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists (any Hadoop-supported file system)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder was fully written (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a relation as a temporary view without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def store_failures(violations: DataFrame, path: str) -> DataFrame:
    """Keep one check's offending rows in a table of its own."""
    violations.write.mode("overwrite").parquet(path)
    return violations.sparkSession.read.parquet(path)
