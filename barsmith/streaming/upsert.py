"""Apply landed provider files to the bar table as they arrive.

The landing folder is read as a file stream with the fixed feed schema. Each
micro-batch (a group of new files) is validated: rejected rows go to a
quarantine folder of that batch, and the newest delivery of every clean bar is
written as a change set. A change set is as large as its batch, whatever the
size of the bar table. Readers merge the table with its change sets, in one
aggregate; :func:`compact_bars` folds them into a new base when they grow many.

Every row keeps the landing time, batch and line of the delivery that set its
values, and the newest delivery wins. So files may arrive in any grouping and
order and the table still ends at the result of applying every file in landing
order. A file seen twice carries the same deliveries and changes nothing.

Restarts: progress lives in the stream's checkpoint. A micro-batch that was
interrupted is replayed by Spark with the same files and the same batch id, and
writes the same change set.

Layout below ``root``::

    checkpoint/            the stream's offsets and commits
    versions/v=<batch>/    change set of each micro-batch (with provenance)
    bases/v=<batch>/       whole bar table up to a micro-batch (with provenance)
    quarantine/batch=<n>/  rejected rows of each micro-batch, with reasons
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barsmith.operators import feed as fd
from barsmith.schemas import FEED_SCHEMA
from barsmith.sources import read_bars
from barsmith.sources.sinks import is_complete

VERSION_WIDTH = 12


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def committed_versions(spark: SparkSession, root: str, kind: str = "versions") -> list[int]:
    """Batch numbers of the change sets (or ``bases``) written completely, ascending."""
    fs, folder = _fs(spark, f"{root}/{kind}")
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted(int(name[2:]) for name in names if name.startswith("v=") and is_complete(spark, f"{root}/{kind}/{name}"))


def _version_path(root: str, batch: int, kind: str = "versions") -> str:
    return f"{root}/{kind}/v={batch:0{VERSION_WIDTH}d}"


def apply_files(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of landed rows: quarantine, then its change set."""
    rows = fd.landed_bars(batch)
    spark.sparkContext.setJobDescription(f"bar upsert batch {batch_id}")
    fd.rejected_rows(rows).write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
    changes = fd.newest_bars(fd.delivered_bars(fd.clean_rows(rows)), provenance=True)
    changes.write.mode("overwrite").parquet(_version_path(root, batch_id))


def start_bar_upsert(
    spark: SparkSession,
    landing_path: str,
    root: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that applies files landing in ``landing_path``.

    With ``available_now`` the query processes every file present and stops
    (a scheduled incremental run); otherwise it keeps running with the given
    ``processing_time`` trigger. Starting again with the same ``root``
    resumes from the checkpoint.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("mode", "PERMISSIVE")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(landing_path)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_files(spark, root, batch, batch_id)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{root}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_bars(spark: SparkSession, root: str, start_bars: str, provenance: bool = False) -> DataFrame:
    """The bar table with all files applied so far.

    ``start_bars`` is the table before the first file; it is only read. Filters on the
    key reach the scans of the table and of every change set.
    """
    bases = committed_versions(spark, root, "bases")
    rows = fd.stored_bars(spark.read.parquet(_version_path(root, bases[-1], "bases")) if bases else read_bars(spark, start_bars))
    later = [_version_path(root, batch) for batch in committed_versions(spark, root) if not bases or batch > bases[-1]]
    if later:
        rows = rows.unionByName(spark.read.parquet(*later))
    return fd.newest_bars(rows, provenance)


def compact_bars(spark: SparkSession, root: str, start_bars: str) -> DataFrame:
    """Write the table with its change sets as a new base and return its bars.

    Run it now and then, while no micro-batch is being applied. Nothing is removed:
    change sets and older bases stay until whoever keeps the folder clears them.
    """
    versions = committed_versions(spark, root)
    if versions and versions[-1] not in committed_versions(spark, root, "bases"):
        merged = current_bars(spark, root, start_bars, provenance=True)
        merged.write.mode("overwrite").parquet(_version_path(root, versions[-1], "bases"))
    return current_bars(spark, root, start_bars)


def quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows of every processed micro-batch."""
    return spark.read.parquet(f"{root}/quarantine")
