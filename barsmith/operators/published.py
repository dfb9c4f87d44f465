"""Signals as they stood on the evening of each day.

A bar has two times: the day it is for and the evenings on which one of its
versions was valid. :func:`known_series` turns the correction history into one
short series per symbol and evening, made of the versions known then; the usual
window operators run over these series, and their last row is what was published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.bars import stage_bars
from barsmith.operators.metrics import daily_metrics
from barsmith.schemas import BAR_COLUMNS

SIGNALS = ["PRICE_TREND", "MA_CROSS_SIGNAL", "RSI_SIGNAL", "MACD_SIGNAL", "BB_SIGNAL"]
#: Rows that the labels of one day read: a crossover compares the 50-row mean with
#: that of the row before, and no other label looks further back.
ROWS_READ = 51


def _known_at_end_of(day, valid_from="VALID_FROM", valid_to="VALID_TO"):
    """Whether a version is valid at the first moment after ``day``."""
    end = F.date_add(day, 1).cast("timestamp_ntz")
    return (F.col(valid_from) <= end) & (F.col(valid_to).isNull() | (F.col(valid_to) > end))


def known_series(history: DataFrame) -> DataFrame:
    """Staged bars by ``SYMBOL``, a struct of the symbol and an ``evening``.

    Only evenings on which the symbol's own bar of that day was known make a
    series. Each holds the newest :data:`ROWS_READ` valid bars up to that day; of
    several valid versions of a bar the latest counts, ties by ``VERSION_ID``.
    A version is repeated for the evenings it was known on, which the snapshot
    window bounds; a symbol's days reach its versions as one array.
    """
    own_day = history.where(_known_at_end_of(F.col("DATE"))).groupBy("SYMBOL").agg(F.collect_set("DATE").alias("evenings"))
    known = F.filter("evenings", lambda day: (day >= F.col("DATE")) & _known_at_end_of(day))
    versions = history.join(own_day, "SYMBOL").withColumn("evening", F.explode(known))
    series = versions.withColumn("SYMBOL", F.struct("SYMBOL", "evening")).repartition("SYMBOL")
    values = [name for name in BAR_COLUMNS if name not in ("SYMBOL", "DATE")]
    newest = F.max(F.struct("VALID_FROM", "VERSION_ID", *values)).alias("v")
    bars = series.groupBy("SYMBOL", "DATE").agg(newest).select("SYMBOL", "DATE", *[f"v.{name}" for name in values])
    place = F.row_number().over(Window.partitionBy("SYMBOL").orderBy(F.desc("DATE")))
    return stage_bars(bars, deduplicate=False).withColumn("place", place).where(F.col("place") <= ROWS_READ).drop("place")


def published_signals(history: DataFrame) -> DataFrame:
    """Close and labels of every symbol and day, from the bars known that evening."""
    rows = daily_metrics(known_series(history)).where("DATE = SYMBOL.evening")
    return rows.select("SYMBOL.SYMBOL", "DATE", "CLOSE", *SIGNALS)


def mark_restated(published: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add ``restated``: a label differs from today's, or today has no such row."""
    now = metrics.select("SYMBOL", "DATE", F.struct(*SIGNALS).alias("now"))
    same = F.coalesce(F.struct(*SIGNALS) == F.col("now"), F.lit(False))
    return published.join(now, ["SYMBOL", "DATE"], "left").withColumn("restated", ~same).drop("now")
