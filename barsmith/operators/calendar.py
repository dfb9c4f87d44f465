"""Trading-day calendar helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookback_window(df: DataFrame, as_of, days: int = 180, date_column: str = "DATE") -> DataFrame:
    """Rows dated from ``as_of - (days - 1)`` to ``as_of``, both included.

    A plain range filter on the date, pushed into the Parquet scan.
    """
    end = F.lit(as_of).cast("date")
    return df.filter((F.col(date_column) >= F.date_sub(end, days - 1)) & (F.col(date_column) <= end))


def missing_weekdays(bars: DataFrame, key: str = "SYMBOL", date_column: str = "DATE") -> DataFrame:
    """Monday-to-Friday dates inside each symbol's span with no row.

    The span per symbol is one aggregate row; its weekdays are generated with
    ``sequence`` (bounded by the calendar, not by the data), then an anti
    join removes the dates present. No holiday calendar applies.
    """
    spans = bars.groupBy(key).agg(F.min(date_column).alias("_lo"), F.max(date_column).alias("_hi"))
    days = spans.select(key, F.explode(F.sequence("_lo", "_hi")).alias(date_column)).filter(
        F.dayofweek(date_column).between(2, 6)
    )
    present = bars.select(key, date_column)
    return days.join(present, [key, date_column], "left_anti")
