"""Bar staging: NaN clean-up, one row per key, quality flag, per-row measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import nan_to_null, round_half_away, safe_ratio
from barsmith.schemas import BAR_COLUMNS, KEY, PRICE_COLUMNS

# Values the quality flag may take; NO_TRADING is accepted but never produced.
QUALITY_FLAGS = ["VALID", "INVALID", "ANOMALY", "MISSING", "NO_TRADING"]

STAGED_COLUMNS = BAR_COLUMNS + [
    "DATA_QUALITY_FLAG",
    "DAILY_CHANGE",
    "DAILY_CHANGE_PCT",
    "INTRADAY_RANGE",
    "INTRADAY_RANGE_PCT",
]


# Stored bytes of bars that one task sorts and runs windows over: some 250,000 bars.
TASK_BYTES = 4 << 20


def by_symbol(df: DataFrame, column: str = "SYMBOL") -> DataFrame:
    """Bring each symbol's rows together, in more tasks the larger the stored tables are.

    So a task's rows, and the memory it sorts them in, don't grow with the tables. Their
    number is a power of two, as hash buckets of stored tables then stay whole. Small
    tables, and rows of unknown size, are left to the session's settings.
    """
    session = df.sparkSession
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    tasks = size // TASK_BYTES
    if not session.sparkContext.defaultParallelism <= tasks <= 1 << 16:
        return df.repartition(column)
    least = max(tasks, int(session.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(1 << (least - 1).bit_length(), column)


def prices_nan_to_null(df: DataFrame, columns=PRICE_COLUMNS) -> DataFrame:
    """Read NaN prices as NULL so they compare as unknown."""
    return df.withColumns({c: nan_to_null(c) for c in columns if c in df.columns})


def one_bar_per_key(df: DataFrame, key=KEY, cluster_by: str | None = "SYMBOL") -> DataFrame:
    """Reduce rows sharing a key to one.

    Identical rows count once; differing rows keep the one greatest by
    (CLOSE, VOLUME, OPEN, MAX, MIN) with NULL lowest (Spark orders structs
    field by field, NULL first). Expressed as ``max(struct)`` so it combines
    map-side, and, with ``cluster_by``, after one exchange on the symbol that
    the per-symbol windows downstream reuse instead of shuffling again.
    """
    if cluster_by:
        df = by_symbol(df, cluster_by)
    best = F.max(F.struct("CLOSE", "VOLUME", "OPEN", "MAX", "MIN")).alias("_best")
    return df.groupBy(*key).agg(best).select(
        *key, *[F.col(f"_best.{c}").alias(c) for c in ["OPEN", "CLOSE", "MIN", "MAX", "VOLUME"]]
    )


def quality_flag() -> Column:
    """INVALID (zero close or open) > ANOMALY (high below low) > MISSING > VALID."""
    close, open_, low, high = F.col("CLOSE"), F.col("OPEN"), F.col("MIN"), F.col("MAX")
    return (
        F.when((close == 0) | (open_ == 0), F.lit("INVALID"))
        .when(high < low, F.lit("ANOMALY"))
        .when(close.isNull() | open_.isNull(), F.lit("MISSING"))
        .otherwise(F.lit("VALID"))
    )


def flag_quality(df: DataFrame) -> DataFrame:
    """Add DATA_QUALITY_FLAG. Negative prices, a NULL low or high, zero volume
    and a close outside the day's range are all still VALID."""
    return df.withColumn("DATA_QUALITY_FLAG", quality_flag())


def valid_bars(df: DataFrame) -> DataFrame:
    """Keep VALID rows; runs before every window so a rejected day takes no slot."""
    return df.filter(F.col("DATA_QUALITY_FLAG") == "VALID")


def daily_change(df: DataFrame) -> DataFrame:
    """DAILY_CHANGE = close - open; DAILY_CHANGE_PCT = its percentage of open, 2 places."""
    change = F.col("CLOSE") - F.col("OPEN")
    return df.withColumn("DAILY_CHANGE", change).withColumn(
        "DAILY_CHANGE_PCT", round_half_away(safe_ratio(F.col("DAILY_CHANGE"), F.col("OPEN")) * 100, 2)
    )


def intraday_range(df: DataFrame) -> DataFrame:
    """INTRADAY_RANGE = high - low; INTRADAY_RANGE_PCT = its percentage of the low."""
    return df.withColumn("INTRADAY_RANGE", F.col("MAX") - F.col("MIN")).withColumn(
        "INTRADAY_RANGE_PCT",
        round_half_away(safe_ratio(F.col("INTRADAY_RANGE"), F.col("MIN")) * 100, 2),
    )


def stage_bars(bars: DataFrame, deduplicate: bool = True) -> DataFrame:
    """The 12-column staged relation: valid bars with per-row measures.

    NaN prices read as NULL, one row per (SYMBOL, DATE), the quality flag,
    VALID rows only, then daily change and intraday range. No window here, so
    the only exchange is the one of :func:`one_bar_per_key`.
    """
    df = prices_nan_to_null(bars.select(*BAR_COLUMNS))
    if deduplicate:
        df = one_bar_per_key(df)
    return (
        df.transform(flag_quality)
        .transform(valid_bars)
        .transform(daily_change)
        .transform(intraday_range)
        .select(*STAGED_COLUMNS)
    )
