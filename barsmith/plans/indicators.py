"""Queries over the stored bars: staging, the indicator tables, the metrics
table and the datasets read from it."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import indicators as ind
from barsmith.operators.bars import by_symbol, stage_bars
from barsmith.operators.metrics import (
    MART_COLUMN_DESCRIPTIONS,
    MART_COLUMNS,
    MART_DESCRIPTION,
    column_descriptions,
    daily_metrics,
    indicator_columns,
    indicator_series,
    join_indicators,
    latest_signals,
    project_indicators,
    window_values,
)
from barsmith.operators.reshape import profile_columns
from barsmith.plans.sqlparts import MART_CTES, SER, STAGED, dec, rnd, w
from barsmith.session import run_dir, short_methods, table_path
from barsmith.sources import publish_view, read_bars, write_table

# View name under which staged bars are published.
STAGED_VIEW = "staged_bars"

# Date range and as-of day of the dashboard datasets.
CHART_START = "2026-05-01"
CHART_END = "2026-10-30"
SIGNALS_AS_OF = "2026-10-30"


def load_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_bars(spark, table_path(tables_dir, "price_bars"))


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_bars(load_bars(spark, tables_dir))


# Number of symbol buckets the stored metrics table is partitioned into, so an
# incremental refresh rewrites only the buckets of changed symbols. Keep it a
# multiple or a divisor of the shuffle partition count (see symbol_bucket).
MART_BUCKETS = 64
BUCKET_COLUMN = "SYMBOL_BUCKET"


def symbol_bucket(buckets: int = MART_BUCKETS):
    """Bucket of a symbol: Spark's own hash-partition number of ``SYMBOL``.

    The metrics are computed after an exchange hash-partitioned on SYMBOL, and
    ``pmod(hash(SYMBOL), n)`` is the partition a row goes to there. When the
    bucket count and the partition count divide one another, every bucket is
    produced by one task, so a write makes about one file per bucket or per
    task instead of one per (task, bucket) pair.
    """
    from pyspark.sql import functions as F

    return F.pmod(F.hash("SYMBOL"), F.lit(buckets)).cast("int")


def write_mart(mart: DataFrame, path: str, buckets: int = MART_BUCKETS) -> DataFrame:
    """Replace the stored metrics table in full, keeping its descriptions.

    Stored partitioned by a hash bucket of the symbol, with the number of
    buckets beside it in ``_layout``; the returned table has the 32 metrics
    columns.
    """
    with short_methods(mart.sparkSession):
        stored = write_table(
            mart.withColumn(BUCKET_COLUMN, symbol_bucket(buckets)),
            path,
            MART_DESCRIPTION,
            MART_COLUMN_DESCRIPTIONS,
            partition_by=[BUCKET_COLUMN],
        )
    stored.sparkSession.createDataFrame([(buckets,)], "buckets int").write.parquet(f"{path}/_layout")
    return stored.select(*MART_COLUMNS)


def read_mart(stored: DataFrame) -> DataFrame:
    """Metrics rows of a stored table. Refreshed
    buckets hold one row without a symbol, which is left out."""
    return stored.where("SYMBOL IS NOT NULL").select(*MART_COLUMNS)


# --- staging ----------------------------------------------------------------


def stage_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged valid bars, published as a view rather than stored."""
    return publish_view(staged(spark, tables_dir), STAGED_VIEW)


STAGE_DAILY_BARS_SQL = f"WITH {STAGED} SELECT * FROM staged"


# --- indicator tables ---------------------------------------------------------


def _write_indicator(spark: SparkSession, name: str, df: DataFrame, description: str) -> DataFrame:
    return write_table(df, f"{run_dir(spark, name)}/{name}", description, column_descriptions(name))


def moving_average_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Averages table, written in full."""
    return _write_indicator(
        spark, "moving_averages", ind.averages_table(staged(spark, tables_dir)), "Moving averages of close"
    )


def rsi_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RSI table, written in full."""
    return _write_indicator(spark, "rsi", ind.rsi_table(staged(spark, tables_dir)), "14-row RSI")


def macd_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MACD table, written in full."""
    return _write_indicator(spark, "macd", ind.macd_table(staged(spark, tables_dir)), "MACD on simple means")


def bollinger_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bollinger bands table, written in full."""
    return _write_indicator(spark, "bollinger", ind.bands_table(staged(spark, tables_dir)), "20-row Bollinger bands")


def daily_returns_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns table, written in full."""
    return _write_indicator(
        spark, "daily_returns", ind.returns_table(staged(spark, tables_dir)), "Daily returns and volatility"
    )


MOVING_AVERAGE_TABLE_SQL = f"""WITH {STAGED},
a AS (SELECT SYMBOL, DATE, CLOSE, avg({dec('CLOSE')}) {w(5)} s5, avg({dec('CLOSE')}) {w(20)} s20,
             avg({dec('CLOSE')}) {w(50)} s50, avg({dec('CLOSE')}) {w(12)} s12,
             avg({dec('CLOSE')}) {w(26)} s26 FROM staged)
SELECT SYMBOL, DATE, CLOSE, {rnd('s5', 4)} MA_5, {rnd('s20', 4)} MA_20, {rnd('s50', 4)} MA_50,
       {rnd('s12', 4)} EMA_12, {rnd('s26', 4)} EMA_26,
       {rnd('(CLOSE / NULLIF(s20, 0) - 1) * 100', 4)} PRICE_VS_MA20_PCT,
       CASE WHEN s5 > s50 THEN 'GOLDEN_CROSS' WHEN s5 < s50 THEN 'DEATH_CROSS' ELSE 'NEUTRAL' END MA_CROSS_SIGNAL
FROM a"""

RSI_TABLE_SQL = f"""WITH {STAGED},
d AS (SELECT SYMBOL, DATE, CLOSE, CLOSE - lag(CLOSE) {SER} AS d FROM staged),
g AS (SELECT *, CASE WHEN d > 0 THEN d ELSE 0 END gain, CASE WHEN d < 0 THEN -d ELSE 0 END loss FROM d),
a AS (SELECT SYMBOL, DATE, CLOSE, CAST(avg({dec('gain')}) {w(14)} AS DOUBLE) AVG_GAIN_14,
             CAST(avg({dec('loss')}) {w(14)} AS DOUBLE) AVG_LOSS_14 FROM g),
r AS (SELECT *, AVG_GAIN_14 / NULLIF(AVG_LOSS_14, 0) rs FROM a)
SELECT SYMBOL, DATE, CLOSE, AVG_GAIN_14, AVG_LOSS_14, {rnd('rs', 4)} RELATIVE_STRENGTH,
       {rnd('100 - 100 / (1 + rs)', 4)} RSI_14,
       CASE WHEN 100 - 100 / (1 + rs) > 70 THEN 'OVERBOUGHT' WHEN 100 - 100 / (1 + rs) < 30 THEN 'OVERSOLD'
            ELSE 'NEUTRAL' END RSI_SIGNAL
FROM r"""

MACD_TABLE_SQL = f"""WITH {STAGED},
a AS (SELECT SYMBOL, DATE, CLOSE, CAST(avg({dec('CLOSE')}) {w(12)} AS DOUBLE) EMA_12,
             CAST(avg({dec('CLOSE')}) {w(26)} AS DOUBLE) EMA_26 FROM staged),
b AS (SELECT *, {rnd('EMA_12 - EMA_26', 4)} MACD_LINE FROM a),
c AS (SELECT *, {rnd(f'avg({dec("MACD_LINE")}) {w(9)}', 4)} SIGNAL_LINE FROM b),
d AS (SELECT *, lag(MACD_LINE) {SER} pl, lag(SIGNAL_LINE) {SER} ps FROM c)
SELECT SYMBOL, DATE, CLOSE, EMA_12, EMA_26, MACD_LINE, SIGNAL_LINE,
       {rnd('MACD_LINE - SIGNAL_LINE', 4)} MACD_HISTOGRAM,
       CASE WHEN MACD_LINE > SIGNAL_LINE AND pl <= ps THEN 'BULLISH_CROSSOVER'
            WHEN MACD_LINE < SIGNAL_LINE AND pl >= ps THEN 'BEARISH_CROSSOVER'
            WHEN MACD_LINE > SIGNAL_LINE THEN 'BULLISH' WHEN MACD_LINE < SIGNAL_LINE THEN 'BEARISH'
            ELSE 'NEUTRAL' END MACD_SIGNAL
FROM d"""

BOLLINGER_TABLE_SQL = f"""WITH {STAGED},
a AS (SELECT SYMBOL, DATE, CLOSE, {rnd(f'avg({dec("CLOSE")}) {w(20)}', 4)} BB_MIDDLE,
             {rnd(f'stddev_samp(CLOSE) {w(20)}', 4)} BB_STDDEV FROM staged),
b AS (SELECT *, BB_MIDDLE + 2 * BB_STDDEV hi, BB_MIDDLE - 2 * BB_STDDEV lo FROM a)
SELECT SYMBOL, DATE, CLOSE, BB_MIDDLE, BB_STDDEV, {rnd('hi', 4)} BB_UPPER, {rnd('lo', 4)} BB_LOWER,
       {rnd('(hi - lo) / NULLIF(BB_MIDDLE, 0) * 100', 4)} BB_WIDTH_PCT,
       {rnd('(CLOSE - lo) / NULLIF(hi - lo, 0) * 100', 4)} BB_PERCENT_B,
       CASE WHEN CLOSE > hi THEN 'ABOVE_UPPER_BAND' WHEN CLOSE < lo THEN 'BELOW_LOWER_BAND'
            WHEN CLOSE > BB_MIDDLE THEN 'ABOVE_MIDDLE' WHEN CLOSE < BB_MIDDLE THEN 'BELOW_MIDDLE'
            ELSE 'AT_MIDDLE' END BB_SIGNAL,
       coalesce((hi - lo) / NULLIF(BB_MIDDLE, 0) < 0.10, false) BB_SQUEEZE
FROM b"""

DAILY_RETURNS_TABLE_SQL = f"""WITH {STAGED},
a AS (SELECT SYMBOL, DATE, CLOSE, lag(CLOSE) {SER} PREV_ADJ_CLOSE,
             first_value(CLOSE) {SER.replace(')', ' ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')} first_close
      FROM staged),
b AS (SELECT *, CLOSE - PREV_ADJ_CLOSE ADJ_DAILY_CHANGE, (CLOSE - PREV_ADJ_CLOSE) / NULLIF(PREV_ADJ_CLOSE, 0) ret,
             CLOSE / NULLIF(PREV_ADJ_CLOSE, 0) ratio FROM a)
SELECT SYMBOL, DATE, CLOSE, PREV_ADJ_CLOSE, ADJ_DAILY_CHANGE, {rnd('ret * 100', 4)} ADJ_DAILY_RETURN_PCT,
       CASE WHEN ratio > 0 THEN ln(ratio) END LOG_RETURN,
       {rnd(f'stddev_samp(ret) {w(20)} * 100', 4)} VOLATILITY_20D,
       {rnd('(CLOSE / NULLIF(first_close, 0) - 1) * 100', 4)} CUMULATIVE_RETURN_PCT
FROM b"""


# --- the metrics table --------------------------------------------------------


def daily_metrics_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32-column metrics table, written in full with its descriptions."""
    mart = daily_metrics(staged(spark, tables_dir))
    return write_mart(mart, f"{run_dir(spark, 'daily_metrics')}/mart")


DAILY_METRICS_MART_SQL = f"WITH {MART_CTES} SELECT * FROM mart"


INDICATOR_DESCRIPTIONS = {
    "moving_averages": "Moving averages of close",
    "rsi": "14-row RSI",
    "macd": "MACD on simple means",
    "bollinger": "20-row Bollinger bands",
    "daily_returns": "Daily returns and volatility",
}


INDICATOR_TABLES = {
    "moving_averages": ind.averages_table,
    "rsi": ind.rsi_table,
    "macd": ind.macd_table,
    "bollinger": ind.bands_table,
    "daily_returns": ind.returns_table,
}


def build_indicator_tables(
    staged_df: DataFrame, folder: str, skip_complete: bool = False, include_mart: bool = False
) -> dict[str, DataFrame]:
    """Write the five indicator tables in full below ``folder`` (and, with
    ``include_mart``, the metrics table); return them stored.

    Everything that reads other rows is computed in one window pass, in more tasks
    the larger the staged bars are, and stored once as ``all_indicators``; each table
    is then made from it row by row, and the tables are written concurrently. With ``skip_complete`` a table
    already written completely is read back instead of rebuilt (resuming a
    stopped job).
    """
    from barsmith.sources.sinks import is_complete

    spark = staged_df.sparkSession

    def done(path: str) -> bool:
        return skip_complete and is_complete(spark, path)

    wide_path = f"{folder}/all_indicators"
    if done(wide_path):
        values = spark.read.parquet(wide_path)
    else:
        with short_methods(spark):
            values = write_table(window_values(by_symbol(staged_df)), wide_path, "What all indicator columns are made from, one window pass")
    wide = indicator_columns(values)

    def build(name: str) -> DataFrame:
        path = f"{folder}/{name}"
        if name == "mart":
            if done(path):
                return spark.read.parquet(path).select(*MART_COLUMNS)
            return write_mart(project_indicators(wide, "mart"), path)
        if done(path):
            return spark.read.parquet(path)
        return write_table(project_indicators(wide, name), path, INDICATOR_DESCRIPTIONS[name], column_descriptions(name))

    names = list(INDICATOR_DESCRIPTIONS) + (["mart"] if include_mart else [])
    with short_methods(spark), ThreadPoolExecutor(max_workers=len(names)) as pool:
        return dict(zip(names, pool.map(build, names)))


# Published name of each relation and the name of its stored table.
PUBLISHED = {"staged": "staged", "returns": "daily_returns", "averages": "moving_averages", "rsi": "rsi", "macd": "macd", "bands": "bollinger", "mart": "mart"}


def describe_metric_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data dictionary of the published tables, for whoever builds dashboards on them.

    Builds and stores all seven with their descriptions, then profiles each in one scan."""
    folder = run_dir(spark, "dictionary")
    stage = write_table(staged(spark, tables_dir), f"{folder}/staged", "Staged valid bars", column_descriptions("staged"))
    tables = build_indicator_tables(stage, folder, include_mart=True) | {"staged": stage}
    return reduce(DataFrame.unionByName, [profile_columns(tables[stored], name) for name, stored in PUBLISHED.items()])


def mart_from_indicator_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The join route: store five indicator tables, left-join four onto staged bars.

    The staged bars are computed once (published as a view and stored once for
    the five window plans and the joins), so each indicator plan reads them
    instead of re-staging the bar table. Each plan moves only the closes, and
    nothing but the tables themselves is stored.
    """
    folder = run_dir(spark, "indicator_route")
    stage = write_table(staged(spark, tables_dir), f"{folder}/staged")
    publish_view(stage, STAGED_VIEW)
    closes = by_symbol(stage.select("SYMBOL", "DATE", "CLOSE"))
    t = {
        name: write_table(build(closes), f"{folder}/{name}", INDICATOR_DESCRIPTIONS[name], column_descriptions(name))
        for name, build in INDICATOR_TABLES.items()
    }
    mart = join_indicators(stage, t["moving_averages"], t["rsi"], t["bollinger"], t["macd"])
    return write_mart(mart, f"{folder}/mart")


# --- datasets read from the metrics table -------------------------------------------


def _mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_metrics(staged(spark, tables_dir))


def latest_signals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's newest metrics row with its labels, not after the as-of day."""
    return latest_signals(_mart(spark, tables_dir), SIGNALS_AS_OF)


def chart_price_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicator_series(_mart(spark, tables_dir), "price_averages", CHART_START, CHART_END)


def chart_rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicator_series(_mart(spark, tables_dir), "rsi", CHART_START, CHART_END)


def chart_macd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicator_series(_mart(spark, tables_dir), "macd", CHART_START, CHART_END)


def chart_bollinger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicator_series(_mart(spark, tables_dir), "bollinger", CHART_START, CHART_END)


LATEST_SIGNALS_SQL = f"""WITH {MART_CTES}
SELECT SYMBOL, DATE, CLOSE, DAILY_CHANGE_PCT, PRICE_TREND, MA_CROSS_SIGNAL, RSI_14, RSI_SIGNAL,
       MACD_SIGNAL, BB_SIGNAL, BB_SQUEEZE, VOLATILITY_SIGNAL
FROM mart WHERE DATE <= DATE '{SIGNALS_AS_OF}'
QUALIFY row_number() OVER (PARTITION BY SYMBOL ORDER BY DATE DESC) = 1"""


def _chart_sql(columns: str) -> str:
    return (
        f"WITH {MART_CTES} SELECT SYMBOL, DATE, {columns} FROM mart "
        f"WHERE DATE BETWEEN DATE '{CHART_START}' AND DATE '{CHART_END}' ORDER BY SYMBOL, DATE"
    )


CHART_PRICE_AVERAGES_SQL = _chart_sql("CLOSE, MA_5, MA_20, MA_50, PRICE_TREND, MA_CROSS_SIGNAL")
CHART_RSI_SQL = _chart_sql("RSI_14, RSI_SIGNAL")
CHART_MACD_SQL = _chart_sql("MACD_LINE, SIGNAL_LINE, MACD_HISTOGRAM, MACD_SIGNAL")
CHART_BOLLINGER_SQL = _chart_sql("CLOSE, BB_UPPER, BB_MIDDLE, BB_LOWER, BB_PERCENT_B, BB_SIGNAL, BB_SQUEEZE")
