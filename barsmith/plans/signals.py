"""Queries on what signals said at the time, what followed them, and total returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.adjusted import adjust_for_dividends, signal_outcomes, valid_actions
from barsmith.operators.indicators import last
from barsmith.operators.metrics import daily_metrics
from barsmith.operators.published import SIGNALS, mark_restated, published_signals
from barsmith.operators.watchlist import watched_symbols
from barsmith.plans.indicators import CHART_END, CHART_START, load_bars, staged
from barsmith.plans.jobs import metrics_since
from barsmith.plans.sqlparts import MART_CTES, STAGED, rnd
from barsmith.session import run_dir, table_path
from barsmith.sources import read_history, read_table, read_watch_entries, write_table

AS_OF = "2026-10-30"
JUDGED_SIGNALS = ["MA_CROSS_SIGNAL", "PRICE_TREND", "RSI_SIGNAL", "MACD_SIGNAL", "BB_SIGNAL", "VOLATILITY_SIGNAL"]
HORIZONS = [5, 20, 60]


def signals_as_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's signals from the bars known that evening, so that a backtest uses no
    hindsight; ``restated`` marks those that later corrections changed. Today's labels
    are made only from each symbol's first day in the history on."""
    history = read_history(spark, table_path(tables_dir, "price_history"))
    published = published_signals(history).select("SYMBOL", "DATE", "CLOSE", "PRICE_TREND", *[name for name in SIGNALS if name != "PRICE_TREND"])
    since = history.groupBy("SYMBOL").agg(F.min("DATE").alias("since"))
    return mark_restated(published, metrics_since(load_bars(spark, tables_dir), since))


def adjusted_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total-return series of every symbol, written in full."""
    actions = valid_actions(read_table(spark, table_path(tables_dir, "corporate_actions")), AS_OF)
    adjusted = adjust_for_dividends(staged(spark, tables_dir), actions)
    descriptions = {
        "SYMBOL": "Ticker symbol",
        "DATE": "Trading day",
        "CLOSE": "Closing price on today's share count",
        "ADJ_CLOSE": "Close reduced for all later dividends",
        "PREV_ADJ_CLOSE": "Adjusted close of the symbol's previous row",
        "ADJ_DAILY_RETURN_PCT": "Daily return with dividends, percent, 4 places",
    }
    return write_table(adjusted, f"{run_dir(spark, 'adjusted')}/adjusted_returns", "Total-return closes and daily returns", descriptions)


def signal_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What followed each signal label over the next 5, 20 and 60 rows."""
    return signal_outcomes(daily_metrics(staged(spark, tables_dir)), JUDGED_SIGNALS, HORIZONS)


def symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored span of every watched symbol, to decide which to fetch again."""
    watched = watched_symbols(read_watch_entries(spark, table_path(tables_dir, "watch_entries")))
    spans = load_bars(spark, tables_dir).groupBy("SYMBOL").agg(
        F.min("DATE").alias("first_bar"), F.max("DATE").alias("last_bar"), F.count_distinct("DATE").alias("bars")
    )
    since = F.date_diff(F.lit(AS_OF).cast("date"), F.col("last_bar")).alias("days_since_last")
    joined = watched.join(spans.withColumnRenamed("SYMBOL", "stored"), F.col("symbol") == F.col("stored"), "left")
    return joined.select("symbol", "first_bar", "last_bar", F.coalesce("bars", F.lit(0)).alias("bars"), since)


def chart_volume(spark: SparkSession, tables_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """Volume with its 20-row mean; the mean also reads rows before the chart's first day."""
    rows = staged(spark, tables_dir)
    if symbols is not None:
        rows = rows.where(F.col("SYMBOL").isin(symbols))
    rows = rows.select("SYMBOL", "DATE", "VOLUME", F.avg("VOLUME").over(last(20)).alias("VOLUME_MA_20"))
    return rows.where(F.col("DATE").between(CHART_START, CHART_END)).orderBy("SYMBOL", "DATE")


# --- the same results in SQL -------------------------------------------------------

ADJUSTED_RETURNS_SQL = f"""WITH {STAGED},
latest AS (
  SELECT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS s, kind, ex_date, value FROM corporate_actions
  QUALIFY row_number() OVER (PARTITION BY s, kind, ex_date ORDER BY received_at DESC, notice_id DESC) = 1
),
actions AS (SELECT * FROM latest WHERE value > 0 AND isfinite(value) AND ex_date <= DATE '{AS_OF}'),
dividends AS (
  SELECT d.s, d.ex_date,
    d.value / coalesce((SELECT product(p.value) FROM actions p WHERE p.kind = 'SPLIT' AND p.s = d.s AND p.ex_date > d.ex_date), 1) AS paid,
    (SELECT max_by(b.CLOSE, b.DATE) FROM staged b WHERE b.SYMBOL = d.s AND b.DATE < d.ex_date) AS before
  FROM actions d WHERE d.kind = 'DIVIDEND'
),
adjusted AS (
  SELECT SYMBOL, DATE, CLOSE, CLOSE * coalesce((
    SELECT product(1 - paid / before) FROM dividends d WHERE d.s = SYMBOL AND d.ex_date > DATE AND paid < before), 1) AS ADJ_CLOSE
  FROM staged
),
paired AS (SELECT *, lag(ADJ_CLOSE) OVER (PARTITION BY SYMBOL ORDER BY DATE) AS PREV_ADJ_CLOSE FROM adjusted)
SELECT *, {rnd('(ADJ_CLOSE / PREV_ADJ_CLOSE - 1) * 100', 4)} AS ADJ_DAILY_RETURN_PCT FROM paired"""

_LATER = " UNION ALL ".join(
    f"SELECT *, {n} AS horizon, (lead(CLOSE, {n}) OVER (PARTITION BY SYMBOL ORDER BY DATE) / CLOSE - 1) * 100 AS later FROM mart" for n in HORIZONS
)
_PER_SIGNAL = " UNION ALL ".join(
    f"SELECT '{name}' AS signal, {name} AS label, horizon, count(*) AS days, avg(later) AS mean_return_pct, avg((later > 0)::INT) AS gain_share "
    f"FROM later WHERE later IS NOT NULL GROUP BY ALL"
    for name in JUDGED_SIGNALS
)
SIGNAL_PERFORMANCE_SQL = f"WITH {MART_CTES}, later AS ({_LATER}) {_PER_SIGNAL}"

SYMBOL_COVERAGE_SQL = f"""WITH pieces AS (
  SELECT unnest(string_split(regexp_replace(entry_text, '[\\[\\]"]', '', 'g'), ',')) AS piece FROM watch_entries
),
watched AS (SELECT DISTINCT upper(regexp_replace(piece, '^\\s+|\\s+$', '', 'g')) AS symbol FROM pieces)
SELECT w.symbol, min(DATE) AS first_bar, max(DATE) AS last_bar, count(DISTINCT DATE) AS bars,
  date_diff('day', max(DATE), DATE '{AS_OF}') AS days_since_last
FROM watched w LEFT JOIN price_bars b ON b.SYMBOL = w.symbol WHERE w.symbol <> '' GROUP BY w.symbol"""

CHART_VOLUME_SQL = f"""WITH {STAGED},
means AS (
  SELECT SYMBOL, DATE, VOLUME,
    avg(VOLUME) OVER (PARTITION BY SYMBOL ORDER BY DATE ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS VOLUME_MA_20
  FROM staged
)
SELECT * FROM means WHERE DATE BETWEEN DATE '{CHART_START}' AND DATE '{CHART_END}' ORDER BY SYMBOL, DATE"""
