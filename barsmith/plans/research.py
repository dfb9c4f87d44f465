"""Queries that study prices and signals: trades, risk, watch-list indexes and price ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import research
from barsmith.operators.metrics import daily_metrics
from barsmith.operators.watchlist import watchlist_symbols
from barsmith.plans.feed import WATCHLIST_SYMBOLS_SQL
from barsmith.plans.indicators import staged
from barsmith.plans.signals import ADJUSTED_RETURNS_SQL, adjusted_returns
from barsmith.session import table_path
from barsmith.sources import read_watch_entries

#: Pairs of means whose crossovers are traded.
TRADED_PAIRS = {"5_20": ("MA_5", "MA_20"), "20_50": ("MA_20", "MA_50")}
#: The symbol that stands for the whole market.
MARKET = "MKT9"


def crossover_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest of the moving-average crossovers: every trade with its result."""
    return research.crossover_trades(daily_metrics(staged(spark, tables_dir)), TRADED_PAIRS)


def symbol_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk sheet of every symbol, dividends included."""
    return research.risk_sheet(adjusted_returns(spark, tables_dir), MARKET)


def watchlist_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily value of every watch list as an equally weighted index with dividends."""
    entries = read_watch_entries(spark, table_path(tables_dir, "watch_entries"))
    return research.list_indexes(adjusted_returns(spark, tables_dir), watchlist_symbols(entries))


def price_range_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast range of each close 20 rows ahead, past ones beside what happened."""
    return research.forecast_ranges(staged(spark, tables_dir))


# --- the same results in SQL -------------------------------------------------------

SYMBOL_RISK_SQL = f"""WITH adjusted AS ({ADJUSTED_RETURNS_SQL}),
rows AS (
  SELECT SYMBOL, DATE, ADJ_CLOSE AS c, c / lag(c) OVER (PARTITION BY SYMBOL ORDER BY DATE) - 1 AS r,
    max(c) OVER (PARTITION BY SYMBOL ORDER BY DATE) AS peak, (c / peak - 1) * 100 AS fall
  FROM adjusted WHERE ADJ_CLOSE > 0
),
moves AS (
  SELECT a.SYMBOL, stddev_samp(a.r) * 100 AS volatility_pct, covar_samp(a.r, m.r) / nullif(var_samp(m.r) FILTER (a.r IS NOT NULL), 0) AS beta
  FROM rows a LEFT JOIN rows m ON m.SYMBOL = '{MARKET}' AND m.DATE = a.DATE GROUP BY a.SYMBOL
),
troughs AS (SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY SYMBOL ORDER BY fall, DATE) = 1)
SELECT SYMBOL, volatility_pct, beta, fall AS max_fall_pct,
  CASE WHEN fall < 0 THEN (SELECT max(DATE) FROM rows p WHERE p.SYMBOL = t.SYMBOL AND p.DATE < t.DATE AND p.c = t.peak) END AS peak_date,
  CASE WHEN fall < 0 THEN DATE END AS trough_date,
  CASE WHEN fall < 0 THEN (SELECT min(DATE) FROM rows p WHERE p.SYMBOL = t.SYMBOL AND p.DATE > t.DATE AND p.c >= t.peak) END AS recovery_date
FROM troughs t JOIN moves USING (SYMBOL)"""

WATCHLIST_INDEX_SQL = f"""WITH adjusted AS ({ADJUSTED_RETURNS_SQL}), members AS ({WATCHLIST_SYMBOLS_SQL}),
days AS (
  SELECT list_name, DATE, count(*) AS members, avg(ADJ_CLOSE / PREV_ADJ_CLOSE - 1) * 100 AS return_pct
  FROM members m JOIN adjusted a ON a.SYMBOL = m.symbol AND a.DATE > CAST(added_at AS DATE)
  WHERE ADJ_CLOSE > 0 AND PREV_ADJ_CLOSE > 0 GROUP BY ALL
)
SELECT *, 100 * product(1 + return_pct / 100) OVER (PARTITION BY list_name ORDER BY DATE) AS index_level FROM days"""
