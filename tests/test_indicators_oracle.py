"""Indicator tables and the metrics table against their SQL statements."""

import pytest
from conftest import data_dir
from oracle_compare import assert_matches

from barsmith.plans import indicators as q

CASES = [
    ("stage_daily_bars", q.stage_daily_bars, q.STAGE_DAILY_BARS_SQL),
    ("moving_average_table", q.moving_average_table, q.MOVING_AVERAGE_TABLE_SQL),
    ("rsi_table", q.rsi_table, q.RSI_TABLE_SQL),
    ("macd_table", q.macd_table, q.MACD_TABLE_SQL),
    ("bollinger_table", q.bollinger_table, q.BOLLINGER_TABLE_SQL),
    ("daily_returns_table", q.daily_returns_table, q.DAILY_RETURNS_TABLE_SQL),
    ("daily_metrics_mart", q.daily_metrics_mart, q.DAILY_METRICS_MART_SQL),
    ("mart_from_indicator_tables", q.mart_from_indicator_tables, q.DAILY_METRICS_MART_SQL),
    ("chart_price_averages", q.chart_price_averages, q.CHART_PRICE_AVERAGES_SQL),
    ("chart_rsi", q.chart_rsi, q.CHART_RSI_SQL),
    ("chart_macd", q.chart_macd, q.CHART_MACD_SQL),
    ("latest_signals", q.latest_signals_query, q.LATEST_SIGNALS_SQL),
    ("chart_bollinger", q.chart_bollinger, q.CHART_BOLLINGER_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, query, sql):
    folder = data_dir(scale)
    assert_matches(query(spark, folder), sql, folder, key=["SYMBOL", "DATE"])
