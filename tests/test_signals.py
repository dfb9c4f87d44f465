"""Published signals, total returns and outcomes: hand-made tables, day-by-day rebuilds and SQL."""

import datetime as dt

import pytest
from conftest import data_dir
from oracle_compare import assert_matches
from pyspark.sql import functions as F

from barsmith.operators.adjusted import adjust_for_dividends, valid_actions
from barsmith.operators.bars import stage_bars
from barsmith.operators.metrics import daily_metrics
from barsmith.operators.published import mark_restated
from barsmith.plans import signals as q
from barsmith.schemas import BAR_SCHEMA, HISTORY_SCHEMA
from barsmith.sources.sinks import table_description

CASES = [
    (q.adjusted_returns, q.ADJUSTED_RETURNS_SQL, ["SYMBOL", "DATE"]),
    (q.signal_performance, q.SIGNAL_PERFORMANCE_SQL, ["signal", "label", "horizon"]),
    (q.symbol_coverage, q.SYMBOL_COVERAGE_SQL, ["symbol"]),
    (q.chart_volume, q.CHART_VOLUME_SQL, ["SYMBOL", "DATE"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[case[0].__name__ for case in CASES])
def test_matches_sql(spark, scale, query, sql, key):
    folder = data_dir(scale)
    assert_matches(query(spark, folder), sql, folder, key=key)


def test_dividends_before_and_after_a_split(spark):
    bars = [("A", dt.date(2026, 1, day), 1.0, close, None, None, 1) for day, close in ((1, 10.0), (2, 20.0), (5, 10.0), (6, 11.0))]
    at = dt.datetime(2025, 1, 1)
    notices = [
        (1, at, "a ", dt.date(2026, 1, 2), "DIVIDEND", 4.0),  # two old shares' worth: 2 per share today, of 10
        (2, at, "A", dt.date(2026, 1, 4), "SPLIT", 2.0),
        (3, at, "A", dt.date(2026, 1, 6), "DIVIDEND", 5.0),  # after the split, of the close of 10
        (4, at, "A", dt.date(2026, 1, 5), "DIVIDEND", 1.0),
        (5, at, "A", dt.date(2026, 1, 5), "DIVIDEND", None),  # withdraws the one before
        (6, at, "A", dt.date(2026, 1, 1), "DIVIDEND", 1.0),  # no close before it
        (7, at, "A", dt.date(2026, 1, 3), "DIVIDEND", 40.0),  # as much as the close itself
        (8, at, "A", dt.date(2027, 1, 1), "SPLIT", 3.0),  # not in force yet
    ]
    table = spark.createDataFrame(notices, "notice_id long, received_at timestamp_ntz, symbol string, ex_date date, kind string, value double")
    rows = adjust_for_dividends(stage_bars(spark.createDataFrame(bars, BAR_SCHEMA)), valid_actions(table, "2026-10-30")).orderBy("DATE").collect()
    assert [row.ADJ_CLOSE for row in rows] == pytest.approx([10 * 0.5 * 0.8, 20 * 0.5, 10 * 0.5, 11.0])
    assert [row.ADJ_DAILY_RETURN_PCT for row in rows] == [None, 150.0, -50.0, 120.0]


def test_adjusted_table_is_stored_with_its_description(spark):
    stored = q.adjusted_returns(spark, data_dir("sf0.001"))
    assert all(field.metadata.get("comment") for field in stored.schema)
    folder = stored.inputFiles()[0].rsplit("/", 1)[0]
    assert table_description(spark, folder) == "Total-return closes and daily returns"


def test_todays_labels_are_made_only_for_days_in_the_history(spark, workdir, monkeypatch):
    """Made-up bars of 200 days, of which the history holds the last three."""
    start, evening = dt.date(2026, 1, 1), dt.datetime(2026, 1, 1, 22)
    bar = lambda day: ("A", start + dt.timedelta(day), 1.0, 10.0 + day % 7, None, None, 5)
    version = lambda day: (f"k{day}", *bar(day), evening + dt.timedelta(day), evening + dt.timedelta(day), None, f"v{day}")
    spark.createDataFrame([bar(day) for day in range(200)], BAR_SCHEMA).write.parquet(f"{workdir}/price_bars.parquet")
    spark.createDataFrame([version(day) for day in range(197, 200)], HISTORY_SCHEMA).write.parquet(f"{workdir}/price_history.parquet")
    monkeypatch.setattr(q, "mark_restated", lambda published, metrics: metrics)
    metrics = q.signals_as_published(spark, workdir)
    whole = daily_metrics(stage_bars(spark.read.parquet(f"{workdir}/price_bars.parquet"))).where(F.col("DATE") >= start + dt.timedelta(197))
    assert metrics.count() == 3 and metrics.exceptAll(whole).count() == 0
