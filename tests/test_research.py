"""Trades, risk, watch-list indexes, price ranges and the screened load: SQL, replays and hand-made tables."""

import datetime as dt

import pytest
from conftest import data_dir
from oracle_compare import assert_matches
from pyspark.sql import functions as F

from barsmith.operators import research
from barsmith.operators.feed import mark_spikes
from barsmith.operators.metrics import daily_metrics
from barsmith.plans import feed
from barsmith.plans import research as q
from barsmith.plans.indicators import staged

CASES = [
    (q.symbol_risk, q.SYMBOL_RISK_SQL, ["SYMBOL"]),
    (q.watchlist_index, q.WATCHLIST_INDEX_SQL, ["list_name", "DATE"]),
    (feed.load_screened_bars, feed.LOAD_SCREENED_BARS_SQL, ["batch_id", "line_no"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[case[0].__name__ for case in CASES])
def test_matches_sql(spark, scale, query, sql, key):
    folder = data_dir(scale)
    assert_matches(query(spark, folder), sql, folder, key=key, allow_empty=scale == "odd")


def replayed(rows, fast, slow):
    """Trades of one symbol, decided row by row."""
    trades, entry = [], None
    for i, row in enumerate(rows):
        if entry is None and row[fast] > row[slow]:
            entry = i + 1
        elif entry is not None and row[fast] < row[slow]:
            trades.append((entry, i + 1))
            entry = None
    if entry is not None:
        trades.append((entry, len(rows)))
    for first, end in trades:
        if first < len(rows):
            after = rows[end] if end < len(rows) else None
            paid, got = rows[first].OPEN, after.OPEN if after else rows[-1].CLOSE
            yield (rows[first].DATE, paid, after and after.DATE, after and after.OPEN, (got / paid - 1) * 100, min(row.CLOSE for row in rows[first:end]))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trades_equal_a_replay(spark, scale):
    metrics, series = daily_metrics(staged(spark, data_dir(scale))), {}
    for row in metrics.orderBy("SYMBOL", "DATE").collect():
        series.setdefault(row.SYMBOL, []).append(row)
    expected = {(symbol, pair, *trade) for symbol, rows in series.items() for pair, means in q.TRADED_PAIRS.items() for trade in replayed(rows, *means)}
    found = {tuple(row) for row in q.crossover_trades(spark, data_dir(scale)).collect()}
    assert found == expected and found


def test_ranges_hold_nine_in_ten_closes_and_never_look_ahead(spark):
    rows = staged(spark, data_dir("sf0.01"))
    ranges = research.forecast_ranges(rows)
    hit = F.col("actual").between(F.col("lower"), F.col("upper")).cast("double")
    per_symbol = ranges.where("actual is not null").groupBy("SYMBOL").agg(F.avg(hit).alias("share"), F.count("*").alias("n")).collect()
    assert 0.87 < sum(row.share * row.n for row in per_symbol) / sum(row.n for row in per_symbol) < 0.93
    assert all(0.8 < row.share < 0.97 for row in per_symbol if row.n >= 1000)
    assert ranges.where("lower is null or upper is null or lower > upper").count() == 0
    cut = research.forecast_ranges(rows.where("DATE <= '2020-06-30'")).drop("actual")
    assert cut.exceptAll(ranges.drop("actual")).count() == 0 and cut.count() > 0


def test_falls_and_betas_by_hand(spark):
    day = lambda n: dt.date(2026, 1, n)
    closes = {"M": [10.0, 11.0, 9.9, 9.9], "UP": [1.0, 2.0, 2.0, 3.0], "FALL": [4.0, 4.0, 2.0, 4.0], "ONE": [5.0], "BAD": [-1.0, 0.0]}
    adjusted = spark.createDataFrame([(name, day(n + 1), close) for name, series in closes.items() for n, close in enumerate(series)], "SYMBOL string, DATE date, ADJ_CLOSE double")
    sheet = {row.SYMBOL: row for row in research.risk_sheet(adjusted, "M").collect()}
    assert sorted(sheet) == ["FALL", "M", "ONE", "UP"]
    assert sheet["M"].beta == pytest.approx(1) and sheet["M"].recovery_date is None and sheet["M"].max_fall_pct == pytest.approx(-10)
    assert tuple(sheet["FALL"])[3:] == (-50.0, day(2), day(3), day(4))
    assert tuple(sheet["UP"])[3:] == (0.0, None, None, None) and tuple(sheet["ONE"])[1:] == (None, None, 0.0, None, None, None)


def test_joining_symbols_do_not_move_an_index(spark):
    day = lambda n: dt.date(2026, 1, n)
    bars = [("A", day(2), 2.0, 1.0), ("A", day(3), 2.0, 2.0), ("B", day(2), 9.0, 1.0), ("B", day(3), 3.0, 2.0), ("A", day(1), 1.0, None)]
    adjusted = spark.createDataFrame(bars, "SYMBOL string, DATE date, ADJ_CLOSE double, PREV_ADJ_CLOSE double")
    added = [("l", "A", dt.datetime(2026, 1, 1, 9)), ("l", "B", dt.datetime(2026, 1, 2)), ("l", "N/A", dt.datetime(2025, 1, 1))]
    rows = research.list_indexes(adjusted, spark.createDataFrame(added, "list_name string, symbol string, added_at timestamp_ntz")).orderBy("DATE").collect()
    assert [tuple(row) for row in rows] == [("l", day(2), 1, 100.0, 200.0), ("l", day(3), 2, 25.0, 250.0)]


def test_spikes_need_neighbours(spark):
    line = lambda batch, n, close: (batch, n, "A", dt.date(2026, 1, n), close)
    lines = [line(1, n, 10.0) for n in range(1, 5)] + [line(1, 5, 51.0), line(1, 6, 50.0), line(1, 7, 1.9), line(1, 7, 1.9)] + [line(2, 1, 1.0), line(2, 2, 100.0)]
    marked = mark_spikes(spark.createDataFrame(lines, "batch_id long, line_no int, SYMBOL string, DATE date, CLOSE double"))
    assert [(row.batch_id, row.line_no) for row in marked.where("held").orderBy("line_no").collect()] == [(1, 5), (1, 7)]
    assert marked.count() == 9
