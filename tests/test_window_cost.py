"""Windows over many bars: work per row and rows per task."""

import datetime as dt
import math
import os
import re
import statistics

from pyspark.sql import functions as F

from barsmith.functions.columns import round_half_away
from barsmith.operators import bars
from barsmith.operators.indicators import run_deviation, run_mean, with_runs
from barsmith.operators.metrics import all_indicators
from barsmith.operators.quality import RowCheck, failing_rows
from barsmith.operators.research import risk_sheet
from barsmith.plans import indicators
from barsmith.schemas import BAR_SCHEMA


def test_frames_added_up_from_runs_equal_plain_means_and_deviations(spark):
    """Made-up closes, one of them missing."""
    closes = [None if i == 7 else 50 + 9 * math.sin(i * 1.7) for i in range(60)]
    day = dt.date(2026, 1, 1)
    df = spark.createDataFrame([("AAA", day + dt.timedelta(i), c) for i, c in enumerate(closes)], "SYMBOL string, DATE date, CLOSE double")
    rows = with_runs(df, "CLOSE", 3, 12, 50).select("DATE", *[f("CLOSE", n).alias(f"{f.__name__}_{n}") for n in (3, 12, 50) for f in (run_mean, run_deviation)])
    for i, row in enumerate(rows.orderBy("DATE").collect()):
        for n in (3, 12, 50):
            known = [c for c in closes[max(0, i - n + 1) : i + 1] if c is not None]
            assert math.isclose(row[f"run_mean_{n}"], statistics.mean(known), rel_tol=1e-12)
            deviation = row[f"run_deviation_{n}"]
            assert deviation is None if len(known) < 2 else math.isclose(deviation, statistics.stdev(known), rel_tol=1e-9)


def test_no_long_frame_is_summed_anew_for_every_row(spark):
    plan = all_indicators(bars.stage_bars(spark.createDataFrame([], BAR_SCHEMA)))._jdf.queryExecution().optimizedPlan().toString()
    assert "RowFrame, -4, currentrow$()" in plan
    assert not any(f"RowFrame, -{n - 1}, currentrow$()" in plan for n in (12, 14, 20, 26, 50))


def test_rounding_keeps_large_and_special_values(spark):
    values = [0.00005, -0.00005, -2.5, 1e300, float("inf"), None, 41.279998779296875, -0.00001]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in df.select(round_half_away("v", 4)).collect()] == [0.0001, -0.0001, -2.5, 1e300, float("inf"), None, 41.28, 0.0]


def test_tasks_grow_with_the_stored_bars(spark, workdir, monkeypatch):
    days = spark.range(2000).select(F.lit("AAA").alias("SYMBOL"), F.expr("date_add(date'2000-01-01', cast(id as int))").alias("DATE"), F.rand(1).alias("CLOSE"))
    days.write.parquet(f"{workdir}/bars")
    stored = spark.read.parquet(f"{workdir}/bars")
    monkeypatch.setattr(bars, "TASK_BYTES", 500)
    many = bars.by_symbol(stored).rdd.getNumPartitions()
    monkeypatch.setattr(bars, "TASK_BYTES", 1000)
    assert many >= 32 and many in (bars.by_symbol(stored).rdd.getNumPartitions(), 2 * bars.by_symbol(stored).rdd.getNumPartitions())


def test_join_route_stores_nothing_but_its_tables(spark, workdir, monkeypatch):
    day = dt.date(2026, 1, 1)
    rows = [("AAA", day + dt.timedelta(i), 9.0, 10.0 + i % 7, 8.0, 20.0, 100) for i in range(60)]
    spark.createDataFrame(rows, BAR_SCHEMA).write.parquet(f"{workdir}/price_bars.parquet")
    monkeypatch.setattr(indicators, "run_dir", lambda spark, name: f"{workdir}/{name}")
    assert indicators.mart_from_indicator_tables(spark, workdir).count() == 60
    assert set(os.listdir(f"{workdir}/indicator_route")) == {"staged", "mart", *indicators.INDICATOR_DESCRIPTIONS}


def test_indicator_tables_are_built_in_more_tasks_for_larger_staged_bars(spark, workdir, monkeypatch):
    """Made-up bars of 60 symbols, few enough for one task unless its limit is lowered."""
    day = dt.date(2026, 1, 1)
    rows = [(f"S{s}", day + dt.timedelta(i), 9.0, 10.0 + i % 7, 8.0, 20.0, 100) for s in range(60) for i in range(30)]
    bars.stage_bars(spark.createDataFrame(rows, BAR_SCHEMA)).write.parquet(f"{workdir}/staged")
    monkeypatch.setattr(bars, "TASK_BYTES", 500)
    tables = indicators.build_indicator_tables(spark.read.parquet(f"{workdir}/staged"), workdir)
    assert all(table.count() == len(rows) for table in tables.values())
    assert len(spark.read.parquet(f"{workdir}/all_indicators").inputFiles()) > 4


def test_jobs_with_many_expressions_run_in_short_methods(spark, workdir, monkeypatch):
    """Made-up bars; the limit holds while tables are written, and the session has its own again."""
    limit, limits = (lambda: int(spark.conf.get("spark.sql.codegen.hugeMethodLimit"))), {}
    write, before = indicators.write_table, limit()
    monkeypatch.setattr(indicators, "write_table", lambda df, path, *a, **b: limits.setdefault(os.path.basename(path), limit()) and write(df, path, *a, **b))
    rows = [("AAA", dt.date(2026, 1, 1) + dt.timedelta(i), 9.0, 10.0 + i % 7, 8.0, 20.0, 100) for i in range(60)]
    tables = indicators.build_indicator_tables(bars.stage_bars(spark.createDataFrame(rows, BAR_SCHEMA)), workdir, include_mart=True)
    assert set(limits) == {"all_indicators", *tables} and set(limits.values()) == {8000} and limit() == before > 8000
    assert len(spark.read.parquet(f"{workdir}/all_indicators").columns) < 30


def test_only_failing_rows_are_read_and_tagged(spark, workdir):
    spark.range(1000).write.parquet(f"{workdir}/numbers")
    checks = [RowCheck("null", F.col("id").isNull()), RowCheck("large", F.col("id") >= 998, "id")]
    failing = failing_rows(spark.read.parquet(f"{workdir}/numbers"), checks)
    assert sorted(tuple(row) for row in failing.collect()) == [(998, "large", "998"), (999, "large", "999")]
    assert "PushedFilters: [Or(IsNull(id),GreaterThanOrEqual(id,998))]" in failing._jdf.queryExecution().executedPlan().toString()


def test_risk_sheets_are_made_in_more_tasks_for_larger_tables(spark, workdir, monkeypatch):
    """Made-up closes, few enough for one task unless its limit is lowered."""
    days = spark.range(2000).select(F.lit("AAA").alias("SYMBOL"), F.expr("date_add(date'2000-01-01', cast(id as int))").alias("DATE"), F.rand(1).alias("ADJ_CLOSE"))
    days.write.parquet(f"{workdir}/adjusted")
    monkeypatch.setattr(bars, "TASK_BYTES", 500)
    plan = risk_sheet(spark.read.parquet(f"{workdir}/adjusted"), "AAA")._jdf.queryExecution().executedPlan().toString()
    assert max(int(tasks) for tasks in re.findall(r"hashpartitioning\(SYMBOL#\d+, (\d+)\)", plan)) >= 32
