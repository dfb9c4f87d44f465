"""The 33-check report and the daily run."""

import pytest
from conftest import data_dir
from oracle_compare import assert_matches

from pyspark.sql import functions as F

from barsmith.operators.feed import clean_rows, upsert_bars
from barsmith.plans import checks
from barsmith.plans.feed import landed
from barsmith.session import run_dir

KEY = ["relation", "check_name", "column_name"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quality_suite_matches_sql(spark, scale):
    folder = data_dir(scale)
    report = checks.price_quality_suite(spark, folder)
    assert report.count() == 33
    assert_matches(report, checks.PRICE_QUALITY_SUITE_SQL, folder, key=KEY, tie_share=0)


def test_suite_stores_failing_rows(spark):
    """Every failing check has a stored table with exactly that many failures."""
    folder = data_dir("odd")
    raw = checks._raw(spark, folder)
    raw = raw.unionByName(raw.limit(1).withColumn("CLOSE", raw.CLOSE * 0 + None))
    stage = checks.checked_staged(raw)
    made = {name: F.lit(0.0) for name in ("VOLATILITY_20D", "RSI_14", "BB_UPPER", "BB_MIDDLE", "BB_LOWER")}
    labels = {name: F.when(F.col("VOLUME") % 2 == 0, F.lit("UNHEARD_OF")).otherwise(F.lit("NEUTRAL")) for name in ("MA_CROSS_SIGNAL", "RSI_SIGNAL", "MACD_SIGNAL")}
    wide = stage.withColumns({**made, **labels, "PRICE_TREND": F.lit("SIDEWAYS")})
    relations = {name: wide for name in ("returns", "averages", "rsi", "macd", "bands", "mart")} | {"raw": raw, "staged": stage}
    out = run_dir(spark, "suite_test")
    report = {(row.relation, row.check_name, row.column_name): row for row in checks.run_suite(relations, out).collect()}
    assert len(report) == 33
    nulls, rows = raw.where("CLOSE IS NULL").count(), stage.count()
    null_close = report["raw", "not_null", "CLOSE"]
    assert null_close.failures == nulls >= 1 and null_close.warn and null_close.error and null_close.status == "fail"
    assert spark.read.parquet(checks.failures_path(out, "raw.not_null.CLOSE")).count() == nulls
    # Equal bands fail on every row; of unaccepted values each counts once.
    assert report["bands", "expression", "BB_UPPER"].failures == report["bands", "expression", "BB_LOWER"].failures == rows
    assert report["rsi", "accepted_values", "RSI_SIGNAL"].failures == 1
    assert report["mart", "accepted_values", "PRICE_TREND"].status == "pass"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_matches(checks.load_audited_files(spark, folder), checks.LOAD_AUDITED_FILES_SQL, folder, key=["batch_id", "check_name"], tie_share=0)


def test_held_files_are_kept_for_review_and_not_loaded(spark):
    folder = data_dir("sf0.01")
    report = checks.load_audited_files(spark, folder)
    held = [row.batch_id for row in report.where("held").select("batch_id").distinct().collect()]
    root = report.inputFiles()[0].rsplit("/audit/", 1)[0]
    rows = landed(spark, folder)
    assert held and spark.read.parquet(f"{root}/held").count() == rows.where(F.col("batch_id").isin(held)).count()
    _same(spark.read.parquet(f"{root}/load/bars"), upsert_bars(checks._bars(spark, folder), clean_rows(rows.where(~F.col("batch_id").isin(held)))))


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0
