"""The data dictionary of the published tables."""

from conftest import data_dir
from pyspark.sql import functions as F

from barsmith.operators.metrics import MART_COLUMNS
from barsmith.plans import indicators as q


def test_every_published_column_is_described(spark):
    folder = data_dir("odd")
    rows = {(row.relation, row.column_name): row for row in q.describe_metric_tables(spark, folder).collect()}
    assert {relation for relation, _ in rows} == {*q.PUBLISHED} and all(row.description.strip() for row in rows.values())
    assert [name for relation, name in sorted(rows, key=lambda key: rows[key].position) if relation == "mart"] == MART_COLUMNS
    mart = q.daily_metrics_mart(spark, folder)
    low, high, missing, n = mart.agg(F.min("RSI_14"), F.max("RSI_14"), F.count_if(F.col("RSI_14").isNull()), F.count(F.lit(1))).first()
    rsi = rows["mart", "RSI_14"]
    assert (rsi.min_value, rsi.max_value, rsi.null_count, rsi.row_count, rsi.data_type) == (low, high, missing, n, "double")
    assert rows["mart", "VOLUME"].data_type == "bigint" and rows["mart", "DATE"].min_value is None
