"""The refreshed metrics table equals one built anew over the new bars."""

import math
from datetime import date, timedelta

import pytest

from barsmith.operators.bars import stage_bars
from barsmith.operators.quality import check_exclusive_ranges
from barsmith.operators.ordered import with_previous
from pyspark.sql import functions as F

BARS = "SYMBOL string, DATE date, OPEN double, CLOSE double, MIN double, MAX double, VOLUME long"


def bars(spark, closes):
    first = date(2026, 3, 2)
    rows = [(s, first + timedelta(days=i), c, c, c, c, 100) for s, own in closes.items() for i, c in enumerate(own)]
    return spark.createDataFrame(rows, BARS)


def test_next_range_with_null_bound_fails(spark):
    ranges = spark.createDataFrame([("k", 1, 1, 2), ("k", 2, None, 9)], "k string, id int, low int, high int")
    failed = check_exclusive_ranges(ranges, "low", "high", ["k"]).collect()
    assert [(row.id, row.lower_ok) for row in failed] == [(2, False)]


def test_null_group_finds_neighbours_across_chunks(spark):
    rows = spark.createDataFrame([(None, i) for i in range(6)], "g string, n int")
    found = with_previous(rows, ["g"], ["n"], ["n"], split_by=F.floor(F.col("n") / 2)).orderBy("n").collect()
    assert [row.prev_n for row in found] == [None, 0, 1, 2, 3, 4]
