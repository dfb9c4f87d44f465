"""Chunked previous/next lookups and the ungrouped ordered checks, against
plain windows over rows the test builds."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barsmith.operators import quality as qc
from barsmith.operators.ordered import range_chunks, with_next, with_previous


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def ranges(spark):
    rnd = random.Random(3)
    rows = []
    start = 0
    for i in range(4000):
        # Mostly touching ranges, with overlaps, gaps, inverted and NULL bounds.
        length = rnd.choice([5, 5, 5, 0, -2, 7])
        gap = rnd.choice([0, 0, 0, 1, -3])
        lo = None if rnd.random() < 0.01 else start + gap
        hi = None if rnd.random() < 0.01 else start + gap + length
        rows.append((i, lo, hi))
        start += 5
    return spark.createDataFrame(rows, "id int, lo bigint, hi bigint")


@pytest.mark.parametrize("lookup,fn", [("lag", with_previous), ("lead", with_next)])
def test_chunked_lookup_equals_window(spark, ranges, lookup, fn):
    chunk = range_chunks(ranges, "id", chunks=16)
    got = fn(ranges, [], ["id"], ["lo", "hi"], prefix="p_", split_by=chunk)
    w = Window.orderBy("id")
    look = getattr(F, lookup)
    want = ranges.withColumns({"p_lo": look("lo").over(w), "p_hi": look("hi").over(w)})
    _same(got, want)


@pytest.mark.parametrize("gaps", ["allowed", "not_allowed", "required"])
def test_ungrouped_exclusive_ranges_equal_one_window(spark, ranges, gaps):
    got = qc.check_exclusive_ranges(ranges, "lo", "hi", gaps=gaps, order_tiebreak=["id"])
    w = Window.orderBy("lo", "hi", "id")
    nxt = F.lead("lo").over(w)
    rule = {"allowed": F.col("hi") <= F.col("_n"), "not_allowed": F.col("hi") == F.col("_n"),
            "required": F.col("hi") < F.col("_n")}[gaps]
    want = (
        ranges.withColumns({"_n": nxt, "_last": F.lead(F.lit(1)).over(w).isNull()})
        .withColumns({
            "lower_ok": F.coalesce(F.col("lo") < F.col("hi"), F.lit(False)),
            "next_ok": F.when(F.col("_last"), True).otherwise(F.coalesce(rule, F.lit(False))),
        })
        .filter(~F.col("lower_ok") | ~F.col("next_ok"))
        .drop("_n", "_last")
    )
    assert want.count() > 0
    _same(got, want)


def test_ungrouped_sequential_equals_one_window(spark):
    rnd = random.Random(5)
    values = sorted({rnd.randrange(20000) for _ in range(5000)} | set(range(100, 600)))
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = qc.check_sequential(df, "v")
    w = Window.orderBy("v")
    want = df.withColumn("previous_v", F.lag("v").over(w)).filter(
        F.col("previous_v").isNotNull() & (F.col("v") != F.col("previous_v") + 1)
    )
    assert want.count() > 0
    _same(got, want)


def test_ungrouped_ranges_over_timestamps(spark):
    import datetime as dt

    rnd = random.Random(11)
    base = dt.datetime(2026, 8, 3, 23, 30)
    rows = []
    t = base
    for i in range(2000):
        step = dt.timedelta(hours=rnd.choice([24, 24, 24, 12, 48]))
        end = None if rnd.random() < 0.02 else t + step + dt.timedelta(hours=rnd.choice([0, 0, 0, 6, -30]))
        rows.append((i, t, end))
        t = t + step
    df = spark.createDataFrame(rows, "id int, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = qc.check_exclusive_ranges(df, "valid_from", "valid_to", order_tiebreak=["id"])
    w = Window.orderBy("valid_from", "valid_to", "id")
    want = (
        df.withColumn("_n", F.lead("valid_from").over(w))
        .withColumns({
            "lower_ok": F.coalesce(F.col("valid_from") < F.col("valid_to"), F.lit(False)),
            "next_ok": F.when(F.col("_n").isNull(), True).otherwise(
                F.coalesce(F.col("valid_to") <= F.col("_n"), F.lit(False))),
        })
        .filter(~F.col("lower_ok") | ~F.col("next_ok"))
        .drop("_n", "_last")
    )
    assert want.count() > 0
    _same(got, want)


def test_ungrouped_sequential_dates(spark):
    import datetime as dt

    rnd = random.Random(13)
    days = sorted({dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randrange(3000)) for _ in range(2500)})
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = qc.check_sequential(df, "d", datepart="day")
    w = Window.orderBy("d")
    want = df.withColumn("previous_d", F.lag("d").over(w)).filter(
        F.col("previous_d").isNotNull() & (F.col("d") != F.date_add("previous_d", 1))
    )
    assert want.count() > 0
    assert got.count() == want.count()
    assert sorted(r.d for r in got.select("d").collect()) == sorted(r.d for r in want.select("d").collect())
