"""Checks that compare two tables or neighbouring rows, after a filter; values worked out by hand."""

import pytest

from barsmith.operators import quality


@pytest.fixture
def rows(spark):
    return spark.createDataFrame([(1, 5, "a"), (5, 9, "a"), (6, 7, "b")], "low int, high int, kind string")


def test_filter_comes_before_the_comparison(rows):
    other = rows.where("kind = 'a'")
    only_a = "kind = 'a'"
    assert quality.check_equal_rowcount(rows, other).first().difference == 1
    assert quality.check_equal_rowcount(rows, other, where=only_a).first().difference == 0
    assert quality.check_fewer_rows(rows, other, where="kind = 'b'").first().excess == 0
    assert quality.check_equality(rows, other).count() == 1
    assert quality.check_equality(rows, other, where=only_a).count() == 0
    assert quality.check_cardinality(rows, "low", other, "low", where=only_a).count() == 0
    assert quality.check_exclusive_ranges(rows, "low", "high").count() == 1
    assert quality.check_exclusive_ranges(rows, "low", "high", where=only_a).count() == 0


def test_constant_groups(spark):
    df = spark.sql("SELECT * FROM VALUES ('x', 1), ('x', 1), ('x', NULL), ('y', 1), ('y', 2), ('z', NULL) AS t(g, v)")
    assert [tuple(r) for r in quality.check_not_constant(df, "v", ["g"]).collect()] == [("x", 1, 3)]
