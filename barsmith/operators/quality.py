"""Data-quality checks.

Each check returns its violations as a DataFrame (empty when the check
passes) and accepts ``where`` as a pre-filter. Checks are lazy: nothing runs
until a report or a sink consumes them, so several checks over one table can
share a scan. A predicate that evaluates to NULL passes unless stated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import strip_blanks
from barsmith.operators.ordered import range_chunks, with_next, with_previous


def _pre(df: DataFrame, where) -> DataFrame:
    if where is None:
        return df
    return df.filter(F.expr(where) if isinstance(where, str) else where)


def _pred(expression) -> Column:
    return F.expr(expression) if isinstance(expression, str) else expression


def check_not_null(df: DataFrame, column: str, where=None) -> DataFrame:
    """Whole rows where the column is NULL."""
    return _pre(df, where).filter(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence, where=None) -> DataFrame:
    """One row per distinct non-NULL value outside ``values``, with its count."""
    rows = _pre(df, where).filter(~F.col(column).isin(list(values)))
    return rows.groupBy(F.col(column).alias("value_field")).agg(F.count(F.lit(1)).alias("n_records"))


def check_unique(df: DataFrame, columns: Sequence[str] | str, where=None) -> DataFrame:
    """Key combinations occurring more than once (NULLs group together)."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    return (
        _pre(df, where).groupBy(*cols).agg(F.count(F.lit(1)).alias("n_records")).filter(F.col("n_records") > 1)
    )


def check_expression(df: DataFrame, expression, column: str | None = None, where=None) -> DataFrame:
    """Rows where a predicate is false. With ``column``, ``expression`` is a
    suffix such as ``">= 0"`` applied to that column."""
    pred = F.expr(f"`{column}` {expression}") if column else _pred(expression)
    return _pre(df, where).filter(~pred)


def check_columns_equal(df: DataFrame, actual: str, expected: str, where=None) -> DataFrame:
    """Rows where two columns differ; NULL on either side passes."""
    return _pre(df, where).filter(F.col(actual) != F.col(expected))


def check_range(df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True,
                where=None) -> DataFrame:
    """Rows outside the optional bounds (numbers or SQL expressions)."""
    c = F.col(column)

    def bound(v):
        return F.expr(v) if isinstance(v, str) else F.lit(v)

    ok = F.lit(True)
    if min_value is not None:
        ok = ok & ((c >= bound(min_value)) if inclusive else (c > bound(min_value)))
    if max_value is not None:
        ok = ok & ((c <= bound(max_value)) if inclusive else (c < bound(max_value)))
    return _pre(df, where).filter(~ok)


def check_rejected_values(df: DataFrame, column: str, values: Sequence, where=None) -> DataFrame:
    """Forbidden values that occur, with how often."""
    rows = _pre(df, where).filter(F.col(column).isin(list(values)))
    return rows.groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))


def check_not_empty(df: DataFrame, column: str, trim_whitespace: bool = True, where=None) -> DataFrame:
    """Rows whose text is empty, after trimming white space if asked."""
    c = strip_blanks(column) if trim_whitespace else F.col(column)
    return _pre(df, where).filter(c == "")


def check_not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                              group_by: Sequence[str] = (), where=None) -> DataFrame:
    """Groups whose share of non-NULL values lies outside [at_least, at_most]."""
    share = F.try_divide(F.count(column), F.count(F.lit(1)))
    agg = _pre(df, where).groupBy(*group_by).agg(share.alias("share"), F.count(F.lit(1)).alias("rows"))
    return agg.filter((F.col("share") < at_least) | (F.col("share") > at_most))


def check_at_least_one(df: DataFrame, column: str, group_by: Sequence[str] = (), where=None) -> DataFrame:
    """Groups without any non-NULL value; ungrouped, an empty table fails too."""
    agg = _pre(df, where).groupBy(*group_by).agg(
        F.count(column).alias("non_null"), F.count(F.lit(1)).alias("rows")
    )
    return agg.filter(F.col("non_null") == 0)


def check_not_constant(df: DataFrame, column: str, group_by: Sequence[str] = (), where=None) -> DataFrame:
    """Groups whose non-NULL values take exactly one distinct value."""
    agg = _pre(df, where).groupBy(*group_by).agg(
        F.min(column).alias("_least"), F.max(column).alias(column), F.count(F.lit(1)).alias("rows")
    )
    return agg.filter(F.col("_least") == F.col(column)).drop("_least")


def check_recency(df: DataFrame, field: str, interval: int, as_of, datepart: str = "day",
                  ignore_time_component: bool = False, group_by: Sequence[str] = (), where=None) -> DataFrame:
    """Groups whose newest value precedes ``as_of - interval``; an empty table passes."""
    newest = F.max(field)
    agg = _pre(df, where).groupBy(*group_by).agg(newest.alias("latest"))
    ref = F.lit(as_of).cast("timestamp_ntz")
    threshold = F.timestamp_add(datepart.upper(), F.lit(-interval), ref)
    latest = F.col("latest")
    if ignore_time_component:
        threshold, latest = F.to_date(threshold), F.to_date(latest)
    return agg.filter(latest < threshold)


def check_sequential(df: DataFrame, column: str, interval: int = 1, datepart: str | None = None,
                     group_by: Sequence[str] = (), split_by: Column | None = None, where=None) -> DataFrame:
    """Rows not exactly one step after the previous value of their group.

    First rows pass. ``split_by`` (a column non-decreasing in the value)
    splits very large groups so no group is gathered in one task.
    """
    rows = _pre(df, where)
    if split_by is None and not group_by:
        split_by = range_chunks(rows, column)
    prev = with_previous(rows, list(group_by), [column], [column], prefix="previous_", split_by=split_by)
    p = F.col(f"previous_{column}")
    expected = p + F.lit(interval) if datepart is None else F.timestamp_add(datepart.upper(), F.lit(interval), p)
    return prev.filter(p.isNotNull() & (F.col(column) != expected))


def check_relationships(df: DataFrame, column: str, to: DataFrame, field: str, from_condition=None,
                        to_condition=None) -> DataFrame:
    """Non-NULL child values with no parent, after filtering each side."""
    child = _pre(df, from_condition).filter(F.col(column).isNotNull())
    parent = _pre(to, to_condition).select(F.col(field).alias("_parent")).distinct()
    return child.join(parent, child[column] == parent["_parent"], "left_anti")


def _both_counts(df: DataFrame, other: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Row counts of both tables per group present on both sides.

    One tagged union and one aggregate that combines map-side; a group on one
    side only (or an empty table, ungrouped) is not compared.
    """
    g = list(group_by)
    tagged = df.select(*g, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        other.select(*g, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    counts = tagged.groupBy(*g).agg(
        F.sum("_a").cast("bigint").alias("a_rows"), F.sum("_b").cast("bigint").alias("b_rows")
    )
    return counts.filter((F.col("a_rows") > 0) & (F.col("b_rows") > 0))


def check_equal_rowcount(df: DataFrame, other: DataFrame, group_by: Sequence[str] = (), where=None) -> DataFrame:
    """Both row counts per group, with their absolute difference.

    Failures are the sum of ``difference``.
    """
    return _both_counts(_pre(df, where), other, group_by).withColumn("difference", F.abs(F.col("a_rows") - F.col("b_rows")))


def check_fewer_rows(df: DataFrame, other: DataFrame, group_by: Sequence[str] = (), where=None) -> DataFrame:
    """Per group: the first count must be strictly smaller than the second.

    ``excess`` is the surplus when larger, 1 for a tie, else 0; failures are
    its sum.
    """
    diff = F.col("a_rows") - F.col("b_rows")
    return _both_counts(_pre(df, where), other, group_by).withColumn(
        "excess", F.when(diff > 0, diff).when(diff == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    )


def set_difference(a: DataFrame, b: DataFrame, columns: Sequence[str] | None = None,
                   left: str = "a_only", right: str = "b_only") -> DataFrame:
    """Two-way set difference tagged by side, ignoring duplicate counts.

    One union and one aggregate (grouping treats NULL as equal to NULL and
    NaN as equal to NaN), instead of two anti joins with two distincts.
    """
    cols = list(columns or a.columns)
    tagged = a.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        b.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    sides = tagged.groupBy(*cols).agg(F.max("_a").alias("_a"), F.max("_b").alias("_b"))
    return sides.filter(F.col("_a") != F.col("_b")).select(
        *cols, F.when(F.col("_a") == 1, F.lit(left)).otherwise(F.lit(right)).alias("side")
    )


def check_equality(df: DataFrame, other: DataFrame, columns: Sequence[str] | None = None, where=None) -> DataFrame:
    """Rows of either table missing from the other (set semantics)."""
    return set_difference(_pre(df, where), other, columns)


def check_cardinality(df: DataFrame, column: str, to: DataFrame, field: str,
                      left: str = "left_only", right: str = "right_only", where=None) -> DataFrame:
    """(value, frequency) pairs found on only one side.

    Both frequencies come from one union and one aggregate per value; a value
    whose counts differ gives one row per side.
    """
    tagged = _pre(df, where).select(F.col(column).alias("value"), F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        to.select(F.col(field).alias("value"), F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    freq = tagged.groupBy("value").agg(F.sum("_l").alias("_lf"), F.sum("_r").alias("_rf"))
    pairs = F.array(
        F.when(F.col("_lf") > 0, F.struct(F.col("_lf").alias("frequency"), F.lit(left).alias("side"))),
        F.when(F.col("_rf") > 0, F.struct(F.col("_rf").alias("frequency"), F.lit(right).alias("side"))),
    )
    return (
        freq.filter(F.col("_lf") != F.col("_rf"))
        .select("value", F.explode(F.filter(pairs, lambda x: x.isNotNull())).alias("_p"))
        .select(F.col("value").alias(column), F.col("_p.frequency").cast("bigint").alias("frequency"), "_p.side")
    )


def check_exclusive_ranges(df: DataFrame, lower: str, upper: str, partition_by: Sequence[str] = (),
                           gaps: str = "allowed", zero_length_range_allowed: bool = False,
                           order_tiebreak: Sequence[str] = (), split_by: Column | None = None,
                           where=None) -> DataFrame:
    """Ranges that invert or overlap the next range of their partition.

    ``lower < upper`` must hold (``<=`` with zero-length ranges allowed), and
    the upper bound against the next lower bound must follow ``gaps``:
    ``allowed`` <=, ``not_allowed`` =, ``required`` <. The last range is
    exempt from the second rule; NULL bounds fail. Ranges are ordered by
    (lower, upper) and ``order_tiebreak``. Without partitions the ranges are
    split into chunks by value range of ``lower`` (or by ``split_by``), so no
    task holds them all.
    """
    df = _pre(df, where)
    lo, hi = F.col(lower), F.col(upper)
    rule = {"allowed": hi <= F.col("_next"), "not_allowed": hi == F.col("_next"), "required": hi < F.col("_next")}
    if gaps not in rule:
        raise ValueError("gaps must be 'allowed', 'not_allowed' or 'required'")
    if split_by is None and not partition_by:
        split_by = range_chunks(df, lower)
    order = [lower, upper, *order_tiebreak]
    out = with_next(df.withColumn("_row", F.lit(1)), list(partition_by), order, [lower, "_row"], prefix="_n_", split_by=split_by)
    out = out.withColumnRenamed(f"_n_{lower}", "_next")
    lower_ok = F.coalesce((lo <= hi) if zero_length_range_allowed else (lo < hi), F.lit(False))
    next_ok = F.when(F.col("_n__row").isNull(), F.lit(True)).otherwise(F.coalesce(rule[gaps], F.lit(False)))
    return (
        out.withColumns({"lower_ok": lower_ok, "next_ok": next_ok})
        .filter(~F.col("lower_ok") | ~F.col("next_ok"))
        .drop("_next", "_row", "_n__row")
    )


# --- reports ------------------------------------------------------------------


@dataclass
class Check:
    """A named check: its violations and how they turn into a failure count.

    ``count`` is ``"rows"`` (number of violation rows) or the name of a
    column to sum (for example ``difference`` or ``excess``).
    """

    name: str
    violations: DataFrame
    count: str = "rows"
    labels: dict | None = None

    def failures(self) -> DataFrame:
        if self.count == "rows":
            agg = F.count(F.lit(1))
        else:
            agg = F.coalesce(F.sum(self.count), F.lit(0))
        return self.violations.agg(agg.cast("bigint").alias("failures"))


def quality_report(checks: Sequence[Check], warn_after: int = 0, error_after: int = 0) -> DataFrame:
    """One row per check: failures, warn (failures > warn_after) and error
    (failures > error_after), plus each check's labels as columns.

    Each check contributes a one-row global aggregate; the union of those is
    the report, computed in a single job.
    """
    label_names: list[str] = []
    for c in checks:
        for k in (c.labels or {}):
            if k not in label_names:
                label_names.append(k)
    parts = []
    for c in checks:
        labels = c.labels or {}
        parts.append(
            c.failures().select(
                *[F.lit(labels.get(k)).cast("string").alias(k) for k in label_names],
                F.lit(c.name).alias("check_name") if "check_name" not in label_names else F.lit(None).alias("_n"),
                "failures",
            )
        )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    if "_n" in report.columns:
        report = report.drop("_n")
    return report.withColumns(
        {"warn": F.col("failures") > F.lit(warn_after), "error": F.col("failures") > F.lit(error_after)}
    )


# --- many row checks in one pass ----------------------------------------------


@dataclass
class RowCheck:
    """A check that each row passes or fails by itself.

    ``fails`` says when; NULL passes. Failures are rows, or with ``value`` the
    distinct values of that column in failing rows. Limits belong to the check.
    """

    name: str
    fails: Column
    value: str | None = None
    labels: dict | None = None
    warn_after: int = 0
    error_after: int = 0


def failing_rows(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Each row once for every check that it fails, from a single scan.

    ``failed_check`` names the check and ``failed_value`` holds the value it counts.
    Rows that pass are left out before anything is made of them, and where the stored
    ranges of a table's parts show that no row can fail, those parts aren't read."""
    tags = [
        F.when(check.fails, F.struct(F.lit(check.name).alias("failed_check"), (F.col(check.value) if check.value else F.lit(None)).cast("string").alias("failed_value")))
        for check in checks
    ]
    failed = df.where(reduce(or_, [check.fails for check in checks], F.lit(False)))
    return failed.select("*", F.inline(F.array_compact(F.array(*tags))))


def row_check_report(failing: Sequence[DataFrame], checks: Sequence[RowCheck]) -> DataFrame:
    """One row per check, also without failures: its labels, ``failures``, ``warn`` and ``error``."""
    names = sorted({name for check in checks for name in check.labels or {}})
    rows = [(check.name, check.value is not None, check.warn_after, check.error_after, *[(check.labels or {}).get(name) for name in names]) for check in checks]
    schema = "failed_check string, by_value boolean, warn_after long, error_after long" + "".join(f", {name} string" for name in names)
    declared = failing[0].sparkSession.createDataFrame(rows, schema)
    tags = [df.select("failed_check", "failed_value") for df in failing]
    counts = reduce(DataFrame.unionByName, tags).groupBy("failed_check").agg(F.count(F.lit(1)).alias("_rows"), F.count_distinct("failed_value").alias("_values"))
    failures = F.coalesce(F.when(F.col("by_value"), F.col("_values")).otherwise(F.col("_rows")), F.lit(0))
    report = declared.join(counts, "failed_check", "left").withColumn("failures", failures)
    return report.select(*names, *([] if "check_name" in names else [F.col("failed_check").alias("check_name")]), "failures", (F.col("failures") > F.col("warn_after")).alias("warn"), (F.col("failures") > F.col("error_after")).alias("error"))


def grade_groups(counts: DataFrame, by: str, limits: Mapping[str, tuple[int, int]]) -> DataFrame:
    """Grade failure counts of every group, such as a landed file, with limits per check.

    ``counts`` has one row per group and a column per check; ``limits`` gives how many
    failures a check may have before it warns and before it is an error. Returns a row
    per group and check with its ``status``; ``held`` is set on all rows of a group
    with an error.
    """
    parts = []
    for name, (warn_after, error_after) in limits.items():
        status = F.when(F.col(name) > error_after, F.lit("error")).when(F.col(name) > warn_after, F.lit("warn")).otherwise(F.lit("pass"))
        parts.append(F.struct(F.lit(name).alias("check_name"), F.col(name).cast("long").alias("failures"), status.alias("status")))
    held = reduce(or_, [F.col(name) > error_after for name, (_, error_after) in limits.items()])
    return counts.select(by, F.explode(F.array(*parts)).alias("_c"), held.alias("held")).select(by, "_c.*", "held")
