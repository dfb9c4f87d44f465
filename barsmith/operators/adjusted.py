"""Closes adjusted for dividends, and what followed each signal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import round_half_away, safe_ratio, strip_blanks
from barsmith.operators.bars import by_symbol
from barsmith.operators.indicators import series


def valid_actions(notices: DataFrame, as_of) -> DataFrame:
    """Dividends and splits in force: ``SYMBOL``, ``kind``, ``ex_date``, ``value``.

    The notice received last counts (ties: greatest ``notice_id``), so a later one
    corrects or withdraws an earlier one. A value has to be finite and above zero,
    and the day not after ``as_of``. Case and outer white space of symbols is ignored.
    """
    symbol = F.upper(strip_blanks(F.col("symbol"))).alias("SYMBOL")
    last = F.max(F.struct("received_at", "notice_id", "value")).alias("n")
    actions = notices.groupBy(symbol, "kind", "ex_date").agg(last).select("SYMBOL", "kind", "ex_date", "n.value")
    finite = (F.col("value") > 0) & (F.col("value") < float("inf"))
    return actions.where(finite & (F.col("ex_date") <= F.lit(as_of).cast("date")))


def adjust_for_dividends(staged: DataFrame, actions: DataFrame) -> DataFrame:
    """Total-return closes of staged bars, which already reflect all splits.

    A dividend was paid on the shares of its day, so it is first divided by all later
    splits. It then scales every earlier close by one minus its share of the last
    close before it; without such a close, or if it isn't below it, it does nothing.

    Bars and actions of a symbol are one series: one exchange, and one sort each for
    looking back to the last close and for multiplying from the newest day backwards.
    """
    bars = staged.select("SYMBOL", "DATE", "CLOSE", F.lit(None).cast("string").alias("kind"), F.lit(None).cast("double").alias("value"))
    events = actions.select("SYMBOL", F.col("ex_date").alias("DATE"), F.lit(None).cast("double").alias("CLOSE"), "kind", "value")
    # Of one day, actions come before the bar: it trades without them already.
    is_bar = F.col("kind").isNull()
    forward = Window.partitionBy("SYMBOL").orderBy("DATE", is_bar)
    backward = Window.partitionBy("SYMBOL").orderBy(F.desc("DATE"), F.desc(is_bar))
    day = F.unix_date("DATE")
    later_days = Window.partitionBy("SYMBOL").orderBy(F.desc(day)).rangeBetween(Window.unboundedPreceding, -1)
    split = F.when(F.col("kind") == "SPLIT", F.col("value"))
    rows = by_symbol(bars.unionByName(events)).withColumns(
        {"_before": F.last("CLOSE", ignorenulls=True).over(forward), "_splits": F.coalesce(F.product(split).over(later_days), F.lit(1.0))}
    )
    paid = F.col("value") / F.col("_splits")
    factor = F.when((F.col("kind") == "DIVIDEND") & (paid < F.col("_before")), 1 - paid / F.col("_before"))
    rows = rows.withColumn("_factor", factor)
    adjusted = F.col("CLOSE") * F.coalesce(F.product("_factor").over(backward.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(1.0))
    rows = rows.withColumn("ADJ_CLOSE", adjusted).where(is_bar)
    rows = rows.withColumn("PREV_ADJ_CLOSE", F.lead("ADJ_CLOSE").over(backward))
    change = round_half_away((safe_ratio("ADJ_CLOSE", "PREV_ADJ_CLOSE") - 1) * 100, 4)
    return rows.select("SYMBOL", "DATE", "CLOSE", "ADJ_CLOSE", "PREV_ADJ_CLOSE", change.alias("ADJ_DAILY_RETURN_PCT"))


def signal_outcomes(metrics: DataFrame, signals: Sequence[str], horizons: Sequence[int]) -> DataFrame:
    """Mean later return and share of gains per signal, label and horizon.

    The later return compares a row's close with that of the symbol's row so many rows
    on; rows without one don't count for that horizon. All horizons are read in one
    pass, and each task adds up its rows per label before anything is shuffled.
    """
    later = {f"_{n}": (safe_ratio(F.lead("CLOSE", n).over(series()), "CLOSE") - 1) * 100 for n in horizons}
    rows = metrics.select("SYMBOL", "DATE", "CLOSE", *signals).withColumns(later)
    measures = [
        F.struct(
            F.lit(n).alias("horizon"),
            F.count(f"_{n}").alias("days"),
            F.avg(f"_{n}").alias("mean_return_pct"),
            F.avg((F.col(f"_{n}") > 0).cast("double")).alias("gain_share"),
        )
        for n in horizons
    ]
    per_label = rows.groupingSets([[F.col(name)] for name in signals], *signals).agg(F.array(*measures).alias("by_horizon"))
    # Labels are never NULL, so the one that is set names the signal.
    signal = F.coalesce(*[F.when(F.col(name).isNotNull(), F.lit(name)) for name in signals])
    return per_label.select(signal.alias("signal"), F.coalesce(*signals).alias("label"), F.inline("by_horizon")).where("days > 0")
