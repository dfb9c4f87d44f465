"""Studies on stored prices: crossover trades, risk, watch-list indexes and price ranges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barsmith.functions.columns import safe_ratio
from barsmith.operators.bars import by_symbol
from barsmith.operators.indicators import last, prev, series

#: Ranges hold a close this many rows ahead in nine of ten cases.
FORECAST_ROWS = 20
#: Earlier rows that a range needs, and rows that it learns the usual move from.
LEAST_HISTORY = 60
MOVE_ROWS = 250
#: Half the width of a range in mean absolute moves. A deviation is 1.2533 of these, and nine in
#: ten values lie within 1.782 deviations known from the dozen separate moves in MOVE_ROWS.
MOVES_WIDE = 1.782 * 1.2533


def so_far() -> WindowSpec:
    """The current row and all earlier rows of the symbol."""
    return series().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def crossover_trades(metrics: DataFrame, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Every trade from a golden to the next death cross, made at the next row's open.

    ``pairs`` names two columns of means each. A position is held on all rows after one
    with the first mean above the second, up to and including the first one with it
    below; equal means change nothing. So a trade is a run of held rows: it starts at
    the open of the first and ends at the open of the row after the last, if there is
    one. All pairs are followed in one pass over the symbol's rows.
    """
    flag = lambda name: F.coalesce(name, F.lit(False))
    side = lambda fast, slow: F.when(F.col(fast) > F.col(slow), 1).when(F.col(fast) < F.col(slow), -1)
    begins = lambda name: F.col(f"_held_{name}") & ~flag(prev(f"_held_{name}"))
    rows = metrics.withColumns({f"_side_{name}": F.last(side(*means), ignorenulls=True).over(so_far()) for name, means in pairs.items()})
    rows = rows.withColumns({f"_held_{name}": flag(prev(f"_side_{name}") == 1) for name in pairs})
    rows = rows.withColumns({f"_begins_{name}": begins(name).cast("int") for name in pairs})
    runs = [
        F.struct(F.lit(name).alias("pair"), F.col(f"_held_{name}").alias("held"), F.sum(f"_begins_{name}").over(so_far()).alias("run"))
        for name in pairs
    ]
    following = F.struct(F.lead("DATE").over(series()).alias("DATE"), F.lead("OPEN").over(series()).alias("OPEN"))
    rows = rows.withColumns({"_next": following, "_runs": F.array(*runs)})
    rows = rows.select("SYMBOL", "DATE", "OPEN", "CLOSE", "_next", F.inline("_runs")).where("held")
    trades = rows.groupBy("SYMBOL", "pair", "run").agg(
        F.min(F.struct("DATE", "OPEN")).alias("entry"),
        F.max(F.struct("DATE", "CLOSE", "_next")).alias("end"),
        F.min("CLOSE").alias("worst_close"),
    )
    result = (safe_ratio(F.coalesce("end._next.OPEN", "end.CLOSE"), F.col("entry.OPEN")) - 1) * 100
    return trades.select(
        "SYMBOL", "pair", F.col("entry.DATE").alias("entry_date"), F.col("entry.OPEN").alias("entry_price"),
        F.col("end._next.DATE").alias("exit_date"), F.col("end._next.OPEN").alias("exit_price"), result.alias("return_pct"), "worst_close",
    )


def risk_sheet(adjusted: DataFrame, market: str) -> DataFrame:
    """Volatility, beta against the ``market`` symbol and deepest fall of every symbol.

    Reads ``ADJ_CLOSE`` where it is above 0. Measures that need two returns are NULL
    without them; a symbol that never fell has a fall of 0 and no dates. The market's
    returns are one row per day, so joining them moves no other rows. Larger tables are
    spread over more tasks, not over larger ones.
    """
    whole = Window.partitionBy("SYMBOL")
    rows = by_symbol(adjusted.where("ADJ_CLOSE > 0").select("SYMBOL", "DATE", "ADJ_CLOSE"))
    rows = rows.withColumns({
        "_return": F.col("ADJ_CLOSE") / prev("ADJ_CLOSE") - 1,
        "_peak": F.max(F.struct("ADJ_CLOSE", "DATE")).over(so_far()),
    })
    rows = rows.withColumn("_fall", (F.col("ADJ_CLOSE") / F.col("_peak.ADJ_CLOSE") - 1) * 100)
    days = rows.where(F.col("SYMBOL") == market).select("DATE", F.col("_return").alias("_market"))
    rows = rows.withColumn("_deepest", F.min(F.struct("_fall", "DATE", "_peak")).over(whole))
    recovered = (F.col("DATE") > F.col("_deepest.DATE")) & (F.col("ADJ_CLOSE") >= F.col("_deepest._peak.ADJ_CLOSE"))
    sheet = rows.join(days, "DATE", "left").groupBy("SYMBOL").agg(
        (F.stddev_samp("_return") * 100).alias("volatility_pct"),
        safe_ratio(F.covar_samp("_return", "_market"), F.var_samp(F.when(F.col("_return").isNotNull(), F.col("_market")))).alias("beta"),
        F.min("_deepest").alias("_deepest"),
        F.min(F.when(recovered, F.col("DATE"))).alias("_recovered"),
    )
    fell = lambda day: F.when(F.col("_deepest._fall") < 0, F.col(day))
    return sheet.select(
        "SYMBOL", "volatility_pct", "beta", F.col("_deepest._fall").alias("max_fall_pct"), fell("_deepest._peak.DATE").alias("peak_date"),
        fell("_deepest.DATE").alias("trough_date"), fell("_recovered").alias("recovery_date"),
    )


def list_indexes(adjusted: DataFrame, members: DataFrame) -> DataFrame:
    """Equally weighted daily index of every watch list, starting from 100.

    A symbol counts from the day after it was added (``members`` has ``list_name``,
    ``symbol``, ``added_at``). The level follows the mean return of the day's members,
    so a symbol that joins or leaves doesn't move it.
    """
    returns = adjusted.where("ADJ_CLOSE > 0 and PREV_ADJ_CLOSE > 0").select("SYMBOL", "DATE", (F.col("ADJ_CLOSE") / F.col("PREV_ADJ_CLOSE") - 1).alias("_return"))
    listed = members.select("list_name", F.col("symbol").alias("_listed"), F.to_date("added_at").alias("_added"))
    counted = returns.join(listed, (F.col("SYMBOL") == F.col("_listed")) & (F.col("DATE") > F.col("_added")))
    days = counted.groupBy("list_name", "DATE").agg(F.count("_return").alias("members"), (F.avg("_return") * 100).alias("return_pct"))
    running = Window.partitionBy("list_name").orderBy("DATE").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("index_level", 100 * F.product(1 + F.col("return_pct") / 100).over(running))


def forecast_ranges(staged: DataFrame) -> DataFrame:
    """Range meant to hold each symbol's close FORECAST_ROWS rows later in 90 of 100 cases.

    Its width follows the mean absolute move over so many rows that the symbol made
    lately, so calm symbols get narrow ranges. Only earlier rows are read. ``actual`` is
    the later close, NULL while it isn't known. Rows with less than LEAST_HISTORY
    earlier ones have no forecast.
    """
    move = F.abs(safe_ratio("CLOSE", F.lag("CLOSE", FORECAST_ROWS).over(series())) - 1)
    rows = staged.select("SYMBOL", "DATE", "CLOSE").withColumns({
        "_move": move, "_earlier": F.row_number().over(series()) - 1, "actual": F.lead("CLOSE", FORECAST_ROWS).over(series()),
    })
    reach = F.abs("CLOSE") * F.avg("_move").over(last(MOVE_ROWS)) * MOVES_WIDE
    rows = rows.withColumn("_reach", reach).where(F.col("_earlier") >= LEAST_HISTORY)
    return rows.select("SYMBOL", "DATE", "CLOSE", (F.col("CLOSE") - F.col("_reach")).alias("lower"), (F.col("CLOSE") + F.col("_reach")).alias("upper"), "actual")
