"""Technical indicators over each symbol's staged bars in date order.

Frames count rows, not days: ``last(n)`` is the current row plus up to n-1
earlier staged rows, and partial frames at the start of a series produce
values. The "EMA" columns are simple means by definition of the metrics
table, and MACD is built on them.

All windows share one specification (partition by symbol, order by date), so
any combination of these operators plans as a single exchange and sort with
stacked ``Window`` nodes.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barsmith.functions.columns import round_half_away as rnd
from barsmith.functions.columns import safe_ratio



def series() -> WindowSpec:
    """Each symbol's rows in date order (built on demand: specs need a session)."""
    return Window.partitionBy("SYMBOL").orderBy("DATE")

# Label values of the averages, RSI, MACD and band signals.
MA_REGIME_LABELS = ["GOLDEN_CROSS", "DEATH_CROSS", "NEUTRAL"]
RSI_LABELS = ["OVERBOUGHT", "OVERSOLD", "NEUTRAL"]
MACD_LABELS = ["BULLISH_CROSSOVER", "BEARISH_CROSSOVER", "BULLISH", "BEARISH", "NEUTRAL"]
BB_LABELS = ["ABOVE_UPPER_BAND", "BELOW_LOWER_BAND", "ABOVE_MIDDLE", "BELOW_MIDDLE", "AT_MIDDLE"]


def last(n: int) -> WindowSpec:
    """The current row and up to n-1 earlier rows."""
    return series().rowsBetween(-(n - 1), Window.currentRow)


def sma(column: str | Column, n: int) -> Column:
    """Unrounded mean over the last n rows."""
    return F.avg(column).over(last(n))


# Rows in one run. The work of a frame grows with its length, so longer frames are
# added up from runs, each computed once per row and looked up on earlier rows.
RUN = 5


def runs(*columns: str) -> dict:
    """Count, sum and squared deviations of each column over the last RUN rows."""
    rows = last(RUN)
    return {
        name: value
        for c in columns
        for name, value in {
            f"_n_{c}": F.count(c).over(rows),
            f"_sum_{c}": F.coalesce(F.sum(c).over(rows), F.lit(0.0)),
            f"_sq_{c}": F.coalesce(F.var_pop(c).over(rows) * F.count(c).over(rows), F.lit(0.0)),
        }.items()
    }


def _offsets(n: int) -> tuple[range, range]:
    """Rows back to the whole runs, and to the single rows left over, of the last n rows."""
    whole = n - n % RUN
    return range(0, whole, RUN), range(whole, n)


def earlier_runs(column: str, *periods: int) -> dict:
    """The runs and single rows that frames of these lengths are added up from."""
    out = {}
    for n in periods:
        whole, single = _offsets(n)
        out |= {f"_{kind}_{column}_{k}": F.lag(f"_{kind}_{column}", k, 0).over(series()) for k in whole for kind in ("n", "sum", "sq")}
        out |= {f"_row_{column}_{k}": F.lag(column, k).over(series()) for k in single}
    return out


def run_mean(column: str, n: int) -> Column:
    """Unrounded mean over the last n rows, from :func:`earlier_runs`."""
    whole, single = _offsets(n)
    rows = [F.col(f"_row_{column}_{k}") for k in single]
    total = reduce(add, [F.col(f"_sum_{column}_{k}") for k in whole] + [F.coalesce(r, F.lit(0.0)) for r in rows])
    count = reduce(add, [F.col(f"_n_{column}_{k}") for k in whole] + [r.isNotNull().cast("int") for r in rows])
    return safe_ratio(total, count)


def run_deviation(column: str, n: int) -> Column:
    """Sample deviation over the last n rows; NULL below two values.

    Squared deviations within the runs, plus those of the runs' means from the mean of all."""
    whole, single = _offsets(n)
    mean = run_mean(column, n)
    rows = [F.col(f"_row_{column}_{k}") for k in single]
    between = lambda k: F.coalesce(F.col(f"_n_{column}_{k}") * F.pow(safe_ratio(F.col(f"_sum_{column}_{k}"), F.col(f"_n_{column}_{k}")) - mean, 2), F.lit(0.0))
    squares = reduce(add, [F.col(f"_sq_{column}_{k}") + between(k) for k in whole] + [F.coalesce(F.pow(r - mean, 2), F.lit(0.0)) for r in rows])
    count = reduce(add, [F.col(f"_n_{column}_{k}") for k in whole] + [r.isNotNull().cast("int") for r in rows])
    return F.when(count > 1, F.sqrt(squares / (count - 1)))


def with_runs(df: DataFrame, column: str, *periods: int) -> DataFrame:
    """Add what :func:`run_mean` and :func:`run_deviation` read, unless it is there."""
    df = df.withColumns({name: value for name, value in runs(column).items() if name not in df.columns})
    return df.withColumns({name: value for name, value in earlier_runs(column, *periods).items() if name not in df.columns})


def _add(df: DataFrame, column: str, periods, values: dict) -> DataFrame:
    """Add ``values``, which read runs of ``column``; runs added for them are dropped again."""
    wide = with_runs(df, column, *periods)
    return wide.withColumns(values).drop(*[c for c in wide.columns if c not in df.columns])


def prev(column: str | Column) -> Column:
    """Value on the previous row of the series (NULL on the first)."""
    return F.lag(column).over(series())


# --- moving averages -------------------------------------------------------


def moving_averages(df: DataFrame, periods=(5, 20, 50)) -> DataFrame:
    """MA_n = mean close over the last n rows, rounded to 4 places."""
    return _add(df, "CLOSE", periods, {f"MA_{n}": rnd(run_mean("CLOSE", n), 4) for n in periods})


def fast_slow_averages(df: DataFrame, fast: int = 12, slow: int = 26, places: int | None = 4) -> DataFrame:
    """EMA_fast, EMA_slow: simple means despite the names; rounded unless ``places`` is None."""
    out = {}
    for n in (fast, slow):
        value = run_mean("CLOSE", n)
        out[f"EMA_{n}"] = value if places is None else rnd(value, places)
    return _add(df, "CLOSE", (fast, slow), out)


def price_vs_average(df: DataFrame, period: int = 20) -> DataFrame:
    """PRICE_VS_MA20_PCT = (close / mean - 1) * 100, 4 places; NULL for a zero mean."""
    distance = rnd((safe_ratio(F.col("CLOSE"), run_mean("CLOSE", period)) - 1) * 100, 4)
    return _add(df, "CLOSE", [period], {f"PRICE_VS_MA{period}_PCT": distance})


# Relative gap below which two unrounded means count as equal. Means of equal
# prices over frames of different length differ only by summation rounding
# (about 1e-16 relative); real differences of prices quoted to a cent or a
# float's precision are many orders larger.
MEAN_EQUALITY_TOLERANCE = 1e-12


def regime_label(fast_mean: Column, slow_mean: Column) -> Column:
    """GOLDEN_CROSS when the unrounded fast mean is above the slow one,
    DEATH_CROSS when below, else NEUTRAL (also within summation noise)."""
    gap = fast_mean - slow_mean
    tol = F.abs(slow_mean) * F.lit(MEAN_EQUALITY_TOLERANCE)
    return F.when(gap > tol, F.lit("GOLDEN_CROSS")).when(gap < -tol, F.lit("DEATH_CROSS")).otherwise(F.lit("NEUTRAL"))


def average_regime(df: DataFrame, fast: int = 5, slow: int = 50) -> DataFrame:
    """MA_CROSS_SIGNAL as a state on the unrounded means.

    GOLDEN_CROSS when the fast mean is above the slow one, DEATH_CROSS when
    below, else NEUTRAL (always so while both frames cover the same rows, and
    on a flat series, whatever the summation noise).
    """
    label = regime_label(run_mean("CLOSE", fast), run_mean("CLOSE", slow))
    return _add(df, "CLOSE", (fast, slow), {"MA_CROSS_SIGNAL": label})


def cross_event(fast: str, slow: str) -> tuple[Column, Column]:
    """(golden, death) conditions: fast crosses above / below slow on this row."""
    pf, ps = prev(fast), prev(slow)
    golden = (F.col(fast) > F.col(slow)) & (pf <= ps)
    death = (F.col(fast) < F.col(slow)) & (pf >= ps)
    return golden, death


def crossover_label(pairs=((5, 20), (20, 50))) -> Column:
    """Crossover event of the rounded means ``MA_<fast>`` and ``MA_<slow>``.

    Checked in order: golden then death cross of each pair; else NO_CROSS. A
    NULL comparison (the first row) falls through.
    """
    label = None
    for fast, slow in pairs:
        golden, death = cross_event(f"MA_{fast}", f"MA_{slow}")
        for cond, name in ((golden, "GOLDEN"), (death, "DEATH")):
            text = F.lit(f"{name}_CROSS_{fast}_{slow}")
            label = F.when(cond, text) if label is None else label.when(cond, text)
    return label.otherwise(F.lit("NO_CROSS"))


def average_crossovers(df: DataFrame, pairs=((5, 20), (20, 50))) -> DataFrame:
    """MA_CROSS_SIGNAL as an event on the rounded means (see :func:`crossover_label`)."""
    return df.withColumn("MA_CROSS_SIGNAL", crossover_label(pairs))


# --- RSI -------------------------------------------------------------------


def gain_loss(change: Column) -> dict:
    """``_gain`` = the change if positive, ``_loss`` = minus the change if
    negative, else 0 (also on a first row, where the change is NULL)."""
    return {
        "_gain": F.when(change > 0, change).otherwise(F.lit(0.0)),
        "_loss": F.when(change < 0, -change).otherwise(F.lit(0.0)),
    }


def average_gain_loss(df: DataFrame, period: int = 14) -> DataFrame:
    """AVG_GAIN_n, AVG_LOSS_n: unrounded means of the day's gain and loss.

    d = close - previous close; gain = d if positive, loss = -d if negative,
    else 0, also on a first row.
    """
    given = df.columns
    df = df.withColumns(gain_loss(F.col("CLOSE") - prev("CLOSE")))
    df = df.withColumns(runs("_gain", "_loss"))
    wide = df.withColumns(earlier_runs("_gain", period) | earlier_runs("_loss", period))
    means = {f"AVG_GAIN_{period}": run_mean("_gain", period), f"AVG_LOSS_{period}": run_mean("_loss", period)}
    return wide.withColumns(means).select(*given, *means)


def rsi_value(avg_gain: Column, avg_loss: Column) -> tuple[Column, Column]:
    """(relative strength, RSI), unrounded; both NULL when the mean loss is 0."""
    rs = safe_ratio(avg_gain, avg_loss)
    return rs, F.lit(100) - F.lit(100) / (F.lit(1) + rs)


def rsi_label(rsi: Column, upper: float = 70, lower: float = 30) -> Column:
    """OVERBOUGHT above ``upper``, OVERSOLD below ``lower``, else NEUTRAL (NULL too)."""
    return (
        F.when(rsi > upper, F.lit("OVERBOUGHT")).when(rsi < lower, F.lit("OVERSOLD")).otherwise(F.lit("NEUTRAL"))
    )


def rsi(df: DataFrame, period: int = 14, upper: float = 70, lower: float = 30) -> DataFrame:
    """AVG_GAIN_n, AVG_LOSS_n, RELATIVE_STRENGTH, RSI_n (4 places) and RSI_SIGNAL.

    The label reads the unrounded RSI.
    """
    df = average_gain_loss(df, period)
    rs, value = rsi_value(F.col(f"AVG_GAIN_{period}"), F.col(f"AVG_LOSS_{period}"))
    return df.withColumns(
        {"RELATIVE_STRENGTH": rnd(rs, 4), f"RSI_{period}": rnd(value, 4), "RSI_SIGNAL": rsi_label(value, upper, lower)}
    )


# --- MACD ------------------------------------------------------------------


def macd(df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """MACD_LINE, SIGNAL_LINE, MACD_HISTOGRAM and MACD_SIGNAL.

    The line is the rounded difference of the simple fast and slow means; the
    signal line the rounded mean of the rounded line over the last ``signal``
    rows; the histogram their rounded difference.
    """
    df = _add(df, "CLOSE", (fast, slow), {"MACD_LINE": rnd(run_mean("CLOSE", fast) - run_mean("CLOSE", slow), 4)})
    df = df.withColumn("SIGNAL_LINE", sma("MACD_LINE", signal)).withColumn("SIGNAL_LINE", rnd("SIGNAL_LINE", 4))
    df = df.withColumn("MACD_HISTOGRAM", rnd(F.col("MACD_LINE") - F.col("SIGNAL_LINE"), 4))
    return macd_signal(df)


def macd_signal(df: DataFrame) -> DataFrame:
    """BULLISH/BEARISH_CROSSOVER on the day the line crosses the signal line,
    else BULLISH or BEARISH by side, else NEUTRAL."""
    golden, death = cross_event("MACD_LINE", "SIGNAL_LINE")
    line, sig = F.col("MACD_LINE"), F.col("SIGNAL_LINE")
    return df.withColumn(
        "MACD_SIGNAL",
        F.when(golden, F.lit("BULLISH_CROSSOVER"))
        .when(death, F.lit("BEARISH_CROSSOVER"))
        .when(line > sig, F.lit("BULLISH"))
        .when(line < sig, F.lit("BEARISH"))
        .otherwise(F.lit("NEUTRAL")),
    )


# --- Bollinger bands -------------------------------------------------------


def band_columns(mid: Column, sd: Column, close: Column, k: float = 2, squeeze_threshold: float = 0.10) -> dict:
    """BB_UPPER, BB_LOWER, BB_WIDTH_PCT, BB_PERCENT_B, BB_SIGNAL and BB_SQUEEZE
    from the rounded middle band and rounded sample deviation."""
    hi, lo = mid + F.lit(k) * sd, mid - F.lit(k) * sd
    width = hi - lo
    return {
        "BB_UPPER": rnd(hi, 4),
        "BB_LOWER": rnd(lo, 4),
        "BB_WIDTH_PCT": rnd(safe_ratio(width, mid) * 100, 4),
        "BB_PERCENT_B": rnd(safe_ratio(close - lo, width) * 100, 4),
        "BB_SIGNAL": F.when(close > hi, F.lit("ABOVE_UPPER_BAND"))
        .when(close < lo, F.lit("BELOW_LOWER_BAND"))
        .when(close > mid, F.lit("ABOVE_MIDDLE"))
        .when(close < mid, F.lit("BELOW_MIDDLE"))
        .otherwise(F.lit("AT_MIDDLE")),
        "BB_SQUEEZE": F.coalesce(safe_ratio(width, mid) < squeeze_threshold, F.lit(False)),
    }


def bollinger_bands(df: DataFrame, period: int = 20, k: float = 2, squeeze_threshold: float = 0.10) -> DataFrame:
    """BB_MIDDLE, BB_STDDEV, BB_UPPER, BB_LOWER, BB_WIDTH_PCT, BB_PERCENT_B,
    BB_SIGNAL and BB_SQUEEZE.

    The bands are built from the rounded middle and rounded sample deviation;
    percent B is not clamped; the squeeze flag is never NULL.
    """
    middle = {"BB_MIDDLE": rnd(run_mean("CLOSE", period), 4), "BB_STDDEV": rnd(run_deviation("CLOSE", period), 4)}
    df = _add(df, "CLOSE", [period], middle)
    return df.withColumns(band_columns(F.col("BB_MIDDLE"), F.col("BB_STDDEV"), F.col("CLOSE"), k, squeeze_threshold))


# --- returns ---------------------------------------------------------------


def first_close() -> Column:
    """The symbol's first staged close, on every row."""
    return F.first("CLOSE").over(series().rowsBetween(Window.unboundedPreceding, Window.currentRow))


def return_columns(prev_close: Column, ret: Column, first: Column) -> dict:
    """ADJ_DAILY_RETURN_PCT, LOG_RETURN and CUMULATIVE_RETURN_PCT from the
    previous close, the simple return and the first close."""
    ratio = safe_ratio(F.col("CLOSE"), prev_close)
    return {
        "ADJ_DAILY_RETURN_PCT": rnd(ret * 100, 4),
        "LOG_RETURN": F.when(ratio > 0, F.ln(ratio)),
        "CUMULATIVE_RETURN_PCT": rnd((safe_ratio(F.col("CLOSE"), first) - 1) * 100, 4),
    }


def daily_returns(df: DataFrame, volatility_period: int = 20) -> DataFrame:
    """PREV_ADJ_CLOSE, ADJ_DAILY_CHANGE, ADJ_DAILY_RETURN_PCT, LOG_RETURN,
    VOLATILITY_20D and CUMULATIVE_RETURN_PCT.

    ret = change / previous close, NULL when that close is NULL or 0. The log
    return is NULL unless the price ratio is positive. Volatility is the
    sample deviation of ret over the last rows, times 100, not annualised.
    The cumulative return is measured from the symbol's first staged close.
    Nothing is adjusted despite the names.
    """
    df = df.withColumn("PREV_ADJ_CLOSE", prev("CLOSE"))
    df = df.withColumn("ADJ_DAILY_CHANGE", F.col("CLOSE") - F.col("PREV_ADJ_CLOSE"))
    df = df.withColumn("_ret", safe_ratio(F.col("ADJ_DAILY_CHANGE"), F.col("PREV_ADJ_CLOSE")))
    df = df.withColumns(return_columns(F.col("PREV_ADJ_CLOSE"), F.col("_ret"), first_close()))
    volatility = rnd(run_deviation("_ret", volatility_period) * 100, 4)
    return _add(df, "_ret", [volatility_period], {f"VOLATILITY_{volatility_period}D": volatility}).drop("_ret")


# --- the five indicator tables ---------------------------------------------

AVERAGES_COLUMNS = ["SYMBOL", "DATE", "CLOSE", "MA_5", "MA_20", "MA_50", "EMA_12", "EMA_26",
                    "PRICE_VS_MA20_PCT", "MA_CROSS_SIGNAL"]
RSI_COLUMNS = ["SYMBOL", "DATE", "CLOSE", "AVG_GAIN_14", "AVG_LOSS_14", "RELATIVE_STRENGTH",
               "RSI_14", "RSI_SIGNAL"]
MACD_COLUMNS = ["SYMBOL", "DATE", "CLOSE", "EMA_12", "EMA_26", "MACD_LINE", "SIGNAL_LINE",
                "MACD_HISTOGRAM", "MACD_SIGNAL"]
BANDS_COLUMNS = ["SYMBOL", "DATE", "CLOSE", "BB_MIDDLE", "BB_STDDEV", "BB_UPPER", "BB_LOWER",
                 "BB_WIDTH_PCT", "BB_PERCENT_B", "BB_SIGNAL", "BB_SQUEEZE"]
RETURNS_COLUMNS = ["SYMBOL", "DATE", "CLOSE", "PREV_ADJ_CLOSE", "ADJ_DAILY_CHANGE",
                   "ADJ_DAILY_RETURN_PCT", "LOG_RETURN", "VOLATILITY_20D", "CUMULATIVE_RETURN_PCT"]


def averages_table(staged: DataFrame) -> DataFrame:
    """Rounded moving averages, distance from the 20-row mean and the regime label."""
    df = with_runs(staged.select("SYMBOL", "DATE", "CLOSE"), "CLOSE", 5, 12, 20, 26, 50)
    df = moving_averages(df).transform(fast_slow_averages).transform(price_vs_average).transform(average_regime)
    return df.select(*AVERAGES_COLUMNS)


def rsi_table(staged: DataFrame) -> DataFrame:
    """14-row simple gain/loss means, relative strength, RSI and its label."""
    return rsi(staged.select("SYMBOL", "DATE", "CLOSE")).select(*RSI_COLUMNS)


def macd_table(staged: DataFrame) -> DataFrame:
    """MACD on simple 12/26-row means with unrounded EMA columns."""
    df = with_runs(staged.select("SYMBOL", "DATE", "CLOSE"), "CLOSE", 12, 26)
    df = fast_slow_averages(df, places=None)
    return macd(df).select(*MACD_COLUMNS)


def bands_table(staged: DataFrame) -> DataFrame:
    """20-row Bollinger bands at two sample deviations."""
    return bollinger_bands(staged.select("SYMBOL", "DATE", "CLOSE")).select(*BANDS_COLUMNS)


def returns_table(staged: DataFrame) -> DataFrame:
    """Previous close, simple and log returns, volatility and cumulative return."""
    return daily_returns(staged.select("SYMBOL", "DATE", "CLOSE")).select(*RETURNS_COLUMNS)
