"""The daily metrics table and the datasets read from it.

:func:`daily_metrics` computes the 32-column table from staged bars in one
plan: one exchange on the symbol, one sort, stacked ``Window`` nodes and a
projection, with no join. :func:`join_indicators` is the equivalent route over
indicator tables that are already stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import round_half_away as rnd
from barsmith.functions.columns import safe_ratio
from barsmith.operators import indicators as ind

MART_COLUMNS = [
    "SYMBOL", "DATE", "CLOSE", "OPEN", "MAX", "MIN", "VOLUME",
    "DAILY_CHANGE", "DAILY_CHANGE_PCT", "INTRADAY_RANGE", "INTRADAY_RANGE_PCT",
    "MA_5", "MA_20", "MA_50", "EMA_12", "EMA_26", "MA_CROSS_SIGNAL", "PRICE_TREND",
    "RSI_14", "RSI_SIGNAL",
    "BB_UPPER", "BB_LOWER", "BB_MIDDLE", "BB_WIDTH_PCT", "BB_PERCENT_B", "BB_SIGNAL", "BB_SQUEEZE",
    "MACD_LINE", "SIGNAL_LINE", "MACD_HISTOGRAM", "MACD_SIGNAL", "VOLATILITY_SIGNAL",
]

TREND_LABELS = ["STRONG_UPTREND", "UPTREND", "SIDEWAYS", "DOWNTREND", "STRONG_DOWNTREND"]
VOLATILITY_LABELS = ["HIGH_VOLATILITY", "LOW_VOLATILITY", "NORMAL_VOLATILITY"]
CROSS_EVENT_LABELS = ["GOLDEN_CROSS_5_20", "DEATH_CROSS_5_20", "GOLDEN_CROSS_20_50",
                      "DEATH_CROSS_20_50", "NO_CROSS"]

MART_DESCRIPTION = "Daily metrics per valid bar: price measures, indicators and signal labels."
MART_COLUMN_DESCRIPTIONS = {
    "SYMBOL": "Ticker symbol",
    "DATE": "Trading day",
    "CLOSE": "Closing price",
    "OPEN": "Opening price",
    "MAX": "Day's high",
    "MIN": "Day's low",
    "VOLUME": "Shares traded",
    "DAILY_CHANGE": "Close minus open",
    "DAILY_CHANGE_PCT": "Daily change as a percentage of the open, 2 places",
    "INTRADAY_RANGE": "High minus low",
    "INTRADAY_RANGE_PCT": "Intraday range as a percentage of the low, 2 places",
    "MA_5": "Mean close over the last 5 rows, 4 places",
    "MA_20": "Mean close over the last 20 rows, 4 places",
    "MA_50": "Mean close over the last 50 rows, 4 places",
    "EMA_12": "Simple mean close over the last 12 rows, 4 places",
    "EMA_26": "Simple mean close over the last 26 rows, 4 places",
    "MA_CROSS_SIGNAL": "Crossover event of the rounded 5/20 and 20/50 means",
    "PRICE_TREND": "Close against the rounded 5, 20 and 50-row means",
    "RSI_14": "Relative strength index over 14 rows, simple means",
    "RSI_SIGNAL": "OVERBOUGHT above 70, OVERSOLD below 30, else NEUTRAL",
    "BB_UPPER": "Upper Bollinger band",
    "BB_LOWER": "Lower Bollinger band",
    "BB_MIDDLE": "Middle Bollinger band (20-row mean)",
    "BB_WIDTH_PCT": "Band width as a percentage of the middle band",
    "BB_PERCENT_B": "Position of the close within the bands, percent",
    "BB_SIGNAL": "Position of the close relative to the bands",
    "BB_SQUEEZE": "Band width below 10 percent of the middle band",
    "MACD_LINE": "12-row minus 26-row simple mean",
    "SIGNAL_LINE": "9-row mean of the MACD line",
    "MACD_HISTOGRAM": "MACD line minus signal line",
    "MACD_SIGNAL": "MACD crossover or side label",
    "VOLATILITY_SIGNAL": "Intraday range class: above 5 percent high, below 1 percent low",
}

# Columns of the staged bars and indicator tables that the metrics table lacks.
INDICATOR_COLUMN_DESCRIPTIONS = {
    "DATA_QUALITY_FLAG": "Quality of the bar; only VALID ones are staged",
    "PREV_ADJ_CLOSE": "Close of the symbol's previous row",
    "ADJ_DAILY_CHANGE": "Close minus previous close",
    "ADJ_DAILY_RETURN_PCT": "Change against the previous close, percent, 4 places",
    "LOG_RETURN": "Natural logarithm of close over previous close",
    "VOLATILITY_20D": "Deviation of daily returns over 20 rows, percent",
    "CUMULATIVE_RETURN_PCT": "Return since the symbol's first stored close, percent",
    "PRICE_VS_MA20_PCT": "Distance of the close from its 20-row mean, percent",
    "AVG_GAIN_14": "Mean gain over the last 14 rows",
    "AVG_LOSS_14": "Mean loss over the last 14 rows",
    "RELATIVE_STRENGTH": "Mean gain over mean loss",
    "BB_STDDEV": "Deviation of the close over 20 rows",
}
# Columns that mean something else in one table than in the metrics table.
OTHER_MEANINGS = {
    "moving_averages": {"MA_CROSS_SIGNAL": "GOLDEN_CROSS while the 5-row mean is above the 50-row mean, DEATH_CROSS while below"},
    "macd": {"EMA_12": "Simple mean close over the last 12 rows, unrounded", "EMA_26": "Simple mean close over the last 26 rows, unrounded"},
}


def column_descriptions(table: str) -> dict[str, str]:
    """Description of every column that a published table can have."""
    return MART_COLUMN_DESCRIPTIONS | INDICATOR_COLUMN_DESCRIPTIONS | OTHER_MEANINGS.get(table, {})


def price_trend() -> Column:
    """Raw close against the rounded MA_5, MA_20 and MA_50."""
    close, m5, m20, m50 = F.col("CLOSE"), F.col("MA_5"), F.col("MA_20"), F.col("MA_50")
    return (
        F.when((close > m5) & (close > m20) & (close > m50), F.lit("STRONG_UPTREND"))
        .when((close < m5) & (close < m20) & (close < m50), F.lit("STRONG_DOWNTREND"))
        .when(close > m20, F.lit("UPTREND"))
        .when(close < m20, F.lit("DOWNTREND"))
        .otherwise(F.lit("SIDEWAYS"))
    )


def volatility_signal(high: float = 5, low: float = 1) -> Column:
    """Class of the rounded INTRADAY_RANGE_PCT; NULL counts as normal."""
    pct = F.col("INTRADAY_RANGE_PCT")
    return (
        F.when(pct > high, F.lit("HIGH_VOLATILITY"))
        .when(pct < low, F.lit("LOW_VOLATILITY"))
        .otherwise(F.lit("NORMAL_VOLATILITY"))
    )


def add_labels(df: DataFrame) -> DataFrame:
    """PRICE_TREND and VOLATILITY_SIGNAL, then the 32 columns in order."""
    return df.withColumns({"PRICE_TREND": price_trend(), "VOLATILITY_SIGNAL": volatility_signal()}).select(
        *MART_COLUMNS
    )


def daily_metrics(staged: DataFrame) -> DataFrame:
    """The 32-column metrics row per staged bar, in one window plan.

    The EMA columns are the rounded simple means; MA_CROSS_SIGNAL is the
    crossover event on the rounded means (not the averages table's regime).
    A projection of :func:`all_indicators`; the windows it does not need are
    pruned by the optimizer.
    """
    return all_indicators(staged).select(*MART_COLUMNS)


# Rows of the simple means that the indicator columns are made from.
MEANS = (5, 12, 20, 26, 50)

# Columns of the five indicator tables as projections of :func:`all_indicators`:
# output name -> column of the wide table. Where an indicator table and the
# metrics table define a name differently (the averages table's regime label,
# the MACD table's unrounded means), the wide table keeps both under two names.
INDICATOR_PROJECTIONS = {
    "moving_averages": {c: {"MA_CROSS_SIGNAL": "MA_REGIME"}.get(c, c) for c in ind.AVERAGES_COLUMNS},
    "rsi": {c: c for c in ind.RSI_COLUMNS},
    "macd": {c: {"EMA_12": "MACD_EMA_12", "EMA_26": "MACD_EMA_26"}.get(c, c) for c in ind.MACD_COLUMNS},
    "bollinger": {c: c for c in ind.BANDS_COLUMNS},
    "daily_returns": {c: c for c in ind.RETURNS_COLUMNS},
    "mart": {c: c for c in MART_COLUMNS},
}


def all_indicators(staged: DataFrame) -> DataFrame:
    """Every indicator column of the five indicator tables and of the metrics
    table, in one window plan over staged bars.

    Same frames and rounding as the single tables, so each projection in
    :data:`INDICATOR_PROJECTIONS` equals the table built on its own; unused
    windows are pruned from a projection's plan.
    """
    return indicator_columns(window_values(staged))


def window_values(staged: DataFrame) -> DataFrame:
    """Staged bars with every value that reads other rows of the symbol.

    :func:`indicator_columns` makes the rest of the columns from them row by row, so
    only these need to be stored. They are grouped by how many window steps they
    depend on, so the plan holds four ``Window`` operators over one exchange and one
    sort:

    1. runs of CLOSE and the previous close;
    2. means and deviations of CLOSE, added up from its runs, and runs of
       gains, losses and returns;
    3. RSI gain and loss means, return volatility, the MACD signal line and
       the crossover event;
    4. lags of the MACD line and signal line (the MACD label).
    """
    df = staged.withColumns({**ind.runs("CLOSE"), "PREV_ADJ_CLOSE": ind.prev("CLOSE"), "_first_close": ind.first_close()})
    change = F.col("CLOSE") - F.col("PREV_ADJ_CLOSE")
    df = df.withColumns({"_ret": safe_ratio(change, F.col("PREV_ADJ_CLOSE")), **ind.gain_loss(change)})
    df = df.withColumns({**ind.earlier_runs("CLOSE", *MEANS), **ind.runs("_gain", "_loss", "_ret")})
    df = df.withColumns({**{f"_mean_{n}": ind.run_mean("CLOSE", n) for n in MEANS}, "BB_STDDEV": rnd(ind.run_deviation("CLOSE", 20), 4)})
    df = df.withColumns({**{f"MA_{n}": rnd(f"_mean_{n}", 4) for n in (5, 20, 50)}, "MACD_LINE": rnd(F.col("_mean_12") - F.col("_mean_26"), 4)})
    df = df.withColumns(
        {
            **ind.earlier_runs("_gain", 14),
            **ind.earlier_runs("_loss", 14),
            **ind.earlier_runs("_ret", 20),
            "_signal": ind.sma("MACD_LINE", 9),
            "MA_CROSS_SIGNAL": ind.crossover_label(),
        }
    )
    df = df.withColumns(
        {
            "SIGNAL_LINE": rnd("_signal", 4),
            "AVG_GAIN_14": ind.run_mean("_gain", 14),
            "AVG_LOSS_14": ind.run_mean("_loss", 14),
            "VOLATILITY_20D": rnd(ind.run_deviation("_ret", 20) * 100, 4),
        }
    )
    values = ["PREV_ADJ_CLOSE", "_first_close", *[f"_mean_{n}" for n in MEANS], "BB_STDDEV", "MA_CROSS_SIGNAL",
              "AVG_GAIN_14", "AVG_LOSS_14", "VOLATILITY_20D", "MACD_LINE", "SIGNAL_LINE", "MACD_SIGNAL"]
    return ind.macd_signal(df).select(*staged.columns, *values)


def indicator_columns(values: DataFrame) -> DataFrame:
    """Every indicator column from :func:`window_values`, row by row."""
    close, before = F.col("CLOSE"), F.col("PREV_ADJ_CLOSE")
    s5, s12, s20, s26, s50 = (F.col(f"_mean_{n}") for n in MEANS)
    rs, rsi_value = ind.rsi_value(F.col("AVG_GAIN_14"), F.col("AVG_LOSS_14"))
    df = values.withColumns(
        {
            "ADJ_DAILY_CHANGE": close - before,
            "MA_5": rnd(s5, 4),
            "MA_20": rnd(s20, 4),
            "MA_50": rnd(s50, 4),
            "EMA_12": rnd(s12, 4),
            "EMA_26": rnd(s26, 4),
            "MACD_EMA_12": s12,
            "MACD_EMA_26": s26,
            "PRICE_VS_MA20_PCT": rnd((safe_ratio(close, s20) - 1) * 100, 4),
            "MA_REGIME": ind.regime_label(s5, s50),
            "BB_MIDDLE": rnd(s20, 4),
            "RELATIVE_STRENGTH": rnd(rs, 4),
            "RSI_14": rnd(rsi_value, 4),
            "RSI_SIGNAL": ind.rsi_label(rsi_value),
            "MACD_HISTOGRAM": rnd(F.col("MACD_LINE") - F.col("SIGNAL_LINE"), 4),
            **ind.return_columns(before, safe_ratio(close - before, before), F.col("_first_close")),
        }
    )
    df = df.withColumns(
        {
            **ind.band_columns(F.col("BB_MIDDLE"), F.col("BB_STDDEV"), close),
            "PRICE_TREND": price_trend(),
            "VOLATILITY_SIGNAL": volatility_signal(),
        }
    )
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def project_indicators(wide: DataFrame, name: str) -> DataFrame:
    """One indicator table (or ``"mart"``) out of :func:`all_indicators`."""
    return wide.select(*[F.col(src).alias(out) for out, src in INDICATOR_PROJECTIONS[name].items()])


def join_indicators(
    staged: DataFrame,
    averages: DataFrame,
    rsi: DataFrame,
    bands: DataFrame,
    macd: DataFrame,
    keys: Sequence[str] = ("SYMBOL", "DATE"),
) -> DataFrame:
    """The metrics table by left-joining four stored indicator tables to staged bars.

    Equals :func:`daily_metrics` row for row when the key is unique. The
    averages table's regime label is replaced by the crossover event, which
    needs the previous row of the rounded means and so one window over the
    joined result.
    """
    keys = list(keys)
    df = (
        staged.join(averages.select(*keys, "MA_5", "MA_20", "MA_50", "EMA_12", "EMA_26"), keys, "left")
        .join(rsi.select(*keys, "RSI_14", "RSI_SIGNAL"), keys, "left")
        .join(
            bands.select(*keys, "BB_UPPER", "BB_LOWER", "BB_MIDDLE", "BB_WIDTH_PCT", "BB_PERCENT_B",
                         "BB_SIGNAL", "BB_SQUEEZE"),
            keys,
            "left",
        )
        .join(macd.select(*keys, "MACD_LINE", "SIGNAL_LINE", "MACD_HISTOGRAM", "MACD_SIGNAL"), keys, "left")
    )
    return add_labels(ind.average_crossovers(df))


LATEST_SIGNAL_COLUMNS = [
    "SYMBOL", "DATE", "CLOSE", "DAILY_CHANGE_PCT", "PRICE_TREND", "MA_CROSS_SIGNAL", "RSI_14",
    "RSI_SIGNAL", "MACD_SIGNAL", "BB_SIGNAL", "BB_SQUEEZE", "VOLATILITY_SIGNAL",
]


def latest_signals(metrics: DataFrame, as_of=None) -> DataFrame:
    """Each symbol's newest metrics row (not after ``as_of``) with its labels.

    ``max(struct(DATE, ...))`` per symbol: a hash aggregate that combines
    map-side, so a symbol with many rows never gathers them in one place.
    """
    df = metrics
    if as_of is not None:
        df = df.filter(F.col("DATE") <= F.lit(as_of).cast("date"))
    rest = [c for c in LATEST_SIGNAL_COLUMNS if c not in ("SYMBOL", "DATE")]
    newest = F.max(F.struct("DATE", *rest)).alias("_row")
    return df.groupBy("SYMBOL").agg(newest).select(
        "SYMBOL", *[F.col(f"_row.{c}").alias(c) for c in ["DATE"] + rest]
    )


# Columns of the four dashboard charts.
CHART_PANELS = {
    "price_averages": ["CLOSE", "MA_5", "MA_20", "MA_50", "PRICE_TREND", "MA_CROSS_SIGNAL"],
    "rsi": ["RSI_14", "RSI_SIGNAL"],
    "macd": ["MACD_LINE", "SIGNAL_LINE", "MACD_HISTOGRAM", "MACD_SIGNAL"],
    "bollinger": ["CLOSE", "BB_UPPER", "BB_MIDDLE", "BB_LOWER", "BB_PERCENT_B", "BB_SIGNAL", "BB_SQUEEZE"],
}


def indicator_series(metrics: DataFrame, panel: str, start=None, end=None, symbols=None) -> DataFrame:
    """Date-ordered data of one dashboard chart.

    The date limits apply to the finished metrics rows, never to the bars
    before the windows, so rows near ``start`` keep their full history. A
    symbol list filter passes through the windows to the scan.
    """
    df = metrics
    if symbols is not None:
        df = df.filter(F.col("SYMBOL").isin(list(symbols)))
    if start is not None:
        df = df.filter(F.col("DATE") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.filter(F.col("DATE") <= F.lit(end).cast("date"))
    return df.select("SYMBOL", "DATE", *CHART_PANELS[panel]).orderBy("SYMBOL", "DATE")
