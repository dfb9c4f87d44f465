"""Shared fragments of the reference SQL constants (DuckDB dialect)."""


def rnd(expr: str, places: int) -> str:
    """Round half away from zero on the decimal text of a double, as Spark does."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), {places}) AS DOUBLE)"


def nan_null(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


RAW_BARS = f"""
raw AS (
  SELECT SYMBOL, DATE, {nan_null('OPEN')} AS OPEN, {nan_null('CLOSE')} AS CLOSE,
         {nan_null('MIN')} AS MIN, {nan_null('MAX')} AS MAX, VOLUME
  FROM price_bars
)"""

FLAG = """CASE WHEN CLOSE = 0 OR OPEN = 0 THEN 'INVALID'
            WHEN MAX < MIN THEN 'ANOMALY'
            WHEN CLOSE IS NULL OR OPEN IS NULL THEN 'MISSING'
            ELSE 'VALID' END"""

STAGED = f"""{RAW_BARS},
dedup AS (
  SELECT * FROM raw
  QUALIFY row_number() OVER (PARTITION BY SYMBOL, DATE
    ORDER BY CLOSE DESC NULLS LAST, VOLUME DESC NULLS LAST, OPEN DESC NULLS LAST,
             MAX DESC NULLS LAST, MIN DESC NULLS LAST) = 1
),
flagged AS (SELECT *, {FLAG} AS DATA_QUALITY_FLAG FROM dedup),
staged AS (
  SELECT SYMBOL, DATE, OPEN, CLOSE, MIN, MAX, VOLUME, DATA_QUALITY_FLAG,
         CLOSE - OPEN AS DAILY_CHANGE,
         {rnd('(CLOSE - OPEN) / NULLIF(OPEN, 0) * 100', 2)} AS DAILY_CHANGE_PCT,
         MAX - MIN AS INTRADAY_RANGE,
         {rnd('(MAX - MIN) / NULLIF(MIN, 0) * 100', 2)} AS INTRADAY_RANGE_PCT
  FROM flagged WHERE DATA_QUALITY_FLAG = 'VALID'
)"""


def dec(col: str) -> str:
    """Exact decimal copy of a double, so window sums do not depend on order."""
    return f"CAST({col} AS DECIMAL(38,18))"


def w(n: int) -> str:
    """Window of the current row and n-1 earlier rows of a symbol."""
    return f"OVER (PARTITION BY SYMBOL ORDER BY DATE ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


SER = "OVER (PARTITION BY SYMBOL ORDER BY DATE)"

# The metrics table as a chain of common table expressions over ``staged``.
MART_CTES = f"""{STAGED},
m1 AS (
  SELECT *,
    avg({dec('CLOSE')}) {w(5)} AS s5, avg({dec('CLOSE')}) {w(20)} AS s20, avg({dec('CLOSE')}) {w(50)} AS s50,
    avg({dec('CLOSE')}) {w(12)} AS s12, avg({dec('CLOSE')}) {w(26)} AS s26,
    stddev_samp(CLOSE) {w(20)} AS sd20,
    CLOSE - lag(CLOSE) {SER} AS d
  FROM staged
),
m2 AS (
  SELECT *,
    {rnd('s5', 4)} AS MA_5, {rnd('s20', 4)} AS MA_20, {rnd('s50', 4)} AS MA_50,
    {rnd('s12', 4)} AS EMA_12, {rnd('s26', 4)} AS EMA_26,
    {rnd('s12 - s26', 4)} AS MACD_LINE,
    {rnd('s20', 4)} AS BB_MIDDLE, {rnd('sd20', 4)} AS BB_STDDEV,
    CASE WHEN d > 0 THEN d ELSE 0 END AS gain,
    CASE WHEN d < 0 THEN -d ELSE 0 END AS loss
  FROM m1
),
m3 AS (
  SELECT *,
    avg({dec('gain')}) {w(14)} AS ag, avg({dec('loss')}) {w(14)} AS al,
    avg({dec('MACD_LINE')}) {w(9)} AS sig_raw,
    lag(MA_5) {SER} AS p5, lag(MA_20) {SER} AS p20, lag(MA_50) {SER} AS p50,
    BB_MIDDLE + 2 * BB_STDDEV AS hi, BB_MIDDLE - 2 * BB_STDDEV AS lo
  FROM m2
),
m4 AS (
  SELECT *, {rnd('sig_raw', 4)} AS SIGNAL_LINE, CAST(ag AS DOUBLE) / NULLIF(CAST(al AS DOUBLE), 0) AS rs FROM m3
),
m5 AS (
  SELECT *,
    lag(MACD_LINE) {SER} AS pl, lag(SIGNAL_LINE) {SER} AS ps,
    100 - 100 / (1 + rs) AS rsi_raw
  FROM m4
),
mart AS (
  SELECT SYMBOL, DATE, CLOSE, OPEN, MAX, MIN, VOLUME,
    DAILY_CHANGE, DAILY_CHANGE_PCT, INTRADAY_RANGE, INTRADAY_RANGE_PCT,
    MA_5, MA_20, MA_50, EMA_12, EMA_26,
    CASE WHEN MA_5 > MA_20 AND p5 <= p20 THEN 'GOLDEN_CROSS_5_20'
         WHEN MA_5 < MA_20 AND p5 >= p20 THEN 'DEATH_CROSS_5_20'
         WHEN MA_20 > MA_50 AND p20 <= p50 THEN 'GOLDEN_CROSS_20_50'
         WHEN MA_20 < MA_50 AND p20 >= p50 THEN 'DEATH_CROSS_20_50'
         ELSE 'NO_CROSS' END AS MA_CROSS_SIGNAL,
    CASE WHEN CLOSE > MA_5 AND CLOSE > MA_20 AND CLOSE > MA_50 THEN 'STRONG_UPTREND'
         WHEN CLOSE < MA_5 AND CLOSE < MA_20 AND CLOSE < MA_50 THEN 'STRONG_DOWNTREND'
         WHEN CLOSE > MA_20 THEN 'UPTREND'
         WHEN CLOSE < MA_20 THEN 'DOWNTREND'
         ELSE 'SIDEWAYS' END AS PRICE_TREND,
    {rnd('rsi_raw', 4)} AS RSI_14,
    CASE WHEN rsi_raw > 70 THEN 'OVERBOUGHT' WHEN rsi_raw < 30 THEN 'OVERSOLD' ELSE 'NEUTRAL' END AS RSI_SIGNAL,
    {rnd('hi', 4)} AS BB_UPPER, {rnd('lo', 4)} AS BB_LOWER, BB_MIDDLE,
    {rnd('(hi - lo) / NULLIF(BB_MIDDLE, 0) * 100', 4)} AS BB_WIDTH_PCT,
    {rnd('(CLOSE - lo) / NULLIF(hi - lo, 0) * 100', 4)} AS BB_PERCENT_B,
    CASE WHEN CLOSE > hi THEN 'ABOVE_UPPER_BAND' WHEN CLOSE < lo THEN 'BELOW_LOWER_BAND'
         WHEN CLOSE > BB_MIDDLE THEN 'ABOVE_MIDDLE' WHEN CLOSE < BB_MIDDLE THEN 'BELOW_MIDDLE'
         ELSE 'AT_MIDDLE' END AS BB_SIGNAL,
    coalesce((hi - lo) / NULLIF(BB_MIDDLE, 0) < 0.10, false) AS BB_SQUEEZE,
    MACD_LINE, SIGNAL_LINE, {rnd('MACD_LINE - SIGNAL_LINE', 4)} AS MACD_HISTOGRAM,
    CASE WHEN MACD_LINE > SIGNAL_LINE AND pl <= ps THEN 'BULLISH_CROSSOVER'
         WHEN MACD_LINE < SIGNAL_LINE AND pl >= ps THEN 'BEARISH_CROSSOVER'
         WHEN MACD_LINE > SIGNAL_LINE THEN 'BULLISH'
         WHEN MACD_LINE < SIGNAL_LINE THEN 'BEARISH'
         ELSE 'NEUTRAL' END AS MACD_SIGNAL,
    CASE WHEN INTRADAY_RANGE_PCT > 5 THEN 'HIGH_VOLATILITY'
         WHEN INTRADAY_RANGE_PCT < 1 THEN 'LOW_VOLATILITY'
         ELSE 'NORMAL_VOLATILITY' END AS VOLATILITY_SIGNAL
  FROM m5
)"""
