"""Data-quality queries over the stored and landed tables, the landed-data
report and the project's suite of 33 declared checks."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.columns import nan_to_null, strip_blanks
from barsmith.operators import feed as fd
from barsmith.operators import indicators as ind
from barsmith.operators import quality as qc
from barsmith.operators.bars import QUALITY_FLAGS, STAGED_COLUMNS, flag_quality, prices_nan_to_null, valid_bars
from barsmith.operators.bars import daily_change, intraday_range
from barsmith.operators.metrics import TREND_LABELS
from barsmith.operators.ordered import with_previous
from barsmith.operators.watchlist import PLACEHOLDER_SYMBOLS, entry_symbols, watched_symbols
from barsmith.plans.feed import LANDED_SQL, WATCH_PIECES_SQL, landed, load_batch
from barsmith.plans.indicators import build_indicator_tables, staged
from barsmith.plans.sqlparts import MART_CTES, RAW_BARS, STAGED, nan_null
from barsmith.schemas import PRICE_COLUMNS
from barsmith.session import run_dir, table_path
from barsmith.sources import read_bars, read_watch_entries, write_table
from barsmith.sources.sinks import is_complete
from barsmith.operators.metrics import daily_metrics

# Parameters of the declared checks.
RECENCY_AS_OF = "2026-10-30"
RECENCY_DAYS = 5
VOLUME_SHARE_AT_LEAST = 0.99
FEWER_ROWS_SINCE = "2026-05-04"
FEED_WARN_AFTER = 0
FEED_ERROR_AFTER = 100
# Lines per block when comparing line numbers of very large files.
LINE_BLOCK = 65536


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_bars(spark, table_path(tables_dir, "price_bars"))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices_nan_to_null(_bars(spark, tables_dir))


def _watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_watch_entries(spark, table_path(tables_dir, "watch_entries"))


def _feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.sources import read_landed_files

    return fd.distinct_lines(read_landed_files(spark, table_path(tables_dir, "bar_feed")))


# --- stored bars ------------------------------------------------------------------


def check_unique_bar_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = qc.check_unique(_bars(spark, tables_dir), ["SYMBOL", "DATE"])
    return v.withColumnRenamed("n_records", "occurrences")


def check_ma20_equals_bb_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = daily_metrics(staged(spark, tables_dir))
    return qc.check_columns_equal(mart, "MA_20", "BB_MIDDLE").select("SYMBOL", "DATE", "MA_20", "BB_MIDDLE")


def check_positive_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (stored row, price column) whose value is not above 0."""
    long = _raw(spark, tables_dir).unpivot(["SYMBOL", "DATE"], PRICE_COLUMNS, "column_name", "value")
    return qc.check_range(long, "value", min_value=0, inclusive=False).filter(F.col("value").isNotNull())


def check_symbol_has_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols with no close at all; an empty table gives one row (NULL, 0)."""
    raw = _raw(spark, tables_dir)
    grouped = qc.check_at_least_one(raw, "CLOSE", ["SYMBOL"]).select("SYMBOL", "rows")
    empty = qc.check_at_least_one(raw, "CLOSE").filter(F.col("rows") == 0).select(
        F.lit(None).cast("string").alias("SYMBOL"), F.col("rows")
    )
    return grouped.unionByName(empty)


def check_constant_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = qc.check_not_constant(_raw(spark, tables_dir), "CLOSE", ["SYMBOL"])
    return v.select("SYMBOL", F.col("CLOSE").alias("close"), "rows")


def check_bar_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = qc.check_recency(_bars(spark, tables_dir), "DATE", RECENCY_DAYS, RECENCY_AS_OF,
                         ignore_time_component=True, group_by=["SYMBOL"])
    return v.select("SYMBOL", F.col("latest").cast("date").alias("latest_date"))


def check_close_within_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = qc.check_expression(staged(spark, tables_dir), "MIN <= CLOSE AND CLOSE <= MAX")
    return v.select("SYMBOL", "DATE", "MIN", "CLOSE", "MAX")


# --- watch lists --------------------------------------------------------------------


def check_placeholder_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = qc.check_rejected_values(entry_symbols(_watch(spark, tables_dir)), "symbol", PLACEHOLDER_SYMBOLS)
    return v.withColumnRenamed("n_records", "entries")


def check_blank_watch_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qc.check_not_empty(_watch(spark, tables_dir), "entry_text").select("entry_id", "list_name", "entry_text")


# --- landed files --------------------------------------------------------------------


def check_volume_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _feed_lines(spark, tables_dir).withColumn("Volume", nan_to_null("Volume"))
    v = qc.check_not_null_proportion(lines, "Volume", VOLUME_SHARE_AT_LEAST, 1.0, ["symbol"])
    return v.select("symbol", F.col("share").cast("double").alias("share"), "rows")


def check_feed_line_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose number is not the previous line's plus one, per file.

    Each file's lines are split into blocks of line numbers, so one huge file
    never sits in a single task.
    """
    return lost_lines(_feed_lines(spark, tables_dir))


def lost_lines(lines: DataFrame) -> DataFrame:
    """Lines whose number isn't that of their file's previous line plus one."""
    lines = lines.select("batch_id", "line_no")
    prev = with_previous(lines, ["batch_id"], ["line_no"], ["line_no"], prefix="previous_",
                         split_by=F.floor(F.col("line_no") / LINE_BLOCK))
    p = F.col("previous_line_no")
    return prev.filter(p.isNotNull() & (F.col("line_no") != p + 1)).select(
        "batch_id", "line_no", p.alias("previous_line_no")
    )


def check_feed_symbols_watched(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.sources import read_landed_files

    feed = read_landed_files(spark, table_path(tables_dir, "bar_feed")).select(
        fd.normalize_symbol("symbol").alias("symbol")
    )
    feed = feed.filter(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
    parents = watched_symbols(_watch(spark, tables_dir))
    # Counted first, so the join sees one row per symbol however many lines it has.
    counted = feed.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))
    return qc.check_relationships(counted, "symbol", parents, "symbol")


def check_window_fewer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _bars(spark, tables_dir).filter(F.col("DATE") >= F.lit(FEWER_ROWS_SINCE).cast("date"))
    b = fd.clean_rows(landed(spark, tables_dir))
    return qc.check_fewer_rows(a, b, ["SYMBOL"]).select("SYMBOL", "a_rows", "b_rows", "excess")


def feed_checks(spark: SparkSession, tables_dir: str) -> list[qc.Check]:
    from barsmith.sources import read_landed_files

    feed = read_landed_files(spark, table_path(tables_dir, "bar_feed"))
    checks = [
        qc.Check(f"not_null_{c}", qc.check_not_null(feed.withColumn(c, nan_to_null(c)), c))
        for c in ("Open", "Close", "Volume")
    ]
    too_long = feed.filter(F.length(strip_blanks("symbol")) > fd.MAX_SYMBOL_LENGTH)
    checks.append(qc.Check("symbol_length", too_long))
    checks.append(qc.Check("line_sequence", check_feed_line_sequence(spark, tables_dir)))
    checks.append(qc.Check("symbols_watched", check_feed_symbols_watched(spark, tables_dir)))
    checks.append(qc.Check("volume_share", check_volume_share(spark, tables_dir)))
    return checks


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed-data checks in one report with warn and error thresholds."""
    report = qc.quality_report(feed_checks(spark, tables_dir), FEED_WARN_AFTER, FEED_ERROR_AFTER)
    return report.select("check_name", "failures", "warn", "error")


# --- the project's 33 declared checks -------------------------------------------------

SUITE_COLUMNS = ["relation", "check_name", "column_name", "failures", "status"]

# Label sets the declared accepted-values checks allow.
ACCEPTED = {
    ("staged", "DATA_QUALITY_FLAG"): QUALITY_FLAGS,
    ("averages", "MA_CROSS_SIGNAL"): ind.MA_REGIME_LABELS,
    ("rsi", "RSI_SIGNAL"): ind.RSI_LABELS,
    ("macd", "MACD_SIGNAL"): ind.MACD_LABELS,
    ("mart", "PRICE_TREND"): TREND_LABELS,
}


def declared_checks(relations: dict[str, DataFrame]) -> tuple[dict[str, list[qc.RowCheck]], list[qc.Check]]:
    """The 33 checks the project declares: row checks by relation, and those on keys.

    ``relations`` holds raw, staged, returns, averages, rsi, macd, bands and
    mart. Failures are NULL rows, repeated keys, distinct unaccepted values
    or rows where an expression is false (NULL operands skipped).
    """
    row_checks: dict[str, list[qc.RowCheck]] = {name: [] for name in relations}

    def labels(rel, check, column):
        return {"relation": rel, "check_name": check, "column_name": column}

    def add(rel, check, column, fails, value=None):
        row_checks[rel].append(qc.RowCheck(f"{rel}.{check}.{column}", fails, value, labels(rel, check, column)))

    def not_null(rel, *cols):
        for c in cols:
            add(rel, "not_null", c, F.col(c).isNull())

    def accepted(rel, col):
        add(rel, "accepted_values", col, ~F.col(col).isin(ACCEPTED[(rel, col)]), value=col)

    def expression(rel, col, expr):
        add(rel, "expression", col, ~F.expr(expr))

    not_null("raw", "SYMBOL", "DATE", "CLOSE")
    not_null("staged", "SYMBOL", "DATE", "CLOSE", "DATA_QUALITY_FLAG", "DAILY_CHANGE_PCT")
    accepted("staged", "DATA_QUALITY_FLAG")
    for relation in ("returns", "averages", "rsi", "macd", "bands"):
        not_null(relation, "SYMBOL", "DATE")
    expression("returns", "VOLATILITY_20D", "VOLATILITY_20D >= 0")
    accepted("averages", "MA_CROSS_SIGNAL")
    expression("rsi", "RSI_14", "RSI_14 >= 0 AND RSI_14 <= 100")
    accepted("rsi", "RSI_SIGNAL")
    accepted("macd", "MACD_SIGNAL")
    expression("bands", "BB_UPPER", "BB_UPPER > BB_MIDDLE")
    expression("bands", "BB_LOWER", "BB_LOWER < BB_MIDDLE")
    not_null("mart", "SYMBOL", "DATE", "CLOSE", "PRICE_TREND")
    accepted("mart", "PRICE_TREND")
    unique = [
        qc.Check(f"{rel}.unique.SYMBOL_DATE", qc.check_unique(relations[rel], ["SYMBOL", "DATE"]), labels=labels(rel, "unique", "SYMBOL,DATE"))
        for rel in ("staged", "mart")
    ]
    return row_checks, unique


def checked_staged(raw: DataFrame) -> DataFrame:
    """Staged rows as the checks see them: VALID rows, repeated keys kept."""
    return raw.transform(flag_quality).transform(valid_bars).transform(daily_change).transform(
        intraday_range
    ).select(*STAGED_COLUMNS)


def failures_path(folder: str, check: str) -> str:
    """Folder that holds the failing rows of a row check; there is none without any."""
    return f"{folder}/{check.split('.')[0]}/failed_check={check}"


def run_suite(relations: dict[str, DataFrame], folder: str, parallelism: int = 10) -> DataFrame:
    """Run the declared checks, store each one's failing rows, and report.

    All row checks of a relation share one scan, whose failing rows are written once,
    split by check. The writes are independent jobs and run concurrently; the report
    then counts the stored rows. Status is 'fail' when failures > 0.
    """
    spark = relations["raw"].sparkSession
    row_checks, unique = declared_checks(relations)

    def store(name: str, failing: DataFrame, *parts: str) -> DataFrame:
        if not is_complete(spark, f"{folder}/{name}"):
            failing.write.mode("overwrite").partitionBy(*parts).parquet(f"{folder}/{name}")
        return spark.read.schema(failing.schema).parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        by_row = [pool.submit(store, name, qc.failing_rows(relations[name], own), "failed_check") for name, own in row_checks.items()]
        by_key = [pool.submit(store, check.name, check.violations) for check in unique]
        failing, repeated = ([job.result() for job in jobs] for jobs in (by_row, by_key))
    report = qc.row_check_report(failing, [check for own in row_checks.values() for check in own])
    keys = qc.quality_report([qc.Check(check.name, rows, labels=check.labels) for check, rows in zip(unique, repeated)])
    return report.unionByName(keys).withColumn("status", F.when(F.col("failures") > 0, F.lit("fail")).otherwise(F.lit("pass")))


def suite_relations(raw: DataFrame, stage: DataFrame, tables: dict[str, DataFrame], mart: DataFrame):
    return {
        "raw": raw,
        "staged": checked_staged(raw),
        "returns": tables["daily_returns"],
        "averages": tables["moving_averages"],
        "rsi": tables["rsi"],
        "macd": tables["macd"],
        "bands": tables["bollinger"],
        "mart": mart,
    }


def price_quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the indicator tables and mart, run the 33 checks, and store each
    check's failing rows and the report, which also says what warns and what is an error."""
    folder = run_dir(spark, "quality_suite")
    raw = _raw(spark, tables_dir)
    stage = write_table(staged(spark, tables_dir), f"{folder}/staged")
    tables = build_indicator_tables(stage, folder, include_mart=True)
    mart = tables.pop("mart")
    report = run_suite(suite_relations(raw, stage, tables, mart), f"{folder}/failures")
    return write_table(report, f"{folder}/report", "Declared check results").select(*SUITE_COLUMNS)


# --- a gate for landed files ------------------------------------------------------------

# Failures a landed file may have per check before it warns, and before it is held back.
FILE_LIMITS = {"missing_price": (3, 7), "high_below_low": (1, 3), "repeated_bar": (0, 0), "lost_line": (0, 10)}


def audit_files(rows: DataFrame) -> DataFrame:
    """Failure counts of every landed file, one row per ``batch_id``.

    Lines without an open or close, lines whose high is below the low, bars on several
    lines, and gaps in the line numbers. Each line counts once however often its file
    landed, and no file's counts depend on another file."""
    lines = fd.distinct_lines(rows)
    per_bar = lines.groupBy("batch_id", "SYMBOL", "DATE").agg(
        F.count_if(F.col("OPEN").isNull() | F.col("CLOSE").isNull()).alias("missing"),
        F.count_if(F.col("MAX") < F.col("MIN")).alias("swapped"),
        F.count(F.lit(1)).alias("lines"),
    )
    counts = per_bar.groupBy("batch_id").agg(
        F.sum("missing").alias("missing_price"), F.sum("swapped").alias("high_below_low"), F.count_if(F.col("lines") > 1).alias("repeated_bar")
    )
    gaps = lost_lines(lines).groupBy("batch_id").agg(F.count(F.lit(1)).alias("gaps"))
    return counts.join(gaps, "batch_id", "left").withColumn("lost_line", F.coalesce("gaps", F.lit(0)))


def load_audited_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load only the landed files that pass the audit; return the audit report.

    Writes the report, all lines of held files for review, and the bar table with the
    other files applied."""
    folder = run_dir(spark, "audited_load")
    rows = landed(spark, tables_dir)
    report = write_table(qc.grade_groups(audit_files(rows), "batch_id", FILE_LIMITS), f"{folder}/audit", "Audit of landed files")
    held = report.where("held").select("batch_id").distinct()
    write_table(rows.join(held, "batch_id", "left_semi"), f"{folder}/held", "Lines of landed files held back for review")
    load_batch(_bars(spark, tables_dir), rows.join(held, "batch_id", "left_anti"), f"{folder}/load")
    return report


# --- the same results in SQL -------------------------------------------------------

CHECK_UNIQUE_BAR_KEYS_SQL = """SELECT SYMBOL, DATE, count(*) occurrences FROM price_bars
GROUP BY SYMBOL, DATE HAVING count(*) > 1"""

CHECK_MA20_EQUALS_BB_MIDDLE_SQL = f"WITH {MART_CTES} SELECT SYMBOL, DATE, MA_20, BB_MIDDLE FROM mart WHERE MA_20 <> BB_MIDDLE"

CHECK_POSITIVE_PRICES_SQL = f"""WITH {RAW_BARS},
long AS (UNPIVOT raw ON OPEN, CLOSE, MIN, MAX INTO NAME column_name VALUE value)
SELECT SYMBOL, DATE, column_name, value FROM long WHERE value IS NOT NULL AND NOT value > 0"""

CHECK_SYMBOL_HAS_CLOSE_SQL = f"""WITH {RAW_BARS}
SELECT SYMBOL, count(*) rows FROM raw GROUP BY SYMBOL HAVING count(CLOSE) = 0
UNION ALL
SELECT NULL, 0 FROM (SELECT count(*) n FROM raw) WHERE n = 0"""

CHECK_CONSTANT_CLOSE_SQL = f"""WITH {RAW_BARS}
SELECT SYMBOL, max(CLOSE) close, count(*) rows FROM raw GROUP BY SYMBOL HAVING count(DISTINCT CLOSE) = 1"""

CHECK_BAR_RECENCY_SQL = f"""SELECT SYMBOL, max(DATE) latest_date FROM price_bars GROUP BY SYMBOL
HAVING max(DATE) < DATE '{RECENCY_AS_OF}' - INTERVAL {RECENCY_DAYS} DAY"""

CHECK_CLOSE_WITHIN_RANGE_SQL = f"""WITH {STAGED}
SELECT SYMBOL, DATE, MIN, CLOSE, MAX FROM staged WHERE NOT (MIN <= CLOSE AND CLOSE <= MAX)"""

CHECK_PLACEHOLDER_SYMBOLS_SQL = f"""WITH {WATCH_PIECES_SQL}
SELECT symbol, count(*) entries FROM symbols WHERE symbol IN ({", ".join(repr(v) for v in PLACEHOLDER_SYMBOLS)})
GROUP BY symbol"""

CHECK_BLANK_WATCH_ENTRIES_SQL = """SELECT entry_id, list_name, entry_text FROM watch_entries
WHERE entry_text IS NOT NULL AND regexp_replace(entry_text, '^\\s+|\\s+$', '', 'g') = ''"""

_LINES_SQL = "lines AS (SELECT DISTINCT ON (batch_id, line_no) * FROM bar_feed)"

CHECK_VOLUME_SHARE_SQL = f"""WITH {_LINES_SQL},
s AS (SELECT symbol, count({nan_null('Volume')}) / count(*) share, count(*) rows FROM lines GROUP BY symbol)
SELECT symbol, share, rows FROM s WHERE share < {VOLUME_SHARE_AT_LEAST} OR share > 1"""

CHECK_FEED_LINE_SEQUENCE_SQL = f"""WITH {_LINES_SQL},
p AS (SELECT batch_id, line_no, lag(line_no) OVER (PARTITION BY batch_id ORDER BY line_no) previous_line_no FROM lines)
SELECT * FROM p WHERE previous_line_no IS NOT NULL AND line_no <> previous_line_no + 1"""

CHECK_FEED_SYMBOLS_WATCHED_SQL = f"""WITH {WATCH_PIECES_SQL},
f AS (SELECT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) symbol FROM bar_feed)
SELECT symbol, count(*) rows FROM f
WHERE symbol IS NOT NULL AND symbol <> '' AND symbol NOT IN (SELECT symbol FROM symbols)
GROUP BY symbol"""

CHECK_WINDOW_FEWER_ROWS_SQL = f"""WITH {LANDED_SQL},
a AS (SELECT SYMBOL, count(*) a_rows FROM price_bars WHERE DATE >= DATE '{FEWER_ROWS_SINCE}' GROUP BY SYMBOL),
b AS (SELECT SYMBOL, count(*) b_rows FROM clean GROUP BY SYMBOL)
SELECT SYMBOL, a_rows, b_rows,
       CAST(CASE WHEN a_rows > b_rows THEN a_rows - b_rows WHEN a_rows = b_rows THEN 1 ELSE 0 END AS BIGINT) excess
FROM a JOIN b USING (SYMBOL)"""


def _suite_sql() -> str:
    """The 33-row report of the declared checks, each relation a subquery."""
    from barsmith.plans.indicators import (
        BOLLINGER_TABLE_SQL,
        DAILY_METRICS_MART_SQL,
        DAILY_RETURNS_TABLE_SQL,
        MACD_TABLE_SQL,
        MOVING_AVERAGE_TABLE_SQL,
        RSI_TABLE_SQL,
    )
    from barsmith.plans.sqlparts import FLAG, rnd

    relations = f"""r_raw AS (SELECT SYMBOL, DATE, {nan_null('OPEN')} OPEN, {nan_null('CLOSE')} CLOSE,
                         {nan_null('MIN')} MIN, {nan_null('MAX')} MAX, VOLUME FROM price_bars),
r_staged AS (SELECT SYMBOL, DATE, CLOSE, DATA_QUALITY_FLAG,
                    {rnd('(CLOSE - OPEN) / NULLIF(OPEN, 0) * 100', 2)} DAILY_CHANGE_PCT
             FROM (SELECT *, {FLAG} DATA_QUALITY_FLAG FROM r_raw) WHERE DATA_QUALITY_FLAG = 'VALID'),
r_returns AS ({DAILY_RETURNS_TABLE_SQL}),
r_averages AS ({MOVING_AVERAGE_TABLE_SQL}),
r_rsi AS ({RSI_TABLE_SQL}),
r_macd AS ({MACD_TABLE_SQL}),
r_bands AS ({BOLLINGER_TABLE_SQL}),
r_mart AS ({DAILY_METRICS_MART_SQL})"""
    parts = []

    def add(rel, check, column, failures_sql):
        parts.append(f"SELECT '{rel}' relation, '{check}' check_name, '{column}' column_name, "
                     f"CAST(({failures_sql}) AS BIGINT) failures")

    def not_null(rel, *cols):
        for c in cols:
            add(rel, "not_null", c, f"SELECT count(*) FROM r_{rel} WHERE {c} IS NULL")

    def unique(rel):
        add(rel, "unique", "SYMBOL,DATE",
            f"SELECT count(*) FROM (SELECT SYMBOL, DATE FROM r_{rel} GROUP BY ALL HAVING count(*) > 1)")

    def accepted(rel, col):
        values = ", ".join(f"'{v}'" for v in ACCEPTED[(rel, col)])
        add(rel, "accepted_values", col,
            f"SELECT count(DISTINCT {col}) FROM r_{rel} WHERE {col} IS NOT NULL AND {col} NOT IN ({values})")

    def expression(rel, col, expr):
        add(rel, "expression", col, f"SELECT count(*) FROM r_{rel} WHERE NOT ({expr})")

    not_null("raw", "SYMBOL", "DATE", "CLOSE")
    unique("staged")
    not_null("staged", "SYMBOL", "DATE", "CLOSE", "DATA_QUALITY_FLAG", "DAILY_CHANGE_PCT")
    accepted("staged", "DATA_QUALITY_FLAG")
    not_null("returns", "SYMBOL", "DATE")
    expression("returns", "VOLATILITY_20D", "VOLATILITY_20D >= 0")
    not_null("averages", "SYMBOL", "DATE")
    accepted("averages", "MA_CROSS_SIGNAL")
    not_null("rsi", "SYMBOL", "DATE")
    expression("rsi", "RSI_14", "RSI_14 >= 0 AND RSI_14 <= 100")
    accepted("rsi", "RSI_SIGNAL")
    not_null("macd", "SYMBOL", "DATE")
    accepted("macd", "MACD_SIGNAL")
    not_null("bands", "SYMBOL", "DATE")
    expression("bands", "BB_UPPER", "BB_UPPER > BB_MIDDLE")
    expression("bands", "BB_LOWER", "BB_LOWER < BB_MIDDLE")
    unique("mart")
    not_null("mart", "SYMBOL", "DATE", "CLOSE", "PRICE_TREND")
    accepted("mart", "PRICE_TREND")
    body = "\nUNION ALL ".join(parts)
    return f"""WITH {relations}
SELECT *, CASE WHEN failures > 0 THEN 'fail' ELSE 'pass' END status FROM ({body})"""


PRICE_QUALITY_SUITE_SQL = _suite_sql()


def _feed_report_sql() -> str:
    counts = [
        *[(f"not_null_{c}", f"SELECT count(*) FROM bar_feed WHERE {c} IS NULL OR isnan({c})")
          for c in ("Open", "Close", "Volume")],
        ("symbol_length", "SELECT count(*) FROM bar_feed "
                          f"WHERE length(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) > {fd.MAX_SYMBOL_LENGTH}"),
        ("line_sequence", f"SELECT count(*) FROM ({CHECK_FEED_LINE_SEQUENCE_SQL})"),
        ("symbols_watched", f"SELECT count(*) FROM ({CHECK_FEED_SYMBOLS_WATCHED_SQL})"),
        ("volume_share", f"SELECT count(*) FROM ({CHECK_VOLUME_SHARE_SQL})"),
    ]
    body = "\nUNION ALL ".join(f"SELECT '{name}' check_name, CAST(({sql}) AS BIGINT) failures" for name, sql in counts)
    return f"""SELECT check_name, failures, failures > {FEED_WARN_AFTER} warn, failures > {FEED_ERROR_AFTER} error
FROM ({body})"""


FEED_QUALITY_REPORT_SQL = _feed_report_sql()

_GRADES_SQL = " UNION ALL ".join(
    f"SELECT batch_id, '{name}' AS check_name, {name} AS failures, "
    f"CASE WHEN {name} > {error} THEN 'error' WHEN {name} > {warn} THEN 'warn' ELSE 'pass' END AS status FROM counts"
    for name, (warn, error) in FILE_LIMITS.items()
)
LOAD_AUDITED_FILES_SQL = f"""WITH {LANDED_SQL},
once AS (SELECT DISTINCT ON (batch_id, line_no) * FROM landed),
numbered AS (SELECT *, lag(line_no) OVER (PARTITION BY batch_id ORDER BY line_no) AS before FROM once),
counts AS (
  SELECT batch_id, count(*) FILTER (OPEN IS NULL OR CLOSE IS NULL) AS missing_price, count(*) FILTER (MAX < MIN) AS high_below_low,
    (SELECT count(*) FROM (SELECT 1 FROM once o WHERE o.batch_id = n.batch_id GROUP BY SYMBOL, DATE HAVING count(*) > 1)) AS repeated_bar,
    count(*) FILTER (line_no <> before + 1) AS lost_line
  FROM numbered n GROUP BY batch_id
),
graded AS ({_GRADES_SQL})
SELECT *, bool_or(status = 'error') OVER (PARTITION BY batch_id) AS held FROM graded"""
