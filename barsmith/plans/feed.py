"""Queries over landed provider files, the load job and watch lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import feed as fd
from barsmith.operators.calendar import lookback_window, missing_weekdays
from barsmith.operators.watchlist import filter_watched, watchlist_symbols
from barsmith.plans.sqlparts import nan_null
from barsmith.session import run_dir, table_path
from barsmith.sources import read_bars, read_landed_files, read_watch_entries, write_table

# As-of day and length of the request window for the look-back view.
LOOKBACK_AS_OF = "2026-10-30"
LOOKBACK_DAYS = 180


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed provider rows in the bar schema (fixed schema, never inferred)."""
    return fd.landed_bars(read_landed_files(spark, table_path(tables_dir, "bar_feed")))


def read_landed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed(spark, tables_dir)


def reject_bar_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.rejected_rows(landed(spark, tables_dir))


def clean_landed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.clean_rows(landed(spark, tables_dir))


def latest_feed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.latest_deliveries(fd.clean_rows(landed(spark, tables_dir)))


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.load_counts(landed(spark, tables_dir))


def provider_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.provider_revisions(fd.clean_rows(landed(spark, tables_dir)))


def load_batch(stored: DataFrame, rows: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Validate landed rows (already in the bar schema) and upsert them.

    Writes, below ``out_dir``: ``quarantine`` (rejected rows with reasons),
    ``load_counts`` (rows read, dropped and applied per file) and ``bars``
    (the new bar table). Steps already written completely are not redone, so
    a stopped load resumes where it stopped. Returns the stored tables.
    """
    from barsmith.plans.jobs import step

    from concurrent.futures import ThreadPoolExecutor

    spark = stored.sparkSession
    steps = {
        "quarantine": (lambda: fd.rejected_rows(rows), "Rejected landed rows"),
        "load_counts": (lambda: fd.load_counts(rows), "Rows read, dropped and applied per file"),
        "bars": (lambda: fd.upsert_bars(stored, fd.clean_rows(rows)), "Daily price bars"),
    }
    # The three outputs are independent jobs over the same inputs: run them together.
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {name: pool.submit(step, spark, f"{out_dir}/{name}", build, text)
                   for name, (build, text) in steps.items()}
        return {name: f.result() for name, f in futures.items()}


def load_bars(
    spark: SparkSession, bars_path: str, feed_path: str, out_dir: str, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """The load job over stored paths: the bar table being read is never
    overwritten (the new table goes to ``out_dir/bars``)."""
    if out_dir.rstrip("/") == bars_path.rstrip("/") or bars_path.startswith(out_dir.rstrip("/") + "/bars"):
        raise ValueError("the new bar table must not overwrite the table being read")
    rows = fd.landed_bars(read_landed_files(spark, feed_path, fmt))
    return load_batch(read_bars(spark, bars_path), rows, out_dir)


def load_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = load_bars(
        spark, table_path(tables_dir, "price_bars"), table_path(tables_dir, "bar_feed"), run_dir(spark, "load")
    )
    return out["bars"]


def load_screened_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load that holds back price spikes: the held lines, beside the close loaded instead.

    Writes all judged lines, a table of the held ones for review, and the new bar table."""
    folder = run_dir(spark, "screened_load")
    marked = fd.mark_spikes(clean_landed_bars(spark, tables_dir))
    lines = write_table(marked, f"{folder}/lines", "Landed lines with the close expected from their neighbours")
    held = write_table(lines.where("held"), f"{folder}/held", "Landed lines held back for review")
    stored = read_bars(spark, table_path(tables_dir, "price_bars"))
    bars = write_table(fd.upsert_bars(stored, lines.where("not held")), f"{folder}/bars", "Daily price bars")
    loaded = bars.select("SYMBOL", "DATE", F.col("CLOSE").alias("loaded_close"))
    held = held.select("batch_id", "line_no", "SYMBOL", "DATE", "CLOSE", "expected_close")
    return held.join(loaded, ["SYMBOL", "DATE"], "left").select(*held.columns, "loaded_close")


def _watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_watch_entries(spark, table_path(tables_dir, "watch_entries"))


def watchlist_symbols_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watchlist_symbols(_watch(spark, tables_dir))


def filter_watched_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_watched(read_bars(spark, table_path(tables_dir, "price_bars")), _watch(spark, tables_dir))


def lookback_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookback_window(read_bars(spark, table_path(tables_dir, "price_bars")), LOOKBACK_AS_OF, LOOKBACK_DAYS)


def missing_bar_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_weekdays(read_bars(spark, table_path(tables_dir, "price_bars")))


# --- the same results in SQL -------------------------------------------------------

LANDED_SQL = f"""landed AS (
  SELECT batch_id, line_no, loaded_at, run_date,
         upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS SYMBOL,
         CAST(Date AS DATE) AS DATE,
         {nan_null('Open')} AS OPEN, {nan_null('Close')} AS CLOSE,
         {nan_null('Low')} AS MIN, {nan_null('High')} AS MAX,
         CAST(trunc({nan_null('Volume')}) AS BIGINT) AS VOLUME
  FROM bar_feed
),
reasoned AS (
  SELECT *, CASE
      WHEN SYMBOL IS NULL OR SYMBOL = '' THEN 'MISSING_SYMBOL'
      WHEN length(SYMBOL) > 10 THEN 'SYMBOL_TOO_LONG'
      WHEN OPEN IS NULL OR CLOSE IS NULL THEN 'MISSING_OPEN_OR_CLOSE'
      WHEN DATE < run_date - INTERVAL 179 DAY OR DATE > run_date THEN 'OUTSIDE_WINDOW'
    END AS reason
  FROM landed
),
clean AS (
  SELECT batch_id, line_no, loaded_at, run_date, SYMBOL, DATE, OPEN, CLOSE, MIN, MAX,
         coalesce(VOLUME, 0) AS VOLUME
  FROM reasoned WHERE reason IS NULL
)"""

READ_LANDED_BARS_SQL = f"WITH {LANDED_SQL} SELECT * FROM landed"
REJECT_BAR_ROWS_SQL = (
    f"WITH {LANDED_SQL} SELECT batch_id, line_no, SYMBOL, DATE, reason FROM reasoned WHERE reason IS NOT NULL"
)
CLEAN_LANDED_BARS_SQL = f"WITH {LANDED_SQL} SELECT * FROM clean"
LATEST_FEED_BARS_SQL = f"""WITH {LANDED_SQL}
SELECT SYMBOL, DATE, OPEN, CLOSE, MIN, MAX, VOLUME, batch_id, loaded_at FROM clean
QUALIFY row_number() OVER (PARTITION BY SYMBOL, DATE ORDER BY loaded_at DESC, batch_id DESC, line_no DESC) = 1"""

LOAD_COUNTS_SQL = f"""WITH {LANDED_SQL},
lines AS (SELECT batch_id, line_no, min(run_date) run_date, min(loaded_at) loaded_at,
                 max(CASE WHEN reason IS NOT NULL THEN 1 ELSE 0 END) dropped
          FROM reasoned GROUP BY batch_id, line_no)
SELECT batch_id, min(run_date) run_date, min(loaded_at) loaded_at, count(*) rows_read,
       CAST(sum(dropped) AS BIGINT) rows_dropped, count(*) - CAST(sum(dropped) AS BIGINT) rows_applied
FROM lines GROUP BY batch_id"""

PROVIDER_REVISIONS_SQL = f"""WITH {LANDED_SQL},
lines AS (SELECT DISTINCT SYMBOL, DATE, batch_id, line_no, loaded_at, CLOSE, VOLUME FROM clean),
seq AS (SELECT *, lag(CLOSE) OVER o prev_close, lag(VOLUME) OVER o prev_volume,
               row_number() OVER o rn
        FROM lines WINDOW o AS (PARTITION BY SYMBOL, DATE ORDER BY loaded_at, batch_id, line_no))
SELECT SYMBOL, DATE, batch_id, line_no, loaded_at, prev_close, CLOSE close, prev_volume, VOLUME volume
FROM seq WHERE rn > 1 AND (CLOSE IS DISTINCT FROM prev_close OR VOLUME IS DISTINCT FROM prev_volume)"""

LOAD_DAILY_BARS_SQL = f"""WITH {LANDED_SQL},
stored AS (
  SELECT SYMBOL, DATE, {nan_null('OPEN')} OPEN, {nan_null('CLOSE')} CLOSE, {nan_null('MIN')} MIN,
         {nan_null('MAX')} MAX, VOLUME FROM price_bars
),
one_stored AS (
  SELECT * FROM stored QUALIFY row_number() OVER (PARTITION BY SYMBOL, DATE
    ORDER BY CLOSE DESC NULLS LAST, VOLUME DESC NULLS LAST, OPEN DESC NULLS LAST,
             MAX DESC NULLS LAST, MIN DESC NULLS LAST) = 1
),
winners AS (
  SELECT SYMBOL, DATE, OPEN, CLOSE, MIN, MAX, VOLUME FROM clean
  QUALIFY row_number() OVER (PARTITION BY SYMBOL, DATE ORDER BY loaded_at DESC, batch_id DESC, line_no DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT s.* FROM one_stored s ANTI JOIN winners w ON s.SYMBOL = w.SYMBOL AND s.DATE = w.DATE"""

LOAD_SCREENED_BARS_SQL = f"""WITH {LANDED_SQL},
lines AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY batch_id, line_no) = 1),
marked AS (
  SELECT *, count(*) OVER (PARTITION BY batch_id, SYMBOL) AS n,
    median(CLOSE) OVER (PARTITION BY batch_id, SYMBOL ORDER BY DATE, line_no ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS expected_close
  FROM lines
),
judged AS (SELECT *, n >= 3 AND (CLOSE < expected_close / 5 OR CLOSE > expected_close * 5) AS held FROM marked),
applied AS (
  SELECT SYMBOL, DATE, arg_max(CLOSE, (loaded_at, batch_id, line_no)) AS CLOSE FROM judged WHERE NOT held GROUP BY ALL
),
stored AS (SELECT SYMBOL, DATE, max({nan_null('CLOSE')}) AS CLOSE FROM price_bars GROUP BY ALL)
SELECT batch_id, line_no, SYMBOL, DATE, h.CLOSE, expected_close, coalesce(a.CLOSE, s.CLOSE) AS loaded_close
FROM judged h LEFT JOIN applied a USING (SYMBOL, DATE) LEFT JOIN stored s USING (SYMBOL, DATE) WHERE held"""

WATCH_PIECES_SQL = """pieces AS (
  SELECT entry_id, list_name, added_at,
         upper(regexp_replace(p, '^\\s+|\\s+$', '', 'g')) AS symbol
  FROM watch_entries,
       unnest(string_split(regexp_replace(entry_text, '[\\[\\]"]', '', 'g'), ',')) AS t(p)
  WHERE entry_text IS NOT NULL
),
symbols AS (SELECT * FROM pieces WHERE symbol <> '')"""

WATCHLIST_SYMBOLS_SQL = f"""WITH {WATCH_PIECES_SQL}
SELECT list_name, symbol, min(added_at) added_at FROM symbols GROUP BY list_name, symbol"""

FILTER_WATCHED_BARS_SQL = f"""WITH {WATCH_PIECES_SQL}
SELECT * FROM price_bars WHERE SYMBOL IN (SELECT symbol FROM symbols)"""

LOOKBACK_BARS_SQL = f"""SELECT * FROM price_bars
WHERE DATE BETWEEN DATE '{LOOKBACK_AS_OF}' - INTERVAL {LOOKBACK_DAYS - 1} DAY AND DATE '{LOOKBACK_AS_OF}'"""

MISSING_BAR_DAYS_SQL = """WITH spans AS (SELECT SYMBOL, min(DATE) lo, max(DATE) hi FROM price_bars GROUP BY SYMBOL),
days AS (SELECT SYMBOL, CAST(d AS DATE) AS DATE FROM spans, generate_series(lo, hi, INTERVAL 1 DAY) t(d))
SELECT d.SYMBOL, d.DATE FROM days d ANTI JOIN price_bars p ON d.SYMBOL = p.SYMBOL AND d.DATE = p.DATE
WHERE isodow(d.DATE) <= 5"""
