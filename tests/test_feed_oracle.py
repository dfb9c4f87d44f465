"""Landed-file queries, the load job and watch lists against their SQL statements."""

import pytest
from conftest import data_dir
from oracle_compare import assert_matches

from barsmith.plans import feed as q

CASES = [
    ("read_landed_bars", q.read_landed_bars, q.READ_LANDED_BARS_SQL, None),
    ("reject_bar_rows", q.reject_bar_rows, q.REJECT_BAR_ROWS_SQL, None),
    ("clean_landed_bars", q.clean_landed_bars, q.CLEAN_LANDED_BARS_SQL, None),
    ("latest_feed_bars", q.latest_feed_bars, q.LATEST_FEED_BARS_SQL, ["SYMBOL", "DATE"]),
    ("load_counts", q.load_counts, q.LOAD_COUNTS_SQL, ["batch_id"]),
    ("provider_revisions", q.provider_revisions, q.PROVIDER_REVISIONS_SQL, ["batch_id", "line_no"]),
    ("load_daily_bars", q.load_daily_bars, q.LOAD_DAILY_BARS_SQL, ["SYMBOL", "DATE"]),
    ("watchlist_symbols", q.watchlist_symbols_query, q.WATCHLIST_SYMBOLS_SQL, ["list_name", "symbol"]),
    ("filter_watched_bars", q.filter_watched_bars, q.FILTER_WATCHED_BARS_SQL, None),
    ("lookback_bars", q.lookback_bars, q.LOOKBACK_BARS_SQL, None),
    ("missing_bar_days", q.missing_bar_days, q.MISSING_BAR_DAYS_SQL, ["SYMBOL", "DATE"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, query, sql, key):
    folder = data_dir(scale)
    assert_matches(query(spark, folder), sql, folder, key=key, tie_share=0)
