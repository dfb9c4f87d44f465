"""Check queries against their SQL statements."""

import pytest
from conftest import data_dir
from oracle_compare import assert_matches

from barsmith.plans import checks as q

CASES = [
    ("check_unique_bar_keys", q.check_unique_bar_keys, q.CHECK_UNIQUE_BAR_KEYS_SQL, ["SYMBOL", "DATE"]),
    ("check_ma20_equals_bb_middle", q.check_ma20_equals_bb_middle, q.CHECK_MA20_EQUALS_BB_MIDDLE_SQL, None),
    ("check_positive_prices", q.check_positive_prices, q.CHECK_POSITIVE_PRICES_SQL, None),
    ("check_symbol_has_close", q.check_symbol_has_close, q.CHECK_SYMBOL_HAS_CLOSE_SQL, None),
    ("check_constant_close", q.check_constant_close, q.CHECK_CONSTANT_CLOSE_SQL, ["SYMBOL"]),
    ("check_bar_recency", q.check_bar_recency, q.CHECK_BAR_RECENCY_SQL, ["SYMBOL"]),
    ("check_close_within_range", q.check_close_within_range, q.CHECK_CLOSE_WITHIN_RANGE_SQL, ["SYMBOL", "DATE"]),
    ("check_placeholder_symbols", q.check_placeholder_symbols, q.CHECK_PLACEHOLDER_SYMBOLS_SQL, ["symbol"]),
    ("check_blank_watch_entries", q.check_blank_watch_entries, q.CHECK_BLANK_WATCH_ENTRIES_SQL, ["entry_id"]),
    ("check_volume_share", q.check_volume_share, q.CHECK_VOLUME_SHARE_SQL, ["symbol"]),
    ("check_feed_line_sequence", q.check_feed_line_sequence, q.CHECK_FEED_LINE_SEQUENCE_SQL, ["batch_id", "line_no"]),
    ("check_feed_symbols_watched", q.check_feed_symbols_watched, q.CHECK_FEED_SYMBOLS_WATCHED_SQL, ["symbol"]),
    ("check_window_fewer_rows", q.check_window_fewer_rows, q.CHECK_WINDOW_FEWER_ROWS_SQL, ["SYMBOL"]),
    ("feed_quality_report", q.feed_quality_report, q.FEED_QUALITY_REPORT_SQL, ["check_name"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, query, sql, key):
    folder = data_dir(scale)
    # A check may pass (no rows) on clean tables; it must still agree with SQL.
    assert_matches(query(spark, folder), sql, folder, key=key, tie_share=0, allow_empty=True)
