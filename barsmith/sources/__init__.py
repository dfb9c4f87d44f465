"""Readers with fixed schemas and writers for derived tables."""

from barsmith.sources.tables import (
    read_bars,
    read_feed,
    read_history,
    read_table,
    read_watch_entries,
)
from barsmith.sources.landed import read_landed_files, read_typed_csv
from barsmith.sources.sinks import publish_view, store_failures, write_table

__all__ = [
    "publish_view",
    "read_bars",
    "read_feed",
    "read_history",
    "read_landed_files",
    "read_table",
    "read_typed_csv",
    "read_watch_entries",
    "store_failures",
    "write_table",
]
