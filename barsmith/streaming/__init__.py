"""Incremental application of landed files with Structured Streaming."""

from barsmith.streaming.upsert import compact_bars, current_bars, start_bar_upsert

__all__ = ["compact_bars", "current_bars", "start_bar_upsert"]
