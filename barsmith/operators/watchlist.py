"""Watch lists: symbols users asked to track, normalised from free text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import strip_blanks

# Placeholder values that must never be fetched as symbols.
PLACEHOLDER_SYMBOLS = ["N/A", "NULL", "NONE", "TEST", "NAN"]


def entry_symbols(entries: DataFrame) -> DataFrame:
    """One row per symbol piece of each entry, with the entry's columns.

    Brackets and double quotes are removed, the text is split at commas and
    each piece trimmed and upper-cased; empty pieces and NULL entries give
    nothing. A pasted list of hundreds of characters becomes many pieces.
    """
    cleaned = F.regexp_replace(F.col("entry_text"), r'[\[\]"]', "")
    pieces = entries.withColumn("_piece", F.explode(F.split(cleaned, ",")))
    symbol = F.upper(strip_blanks(F.col("_piece")))
    return pieces.withColumn("symbol", symbol).filter(F.col("symbol") != "").drop("_piece")


def watchlist_symbols(entries: DataFrame) -> DataFrame:
    """Distinct (list_name, symbol) with the earliest time any entry added it."""
    return entry_symbols(entries).groupBy("list_name", "symbol").agg(F.min("added_at").alias("added_at"))


def watched_symbols(entries: DataFrame) -> DataFrame:
    """Distinct symbols on any list."""
    return entry_symbols(entries).select("symbol").distinct()


def filter_watched(bars: DataFrame, entries: DataFrame, symbol_column: str = "SYMBOL") -> DataFrame:
    """Rows whose symbol is on some watch list, compared exactly.

    A semi join: a symbol on several lists never multiplies rows. The watched
    set is small next to the bars and deduplicated first, so adaptive
    execution broadcasts it when its measured size allows and shuffles
    otherwise.
    """
    watched = watched_symbols(entries).withColumnRenamed("symbol", "_w")
    return bars.join(watched, bars[symbol_column] == watched["_w"], "left_semi")
