"""Landed provider rows: normalisation, validation, cleaning and change sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import nan_to_null, strip_blanks
from barsmith.operators.ordered import with_previous
from barsmith.schemas import KEY, LANDED_COLUMNS, VALUE_COLUMNS

# Longest symbol the bar table accepts, and length of the request window in days.
MAX_SYMBOL_LENGTH = 10
REQUEST_WINDOW_DAYS = 180

# Reasons a landed row cannot enter the bar table, in the order they are tested.
REJECT_REASONS = ["MISSING_SYMBOL", "SYMBOL_TOO_LONG", "MISSING_OPEN_OR_CLOSE", "OUTSIDE_WINDOW"]

# A landed close this many times above or below the median of its neighbours is a spike.
SPIKE_FACTOR = 5
# Neighbours on each side, and lines of a symbol that a file needs to be judged at all.
SPIKE_NEIGHBOURS = 5
SPIKE_LEAST_LINES = 3


def normalize_symbol(c) -> Column:
    """Trim white space and upper-case; other characters are kept."""
    return F.upper(strip_blanks(c))


def landed_bars(feed: DataFrame) -> DataFrame:
    """Provider rows in the bar schema, one per landed line, nothing filtered.

    High and Low become MAX and MIN; NaN prices become NULL; the bar day is
    the calendar date of the provider's timestamp; volume is truncated to a
    whole number (NULL for NULL or NaN). Batch columns are kept.
    """
    return feed.select(
        "batch_id",
        "line_no",
        "loaded_at",
        "run_date",
        normalize_symbol("symbol").alias("SYMBOL"),
        F.to_date("Date").alias("DATE"),
        nan_to_null("Open").alias("OPEN"),
        nan_to_null("Close").alias("CLOSE"),
        nan_to_null("Low").alias("MIN"),
        nan_to_null("High").alias("MAX"),
        nan_to_null("Volume").try_cast("bigint").alias("VOLUME"),
    )


def reject_reason(
    max_symbol_length: int = MAX_SYMBOL_LENGTH, window_days: int = REQUEST_WINDOW_DAYS
) -> Column:
    """First reason a landed row fails, NULL when it passes.

    Zero, negative or swapped prices and a missing low, high or volume are no
    reason: the loader keeps them and staging flags them later.
    """
    sym = F.col("SYMBOL")
    outside = (F.col("DATE") < F.date_sub("run_date", window_days - 1)) | (F.col("DATE") > F.col("run_date"))
    return (
        F.when(sym.isNull() | (sym == ""), F.lit("MISSING_SYMBOL"))
        .when(F.length(sym) > max_symbol_length, F.lit("SYMBOL_TOO_LONG"))
        .when(F.col("OPEN").isNull() | F.col("CLOSE").isNull(), F.lit("MISSING_OPEN_OR_CLOSE"))
        .when(outside, F.lit("OUTSIDE_WINDOW"))
    )


def with_reject_reason(landed: DataFrame) -> DataFrame:
    return landed.withColumn("reason", reject_reason())


def rejected_rows(landed: DataFrame) -> DataFrame:
    """Quarantine: each rejected landed row with its first failing reason."""
    return (
        with_reject_reason(landed)
        .filter(F.col("reason").isNotNull())
        .select("batch_id", "line_no", "SYMBOL", "DATE", "reason")
    )


def clean_rows(landed: DataFrame) -> DataFrame:
    """Rows that pass validation; a missing volume becomes 0. Low and high
    are not cleaned."""
    return (
        with_reject_reason(landed)
        .filter(F.col("reason").isNull())
        .withColumn("VOLUME", F.coalesce(F.col("VOLUME"), F.lit(0).cast("bigint")))
        .select(*LANDED_COLUMNS)
    )


def delivery_order() -> list[str]:
    """Order in which deliveries of the same bar apply."""
    return ["loaded_at", "batch_id", "line_no"]


def latest_deliveries(clean: DataFrame) -> DataFrame:
    """The newest delivered values of every (SYMBOL, DATE).

    The winner has the latest ``loaded_at``, then the larger ``batch_id``,
    then ``line_no``; a file landed twice gives identical rows and cannot
    change it. A ``max(struct)`` aggregate combines map-side, so a key
    delivered by every file is reduced before the shuffle.
    """
    win = F.max(F.struct(*delivery_order(), *VALUE_COLUMNS)).alias("_w")
    return clean.groupBy(*KEY).agg(win).select(
        *KEY, *[F.col(f"_w.{c}").alias(c) for c in VALUE_COLUMNS], "_w.batch_id", "_w.loaded_at"
    )


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per (batch_id, line_no): rows equal in both are copies of one line."""
    return df.dropDuplicates(["batch_id", "line_no"])


def mark_spikes(clean: DataFrame) -> DataFrame:
    """Clean lines with ``expected_close``, the median of the line and its neighbours in
    the same file, and ``held``, true where the close is far off it.

    A file holds a symbol's request window at most, so its lines of one symbol are few
    however many files land. Copies of a line count once.
    """
    lines = distinct_lines(clean)
    group = Window.partitionBy("batch_id", "SYMBOL")
    near = group.orderBy("DATE", "line_no").rowsBetween(-SPIKE_NEIGHBOURS, SPIKE_NEIGHBOURS)
    lines = lines.withColumns({"expected_close": F.percentile("CLOSE", F.lit(0.5)).over(near), "_lines": F.count(F.lit(1)).over(group)})
    low, high = F.col("expected_close") / SPIKE_FACTOR, F.col("expected_close") * SPIKE_FACTOR
    spike = (F.col("CLOSE") < low) | (F.col("CLOSE") > high)
    return lines.withColumn("held", spike & (F.col("_lines") >= SPIKE_LEAST_LINES)).drop("_lines")


def load_counts(landed: DataFrame) -> DataFrame:
    """Per landed file: lines read, lines rejected, lines sent to the upsert.

    Two aggregations that both combine map-side: lines first (a file landed
    twice counts once), then files.
    """
    lines = with_reject_reason(landed).groupBy("batch_id", "line_no").agg(
        F.min("run_date").alias("run_date"),
        F.min("loaded_at").alias("loaded_at"),
        F.max(F.col("reason").isNotNull().cast("int")).alias("_dropped"),
    )
    return (
        lines.groupBy("batch_id")
        .agg(
            F.min("run_date").alias("run_date"),
            F.min("loaded_at").alias("loaded_at"),
            F.count(F.lit(1)).alias("rows_read"),
            F.sum("_dropped").cast("bigint").alias("rows_dropped"),
        )
        .withColumn("rows_applied", F.col("rows_read") - F.col("rows_dropped"))
    )


def provider_revisions(clean: DataFrame, split_by: Column | None = None) -> DataFrame:
    """Deliveries that changed a bar's close or volume against the previous delivery.

    Deliveries of a bar are ordered by landing time, batch and line; NULL
    equals only NULL. Changes to open, low or high alone are not revisions.
    Each bar's deliveries are split by the hour they landed (``split_by``),
    so a bar delivered by every file is never gathered in one task.
    """
    lines = distinct_lines(clean.select(*KEY, "batch_id", "line_no", "loaded_at", "CLOSE", "VOLUME"))
    split = F.date_trunc("hour", "loaded_at") if split_by is None else split_by
    df = with_previous(lines, KEY, delivery_order(), ["CLOSE", "VOLUME"], split_by=split)
    changed = ~(F.col("CLOSE").eqNullSafe(F.col("prev_CLOSE")) & F.col("VOLUME").eqNullSafe(F.col("prev_VOLUME")))
    has_prev = F.col("prev_CLOSE").isNotNull() | F.col("prev_VOLUME").isNotNull()
    return df.filter(has_prev & changed).select(
        *KEY,
        "batch_id",
        "line_no",
        "loaded_at",
        F.col("prev_CLOSE").alias("prev_close"),
        F.col("CLOSE").alias("close"),
        F.col("prev_VOLUME").alias("prev_volume"),
        F.col("VOLUME").alias("volume"),
    )


# The delivery that set a bar's values: a later one replaces it.
PROVENANCE = {"_loaded_at": "timestamp_ntz", "_batch_id": "bigint", "_line_no": "int"}


def delivered_bars(clean: DataFrame) -> DataFrame:
    """Clean landed rows as bars with their provenance."""
    origin = [F.col(c).alias(name) for c, name in zip(delivery_order(), PROVENANCE)]
    return clean.select(*KEY, *VALUE_COLUMNS, *origin)


def stored_bars(stored: DataFrame) -> DataFrame:
    """Stored bars with their provenance, NULL where none is kept; NaN prices read as NULL."""
    origin = [F.col(name) if name in stored.columns else F.lit(None).cast(kind).alias(name) for name, kind in PROVENANCE.items()]
    values = [F.col(c) if c == "VOLUME" else nan_to_null(c).alias(c) for c in VALUE_COLUMNS]
    return stored.select(*KEY, *values, *origin)


def newest_bars(rows: DataFrame, provenance: bool = False) -> DataFrame:
    """One row per (SYMBOL, DATE): that of the latest delivery.

    Any delivery outranks a row without provenance; among those the greatest
    (CLOSE, VOLUME, OPEN, MAX, MIN) stays. One ``max(struct)`` aggregate, combined
    map-side, so rows can be reduced in parts and in any order.
    """
    best = F.max(F.struct(*PROVENANCE, "CLOSE", "VOLUME", "OPEN", "MAX", "MIN")).alias("_b")
    kept = [*VALUE_COLUMNS, *(PROVENANCE if provenance else [])]
    return rows.groupBy(*KEY).agg(best).select(*KEY, *[f"_b.{c}" for c in kept])


def changed_bars(rows: DataFrame, current: DataFrame) -> DataFrame:
    """Rows that set other values than the current bar of their key has, or a new key."""
    columns = [*KEY, *VALUE_COLUMNS]
    now = current.select(*[F.col(c).alias(f"_now_{c}") for c in columns])
    same = [F.col(c).eqNullSafe(F.col(f"_now_{c}")) for c in columns]
    return rows.join(now, same, "left_anti")


def upsert_bars(stored: DataFrame, clean: DataFrame, provenance: bool = False) -> DataFrame:
    """Apply clean landed rows to the bar table: update, insert, never delete.

    One shuffle and no join. Symbols match exactly. With ``provenance`` the result
    keeps it, so later files can be applied in any order.
    """
    return newest_bars(stored_bars(stored).unionByName(delivered_bars(clean)), provenance)
