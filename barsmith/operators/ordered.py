"""Previous- and next-row lookups inside groups that may be very large.

A plain ``lag`` or ``lead`` over ``Window.partitionBy(group)`` sends every
row of a group to one task (every row of the table when there is no group).
When one group can hold a large share of all rows (a symbol in every landed
file, one huge file, an ungrouped check), :func:`with_previous` and
:func:`with_next` split each group into chunks along a column that never
decreases in the ordering, look up the neighbour inside each chunk with a
window, and fill the chunk's first (or last) row from the adjacent chunk.
Only one small summary row per chunk is compared across chunks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def range_chunks(df: DataFrame, column: str, chunks: int | None = None, relative_error: float = 0.001) -> Column:
    """A chunk number that never decreases with ``column`` (numeric, date or
    timestamp), from approximate quantiles, so chunks hold similar row counts.

    There are as many chunks as shuffle partitions by default. Only
    ``chunks - 1`` boundary values reach the driver. NULLs get chunk 0.
    """
    chunks = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = df.schema[column].dataType
    c = F.col(column)
    if isinstance(kind, T.DateType):
        num = F.unix_date(c).cast("double")
    elif isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        num = F.unix_micros(c.cast("timestamp")).cast("double")
    elif isinstance(kind, T.NumericType):
        num = c.cast("double")
    else:
        raise TypeError(f"range chunks need a numeric, date or time column, not {kind.simpleString()}")
    probs = [i / chunks for i in range(1, chunks)]
    bounds = sorted(set(df.select(num.alias("_v")).approxQuantile("_v", probs, relative_error)))
    if not bounds:
        return F.lit(0)
    steps = [F.when(num >= F.lit(b), 1).otherwise(0) for b in bounds]
    total = steps[0]
    for s in steps[1:]:
        total = total + s
    return F.coalesce(total, F.lit(0))


def _neighbour(df, partition_by, order_by, columns, prefix, split_by, following: bool) -> DataFrame:
    partition_by, order_by, columns = list(partition_by), list(order_by), list(columns)
    look = F.lead if following else F.lag
    if split_by is None:
        w = Window.partitionBy(*partition_by).orderBy(*order_by)
        return df.withColumns({prefix + c: look(c).over(w) for c in columns})

    chunk = "_chunk"
    chunk_keys = partition_by + [chunk]
    rows = df.withColumn(chunk, split_by)
    w = Window.partitionBy(*chunk_keys).orderBy(*order_by)
    # The row at the chunk's edge, whose neighbour lies in the adjacent chunk:
    # the one row with no neighbour inside the chunk (same window, no new sort).
    edge = look(F.lit(1)).over(w).isNull()
    local = rows.withColumns({**{prefix + c: look(c).over(w) for c in columns}, "_edge": edge})
    # One summary row per chunk (its first or last row in order), then the
    # adjacent chunk's summary by a window over the (few) chunks of each group.
    carried = order_by + [c for c in columns if c not in order_by]
    pick = F.min if following else F.max
    summary = rows.groupBy(*chunk_keys).agg(pick(F.struct(*carried)).alias("_end"))
    cw = Window.partitionBy(*partition_by).orderBy(chunk)
    beside = summary.select(*chunk_keys, look("_end").over(cw).alias("_beside"))
    same_chunk = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in chunk_keys])  # groups can be NULL
    edges = (
        local.filter(F.col("_edge"))
        .drop(*[prefix + c for c in columns])
        .join(beside.withColumnsRenamed({k: f"_of_{k}" for k in chunk_keys}), same_chunk, "left")
        .withColumns({prefix + c: F.col(f"_beside.{c}") for c in columns})
        .drop("_beside")
    )
    rest = local.filter(~F.col("_edge"))
    out_cols = df.columns + [prefix + c for c in columns]
    return edges.select(*out_cols).unionByName(rest.select(*out_cols))


def with_previous(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    prefix: str = "prev_",
    split_by: Column | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each of ``columns``: its value on the previous row
    of the group in ``order_by`` order (all ascending), NULL on a first row.

    ``split_by`` must be non-decreasing along ``order_by`` within a group (for
    example the hour of a landing time, or a line number divided by a block
    size). Without it, one window over each whole group is used. Ties in
    ``order_by`` must be full copies, as the rows cannot then be told apart.
    """
    return _neighbour(df, partition_by, order_by, columns, prefix, split_by, following=False)


def with_next(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    prefix: str = "next_",
    split_by: Column | None = None,
) -> DataFrame:
    """Like :func:`with_previous`, with the values of the following row
    (NULL on a last row)."""
    return _neighbour(df, partition_by, order_by, columns, prefix, split_by, following=True)
