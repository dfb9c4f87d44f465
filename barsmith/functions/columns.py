"""Generic column helpers: NaN handling, rounding, NULL-safe arithmetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnLike) -> Column:
    """NaN becomes NULL; other values pass unchanged.

    Spark orders NaN above every number (``NaN > 5`` is true), so a NaN price
    would otherwise slip through comparisons that should be unknown.
    """
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def round_half_away(c: ColumnLike, places: int) -> Column:
    """Round half away from zero.

    Scaled to a whole number, which is many times faster than going through the decimal
    text of each double. Values too large for that, infinite or NaN are left to ``F.round``.
    """
    c, scale = _col(c).cast("double"), 10.0**places
    whole = (c * scale + F.signum(c) * 0.5).cast("bigint")
    return F.when(F.abs(c) < 1e15 / scale, whole / F.lit(scale)).otherwise(F.round(c, places))


def strip_blanks(c: ColumnLike) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def safe_sum(columns: Sequence[ColumnLike]) -> Column:
    """Sum of the columns with each NULL taken as 0; all NULL gives 0."""
    terms = [F.coalesce(_col(c), F.lit(0)) for c in columns]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def safe_difference(columns: Sequence[ColumnLike]) -> Column:
    """First column minus the others, each NULL taken as 0."""
    terms = [F.coalesce(_col(c), F.lit(0)) for c in columns]
    total = terms[0]
    for term in terms[1:]:
        total = total - term
    return total


def safe_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator), _col(denominator))
