"""Column expressions built only from Spark's built-in functions.

Everything here returns a ``Column`` so that it stays inside whole-stage
code generation; no Python runs per row.
"""

from barsmith.functions.columns import (
    nan_to_null,
    round_half_away,
    safe_difference,
    safe_ratio,
    safe_sum,
    strip_blanks,
)
from barsmith.functions.geo import haversine_distance
from barsmith.functions.buckets import equal_width_bucket

__all__ = [
    "equal_width_bucket",
    "haversine_distance",
    "nan_to_null",
    "round_half_away",
    "safe_difference",
    "safe_ratio",
    "safe_sum",
    "strip_blanks",
]
