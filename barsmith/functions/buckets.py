"""Equal-width histogram buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def equal_width_bucket(value, min_value, max_value, num_buckets) -> Column:
    """Bucket 1..n of equal width over [min, max), lower edge included.

    Values below ``min_value`` get 0 and values at or above ``max_value`` get
    ``n + 1``; NULL stays NULL. Spark's ``width_bucket`` behaves exactly so.
    """
    def lit(x):
        return F.col(x) if isinstance(x, str) else (x if isinstance(x, Column) else F.lit(x))

    return F.width_bucket(lit(value), lit(min_value), lit(max_value), lit(num_buckets))
