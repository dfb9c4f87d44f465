"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in miles used by the haversine formula, and miles per kilometre
# factor for the ``km`` unit.
EARTH_RADIUS_MILES = 3961
KM_PER_MILE = 1.60934


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Haversine distance between two points given in degrees.

    ``unit`` is ``"mi"`` or ``"km"``; anything else is an error. The argument
    of ``asin`` is capped at 1 so rounding noise cannot produce NaN.
    """
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    lat1, lon1, lat2, lon2 = (F.radians(F.col(c) if isinstance(c, str) else c) for c in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    root = F.sqrt(a)
    capped = F.when(root > 1, F.lit(1.0)).otherwise(root)
    miles = F.lit(2 * EARTH_RADIUS_MILES) * F.asin(capped)
    return miles * F.lit(KM_PER_MILE) if unit == "km" else miles
