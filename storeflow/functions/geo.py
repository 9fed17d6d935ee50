"""Great-circle distance with the haversine formula."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in miles and the miles-to-kilometres factor used for distances.
EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Distance between two points given in degrees, in miles or kilometres."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    la1, lo1, la2, lo2 = (F.radians(_c(v)) for v in (lat1, lon1, lat2, lon2))
    a = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    miles = F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(a))
    return miles * F.lit(KM_PER_MILE) if unit == "km" else miles
