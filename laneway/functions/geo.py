"""Great-circle distance and point-list expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6378137.0  # sphere radius used for all route distances, in metres


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_m(lng1, lat1, lng2, lat2, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres; null when any coordinate is null.

    2R asin(sqrt(sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlng/2))), angles in radians. The term is
    clamped to 1 against rounding, after the null test, so null coordinates stay null.
    """
    lng1, lat1, lng2, lat2 = map(_c, (lng1, lat1, lng2, lat2))
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    any_null = lng1.isNull() | lat1.isNull() | lng2.isNull() | lat2.isNull()
    return F.when(~any_null, 2 * radius * F.asin(F.sqrt(F.least(a, F.lit(1.0)))))


def parse_points(text) -> Column:
    """``lng,lat;lng,lat;...`` text to an array of (lng, lat) double structs."""
    return F.transform(F.split(_c(text), ";"), lambda p: F.struct(
        F.split(p, ",").getItem(0).try_cast("double").alias("lng"),
        F.split(p, ",").getItem(1).try_cast("double").alias("lat")))


def great_circle_distance(lng1, lat1, lng2, lat2, digits: int | None = 4) -> Column:
    """Haversine metres on the 6,378,137 m sphere, rounded to ``digits`` places (None: unrounded)."""
    d = haversine_m(lng1, lat1, lng2, lat2)
    return F.round(d, digits) if digits is not None else d
