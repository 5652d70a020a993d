"""Column-level building blocks: ``Column -> Column`` expressions only.

They compile into Spark's generated code, so they never leave the JVM.
"""

from geomarts.functions.calendar import effective_ts, month_start, week_start
from geomarts.functions.geo import (
    EARTH_RADIUS_KM,
    decimal_comma,
    haversine_km,
    is_located,
    local_time,
)
from geomarts.functions.parse import parse_event_ts, parse_user_id

__all__ = [
    "EARTH_RADIUS_KM",
    "decimal_comma",
    "effective_ts",
    "haversine_km",
    "is_located",
    "local_time",
    "month_start",
    "parse_event_ts",
    "parse_user_id",
    "week_start",
]
