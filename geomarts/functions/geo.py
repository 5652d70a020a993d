"""Spherical geometry and time-zone expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for every great-circle distance, in kilometres.
EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km between two points given in degrees.

    NULL in any coordinate gives NULL.  The ``asin`` argument is clamped to 1
    with ``when`` rather than ``least`` so that NULL stays NULL instead of
    becoming 1, and antipodal points cannot produce NaN.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    root = F.sqrt(a)
    root = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(root)


def is_located(lat="lat", lon="lon") -> Column:
    """True when both coordinates are present and inside their valid ranges."""
    la, lo = _col(lat), _col(lon)
    return (
        la.isNotNull()
        & lo.isNotNull()
        & la.between(-90.0, 90.0)
        & lo.between(-180.0, 180.0)
    )


def decimal_comma(text) -> Column:
    """Decimal-comma text such as ``-33,865`` as DOUBLE (NULL if unreadable)."""
    return F.replace(F.trim(_col(text)), F.lit(","), F.lit(".")).try_cast("double")


def local_time(utc_ts, timezone) -> Column:
    """Wall-clock time in an IANA zone for a UTC ``TIMESTAMP_NTZ``.

    Follows the zone's summer-time rules, so two instants may map to the same
    local time.  Stays in ``TIMESTAMP_NTZ`` so the session time zone never
    changes the result.
    """
    return F.convert_timezone(F.lit("UTC"), _col(timezone), _col(utc_ts))


def unit_xyz(lat, lon) -> tuple[Column, Column, Column]:
    """The point as a vector on the unit sphere (x, y, z)."""
    p, l = F.radians(_col(lat)), F.radians(_col(lon))
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def chord_for_km(radius_km: float) -> float:
    """Straight-line (chord) length on the unit sphere for an arc of radius_km."""
    import math

    angle = min(radius_km / EARTH_RADIUS_KM, math.pi)
    return 2.0 * math.sin(angle / 2.0)
