"""Great-circle distance and Earth-centred coordinates as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Radius of the spherical Earth model, in metres.
EARTH_RADIUS_M = 6_371_010.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_coords(lat: Column | str, lon: Column | str) -> Column:
    """Latitude in [-90, 90] and longitude in [-180, 180]; NULL and NaN fail."""
    lat, lon = _col(lat), _col(lon)
    return F.coalesce(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0), F.lit(False))


def distance_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres on a sphere; NULL if any input is NULL."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    # Rounding can push sqrt(a) a hair above 1, where asin is NaN.
    return F.when(a.isNotNull(), 2 * radius_m * F.asin(F.least(F.lit(1.0), F.sqrt(a))))


def ecef(lat: Column | str, lon: Column | str, radius_m: float = EARTH_RADIUS_M) -> tuple[Column, Column, Column]:
    """Earth-centred x, y, z in metres of a point on the sphere."""
    phi, lam = F.radians(_col(lat)), F.radians(_col(lon))
    return (
        F.lit(radius_m) * F.cos(phi) * F.cos(lam),
        F.lit(radius_m) * F.cos(phi) * F.sin(lam),
        F.lit(radius_m) * F.sin(phi),
    )
