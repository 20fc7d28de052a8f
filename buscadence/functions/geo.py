"""Geospatial functions that assume a spherical Earth. Coordinates are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, lit, nanvl, pi, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance in kilometers, or null if any coordinate is null."""
    phi1, phi2 = radians(lat1), radians(lat2)
    lat_term = F.pow(sin((phi2 - phi1) / 2), 2)
    lon_term = F.pow(sin((radians(lon2) - radians(lon1)) / 2), 2)
    squared_half_chord = lat_term + cos(phi1) * cos(phi2) * lon_term
    # Rounding can push the value just outside [0, 1]. Unlike least and greatest, nanvl preserves nulls.
    half_angle = nanvl(asin(nanvl(sqrt(squared_half_chord), lit(0.0))), pi() / 2)
    return 2 * EARTH_RADIUS_KM * half_angle


def cartesian_m(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centered (x, y, z) in meters, avoiding special cases at the poles and antimeridian."""
    phi, lam = radians(lat), radians(lon)
    radius_m = EARTH_RADIUS_KM * 1000
    return (
        radius_m * cos(phi) * cos(lam),
        radius_m * cos(phi) * sin(lam),
        radius_m * sin(phi),
    )
