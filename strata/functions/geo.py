"""Positions in degrees: which are known, and how far apart they are."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def known_position(latitude: str, longitude: str) -> Column:
    """(lat, lon) of a row; null outside the valid range and at 0/0, which stands for no fix."""
    lat, lon = F.col(latitude), F.col(longitude)
    known = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    return F.when(known, F.struct(lat.alias("lat"), lon.alias("lon")))


def great_circle_km(a: Column, b: Column) -> Column:
    """Distance between two known positions along a sphere; null if either is null."""
    lat_a, lat_b = F.radians(a["lat"]), F.radians(b["lat"])
    half_lat, half_lon = (lat_b - lat_a) / 2, F.radians(b["lon"] - a["lon"]) / 2
    chord = F.pow(F.sin(half_lat), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(half_lon), 2)
    # Rounding can carry the chord of opposite points past 1.
    return 2 * EARTH_RADIUS_KM * F.asin(F.when(chord > 1, 1.0).otherwise(F.sqrt(chord)))
