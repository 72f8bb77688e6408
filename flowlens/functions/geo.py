"""Geospatial helpers based on a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check that latitude and longitude, in degrees, are in range. Null and NaN never pass."""
    return as_column(lat).between(-90, 90) & as_column(lon).between(-180, 180)


def to_cartesian(lat: ColumnOrName, lon: ColumnOrName) -> list[Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z`` in km, avoiding edge cases at the poles and antimeridian."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    return [
        (EARTH_RADIUS_KM * F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat_rad)).alias("z"),
    ]


def chord_km(great_circle_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance, in km."""
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(great_circle_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
