"""Geospatial helpers based on a spherical Earth model.

Grids use Cartesian coordinates rather than latitude and longitude, so cell size is uniform and
neither the poles nor the antimeridian need special handling.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000.0
MAX_LATITUDE = 90
MAX_LONGITUDE = 180
AXES = ("x", "y", "z")


def parse_degrees(text: Column, limit: int) -> Column:
    """Parse a plain decimal such as ``-12.5``; null if malformed or outside ``[-limit, limit]``."""
    # The lookahead rejects out-of-range values that would round to the limit as a double.
    is_decimal = text.rlike(rf"\A-?(?!0*+{limit}\.0*+[1-9])[0-9]+(?:\.[0-9]+)?\z")
    degrees = text.try_cast("double")
    return F.when(is_decimal & (F.abs(degrees) <= limit), degrees)


def to_cartesian(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert coordinates to Earth-centred ``x``, ``y`` and ``z`` columns, in metres."""
    axis_distance = EARTH_RADIUS_METRES * F.cos(F.radians(lat))
    return {
        "x": axis_distance * F.cos(F.radians(lon)),
        "y": axis_distance * F.sin(F.radians(lon)),
        "z": EARTH_RADIUS_METRES * F.sin(F.radians(lat)),
    }


def chord_metres(arc_metres: float) -> float:
    """Convert a great-circle distance to its straight-line chord length."""
    return 2 * EARTH_RADIUS_METRES * math.sin(arc_metres / (2 * EARTH_RADIUS_METRES))


def great_circle_metres(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance: exactly 0 for identical points, null if any input is null."""
    sin_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_dlon = F.sin(F.radians((lon_b - lon_a) % 360) / 2)
    haversine = (
        sin_dlat * sin_dlat
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_dlon * sin_dlon
    )
    return (
        2
        * EARTH_RADIUS_METRES
        * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    )
