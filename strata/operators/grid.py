"""Index listings on a 3D grid so that proximity searches can run as equi-joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.geo import (
    AXES,
    EARTH_RADIUS_METRES,
    MAX_LATITUDE,
    MAX_LONGITUDE,
    to_cartesian,
    parse_degrees,
)

# A cell number packs the cell's three axis indices into one bigint.
_INDEX_RANGE = 1 << 21


def with_coordinates(listings: DataFrame) -> DataFrame:
    """Add numeric ``lat`` and ``lon`` columns, both null if the position is invalid.

    Both coordinates must be plain decimals within range. (0, 0) is rejected as a placeholder.
    """
    lat, lon = F.col("lat"), F.col("lon")
    coordinates = F.struct(
        parse_degrees(F.col("latitude"), MAX_LATITUDE).alias("lat"),
        parse_degrees(F.col("longitude"), MAX_LONGITUDE).alias("lon"),
    )
    is_valid = F.abs(lat) + F.abs(lon) > 0
    # The generator blocks predicate pushdown, so the strings are parsed once, not per condition.
    parsed = listings.select("*", F.inline(F.array(coordinates)))
    return parsed.withColumns(
        {"lat": F.when(is_valid, lat), "lon": F.when(is_valid, lon)}
    )


def filter_valid_positions(listings: DataFrame) -> DataFrame:
    """Keep listings with a valid position, adding ``lat``, ``lon``, ``x``, ``y`` and ``z``."""
    if "lat" not in listings.columns:
        listings = with_coordinates(listings)
    return listings.filter(F.isnotnull("lat")).withColumns(
        to_cartesian(F.col("lat"), F.col("lon"))
    )


def _cell_number(indices: list[Column], side: float) -> Column:
    if 2 * EARTH_RADIUS_METRES / side >= _INDEX_RANGE - 16:
        raise ValueError(f"cells of {side:.1f} m are too small to be numbered")
    x, y, z = indices
    return (x * _INDEX_RANGE + y) * _INDEX_RANGE + z


def home_cell(side: float) -> Column:
    """Return the number of the cell containing a point, for cells ``side`` metres wide."""
    return _cell_number([F.floor(F.col(axis) / side) for axis in AXES], side)


def explode_nearby_cells(
    points: DataFrame, radius: float, side: float, output_column: str
) -> DataFrame:
    """Explode each point to one row per cell that may contain a point within ``radius`` metres."""
    for axis in AXES:
        low, high = (
            F.floor((F.col(axis) + offset) / side) for offset in (-radius, radius)
        )
        points = points.withColumn(f"_{axis}", F.explode(F.sequence(low, high)))
    index_columns = [f"_{axis}" for axis in AXES]
    return points.withColumn(
        output_column, _cell_number([F.col(name) for name in index_columns], side)
    ).drop(*index_columns)


def squared_distance(a: Column, b: Column) -> Column:
    """Return the squared Euclidean distance between two structs of ``x``, ``y`` and ``z``."""
    return sum((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in AXES)
