"""Spherical-earth geospatial helpers. A position is a (latitude, longitude) column name pair."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000

Position = tuple[str, str]


def is_valid_position(position: Position) -> Column:
    """Check that coordinates are in range and not (0, 0), which trackers send without a GPS fix."""
    abs_lat, abs_lon = map(F.abs, position)
    return (abs_lat <= 90) & (abs_lon <= 180) & (abs_lat + abs_lon > 0)


def distance_m(origin: Position, destination: Position) -> Column:
    """Return the haversine distance in metres, which is exactly 0 for identical positions."""
    lat1, lon1, lat2, lon2 = map(F.col, (*origin, *destination))
    lon_term = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * _haversine(lon2 - lon1)
    haversine = _haversine(lat2 - lat1) + lon_term
    # Clamp to 1, which rounding can exceed for antipodes. Unlike `least`, `when` preserves nulls.
    return F.asin(F.sqrt(F.when(haversine > 1, 1).otherwise(haversine))) * (
        2 * EARTH_RADIUS_M
    )


def grid_cell(position: Position, cells_per_degree: int) -> list[Column]:
    """Return a position's row (`cell_y`) and column (`cell_x`) in a regular grid."""
    return [
        F.floor(F.col(coordinate) * cells_per_degree).cast("int").alias(name)
        for coordinate, name in zip(position, ("cell_y", "cell_x"))
    ]


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)
