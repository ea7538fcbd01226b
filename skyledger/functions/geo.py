"""Geospatial expressions based on Cartesian coordinates.

Locations are represented as ``[x, y, z]`` in kilometres from the Earth's centre. The Euclidean (chord)
distance between two points increases monotonically with their great-circle distance, so searches need
no special handling for the poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import array, asin, cos, least, lit, radians, sin

EARTH_RADIUS_KM = 6371.0


def to_cartesian(lat: Column | str, lon: Column | str) -> Column:
    """Convert latitude and longitude in degrees to an ``[x, y, z]`` point."""
    lat_rad, lon_rad = radians(lat), radians(lon)
    xy_radius = EARTH_RADIUS_KM * cos(lat_rad)
    return array(
        xy_radius * cos(lon_rad),
        xy_radius * sin(lon_rad),
        EARTH_RADIUS_KM * sin(lat_rad),
    )


def chord_km(great_circle_km: float) -> float:
    """Convert a great-circle distance to a chord length, in kilometres."""
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(great_circle_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def great_circle_km(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance, in kilometres."""
    return 2 * EARTH_RADIUS_KM * asin(least(chord / (2 * EARTH_RADIUS_KM), lit(1.0)))


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two 3D points."""
    deltas = [left[axis] - right[axis] for axis in range(3)]
    return deltas[0] * deltas[0] + deltas[1] * deltas[1] + deltas[2] * deltas[2]
