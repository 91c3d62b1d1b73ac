"""Coordinates and distances on a spherical Earth.

Distance calculations use Earth-centred Cartesian coordinates in kilometres. Chord length increases
monotonically with great-circle distance, so a radius check takes only three multiplications and
needs no special handling at the antimeridian or the poles.
"""

import math
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0
EARTH_DIAMETER_KM = 2 * EARTH_RADIUS_KM
SPACE_AXES = ("x", "y", "z")

Lengths = TypeVar("Lengths", Column, np.ndarray)


def has_valid_position() -> Column:
    """Check whether a row's `latitude` and `longitude` are non-null and in range."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def to_cartesian_point(latitude: Column, longitude: Column) -> Column:
    """Convert coordinates in degrees to a Cartesian (x, y, z) struct."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return struct(
        (EARTH_RADIUS_KM * cos(lat_rad) * cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_KM * cos(lat_rad) * sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_KM * sin(lat_rad)).alias("z"),
    )


def cartesian_columns() -> dict[str, Column]:
    """Return x, y and z columns derived from `latitude` and `longitude`."""
    point = to_cartesian_point(col("latitude"), col("longitude"))
    return {axis: point[axis] for axis in SPACE_AXES}


def sum_of_squares(dx: Lengths, dy: Lengths, dz: Lengths) -> Lengths:
    """Return the squared Euclidean norm of a vector."""
    return dx * dx + dy * dy + dz * dz


def squared_chord(a: Column, b: Column) -> Column:
    """Return the squared Euclidean distance between two (x, y, z) structs."""
    return sum_of_squares(*(a[axis] - b[axis] for axis in SPACE_AXES))


def distance_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two (x, y, z) structs."""
    return chord_to_arc_km(sqrt(squared_chord(a, b)))


def chord_to_arc_km(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    half_angle_sine = when(chord > EARTH_DIAMETER_KM, 1.0).otherwise(
        chord / EARTH_DIAMETER_KM
    )
    return EARTH_DIAMETER_KM * asin(half_angle_sine)


def arc_to_chord_km(arc: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return EARTH_DIAMETER_KM * math.sin(min(arc / EARTH_DIAMETER_KM, math.pi / 2))


def arc_to_chord_km_col(arc: Column) -> Column:
    """Column version of `arc_to_chord_km`, for per-row distances."""
    return EARTH_DIAMETER_KM * sin(least(arc / EARTH_DIAMETER_KM, lit(math.pi / 2)))


def grid_cell_indices(per_degree: int) -> tuple[Column, Column]:
    """Return the latitude and longitude indices of a valid position on a global grid.

    The north pole falls in the top row, and longitude 180 wraps to -180.
    """
    lat_index = least(floor(col("latitude") * per_degree), lit(90 * per_degree - 1))
    lon_index = wrap_longitude_index(floor(col("longitude") * per_degree), per_degree)
    return lat_index.cast("int"), lon_index.cast("int")


def wrap_longitude_index(index: Column, per_degree: int) -> Column:
    """Wrap a longitude index across the antimeridian into the grid's range."""
    return pmod(index + 180 * per_degree, lit(360 * per_degree)) - 180 * per_degree
