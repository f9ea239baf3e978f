"""Spherical distance functions and a spatial grid for proximity search.

Points are unit vectors and grid cells are cubes, so the antimeridian and the poles need no special handling.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    coalesce,
    col,
    cos,
    explode,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    when,
    xxhash64,
)

EARTH_RADIUS_M = 6371008.7714
# Metres per supported distance unit. A degree is measured along the equator; "unity" is half the circumference.
METRES_PER_UNIT = {
    "metre": 1.0,
    "degree": 111319.4908,
    "radian": EARTH_RADIUS_M,
    "unity": math.pi * EARTH_RADIUS_M,
}
AXES = ("x", "y", "z")


def unit_length_metres(unit: Column) -> Column:
    """Return the length of a unit in metres, or null if the unit is unsupported."""
    return coalesce(
        *(when(unit == name, metres) for name, metres in METRES_PER_UNIT.items())
    )


def distance_unit_columns(metres: Column) -> list[Column]:
    """Convert a distance to one column per supported unit, aliased to the unit's name."""
    return [(metres / unit_m).alias(unit) for unit, unit_m in METRES_PER_UNIT.items()]


def unit_vector(lon: Column | str, lat: Column | str) -> Column:
    cos_lat = cos(radians(lat))
    return struct(
        (cos_lat * cos(radians(lon))).alias("x"),
        (cos_lat * sin(radians(lon))).alias("y"),
        sin(radians(lat)).alias("z"),
    )


def norm(components: list[Column]) -> Column:
    x, y, z = components
    return sqrt(x * x + y * y + z * z)


def chord_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean (chord) distance between two unit vectors."""
    return norm([a[axis] - b[axis] for axis in AXES])


def bounding_box(point_col: str) -> list[Column]:
    """Return aggregate expressions for the ``low`` and ``high`` corners of a group's axis-aligned bounding box."""
    return [
        struct(*(agg_fn(f"{point_col}.{axis}").alias(axis) for axis in AXES)).alias(
            name
        )
        for name, agg_fn in (("low", F.min), ("high", F.max))
    ]


def chord_bounds_to_box(point: Column) -> tuple[Column, Column]:
    """Return the minimum and maximum Euclidean distances from a point to a `bounding_box`."""
    axis_offsets = [
        (col("low")[axis] - point[axis], point[axis] - col("high")[axis])
        for axis in AXES
    ]
    return norm([greatest(*offsets, lit(0.0)) for offsets in axis_offsets]), norm(
        [least(*offsets) for offsets in axis_offsets]
    )


def great_circle_distance(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two unit vectors, accurate for both nearby and antipodal points."""
    return (
        2
        * EARTH_RADIUS_M
        * atan2(chord_distance(a, b), norm([a[axis] + b[axis] for axis in AXES]))
    )


def metres_to_chord(metres: Column) -> Column:
    return 2 * sin(least(metres / (2 * EARTH_RADIUS_M), lit(math.pi / 2)))


def chord_to_metres(chord: Column) -> Column:
    return 2 * EARTH_RADIUS_M * asin(when(chord > 2, 1).otherwise(chord / 2))


def grid_cell_id(point: Column, cell_size: Column) -> Column:
    """Return the id of the cubic grid cell with edge length ``cell_size`` that contains a point."""
    return xxhash64(cell_size, *(floor(point[axis] / cell_size) for axis in AXES))


def explode_nearby_cells(
    df: DataFrame, point: Column, radius: Column, cell_size: Column
) -> DataFrame:
    """Explode each row into one row per grid ``cell`` within chord distance ``radius`` of its point on every axis."""
    for axis in AXES:
        index_range = sequence(
            floor((point[axis] - radius) / cell_size),
            floor((point[axis] + radius) / cell_size),
        )
        df = df.withColumn(f"_{axis}", explode(index_range))
    index_cols = [f"_{axis}" for axis in AXES]
    return df.withColumn("cell", xxhash64(cell_size, *index_cols)).drop(*index_cols)
