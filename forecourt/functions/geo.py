"""Geospatial expressions on Earth-centred Cartesian coordinates, in metres.

Chord distance increases monotonically with great-circle distance, so spatial searches can use
3D grid cells and bounding boxes, with no special cases at the poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    concat_ws,
    cos,
    floor,
    getbit,
    greatest,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
)

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check whether ``lat`` and ``lon`` are valid. The feed uses (0, 0) for an unknown location."""
    lat, lon = col("lat"), col("lon")
    in_range = lat.between(-90, 90) & lon.between(-180, 180)
    return coalesce(in_range & ((lat != 0) | (lon != 0)), lit(False))


def to_cartesian() -> Column:
    lat, lon = radians("lat"), radians("lon")
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return struct(
        *(
            (EARTH_RADIUS_M * component).alias(axis)
            for axis, component in zip(AXES, unit_vector)
        )
    )


def arc_to_chord(arc_m: float) -> float:
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def chord_to_arc(chord_m: Column) -> Column:
    return 2 * EARTH_RADIUS_M * asin(least(chord_m / (2 * EARTH_RADIUS_M), lit(1.0)))


def _euclidean_norm(x: Column, y: Column, z: Column) -> Column:
    return sqrt(x**2 + y**2 + z**2)


def chord_distance(point_a: Column, point_b: Column) -> Column:
    return _euclidean_norm(*(point_a[axis] - point_b[axis] for axis in AXES))


def min_distance_to_box(point: Column, box_min: Column, box_max: Column) -> Column:
    """Return the minimum distance from a point to a bounding box."""
    return _euclidean_norm(
        *(
            greatest(box_min[a] - point[a], point[a] - box_max[a], lit(0.0))
            for a in AXES
        )
    )


def max_distance_to_box(point: Column, box_min: Column, box_max: Column) -> Column:
    """Return the distance from a point to the farthest corner of a bounding box."""
    return _euclidean_norm(
        *(greatest(point[a] - box_min[a], box_max[a] - point[a]) for a in AXES)
    )


def _format_cell_id(cell_size: float, indexes: list[Column]) -> Column:
    return concat_ws("/", lit(f"{cell_size:.3g}"), *indexes)


def get_cell_id(point: Column, cell_size: float, offset: float = 0.0) -> Column:
    """Return the id of the cell containing a point, in a cubic grid shifted by ``offset``."""
    return _format_cell_id(
        cell_size, [floor((point[axis] + offset) / cell_size) for axis in AXES]
    )


def get_neighbor_cell_ids(point: Column, cell_size: float) -> Column:
    """Return the ids of the eight cells covering everything within ``cell_size / 2`` of a point."""
    min_indexes = [floor(point[axis] / cell_size - 0.5) for axis in AXES]

    def get_octant_cell_id(octant: Column) -> Column:
        indexes = [
            index + getbit(octant, lit(bit)) for bit, index in enumerate(min_indexes)
        ]
        return _format_cell_id(cell_size, indexes)

    return transform(sequence(lit(0), lit(7)), get_octant_cell_id)
