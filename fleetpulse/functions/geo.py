"""Geospatial helpers that use 3D Cartesian coordinates to avoid special cases at the poles and the antimeridian."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, radians, shiftleft, sin

EARTH_RADIUS = 6_371_000.0
AXES = ("x", "y", "z")

# Bits per axis when packing a grid cell's three indices into one integer.
CELL_BITS = 21
MIN_CELL_SIZE = 4 * EARTH_RADIUS / 2**CELL_BITS


def to_cartesian(
    longitude: str = "longitude", latitude: str = "latitude"
) -> list[Column]:
    """Convert longitude and latitude to Earth-centred x, y and z coordinates in metres."""
    lon_rad = radians(longitude)
    lat_rad = radians(latitude)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return [
        (EARTH_RADIUS * component).alias(axis)
        for axis, component in zip(AXES, unit_vector)
    ]


def chord_length(great_circle_metres: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return (
        2
        * EARTH_RADIUS
        * math.sin(min(great_circle_metres / EARTH_RADIUS, math.pi) / 2)
    )


def is_within_distance(offsets: Iterable[Column], metres: float) -> Column:
    """Check whether the Euclidean norm of `offsets` is at most `metres`."""
    return sum(offset * offset for offset in offsets) <= metres**2


def encode_grid_cell(indices: Iterable[Column]) -> Column:
    """Pack a grid cell's three indices into one integer ID."""
    return sum(
        shiftleft(index + 2 ** (CELL_BITS - 1), CELL_BITS * axis)
        for axis, index in enumerate(indices)
    )


def tile_code(cell: Column, level: int) -> Column:
    """Return the ID of the tile containing `cell`, where a tile has 2^`level` cells per side."""
    axis_mask = 2**CELL_BITS - 2**level
    return cell.bitwiseAND(
        lit(sum(axis_mask << CELL_BITS * axis for axis in range(len(AXES)))).cast(
            "bigint"
        )
    )
