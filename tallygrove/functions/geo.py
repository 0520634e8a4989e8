"""Geographic coordinates and a spatial grid index for proximity searches.

Positions are converted to Cartesian `x`, `y`, `z` in metres from the Earth's centre. Euclidean
distance increases monotonically with great-circle distance, and a 3D grid needs no special
handling at the poles or the antimeridian.
"""

import math
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    floor,
    lit,
    radians,
    rint,
    sin,
    struct,
    substring_index,
    when,
    xxhash64,
)

from tallygrove.functions.numbers import DECIMAL, matches

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def parse_position(text: Column) -> Column:
    """Parse `lat, lon` in degrees into a `lat`/`lon` struct; null if malformed or out of range."""
    lat = substring_index(text, ",", 1).try_cast("double")
    lon = substring_index(text, ",", -1).try_cast("double")
    valid = (
        matches(text, f"{DECIMAL} *, *{DECIMAL}")
        & (F.abs(lat) <= 90)
        & (F.abs(lon) <= 180)
    )
    return when(valid, struct(lat.alias("lat"), lon.alias("lon")))


def to_cartesian(lat: Column | str, lon: Column | str) -> list[Column]:
    """Return `x`, `y` and `z`, rounded to the nanometre so distinct points are distinguishable."""
    lat, lon = radians(lat), radians(lon)
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return [
        (rint(component * (EARTH_RADIUS_M * 1e9)) / 1e9).alias(axis)
        for axis, component in zip(AXES, unit_vector)
    ]


def chord_length(distance_m: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line distance."""
    return 2 * EARTH_RADIUS_M * math.sin(distance_m / (2 * EARTH_RADIUS_M))


def grid_cell_index(cell_size: Column | float) -> list[Column]:
    """Return the indices of the grid cell that contains the row's point."""
    return [floor(col(axis) / cell_size) for axis in AXES]


def grid_cell_id(cell_size: Column | float) -> Column:
    """Hash `grid_cell_index` into a compact join key. Callers must still check actual distances."""
    return xxhash64(*grid_cell_index(cell_size), lit(cell_size))


def neighbor_cell_ids(cell_size: Column | float) -> Column:
    """Return the IDs of the eight cells covering a `cell_size / 2` radius around the point."""
    min_indices = [floor(col(axis) / cell_size - 0.5) for axis in AXES]
    cells = product(*((index, index + 1) for index in min_indices))
    return array(*(xxhash64(*cell, lit(cell_size)) for cell in cells))
