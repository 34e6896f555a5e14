"""Spatial grid of coordinates rounded to three decimal places (about one city block).

A cell is stored as two integer grid indices, ``x`` for longitude and ``y`` for latitude.
Integers are faster than doubles as grouping and join keys, and their sums are exact.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STEPS_PER_DEGREE = 1000
CELL_COLUMNS = ("x", "y")


def cell_column_names(trip_end: str) -> tuple[str, str]:
    """Return the names of the x and y cell columns for a trip endpoint."""
    return f"{trip_end}_x", f"{trip_end}_y"


def degrees_to_grid(degrees: str, steps_per_degree: int = STEPS_PER_DEGREE) -> Column:
    """Convert a coordinate to the nearest grid index, rounding decimal ties away from zero.

    Equivalent to ``round(degrees, 3) * 1000`` but avoids the conversion to a decimal string.
    Dividing the midpoint between two indices by 1000 gives exactly the double that prints as the
    decimal tie, so one comparison is enough. Returns null for NaN and on integer overflow.
    """
    magnitude = f"abs({degrees})"
    floored = f"double(floor({magnitude} * {steps_per_degree}))"
    rounded = (
        f"{floored} + if({magnitude} >= ({floored} + 0.5D) / {steps_per_degree}, 1, 0)"
    )
    return F.expr(f"try_cast(signum({degrees}) * ({rounded}) AS INT)")


def grid_to_degrees(grid_index: str) -> Column:
    """Convert a grid index to a coordinate in degrees."""
    return F.expr(f"{grid_index} / {STEPS_PER_DEGREE}D")


def cell_coordinates(x: str = "x", y: str = "y", prefix: str = "cell") -> list[Column]:
    """Return a cell's coordinates as the output columns ``<prefix>_lon`` and ``<prefix>_lat``."""
    return [
        grid_to_degrees(x).alias(f"{prefix}_lon"),
        grid_to_degrees(y).alias(f"{prefix}_lat"),
    ]


def cell_id(x: str = "x", y: str = "y") -> Column:
    """Return a unique integer cell id that sorts by longitude, then latitude."""
    return F.expr(f"shiftleft(bigint({x}), 32) + ({y})")
