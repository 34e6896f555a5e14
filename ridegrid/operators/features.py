"""Per-trip derived columns. Spark prunes any that are not used downstream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.clock import day_name, iso_weekday, seconds_between
from ridegrid.functions.distance import great_circle_miles
from ridegrid.functions.grid import cell_column_names, degrees_to_grid
from ridegrid.functions.numbers import is_positive_finite
from ridegrid.operators.cleaning import Bounds, filter_bounds
from ridegrid.settings import (
    CITY_TIME_ZONE,
    COORDINATE_BOUNDS,
    MAX_PLAUSIBLE_MINUTES,
    TRIP_ENDS,
)
from ridegrid.sources.schemas import COORDINATE_COLUMNS


def prepare_trips(raw: DataFrame, bounds: Bounds = COORDINATE_BOUNDS) -> DataFrame:
    """Filter a batch or stream to in-bounds trips and add cells, calendar, duration and cost."""
    return add_cost(
        add_duration(add_calendar(snap_to_grid(filter_bounds(raw, bounds))))
    )


def snap_to_grid(trips: DataFrame) -> DataFrame:
    """Add the grid cell columns ``pickup_x``, ``pickup_y``, ``dropoff_x`` and ``dropoff_y``."""
    grid_cols = {}
    for end in TRIP_ENDS:
        x, y = cell_column_names(end)
        grid_cols[x], grid_cols[y] = degrees_to_grid(
            f"{end}_longitude"
        ), degrees_to_grid(f"{end}_latitude")
    return trips.withColumns(grid_cols)


def add_calendar(trips: DataFrame) -> DataFrame:
    """Add ``pickup_date``, ``dow`` (Monday is 1), ``day_name`` and ``pickup_hour``."""
    return trips.withColumns(
        {
            "pickup_date": F.expr("date(pickup_datetime)"),
            "dow": iso_weekday("pickup_datetime"),
            "day_name": day_name("pickup_datetime"),
            "pickup_hour": F.expr("hour(pickup_datetime)"),
        }
    )


def add_duration(trips: DataFrame) -> DataFrame:
    """Add the wall-clock ``duration_s`` and ``duration_min``, which can be zero or negative."""
    seconds = seconds_between("pickup_datetime", "dropoff_datetime")
    return trips.withColumns({"duration_s": seconds, "duration_min": seconds / 60})


def add_elapsed_time(trips: DataFrame, time_zone: str = CITY_TIME_ZONE) -> DataFrame:
    """Add ``elapsed_min``, which unlike the wall-clock duration accounts for DST transitions."""
    seconds = seconds_between("pickup_datetime", "dropoff_datetime", time_zone)
    return trips.withColumn("elapsed_min", seconds / 60)


def add_cost(trips: DataFrame) -> DataFrame:
    """Add ``cost``: the total amount excluding the tip, since only card tips are recorded."""
    return trips.withColumn("cost", F.expr("total_amount - tip_amount"))


def add_great_circle_miles(trips: DataFrame) -> DataFrame:
    """Add ``great_circle_miles``, computed from the unrounded pickup and dropoff coordinates."""
    return trips.withColumn(
        "great_circle_miles", great_circle_miles(*COORDINATE_COLUMNS)
    )


def has_plausible_duration() -> Column:
    """Check that a trip's duration is between one second and ``MAX_PLAUSIBLE_MINUTES``."""
    return F.expr(f"duration_s BETWEEN 1 AND {MAX_PLAUSIBLE_MINUTES * 60}")


def has_measurable_speed() -> Column:
    """Check that a trip has a positive, finite distance and a plausible duration."""
    return is_positive_finite("trip_distance") & has_plausible_duration()
