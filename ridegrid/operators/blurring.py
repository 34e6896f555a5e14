"""K-anonymous ride counts for publication: no group is small enough to identify a single ride."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.clock import slot_index, slot_start
from ridegrid.functions.grid import degrees_to_grid
from ridegrid.operators.totals import means, roll_up
from ridegrid.sources.schemas import COORDINATE_COLUMNS
from ridegrid.workspace import materialise

MIN_GROUP_SIZE = 5

_COORDINATE_COLUMNS = ("pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat")
_DAY = "CAST(date(period_start) AS TIMESTAMP_NTZ)"
_MONTH = "CAST(trunc(date(period_start), 'MONTH') AS TIMESTAMP_NTZ)"
# (coordinate decimals, period expression), finest first. Each period derives from the previous one.
_GENERALIZATION_LEVELS = ((2, "period_start"), (2, _DAY), (2, _MONTH), (1, _MONTH))


def anonymize_trips(
    totals: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Aggregate rides at the finest level where their group has at least ``min_group_size`` rides.

    The levels group by two-decimal coordinates and hour, day, then month, and finally by
    one-decimal coordinates and month. Rides still in undersized groups after the last level are
    suppressed. Trips are aggregated once, and each later level re-aggregates only the undersized
    groups of the previous level.
    """
    # Derive each grid from the original coordinates to avoid double rounding.
    grids = {
        decimals: {
            f"{name}_{decimals}": degrees_to_grid(source_col, 10**decimals)
            for name, source_col in zip(_COORDINATE_COLUMNS, COORDINATE_COLUMNS)
        }
        for decimals, _ in _GENERALIZATION_LEVELS
    }
    grid_cols = {
        name: column for grid in grids.values() for name, column in grid.items()
    }
    remaining_df = (
        totals.filter("pickup_datetime IS NOT NULL")
        .withColumns({**grid_cols, "hour": slot_index("pickup_datetime", 60)})
        .select(
            *grid_cols,
            slot_start("hour", 60).alias("period_start"),
            "trips",
            "cost_sum",
            "cost_count",
        )
    )
    level_dfs = []
    for level, (decimals, period_expr) in enumerate(_GENERALIZATION_LEVELS, start=1):
        group_cols = ["period_start", *grids[decimals]]
        coarser_cols = [
            name
            for precision, grid in grids.items()
            if precision < decimals
            for name in grid
        ]
        agg_df = roll_up(
            remaining_df.withColumn("period_start", F.expr(period_expr)),
            *group_cols,
            *coarser_cols,
        )
        agg_df = materialise(
            agg_df.withColumn(
                "rides", F.sum("trips").over(Window.partitionBy(*group_cols))
            )
        )
        remaining_df = agg_df.filter(f"rides < {min_group_size}")
        coord_exprs = (
            f"{name} / {10**decimals}D AS {alias}"
            for name, alias in zip(grids[decimals], _COORDINATE_COLUMNS)
        )
        level_dfs.append(
            roll_up(
                agg_df.filter(f"rides >= {min_group_size}"), *group_cols, "rides"
            ).select(
                F.lit(level).alias("blur_level"),
                "period_start",
                *map(F.expr, coord_exprs),
                "rides",
                *means("cost"),
            )
        )
    return reduce(DataFrame.union, level_dfs)
