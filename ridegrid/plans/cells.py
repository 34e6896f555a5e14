"""Jobs that analyse demand by grid cell."""

from pyspark.sql import DataFrame, SparkSession

from ridegrid.functions.grid import cell_coordinates
from ridegrid.operators import cells
from ridegrid.plans.steps import read_trips


def grid_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and dropoffs per grid cell. These counts are the input to zone fitting."""
    counts = cells.count_cells(read_trips(spark, data_dir))
    return counts.select("trip_end", *cell_coordinates(), "trips")


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten busiest pickup cells per hour, separately for weekdays and weekends."""
    return cells.pickup_hotspots(read_trips(spark, data_dir))


def dense_pickup_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-demand pickup regions of any shape as connected components of dense cells."""
    return cells.dense_pickup_regions(read_trips(spark, data_dir))


def flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cells with a random walk in which each cab's next trip starts at its last dropoff."""
    return cells.flow_rank(read_trips(spark, data_dir))


def frequent_cell_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cell-to-cell routes that account for at least one in 2,000 trips."""
    return cells.frequent_cell_routes(read_trips(spark, data_dir))


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of cells and routes served, per month and overall."""
    return cells.monthly_coverage(read_trips(spark, data_dir))
