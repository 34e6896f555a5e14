"""Jobs that incrementally update a live table from a dataset and return it.

When rerun with the same ``output_dir``, a job reads only new files, and an interrupted run resumes
without losing or duplicating rows. To keep a stream running indefinitely, call ``start`` on the
live table itself with a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from ridegrid.plans.steps import read_zone_map, restore_landing_files
from ridegrid.sources.tables import stream_table
from ridegrid.streaming.file_loader import TripFileLoader, gridded_trips
from ridegrid.streaming.gauges import HourlyZoneDemand, RouteStats, SlidingWindowSpeed
from ridegrid.streaming.rides import DistinctRides, PickupSpells
from ridegrid.streaming.zone_centres import ZoneCentres
from ridegrid.workspace import get_state_folder


def stream_trip_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append cleaned trips from new CSV files to a table, with grid cells, duration and cost."""
    folder = get_state_folder(spark, output_dir, "stream_trip_files")
    landing_dir = restore_landing_files(spark, data_dir, folder)
    return TripFileLoader(spark, landing_dir, folder, gridded_trips).catch_up()


def stream_hourly_zone_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update pickup and passenger counts per zone and clock hour, including late-arriving trips."""
    folder = get_state_folder(spark, output_dir, "stream_hourly_zone_demand")
    demand = HourlyZoneDemand(spark, folder, read_zone_map(spark, data_dir))
    return demand.catch_up(stream_table(spark, data_dir, "trips"))


def stream_route_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the trip count, average cost and latest pickup time per route."""
    folder = get_state_folder(spark, output_dir, "stream_route_stats")
    stats = RouteStats(spark, folder, read_zone_map(spark, data_dir))
    return stats.catch_up(stream_table(spark, data_dir, "trips"))


def stream_sliding_speed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update average speed over one-hour windows of dropoff time, sliding every 15 minutes."""
    folder = get_state_folder(spark, output_dir, "stream_sliding_speed")
    return SlidingWindowSpeed(spark, folder).catch_up(
        stream_table(spark, data_dir, "trips")
    )


def stream_distinct_rides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate rides, even when duplicates arrive months later."""
    folder = get_state_folder(spark, output_dir, "stream_distinct_rides")
    return DistinctRides(spark, folder).catch_up(stream_table(spark, data_dir, "trips"))


def stream_pickup_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each cell's pickups into spells with no gap over ten minutes, as at a cab rank."""
    folder = get_state_folder(spark, output_dir, "stream_pickup_spells")
    return PickupSpells(spark, folder).catch_up(stream_table(spark, data_dir, "trips"))


def stream_zone_centres(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update zone centres one file month at a time, using streaming K-Means with time decay."""
    folder = get_state_folder(spark, output_dir, "stream_zone_centres")
    centres = ZoneCentres(spark, folder, read_zone_map(spark, data_dir))
    return centres.catch_up(stream_table(spark, data_dir, "trips"))
