"""Jobs that analyse trip demand, duration and cost."""

from pyspark.sql import DataFrame, SparkSession

from ridegrid.operators import demand, fares, fleet
from ridegrid.operators.blurring import anonymize_trips
from ridegrid.operators.quality import first_copies
from ridegrid.operators.shifts import build_cab_shifts
from ridegrid.operators.tariffs import (
    filter_billable_trips,
    fit_tariffs,
    find_overcharged_trips,
)
from ridegrid.plans.steps import publish_report, read_trips, read_zone_map
from ridegrid.sources.outputs import write_table
from ridegrid.workspace import get_result_folder


def trips_by_weekday(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the total number of trips on each weekday."""
    report = demand.trips_by_weekday(read_trips(spark, data_dir))
    return publish_report(report, data_dir, output_dir, "trips_by_weekday")


def trips_by_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the number of trips on each date, in date order."""
    report = demand.trips_by_date(read_trips(spark, data_dir))
    return publish_report(report, data_dir, output_dir, "trips_by_date")


def trips_by_hour(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the number of trips in each hour of the day, busiest first."""
    report = demand.trips_by_hour(read_trips(spark, data_dir))
    return publish_report(report, data_dir, output_dir, "trips_by_hour")


def duration_by_hour(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report mean trip duration by pickup hour, longest first."""
    report = demand.mean_duration_by(read_trips(spark, data_dir), "pickup_hour")
    return publish_report(report, data_dir, output_dir, "duration_by_hour")


def duration_by_weekday(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report mean trip duration by weekday, longest first."""
    report = demand.mean_duration_by(read_trips(spark, data_dir), "dow", "day_name")
    return publish_report(report, data_dir, output_dir, "duration_by_weekday")


def average_week_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and peak trip counts by weekday and hour."""
    return demand.average_week(read_trips(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with anomalous trip volume for their weekday, e.g. due to storms or outages."""
    return demand.flag_anomalous_days(read_trips(spark, data_dir))


def daily_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per zone with a 7-day mean and week-over-week change."""
    return demand.daily_trend(
        read_trips(spark, data_dir), read_zone_map(spark, data_dir)
    )


def zone_time_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum trips, passengers and revenue by pickup zone, weekday and hour, with all subtotals."""
    return demand.zone_time_cube(
        read_trips(spark, data_dir), read_zone_map(spark, data_dir)
    )


def speed_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure congestion by comparing speed in each hour of the week with the fastest hour."""
    return demand.speed_by_weekday_hour(read_trips(spark, data_dir))


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fleet load by counting active trips and passengers at 15-minute intervals."""
    return demand.trips_in_progress(read_trips(spark, data_dir))


def next_fare_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the wait from a dropoff to the next pickup at that location, by zone and time."""
    return fleet.next_fare_wait(
        read_trips(spark, data_dir), read_zone_map(spark, data_dir)
    )


def pooling_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent trips on the same route, and the cabs pooling would save, per hour."""
    return fleet.pooling_potential(read_trips(spark, data_dir))


def simulate_cab_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain deduplicated trips into cab shifts and compute idle time and empty miles per shift."""
    return build_cab_shifts(first_copies(read_trips(spark, data_dir)))


def blurred_trip_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish k-anonymous trip counts (k=5) by generalising location and time."""
    anonymised_counts = anonymize_trips(first_copies(read_trips(spark, data_dir)))
    return publish_report(
        anonymised_counts, data_dir, output_dir, "blurred_trip_release"
    )


def fare_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and return each tariff's rates, and write trips charged over twice the fitted fare."""
    billable_trips = filter_billable_trips(read_trips(spark, data_dir))
    tariffs = fit_tariffs(billable_trips)
    result_dir = get_result_folder(spark, data_dir, output_dir, "fare_audit")
    write_table(find_overcharged_trips(billable_trips, tariffs), result_dir)
    return tariffs


def cost_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise trip cost and tips by tariff and distance in miles."""
    return fares.cost_by_distance(read_trips(spark, data_dir))
