"""Jobs that analyse routes between zones and named areas."""

from pyspark.sql import DataFrame, SparkSession

from ridegrid.operators import routes
from ridegrid.operators.upkeep import DailyRouteStats
from ridegrid.operators.zone_fitting import fit_zone_map
from ridegrid.operators.zoning import ZONE_PAIR_KEYS
from ridegrid.plans.steps import (
    publish_report,
    read_trips,
    read_zone_map,
    read_zoned_trips,
)
from ridegrid.sources.outputs import write_report_csv
from ridegrid.sources.tables import read_table
from ridegrid.workspace import materialise, get_result_folder, get_state_folder


def popular_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report trip counts per pickup and dropoff area pair in the zone map, busiest first."""
    report = routes.popular_routes(*read_zoned_trips(spark, data_dir))
    return publish_report(report, data_dir, output_dir, "popular_routes")


def popular_fitted_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and geocode zones, write trip counts per area pair and return counts per zone pair."""
    trips = read_trips(spark, data_dir)
    zones = fit_zone_map(trips, read_table(spark, data_dir, "places"))
    zone_pair_counts = materialise(routes.zone_pair_traffic(zones.assign(trips), zones))
    report = routes.popular_routes(
        zone_pair_counts.select(*ZONE_PAIR_KEYS, "trips"), zones
    )
    write_report_csv(
        report, get_result_folder(spark, data_dir, output_dir, "popular_fitted_routes")
    )
    return zone_pair_counts


def route_stats_by_weekday(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report mean duration, distance, fare and cost by route and weekday."""
    report = routes.route_stats(*read_zoned_trips(spark, data_dir), "dow", "day_name")
    return publish_report(report, data_dir, output_dir, "route_stats_by_weekday")


def route_stats_by_hour(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report mean duration, distance, fare and cost by route and pickup hour."""
    report = routes.route_stats(*read_zoned_trips(spark, data_dir), "pickup_hour")
    return publish_report(report, data_dir, output_dir, "route_stats_by_hour")


def refresh_daily_route_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new monthly deliveries into the stored aggregates per day and zone pair."""
    stats = DailyRouteStats(
        spark, get_state_folder(spark, output_dir, "refresh_daily_route_stats")
    )
    stats.refresh(read_table(spark, data_dir, "trips"), read_zone_map(spark, data_dir))
    return stats.read()


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three destinations per pickup area, with their share of its trips."""
    return routes.top_destinations(*read_zoned_trips(spark, data_dir))


def best_hour_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours with the shortest and longest mean duration for each route."""
    return routes.best_hour_by_route(*read_zoned_trips(spark, data_dir))


def monthly_route_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by monthly trip count and include each route's rank in the previous month."""
    return routes.monthly_route_ranks(*read_zoned_trips(spark, data_dir))


def airport_trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise airport trip count, duration and cost by direction and pickup hour."""
    return routes.airport_trips_by_hour(*read_zoned_trips(spark, data_dir))


def area_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrivals minus departures per area and hour to find cab surpluses and shortages."""
    return routes.area_net_flow(*read_zoned_trips(spark, data_dir))


def route_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metered and straight-line miles per zone pair to identify detours."""
    zoned_trips, _ = read_zoned_trips(spark, data_dir)
    return routes.route_detours(zoned_trips)


def slow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trips that exceed twice the median duration for their zone pair and hour."""
    zoned_trips, _ = read_zoned_trips(spark, data_dir)
    return routes.slow_trips(zoned_trips)


def approx_route_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper-tail duration quantiles per zone pair and hour."""
    zoned_trips, _ = read_zoned_trips(spark, data_dir)
    return routes.duration_quantiles(zoned_trips)
