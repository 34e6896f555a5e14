"""Jobs that fit zones to trips, or evaluate and refine an existing zone map."""

from pyspark.sql import DataFrame, SparkSession

from ridegrid.operators import zone_fitting, zone_scores
from ridegrid.operators.cells import count_cells
from ridegrid.operators.geocoding import dedupe_zones_by_area
from ridegrid.plans.steps import publish_report, read_trips, read_zone_map
from ridegrid.sources.outputs import write_table
from ridegrid.sources.tables import read_table
from ridegrid.workspace import get_result_folder


def fit_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the trips' cells into 12 pickup zones and 12 dropoff zones."""
    return zone_fitting.fit_zones(read_trips(spark, data_dir))


def fitted_zone_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and geocode zones, then write the full zone map so downstream jobs can skip refitting."""
    places = read_table(spark, data_dir, "places")
    fitted_zones = zone_fitting.fit_zone_map(read_trips(spark, data_dir), places).zones
    result_dir = get_result_folder(spark, data_dir, output_dir, "fitted_zone_map")
    return write_table(fitted_zones.hint("rebalance"), f"{result_dir}/zone_map.parquet")


def zone_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit zones, reverse geocode their centres and report the zones deduplicated by area."""
    places = read_table(spark, data_dir, "places")
    zone_map = zone_fitting.fit_zone_map(read_trips(spark, data_dir), places)
    return publish_report(
        dedupe_zones_by_area(zone_map.zones), data_dir, output_dir, "zone_list"
    )


def zone_cost_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clustering cost for a range of zone counts to help choose the number of zones."""
    return zone_fitting.zone_cost_sweep(read_trips(spark, data_dir))


def zone_fit_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit pickup zones from five initialisations to find the best fit and assess its stability."""
    return zone_fitting.zone_fit_restarts(read_trips(spark, data_dir))


def zones_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit pickup zones for each six-hour daypart to show how demand shifts during the day."""
    return zone_fitting.zones_by_daypart(read_trips(spark, data_dir))


def trip_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 12 main travel corridors by jointly clustering pickup and dropoff locations."""
    return zone_fitting.trip_corridors(read_trips(spark, data_dir))


def refine_zone_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the manually defined zone centres to the trips, preserving zone IDs."""
    return zone_fitting.refine_zone_map(
        read_trips(spark, data_dir), read_zone_map(spark, data_dir)
    )


def zones_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise trip volume and spatial extent for each zone that has trips."""
    cell_counts = count_cells(read_trips(spark, data_dir))
    return zone_scores.zones_in_use(cell_counts, read_zone_map(spark, data_dir))


def zone_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's silhouette score, a measure of cluster cohesion and separation."""
    cell_counts = count_cells(read_trips(spark, data_dir))
    return zone_scores.zone_silhouette(cell_counts, read_zone_map(spark, data_dir))
