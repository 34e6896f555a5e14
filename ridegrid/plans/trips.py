"""Jobs that return one row per clean trip without shuffling the trips."""

from pyspark.sql import DataFrame, SparkSession

from ridegrid.functions.clock import date_label
from ridegrid.operators.cleaning import filter_bounds, select_analysis_columns
from ridegrid.operators.curation import (
    IMPUTATION_COLUMNS,
    impute_invalid_values,
    with_rejection_reason,
)
from ridegrid.operators.features import (
    add_elapsed_time,
    add_great_circle_miles,
    prepare_trips,
)
from ridegrid.operators.quality import (
    find_suspect_records,
    first_copies,
    first_ids,
    with_ride_hash,
)
from ridegrid.operators.zone_fitting import fit_zone_map
from ridegrid.plans.steps import read_trips, read_zone_map, read_zoned_trips
from ridegrid.settings import TRIP_ENDS
from ridegrid.sources.outputs import write_table
from ridegrid.sources.tables import read_table
from ridegrid.workspace import materialise, get_result_folder


def clean_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the analysis columns of trips with in-bounds coordinates as Parquet."""
    valid_trips = filter_bounds(read_table(spark, data_dir, "trips"))
    result_dir = get_result_folder(spark, data_dir, output_dir, "clean_trips")
    return write_table(select_analysis_columns(valid_trips, ["trip_id"]), result_dir)


def curate_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated clean trips, imputing invalid values from their route's typical values.

    Returns the ``trips`` table. All other records are written to ``set_aside`` with a rejection
    reason.
    """
    result_dir = get_result_folder(spark, data_dir, output_dir, "curate_trips")
    records = with_ride_hash(read_table(spark, data_dir, "trips"))
    zoned_trips = read_zone_map(spark, data_dir).assign(prepare_trips(records))

    # The only two input scans: a narrow projection of all clean trips, and a few full records.
    zoned_trips = materialise(zoned_trips.select("ride_hash", *IMPUTATION_COLUMNS))
    suspect_records = materialise(find_suspect_records(records, zoned_trips))

    # Filter first so an out-of-bounds record cannot displace a clean trip with the same hash.
    first_trip_ids = materialise(first_ids(filter_bounds(suspect_records)))
    classified_records = with_rejection_reason(suspect_records, first_trip_ids).drop(
        "ride_hash"
    )
    write_table(
        classified_records.filter("reason IS NOT NULL"), f"{result_dir}/set_aside"
    )
    return write_table(
        impute_invalid_values(first_copies(zoned_trips, first_trip_ids)),
        f"{result_dir}/trips",
    )


def trip_time_and_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's weekday, hour, date label, duration and cost excluding the tip."""
    return read_trips(spark, data_dir).select(
        "trip_id",
        "dow",
        "day_name",
        "pickup_hour",
        date_label("pickup_date").alias("date_label"),
        "duration_min",
        "cost",
    )


def clock_change_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trip's elapsed and wall-clock durations, which differ across DST changes."""
    return add_elapsed_time(read_trips(spark, data_dir)).selectExpr(
        "trip_id",
        "duration_min AS wall_min",
        "elapsed_min",
        "NOT duration_min <=> elapsed_min AS differs",
    )


def trip_great_circle_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's metered distance and pickup-to-dropoff great-circle distance in miles."""
    trips = add_great_circle_miles(read_trips(spark, data_dir))
    return trips.select("trip_id", "trip_distance", "great_circle_miles")


def label_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each pickup and dropoff with its zone, area and ZIP from the dataset's zone map."""
    zoned_trips, zones = read_zoned_trips(spark, data_dir)
    return zones.label(zoned_trips).select(
        "trip_id", *_prefix_with_trip_ends("zone", "area", "zip")
    )


def tag_trips_with_fitted_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and geocode zones, then label each pickup and dropoff with zone, centre, area and ZIP."""
    trips = read_trips(spark, data_dir)
    zones = fit_zone_map(trips, read_table(spark, data_dir, "places"))
    label_columns = _prefix_with_trip_ends(
        "zone", "centre_lon", "centre_lat", "area", "zip"
    )
    return zones.label(zones.assign(trips)).select("trip_id", *label_columns)


def _prefix_with_trip_ends(*names: str) -> list[str]:
    return [f"{end}_{name}" for end in TRIP_ENDS for name in names]
