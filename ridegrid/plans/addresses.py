"""Reverse geocoding jobs that use the gazetteer or logged geocoder responses."""

from pyspark.sql import DataFrame, SparkSession

from ridegrid.functions.grid import cell_coordinates
from ridegrid.operators import geocoding
from ridegrid.operators.upkeep import GeocodeCache
from ridegrid.plans.steps import read_trips
from ridegrid.sources.tables import read_table
from ridegrid.workspace import get_state_folder

_PLACE_COLUMNS = ("place_id", "miles", "area", "zip")


def reverse_geocode_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each zone centre to its nearest place and flag the first zone per area."""
    centres, places = (
        read_table(spark, data_dir, name) for name in ("zone_map", "places")
    )
    geocoded_centres = geocoding.flag_first_zone_per_area(
        geocoding.name_centres(centres, places)
    )
    return geocoded_centres.select(
        "trip_end", "zone_id", *_PLACE_COLUMNS, "first_of_area"
    )


def reverse_geocode_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse geocode each pickup or dropoff cell to the nearest place within one mile."""
    places = read_table(spark, data_dir, "places")
    geocoded_cells = geocoding.geocode_cells(
        read_trips(spark, data_dir), places, max_miles=1.0
    )
    return geocoded_cells.select(*cell_coordinates(), *_PLACE_COLUMNS)


def zip_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count and mean cost per geocoded pickup and dropoff ZIP code pair."""
    places = read_table(spark, data_dir, "places")
    return geocoding.zip_flow_matrix(read_trips(spark, data_dir), places)


def parse_geocode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logged geocoder responses into address fields, an area name and a ZIP code."""
    return geocoding.dedupe_responses(_read_geocode_responses(spark, data_dir))


def geocode_cache_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert logged responses into the cache by batch, keeping the latest address per point."""
    cache = GeocodeCache(
        spark, get_state_folder(spark, output_dir, "geocode_cache_upsert")
    )
    cache.backfill(_read_geocode_responses(spark, data_dir))
    return cache.read()


def geocode_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells without a usable geocoder response, prioritised by trip volume."""
    return geocoding.geocode_backlog(
        read_trips(spark, data_dir), _read_geocode_responses(spark, data_dir)
    )


def geocoded_area_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per area, using the latest geocoder response for each cell."""
    return geocoding.geocoded_area_demand(
        read_trips(spark, data_dir), _read_geocode_responses(spark, data_dir)
    )


def _read_geocode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geocode_responses")
