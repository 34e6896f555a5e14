"""Reverse geocoding using a gazetteer of places or stored geocoder responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.address import (
    ADDRESS_FIELDS,
    normalize_postcode,
    parse_address_json,
    coalesce_area_name,
)
from ridegrid.functions.grid import (
    CELL_COLUMNS,
    cell_coordinates,
    cell_id,
    cell_column_names,
    grid_to_degrees,
    degrees_to_grid,
)
from ridegrid.functions.planning import computed_once
from ridegrid.operators.cells import count_cells, count_trip_ends_by_cell
from ridegrid.operators.nearest import find_nearest_sites
from ridegrid.operators.totals import means, roll_up
from ridegrid.operators.zoning import override_area_by_zip
from ridegrid.settings import PICKUP, TRIP_ENDS
from ridegrid.workspace import materialise


def reverse_geocode(
    points: DataFrame, places: DataFrame, max_miles: float | None = None
) -> DataFrame:
    """Add ``place_id``, ``miles``, ``area`` and ``zip`` of the place nearest each ``lon``, ``lat``.

    All four are null if no place is within range. ``points`` is read more than once.
    """
    sites = _with_area_and_zip(places).withColumnRenamed("place_id", "site_id")
    nearest_sites = find_nearest_sites(
        points, sites, max_distance=max_miles, carry=["area", "zip"]
    )
    nearest_places = nearest_sites.withColumnsRenamed(
        {"site_id": "place_id", "distance": "miles"}
    )
    return points.join(nearest_places, ["lon", "lat"], "left")


def name_centres(centres: DataFrame, places: DataFrame) -> DataFrame:
    """Apply :func:`reverse_geocode` to zone centres, looking each one up by its grid cell."""
    snapped = (
        centres.withColumns({"x": degrees_to_grid("lon"), "y": degrees_to_grid("lat")})
        .withColumnsRenamed({"lon": "centre_lon", "lat": "centre_lat"})
        .drop("area", "zip")
    )
    return (
        reverse_geocode(_with_position(snapped), places)
        .drop("lon", "lat", *CELL_COLUMNS)
        .withColumnsRenamed({"centre_lon": "lon", "centre_lat": "lat"})
    )


def flag_first_zone_per_area(zones: DataFrame) -> DataFrame:
    """Add ``first_of_area``: true for one zone per area, preferring pickup, then the lowest ID."""
    area_window = Window.partitionBy("area").orderBy(
        F.col("trip_end") != PICKUP, "zone_id"
    )
    return zones.withColumn("first_of_area", F.row_number().over(area_window) == 1)


def dedupe_zones_by_area(zones: DataFrame) -> DataFrame:
    """Keep the first zone per area, treating null areas as one group. Pickup zones sort first."""
    deduped = (
        flag_first_zone_per_area(zones).filter("first_of_area").select(zones.columns)
    )
    return deduped.orderBy(F.col("trip_end") != PICKUP, "zone_id")


def geocode_cells(
    trips: DataFrame, places: DataFrame, max_miles: float | None = None
) -> DataFrame:
    """Apply :func:`reverse_geocode` to every cell ``(x, y)`` that has a pickup or a dropoff."""
    return reverse_geocode(
        _with_position(materialise(count_trip_ends_by_cell(trips))), places, max_miles
    )


def zip_flow_matrix(
    totals: DataFrame, places: DataFrame, busy_cells: int = 1_000_000
) -> DataFrame:
    """Return trip counts and mean cost between ZIP codes, geocoding each trip end by its cell.

    The cell lookup can be too large to broadcast, but nearly all trips use a few hot cells. A cell
    is hot if it has at least ``1 / busy_cells`` of all trip ends, so there are at most
    ``busy_cells`` of them. Hot cells are broadcast-joined during the scan, and the rest are joined
    after aggregation.
    """
    geocoded_cells = geocode_cells(totals, places)
    zip_lookup = materialise(
        geocoded_cells.select(cell_id().alias("cell"), "zip", "trip_ends")
    )
    (total_trip_ends,) = zip_lookup.selectExpr("nvl(sum(trip_ends), 0)").collect()[0]
    is_hot_cell = F.col("trip_ends") >= total_trip_ends / busy_cells

    def resolve_zip(df: DataFrame, end: str, lookup: DataFrame) -> DataFrame:
        """Set a trip end's ZIP from ``lookup`` and null out its cell ID where there is a match."""
        updates = {
            f"{end}_zip": F.col("zip"),
            f"{end}_cell": F.expr(f"nullif({end}_cell, cell)"),
        }
        joined = df.join(lookup, F.expr(f"{end}_cell = cell"), "left")
        return joined.withColumns(updates).drop(*lookup.columns)

    cell_id_cols = {
        f"{end}_cell": cell_id(*cell_column_names(end)) for end in TRIP_ENDS
    }
    zip_cols = [f"{end}_zip" for end in TRIP_ENDS]
    flows = totals.withColumns(cell_id_cols)
    for end in TRIP_ENDS:
        flows = resolve_zip(flows, end, F.broadcast(zip_lookup.filter(is_hot_cell)))
    flows = materialise(roll_up(flows, *cell_id_cols, *zip_cols))
    # Resolved ends have a null cell ID. They bypass the shuffle to avoid skew on the null key.
    for end in TRIP_ENDS:
        cold_flows = resolve_zip(
            flows.filter(f"{end}_cell IS NOT NULL"),
            end,
            zip_lookup.filter(~is_hot_cell),
        )
        flows = flows.filter(f"{end}_cell IS NULL").unionByName(cold_flows)
    return roll_up(flows, *zip_cols).select(*zip_cols, "trips", *means("cost"))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each response body with ``has_address``, the address fields, ``area`` and ``zip``."""
    parsed = computed_once(
        responses.withColumn("address", parse_address_json("body")), "address"
    )
    return _with_area_and_zip(
        parsed.selectExpr(
            "* EXCEPT (body, address)",
            "address IS NOT NULL AS has_address",
            "address.*",
        )
    )


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate to one parsed row per geocoder call, parsing first to reduce shuffle size."""
    columns = ["response_id", "has_address", *ADDRESS_FIELDS, "area", "zip"]
    return parse_responses(responses).select(columns).distinct()


def extract_valid_addresses(responses: DataFrame) -> DataFrame:
    """Return ``(lon, lat, response_id, requested_at, area, zip)`` for responses with an address."""
    return (
        parse_responses(responses.filter("lon IS NOT NULL AND lat IS NOT NULL"))
        .filter("has_address")
        .select("lon", "lat", "response_id", "requested_at", "area", "zip")
    )


def get_latest_address_per_point(addresses: DataFrame) -> DataFrame:
    """Return the latest address for each point.

    A null ``requested_at`` sorts as oldest, and ties go to the highest ``response_id``. Using an
    aggregate instead of a window lets frequently requested points be reduced before the shuffle.
    """
    return (
        addresses.groupBy("lon", "lat")
        .agg(F.expr("max(struct(requested_at, response_id, area, zip)) AS newest"))
        .select("lon", "lat", "newest.*")
        .select(addresses.columns)
    )


def geocode_backlog(trips: DataFrame, responses: DataFrame) -> DataFrame:
    """Return cells that have trips but no successful geocoder response, busiest first."""
    request_stats = (
        parse_responses(responses.filter("lon IS NOT NULL AND lat IS NOT NULL"))
        .groupBy(degrees_to_grid("lon").alias("x"), degrees_to_grid("lat").alias("y"))
        .agg(
            F.expr("any(has_address) AS answered"),
            F.expr("count(DISTINCT response_id) AS calls"),
        )
    )
    return (
        count_trip_ends_by_cell(trips)
        .join(request_stats, list(CELL_COLUMNS), "left")
        .filter("answered IS NOT TRUE")
        .select(
            *cell_coordinates(), "trip_ends", F.expr("nvl(calls, 0) AS failed_calls")
        )
        .orderBy(F.desc("trip_ends"), "cell_lon", "cell_lat")
    )


def geocoded_area_demand(trips: DataFrame, responses: DataFrame) -> DataFrame:
    """Count pickups per area, using the latest address for each cell's exact coordinates."""
    latest_addresses = get_latest_address_per_point(extract_valid_addresses(responses))
    return (
        _with_position(count_cells(trips, [PICKUP]))
        .join(latest_addresses, ["lon", "lat"], "left")
        .withColumn("area", override_area_by_zip())
        .groupBy(F.expr("response_id IS NOT NULL AS geocoded"), "area")
        .agg(F.expr("sum(trips) AS trips"))
    )


def _with_area_and_zip(addresses: DataFrame) -> DataFrame:
    return addresses.withColumns(
        {"area": coalesce_area_name(), "zip": normalize_postcode()}
    )


def _with_position(cells: DataFrame) -> DataFrame:
    return cells.withColumns({"lon": grid_to_degrees("x"), "lat": grid_to_degrees("y")})
