"""Reports on travel between zones and between named areas.

A route is a directed pair of area names; zones that share a name are combined. Reports
pre-aggregate trips by zone ID, so names are looked up per group rather than per trip, and a
high-volume route contributes only one row per task to the shuffle.

``zoned_df`` holds trips or totals with the two zone columns added by :meth:`ZoneMap.assign`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.clock import format_month_index, month_index
from ridegrid.functions.numbers import fraction_sort_key, is_positive_finite
from ridegrid.operators.features import add_great_circle_miles
from ridegrid.operators.joins import lookup_join
from ridegrid.operators.quantiles import quantile, sort_into_slices, with_positions
from ridegrid.operators.totals import means, roll_up
from ridegrid.operators.zoning import ZONE_PAIR_KEYS, ZoneMap
from ridegrid.settings import AIRPORT_ZIP

ROUTE_KEYS = ("pickup_area", "dropoff_area")

_PEER_GROUP_KEYS = (*ZONE_PAIR_KEYS, "pickup_hour")
# Unnamed zones may be different places, so a trip between them counts as a route.
_IS_ROUTE = "nvl(pickup_area != dropoff_area, true)"


def exclude_same_area(df: DataFrame) -> DataFrame:
    """Drop rows that start and end in the same named area."""
    return df.filter(_IS_ROUTE)


def route_totals(zoned_df: DataFrame, zone_map: ZoneMap, *keys: str) -> DataFrame:
    """Aggregate totals by route and ``keys``."""
    labelled_df = zone_map.label(roll_up(zoned_df, *ZONE_PAIR_KEYS, *keys))
    return roll_up(exclude_same_area(labelled_df), *ROUTE_KEYS, *keys)


def popular_routes(zoned_df: DataFrame, zone_map: ZoneMap) -> DataFrame:
    """Return the trip count per route, busiest first."""
    return (
        route_totals(zoned_df, zone_map)
        .select(*ROUTE_KEYS, "trips")
        .orderBy(F.desc("trips"), *ROUTE_KEYS)
    )


def route_stats(zoned_df: DataFrame, zone_map: ZoneMap, *keys: str) -> DataFrame:
    """Return mean duration, distance, fare and cost, grouped and sorted by route and ``keys``."""
    return (
        route_totals(zoned_df, zone_map, *keys)
        .select(*ROUTE_KEYS, *keys, *means("duration", "distance", "fare", "cost"))
        .orderBy(*ROUTE_KEYS, *keys)
    )


def zone_pair_traffic(zoned_df: DataFrame, zone_map: ZoneMap) -> DataFrame:
    """Return the trip count per zone pair, along with the total for the pair's route."""
    route_trips = f"sum(trips) OVER (PARTITION BY {', '.join(ROUTE_KEYS)})"
    return zone_map.label(roll_up(zoned_df, *ZONE_PAIR_KEYS)).selectExpr(
        *ZONE_PAIR_KEYS,
        "pickup_centre_lon",
        "pickup_centre_lat",
        "dropoff_centre_lon",
        "dropoff_centre_lat",
        *ROUTE_KEYS,
        "trips",
        f"if({_IS_ROUTE}, {route_trips}, NULL) AS route_trips",
    )


def top_destinations(
    zoned_df: DataFrame, zone_map: ZoneMap, top_n: int = 3
) -> DataFrame:
    """Return the busiest routes from each area, with their share of trips on all its routes."""
    origin_window = Window.partitionBy("pickup_area")
    rank_window = origin_window.orderBy(
        F.desc("trips"), F.asc_nulls_last("dropoff_area")
    )
    return (
        route_totals(zoned_df, zone_map)
        .select(
            "pickup_area",
            F.row_number().over(rank_window).alias("route_rank"),
            "dropoff_area",
            "trips",
            (F.col("trips") / F.sum("trips").over(origin_window)).alias("trip_share"),
        )
        .filter(f"route_rank <= {top_n}")
    )


def best_hour_by_route(zoned_df: DataFrame, zone_map: ZoneMap) -> DataFrame:
    """Return each route's fastest and slowest pickup hour, by mean positive duration."""
    hourly_df = route_totals(
        zoned_df.filter("duration_s > 0"), zone_map, "pickup_hour"
    ).select(
        *ROUTE_KEYS,
        "pickup_hour",
        "trips",
        fraction_sort_key("duration_sum", "trips").alias("exact_mean"),
        *means("duration"),
    )
    fastest_key = "struct(exact_mean, pickup_hour)"
    slowest_key = "struct(exact_mean, -pickup_hour)"
    return hourly_df.groupBy(*ROUTE_KEYS).agg(
        F.expr("sum(trips) AS trips"),
        F.expr(f"min_by(pickup_hour, {fastest_key}) AS best_hour"),
        F.expr(f"min_by(avg_duration_min, {fastest_key}) AS best_min"),
        F.expr(f"max_by(pickup_hour, {slowest_key}) AS worst_hour"),
        F.expr(f"max_by(avg_duration_min, {slowest_key}) AS worst_min"),
    )


def monthly_route_ranks(zoned_df: DataFrame, zone_map: ZoneMap) -> DataFrame:
    """Rank routes by trip count per month, including their rank in the previous calendar month."""
    dated_df = zoned_df.filter("pickup_date IS NOT NULL").withColumn(
        "month", month_index("pickup_date")
    )
    previous_month_window = (
        Window.partitionBy(*ROUTE_KEYS).orderBy("month").rangeBetween(-1, -1)
    )
    return (
        route_totals(dated_df, zone_map, "month")
        .withColumn(
            "route_rank", F.expr("rank() OVER (PARTITION BY month ORDER BY trips DESC)")
        )
        .select(
            format_month_index("month").alias("pickup_month"),
            *ROUTE_KEYS,
            "trips",
            "route_rank",
            F.max("route_rank").over(previous_month_window).alias("previous_rank"),
        )
    )


def airport_trips_by_hour(
    zoned_df: DataFrame, zone_map: ZoneMap, airport_zip: str = AIRPORT_ZIP
) -> DataFrame:
    """Return hourly trip count, mean duration and mean cost from, to and within the airport."""
    from_airport = F.col("pickup_zip") == airport_zip
    to_airport = F.col("dropoff_zip") == airport_zip
    direction = (
        F.when(from_airport & to_airport, "within")
        .when(from_airport, "from")
        .when(to_airport, "to")
    )
    airport_df = zone_map.label(roll_up(zoned_df, *_PEER_GROUP_KEYS)).filter(
        from_airport | to_airport
    )
    return roll_up(airport_df, direction.alias("direction"), "pickup_hour").select(
        "direction", "pickup_hour", "trips", *means("duration", "cost")
    )


def area_net_flow(zoned_df: DataFrame, zone_map: ZoneMap) -> DataFrame:
    """Return arrivals (by dropoff hour) minus departures (by pickup hour) per area and hour."""
    flows_df = roll_up(
        zoned_df, *_PEER_GROUP_KEYS, F.expr("hour(dropoff_datetime) AS dropoff_hour")
    )
    stack_args = (
        "pickup_area, pickup_hour, trips, 0L, dropoff_area, dropoff_hour, 0L, trips"
    )
    return (
        zone_map.label(flows_df)
        .selectExpr(
            f"stack(2, {stack_args}) AS (area, hour_of_day, departures, arrivals)"
        )
        .filter("hour_of_day IS NOT NULL")
        .groupBy("area", "hour_of_day")
        .agg(
            F.expr("sum(departures) AS departures"),
            F.expr("sum(arrivals) AS arrivals"),
            F.expr("sum(arrivals) - sum(departures) AS net_flow"),
        )
    )


def route_detours(zoned_df: DataFrame, long_detour_ratio: float = 2.0) -> DataFrame:
    """Compare metered and great-circle miles per zone pair, for trips where both are positive."""
    endpoints_differ = F.expr(
        "pickup_longitude != dropoff_longitude OR pickup_latitude != dropoff_latitude"
    )
    return (
        add_great_circle_miles(
            zoned_df.filter(is_positive_finite("trip_distance") & endpoints_differ)
        )
        .groupBy(*ZONE_PAIR_KEYS)
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("sum(trip_distance) AS metered_miles"),
            F.expr("sum(great_circle_miles) AS direct_miles"),
            F.expr(
                "try_divide(sum(trip_distance), sum(great_circle_miles)) AS detour_ratio"
            ),
            F.expr(
                f"count_if(trip_distance > {long_detour_ratio}D * great_circle_miles) AS long_detours"
            ),
        )
    )


def slow_trips(zoned_df: DataFrame, factor: int = 2) -> DataFrame:
    """Return trips that took over ``factor`` times the exact median for their zone pair and hour.

    Medians are computed from counts per duration and joined back, so trips are scanned twice but
    are neither sorted nor shuffled.
    """
    # A struct join key also matches rows with a null zone.
    keyed_df = zoned_df.filter("duration_s > 0").withColumn(
        "peers", F.struct(*_PEER_GROUP_KEYS)
    )
    counts_df = keyed_df.groupBy(*_PEER_GROUP_KEYS, F.expr("duration_s AS value")).agg(
        F.expr("count(*) AS n")
    )
    medians_df = (
        with_positions(sort_into_slices(counts_df, _PEER_GROUP_KEYS), _PEER_GROUP_KEYS)
        .groupBy(*_PEER_GROUP_KEYS)
        .agg(quantile(0.5).alias("usual_s"))
        .select(F.struct(*_PEER_GROUP_KEYS).alias("peers"), "usual_s")
    )
    return (
        lookup_join(keyed_df, medians_df, ["peers"], "inner")
        .filter(f"duration_s > {factor} * usual_s")
        .selectExpr(
            "trip_id", *_PEER_GROUP_KEYS, "duration_min", "usual_s / 60 AS usual_min"
        )
    )


def duration_quantiles(zoned_df: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Return the approximate median and 90th percentile duration per zone pair and hour."""
    percentiles_expr = (
        f"percentile_approx(duration_s, array(0.5, 0.9), {round(1 / rank_error)})"
    )
    return (
        zoned_df.filter("pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL")
        .groupBy(*_PEER_GROUP_KEYS)
        .agg(
            F.expr("count(*) AS trips"),
            F.expr(f"{percentiles_expr}[0] / 60 AS p50_min"),
            F.expr(f"{percentiles_expr}[1] / 60 AS p90_min"),
        )
    )
