"""Reports on trip demand and traffic speed over time.

Trips are aggregated first, so calendar joins, windows and sorts run on data whose size depends on
the calendar and the zone map, not on the number of trips.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.clock import (
    date_label,
    dates_of_year,
    in_year,
    iso_weekday,
    ceil_slot_index,
    slot_start,
)
from ridegrid.operators.features import has_measurable_speed
from ridegrid.operators.totals import means, roll_up
from ridegrid.operators.zoning import ZoneMap
from ridegrid.settings import PICKUP, REPORTING_YEAR

# Bucket size for the running count of trips in progress. Bucketing avoids an unpartitioned window.
_INSTANTS_PER_BUCKET = 1024


def trips_by_weekday(totals: DataFrame) -> DataFrame:
    """Count trips per weekday."""
    return roll_up(totals, "dow").select("dow", "trips").orderBy("dow")


def trips_by_date(totals: DataFrame) -> DataFrame:
    """Count trips per pickup date, in date order."""
    daily = roll_up(totals, "pickup_date").orderBy("pickup_date")
    return daily.select(date_label("pickup_date").alias("date_label"), "trips")


def trips_by_hour(totals: DataFrame) -> DataFrame:
    """Count trips per hour of the day, busiest first."""
    hourly = roll_up(totals, "pickup_hour").select("pickup_hour", "trips")
    return hourly.orderBy(F.desc("trips"), "pickup_hour")


def mean_duration_by(totals: DataFrame, *keys: str) -> DataFrame:
    """Return the mean duration per key, longest first."""
    durations = roll_up(totals, *keys).select(*keys, *means("duration"))
    return durations.orderBy(F.desc_nulls_last("avg_duration_min"), *keys)


def average_week(trips: DataFrame, year: int = REPORTING_YEAR) -> DataFrame:
    """Return total, mean and peak trips per weekday and hour. Days without trips count as zero."""
    hours = _build_calendar(trips, year).withColumn(
        "pickup_hour", F.expr("explode(sequence(0, 23))")
    )
    return (
        _join_trip_counts(hours, trips, year)
        .groupBy(iso_weekday("pickup_date").alias("dow"), "pickup_hour")
        .agg(
            F.expr("sum(trips) AS trips"),
            F.expr("avg(trips) AS avg_trips"),
            F.expr("max(trips) AS peak_trips"),
        )
    )


def flag_anomalous_days(
    trips: DataFrame, year: int = REPORTING_YEAR, tolerance: float = 0.25
) -> DataFrame:
    """Label each day's trip count ``low``, ``usual`` or ``high`` relative to its weekday median."""
    demand_level = (
        F.when(F.col("trips") < F.col("usual_trips") * (1 - tolerance), "low")
        .when(F.col("trips") > F.col("usual_trips") * (1 + tolerance), "high")
        .otherwise("usual")
    )
    return (
        _join_trip_counts(_build_calendar(trips, year), trips, year)
        .selectExpr(
            "*", "median(trips) OVER (PARTITION BY weekday(pickup_date)) AS usual_trips"
        )
        .withColumn("verdict", demand_level)
    )


def daily_trend(
    trips: DataFrame, zones: ZoneMap, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return daily pickups per zone, with a seven-day rolling mean and week-over-week change."""
    zone_days = zones.zone_ids(PICKUP).withColumn(
        "pickup_date", F.explode(dates_of_year(year))
    )
    zone_window = Window.partitionBy("pickup_zone").orderBy("pickup_date")
    return _join_trip_counts(
        zone_days, zones.assign(trips, [PICKUP]), year
    ).withColumns(
        {
            "avg_7d": F.avg("trips").over(zone_window.rowsBetween(-6, 0)),
            "week_change": F.col("trips") - F.lag("trips", 7).over(zone_window),
        }
    )


def zone_time_cube(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Aggregate trips, passengers and revenue by pickup zone, weekday and hour, with subtotals."""
    dimensions = ["pickup_zone", "dow", "pickup_hour"]
    # The cube expands each input row into eight, so pre-aggregate to the finest grain first.
    pre_aggregated = (
        zones.assign(trips, [PICKUP])
        .groupBy(dimensions)
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("sum(passenger_count) AS passengers"),
            F.expr("sum(total_amount) AS takings"),
        )
    )
    measures = ["trips", "passengers", "takings"]
    return (
        pre_aggregated.cube(dimensions)
        .agg(
            F.expr("int(grouping_id()) AS rolled_up"),
            *(F.expr(f"sum({name}) AS {name}") for name in measures),
        )
        .select("rolled_up", *dimensions, *measures)
    )


def miles_per_hour() -> Column:
    """Aggregate ``mph`` as total miles over total hours, so that short trips don't dominate."""
    return F.expr("sum(trip_distance) / (sum(duration_s) / 3600) AS mph")


def speed_by_weekday_hour(trips: DataFrame) -> DataFrame:
    """Return the average speed per weekday and hour, and its slowdown relative to the fastest."""
    return (
        trips.filter(has_measurable_speed())
        .groupBy("dow", "pickup_hour")
        .agg(F.expr("count(*) AS trips"), miles_per_hour())
        .selectExpr("*", "try_divide(max(mph) OVER (), mph) AS slowdown")
    )


def trips_in_progress(trips: DataFrame, slot_minutes: int = 15) -> DataFrame:
    """Count concurrent trips and passengers at every multiple of ``slot_minutes``.

    This is a sweep line: each trip adds one at its first instant and subtracts one after its last,
    so a multi-day trip is no more expensive than a short one. A running sum of these deltas gives
    the concurrent counts.
    """
    bucket_size = _INSTANTS_PER_BUCKET
    intervals = (
        trips.filter("pickup_datetime < dropoff_datetime")
        .groupBy(
            ceil_slot_index("pickup_datetime", slot_minutes).alias("opens"),
            ceil_slot_index("dropoff_datetime", slot_minutes).alias("closes"),
        )
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("sum(nvl(passenger_count, 0)) AS passengers"),
        )
    )
    deltas = (
        intervals.withColumn(
            "stretch",
            F.expr(
                f"explode(sequence(floor(opens / {bucket_size}), floor(closes / {bucket_size})))"
            ),
        )
        .selectExpr(
            "stretch",
            f"stack(2, greatest(opens, stretch * {bucket_size}), trips, passengers,"
            f" least(closes, (stretch + 1) * {bucket_size}), -trips, -passengers)"
            " AS (instant, trips, passengers)",
        )
        .groupBy("stretch", "instant")
        .agg(F.expr("sum(trips) AS trips"), F.expr("sum(passengers) AS passengers"))
    )
    window_sql = "OVER (PARTITION BY stretch ORDER BY instant)"
    return (
        deltas.selectExpr(
            "instant",
            f"lead(instant) {window_sql} AS next_change",
            f"sum(trips) {window_sql} AS trips",
            f"sum(passengers) {window_sql} AS passengers",
        )
        .filter("trips > 0")
        .withColumn("instant", F.expr("explode(sequence(instant, next_change - 1))"))
        .select(
            slot_start("instant", slot_minutes).alias("at_time"), "trips", "passengers"
        )
    )


def _build_calendar(trips: DataFrame, year: int) -> DataFrame:
    one_row = trips.sparkSession.range(1, numPartitions=1)
    return one_row.select(F.explode(dates_of_year(year)).alias("pickup_date"))


def _join_trip_counts(calendar: DataFrame, trips: DataFrame, year: int) -> DataFrame:
    """Left-join the year's trip counts to ``calendar`` on all its columns, defaulting to zero."""
    join_keys = calendar.columns
    counts = trips.filter(in_year("pickup_datetime", year)).groupBy(join_keys).count()
    return calendar.join(counts, join_keys, "left").selectExpr(
        *join_keys, "nvl(count, 0) AS trips"
    )
