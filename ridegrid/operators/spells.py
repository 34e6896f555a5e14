"""Sessionize pickups into spells: closely spaced pickups in one cell, as at a taxi stand.

A spell is built from runs ``(x, y, first_pickup, last_pickup, trips)``. Merging runs produces runs
and is order-independent, so late-arriving trips can be merged into stored runs.

To avoid sorting all trips of a busy cell in one task, trips are pre-aggregated into time slots the
length of the allowed gap, within which a spell cannot break. Slots are merged within each month,
and only runs near a month boundary are merged across months.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.clock import month_index, slot_index
from ridegrid.functions.grid import CELL_COLUMNS, cell_coordinates

GAP_MINUTES = 10
RUN_SCHEMA = (
    "x INT, y INT, first_pickup TIMESTAMP_NTZ, last_pickup TIMESTAMP_NTZ, trips BIGINT"
)


def run_month() -> Column:
    """Return the month index of a run's first pickup."""
    return month_index("first_pickup")


def build_pickup_runs(trips: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Aggregate pickups into one run per cell and time slot. Runs never cross midnight."""
    return (
        trips.filter("pickup_datetime IS NOT NULL")
        .groupBy(
            F.expr("pickup_x AS x"),
            F.expr("pickup_y AS y"),
            "pickup_date",
            slot_index("pickup_datetime", gap_minutes).alias("slot"),
        )
        .agg(
            F.expr("min(pickup_datetime) AS first_pickup"),
            F.expr("max(pickup_datetime) AS last_pickup"),
            F.expr("count(*) AS trips"),
        )
        .drop("pickup_date", "slot")
    )


def merge_runs_within_months(
    runs: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Merge runs in the same cell and month that overlap or are at most ``gap_minutes`` apart."""
    monthly_runs = runs.withColumn("month", run_month())
    return _chain(monthly_runs, ["month", *CELL_COLUMNS], gap_minutes).drop("month")


def finalize_spells(
    monthly_runs: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Merge runs across month boundaries and return the spells with at least two trips.

    ``monthly_runs`` is the output of :func:`merge_runs_within_months`.
    """
    gap = f"INTERVAL {gap_minutes} MINUTES"
    # The cheap midnight check short-circuits the month check for nearly all runs.
    near_midnight = F.expr(
        f"floor((unix_timestamp(first_pickup) - {gap_minutes * 60 + 1}) / 86400)"
        f" != floor((unix_timestamp(last_pickup) + {gap_minutes * 60}) / 86400)"
    )
    months_differ = month_index(f"first_pickup - {gap}") != month_index(
        f"last_pickup + {gap}"
    )
    near_month_boundary = near_midnight & months_differ
    return (
        monthly_runs.filter(~near_month_boundary)
        .unionByName(
            _chain(
                monthly_runs.filter(near_month_boundary),
                list(CELL_COLUMNS),
                gap_minutes,
            )
        )
        .filter("trips >= 2")
        .select(*cell_coordinates(), "first_pickup", "last_pickup", "trips")
    )


def _chain(runs: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    # Spark sorts fastest when the leading sort key has high cardinality.
    runs = runs.withColumn("key_hash", F.xxhash64(*keys))
    window = Window.partitionBy("key_hash", *keys).orderBy("first_pickup")
    previous_end = F.max("last_pickup").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = F.col("first_pickup") <= previous_end + F.expr(
        f"INTERVAL {gap_minutes} MINUTES"
    )
    return (
        runs.withColumn(
            "opening", F.when(within_gap, None).otherwise(F.col("first_pickup"))
        )
        .withColumn("first_pickup", F.max("opening").over(window))
        .groupBy("key_hash", *keys, "first_pickup")
        .agg(F.expr("max(last_pickup) AS last_pickup"), F.expr("sum(trips) AS trips"))
        .drop("key_hash")
    )
