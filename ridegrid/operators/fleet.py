"""Fleet utilisation reports: wait time between fares and ride-pooling potential."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.clock import slot_index, epoch_seconds
from ridegrid.functions.grid import cell_column_names
from ridegrid.operators.cells import CELL_PAIR
from ridegrid.operators.features import has_plausible_duration
from ridegrid.operators.quality import first_copies
from ridegrid.operators.zoning import ZoneMap
from ridegrid.settings import DROPOFF, MAX_PLAUSIBLE_PASSENGERS


def next_fare_wait(
    trips: DataFrame, zones: ZoneMap, max_wait_minutes: int = 60
) -> DataFrame:
    """Report how often and how soon a pickup follows in the same cell, per dropoff zone and hour.

    ``followed`` counts the dropoffs with a later pickup within ``max_wait_minutes``, and
    ``avg_wait_min`` is their mean wait. Times have one-second resolution, and only trips with a
    plausible duration are included.

    The as-of join uses a window instead of generating row pairs. Events are aggregated per cell
    and second, then partitioned into time buckets of at least a day that also include the first
    pickups of the next bucket. This limits skew: even the busiest cell has little more than one
    row per second of a day in each window partition.
    """
    max_wait_seconds = max_wait_minutes * 60
    cell_cols = cell_column_names(DROPOFF)
    events = (
        trips.filter(has_plausible_duration())
        .withColumn("start", epoch_seconds("pickup_datetime"))
        .selectExpr(
            "stack(2, pickup_x, pickup_y, start, true, dropoff_x, dropoff_y, start + duration_s,"
            f" false) AS ({', '.join(cell_cols)}, moment, is_pickup)"
        )
        .groupBy(*cell_cols, "moment")
        .agg(
            F.expr("any(is_pickup) AS has_pickup"),
            F.expr("count_if(NOT is_pickup) AS dropoffs"),
        )
    )
    bucket_seconds = max(max_wait_seconds, 86_400)
    event_bucket_sql = f"floor(moment / {bucket_seconds})"
    first_bucket_sql = (
        f"floor((moment - if(has_pickup, {max_wait_seconds}, 0)) / {bucket_seconds})"
    )
    buckets = F.expr(f"explode(sequence({first_bucket_sql}, {event_bucket_sql}))")
    # Lead with a hash because Spark sorts fastest when the first key has high cardinality.
    lookahead_window = (
        Window.partitionBy(F.xxhash64(*cell_cols, "stretch"), *cell_cols, "stretch")
        .orderBy(F.desc("moment"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    waits = (
        events.withColumn("stretch", buckets)
        .withColumn(
            "next_pickup",
            F.min(F.expr("if(has_pickup, moment, NULL)")).over(lookahead_window),
        )
        .filter(f"dropoffs > 0 AND stretch = {event_bucket_sql}")
        .withColumn("wait", F.expr("next_pickup - moment"))
    )
    matched_count_sql = f"if(wait <= {max_wait_seconds}, dropoffs, 0)"
    return (
        zones.assign(waits, [DROPOFF])
        .groupBy(
            "dropoff_zone",
            F.expr("int(pmod(floor(moment / 3600), 24)) AS dropoff_hour"),
        )
        .agg(
            F.expr("sum(dropoffs) AS dropoffs"),
            F.expr(f"sum({matched_count_sql}) AS followed"),
            F.expr(
                f"try_divide(sum({matched_count_sql} * wait), sum({matched_count_sql}) * 60) AS avg_wait_min"
            ),
        )
    )


def pooling_potential(
    trips: DataFrame, slot_minutes: int = 10, block_size: int = 5, seats: int = 4
) -> DataFrame:
    """Count poolable trips and the cabs that pooling would save, per pickup hour.

    Trips are poolable if they start in the same time slot and share pickup and dropoff blocks of
    ``block_size`` by ``block_size`` cells. Each group needs one cab per ``seats`` passengers,
    capped at its original trip count. Trips are deduplicated first, and a missing or implausible
    passenger count defaults to one.
    """
    block_keys = [F.expr(f"floor({name} / {block_size})") for name in CELL_PAIR]
    passengers_sql = f"if(passenger_count BETWEEN 1 AND {MAX_PLAUSIBLE_PASSENGERS}, passenger_count, 1)"
    return (
        first_copies(trips.filter("pickup_datetime IS NOT NULL"))
        .groupBy(
            "pickup_hour", slot_index("pickup_datetime", slot_minutes), *block_keys
        )
        .agg(F.expr("count(*) AS trips"), F.expr(f"sum({passengers_sql}) AS riders"))
        .groupBy("pickup_hour")
        .agg(
            F.expr("sum(trips) AS trips"),
            F.expr("sum(if(trips > 1, trips, 0)) AS in_company"),
            F.expr(f"sum(greatest(trips - ceil(riders / {seats}), 0)) AS cabs_saved"),
        )
    )
