"""Infer cab shifts by linking trips that the same cab could have driven.

A cab waits in the grid square of its dropoff, and pickups there are matched to cabs in FIFO order.
Every dropoff enqueues a cab regardless of how its pickup was matched, so squares are independent.

To limit skew, each square is split into time buckets (the ``stretch`` column, one day by default).
The queue always holds the most recent arrivals, so the only state carried between buckets is a
count, which each bucket offsets and clamps between two bounds. These transitions are composed
first, so that every bucket can then be matched independently.
"""

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridegrid.functions.clock import epoch_seconds
from ridegrid.functions.distance import great_circle_miles
from ridegrid.functions.grid import cell_id, degrees_to_grid
from ridegrid.operators.features import has_plausible_duration
from ridegrid.operators.graphs import connected_components
from ridegrid.sources.schemas import COORDINATE_COLUMNS
from ridegrid.workspace import stored

MAX_WAIT_MINUTES = 30
SQUARES_PER_DEGREE = 100

_MATCH_SCHEMA = """
    trip_id BIGINT, start BIGINT, lon DOUBLE, lat DOUBLE,
    previous_id BIGINT, free_since BIGINT, from_lon DOUBLE, from_lat DOUBLE
"""


def build_cab_shifts(
    trips: DataFrame,
    max_wait_minutes: int = MAX_WAIT_MINUTES,
    stretch_minutes: int = 1440,
) -> DataFrame:
    """Return each inferred cab's first and last trip, trip count, idle minutes and empty miles.

    A cab waits for up to ``max_wait_minutes``. An unmatched pickup starts a new shift. Times are
    compared in whole seconds, ties go to the lowest ``trip_id``, and only trips with a plausible
    duration are included. ``stretch_minutes`` sets the time bucket size and doesn't affect the
    result.
    """
    max_wait_s = max_wait_minutes * 60
    valid_df = trips.where(has_plausible_duration()).select(
        "trip_id",
        epoch_seconds("pickup_datetime").alias("start"),
        "duration_s",
        *COORDINATE_COLUMNS,
    )
    events = _build_trip_events(
        stored(valid_df, "rides"), max_wait_s, max(stretch_minutes * 60, max_wait_s)
    )
    matches = stored(
        _match_pickups_to_dropoffs(
            events, _count_carryover_cabs(events, max_wait_s), max_wait_s
        ),
        "handovers",
    )

    edges = matches.where("previous_id IS NOT NULL").selectExpr(
        "previous_id source", "trip_id target"
    )
    cabs = connected_components(edges, local_links=0).toDF("trip_id", "cab")
    empty_miles = F.sum(great_circle_miles("from_lon", "from_lat", "lon", "lat"))
    return (
        matches.join(cabs, "trip_id", "left")
        .groupBy(F.expr("nvl(cab, trip_id) AS cab"))
        .agg(
            F.expr("min_by(trip_id, start) AS first_trip_id"),
            F.expr("max_by(trip_id, start) AS last_trip_id"),
            F.expr("count(*) AS trips"),
            F.expr("nvl(sum(start - free_since), 0) / 60 AS idle_min"),
            F.coalesce(empty_miles, F.lit(0.0)).alias("empty_miles"),
        )
        .drop("cab")
    )


def _build_trip_events(
    trips: DataFrame, max_wait_s: int, bucket_size_s: int
) -> DataFrame:
    """Unpivot trips into pickup and dropoff events, keyed by grid square and time bucket.

    A dropoff is replicated into the next bucket if its cab could still be waiting there.
    """
    unpivot_expr = """stack(
        2,
        true, start, pickup_longitude, pickup_latitude,
        false, start + duration_s, dropoff_longitude, dropoff_latitude
    ) AS (is_pickup, moment, lon, lat)"""
    first_bucket = f"floor(moment / {bucket_size_s})"
    last_bucket = f"floor((moment + if(is_pickup, 0, {max_wait_s})) / {bucket_size_s})"
    return (
        trips.selectExpr("trip_id", unpivot_expr)
        .withColumns(
            {
                axis: degrees_to_grid(column, SQUARES_PER_DEGREE)
                for axis, column in (("x", "lon"), ("y", "lat"))
            }
        )
        .withColumns(
            {
                "square": cell_id(),
                "stretch": F.expr(f"explode(sequence({first_bucket}, {last_bucket}))"),
            }
        )
        .withColumn("is_earlier", F.expr(f"stretch > {first_bucket}"))
    )


def _count_carryover_cabs(events: DataFrame, max_wait_s: int) -> DataFrame:
    """Count the free cabs carried into each time bucket, as ``(square, stretch, carried)``."""
    wait_window = (
        f"PARTITION BY square, stretch ORDER BY moment RANGE {max_wait_s} PRECEDING"
    )
    prior_buckets_window = "PARTITION BY square ORDER BY stretch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    per_second_update = (
        "(free, s) -> greatest(least(free + s.arrivals, s.patient) - s.pickups, 0)"
    )
    per_bucket_update = "(free, s) -> least(greatest(free + s.shift, s.fewest), s.most)"
    return (
        events.groupBy("square", "stretch", "is_earlier", "moment")
        .agg(
            F.expr("count_if(NOT is_pickup) AS arrivals"),
            F.expr("count_if(is_pickup) AS pickups"),
        )
        .selectExpr("*", f"sum(arrivals) OVER ({wait_window}) AS patient")
        .where("NOT is_earlier")
        .groupBy("square", "stretch")
        .agg(
            F.expr("sum(arrivals - pickups) AS shift"),
            F.expr(
                "sort_array(collect_list(struct(moment, arrivals, pickups, patient))) AS seconds"
            ),
        )
        .selectExpr(
            "* EXCEPT (seconds)",
            f"aggregate(seconds, 0L, {per_second_update}) AS fewest",
            f"aggregate(seconds, {2**62}L, {per_second_update}) AS most",
        )
        .selectExpr(
            "*",
            f"collect_list(struct(shift, fewest, most)) OVER ({prior_buckets_window}) AS earlier",
        )
        .selectExpr(
            "square",
            "stretch",
            f"aggregate(earlier, 0L, {per_bucket_update}) AS carried",
        )
    )


def _match_pickups_to_dropoffs(
    events: DataFrame, carryover_df: DataFrame, max_wait_s: int
) -> DataFrame:
    """Match each pickup to the dropoff of the longest-waiting cab, if any.

    Only the queue of waiting cabs is kept in memory between batches.
    """
    schema = StructType.fromDDL(_MATCH_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, queue = None, deque()
        for batch in batches:
            matches = []
            for row in zip(*batch.to_pydict().values()):
                square, bucket, carryover_count, is_carryover, is_pickup, *event = row
                if current_key != (square, bucket):
                    current_key, queue = (square, bucket), deque()
                while queue and queue[0][1] < event[1] - max_wait_s:
                    queue.popleft()
                if is_pickup:
                    matches.append(
                        event + (queue.popleft() if queue else [None] * len(event))
                    )
                    continue
                queue.append(event)
                if is_carryover and len(queue) > carryover_count:
                    queue.popleft()
            if matches:
                yield pa.record_batch(
                    [list(column) for column in zip(*matches)], schema=arrow_schema
                )

    return (
        events.repartition("square", "stretch")
        .join(carryover_df, ["square", "stretch"])
        .sortWithinPartitions("square", "stretch", "moment", "is_pickup", "trip_id")
        .select(
            *"square stretch carried is_earlier is_pickup trip_id moment lon lat".split()
        )
        .mapInArrow(match_partition, schema)
    )
