"""Streaming aggregations: hourly demand per zone, route statistics and traffic speed.

Spark keeps one state row per group and emits the groups that a batch changed, regardless of their
age. These are upserted into the table. Partial aggregation runs before the shuffle, so hot keys
cost no more than other keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridegrid.functions.clock import slot_index, slot_start
from ridegrid.operators.demand import miles_per_hour
from ridegrid.operators.features import has_measurable_speed, prepare_trips
from ridegrid.operators.routes import ROUTE_KEYS, exclude_same_area
from ridegrid.operators.zoning import ZoneMap
from ridegrid.settings import PICKUP
from ridegrid.sources.merge_table import Progress
from ridegrid.streaming.live_table import LiveTable
from ridegrid.workspace import with_isolated_session

# Spark commits one state store per shuffle partition after every batch. The state here is small, so
# the thousands of partitions of a large cluster would only produce thousands of small files.
_STATE_STORES = 16
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class _StreamingAggregate(LiveTable):
    output_mode = "update"
    keys: Sequence[str]

    def start(self, raw_df: DataFrame, every: str | None = None) -> StreamingQuery:
        if int(raw_df.sparkSession.conf.get(_SHUFFLE_PARTITIONS)) > _STATE_STORES:
            raw_df = with_isolated_session(
                raw_df, {_SHUFFLE_PARTITIONS: str(_STATE_STORES)}
            )
        return super().start(raw_df, every)

    def commit(self, batch_df: DataFrame, progress: Progress) -> None:
        self.table.upsert(batch_df, self.keys, progress)


class HourlyZoneDemand(_StreamingAggregate):
    """Pickup and passenger counts per zone and clock hour."""

    keys = ("hour_start", "pickup_zone")

    def __init__(self, spark: SparkSession, folder: str, zones: ZoneMap):
        schema = "hour_start TIMESTAMP_NTZ, pickup_zone BIGINT, trips BIGINT, passengers BIGINT"
        super().__init__(spark, folder, schema, F.year("hour_start"))
        self._zones = zones

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        trips_df = prepare_trips(raw_df).filter("pickup_datetime IS NOT NULL")
        return (
            self._zones.assign(trips_df, [PICKUP])
            .groupBy(slot_index("pickup_datetime", 60).alias("slot"), "pickup_zone")
            .agg(
                F.expr("count(*) AS trips"),
                F.expr("sum(nvl(passenger_count, 0)) AS passengers"),
            )
            .withColumn("hour_start", slot_start("slot", 60))
            .drop("slot")
        )


class RouteStats(_StreamingAggregate):
    """Trip count, average cost and latest pickup time per route."""

    keys = ROUTE_KEYS

    def __init__(self, spark: SparkSession, folder: str, zones: ZoneMap):
        schema = """
            pickup_area STRING, dropoff_area STRING, trips BIGINT, avg_cost DOUBLE,
            last_pickup TIMESTAMP_NTZ
        """
        super().__init__(spark, folder, schema, F.lit(0))
        self._zones = zones

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        labelled_df = self._zones.label(self._zones.assign(prepare_trips(raw_df)))
        return (
            exclude_same_area(labelled_df)
            .groupBy(*ROUTE_KEYS)
            .agg(
                F.expr("count(*) AS trips"),
                F.expr("avg(cost) AS avg_cost"),
                F.expr("max(pickup_datetime) AS last_pickup"),
            )
        )


class SlidingWindowSpeed(_StreamingAggregate):
    """Average speed over one-hour windows of dropoff time, sliding every 15 minutes."""

    keys = ("window_start",)

    def __init__(self, spark: SparkSession, folder: str):
        schema = "window_start TIMESTAMP_NTZ, trips BIGINT, mph DOUBLE"
        super().__init__(spark, folder, schema, F.year("window_start"))

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return (
            prepare_trips(raw_df)
            .filter(has_measurable_speed())
            .groupBy(F.window("dropoff_datetime", "60 minutes", "15 minutes"))
            .agg(F.expr("count(*) AS trips"), miles_per_hour())
            .selectExpr("window.start AS window_start", "trips", "mph")
        )
