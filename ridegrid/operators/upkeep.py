"""Stored tables that are updated incrementally, without full rebuilds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.clock import month_index
from ridegrid.operators.features import prepare_trips
from ridegrid.operators.geocoding import (
    get_latest_address_per_point,
    extract_valid_addresses,
)
from ridegrid.operators.joins import size_aware_join
from ridegrid.operators.totals import as_totals, means, roll_up
from ridegrid.operators.zoning import ZONE_PAIR_KEYS, ZoneMap
from ridegrid.sources.merge_table import MergeTable
from ridegrid.workspace import materialise


class DailyRouteStats:
    """Trip count, mean duration and mean fare per day and zone pair, from monthly deliveries.

    The table stores sums and counts, so a late-arriving trip updates its day without rereading that
    day's other trips. A merge rewrites only the affected pickup month partitions and records its
    deliveries in the same commit, so no delivery is counted twice.
    """

    _KEYS = ("pickup_date", *ZONE_PAIR_KEYS)
    _FIGURES = ("trips", "duration_sum", "duration_count", "fare_sum", "fare_count")
    _SCHEMA = """
        pickup_date DATE, pickup_zone BIGINT, dropoff_zone BIGINT, trips BIGINT,
        duration_sum BIGINT, duration_count BIGINT, fare_sum DOUBLE, fare_count BIGINT,
        last_file_month STRING
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeTable(spark, path, self._SCHEMA, month_index("pickup_date"))

    @property
    def deliveries(self) -> list[str]:
        """The ``file_month`` of every delivery merged so far."""
        return self.table.progress.get("deliveries", [])

    def refresh(
        self, raw_df: DataFrame, zone_map: ZoneMap, deliveries_per_commit: int = 6
    ) -> list[str]:
        """Merge the unprocessed deliveries in ``raw_df``, oldest first, and return their months.

        A delivery must be complete the first time it is passed in. All new deliveries are
        aggregated in one scan; a large backlog is then committed in several batches.
        """
        new_df = raw_df.filter(~F.col("file_month").isin(self.deliveries))
        pending_months = sorted(
            month for (month,) in new_df.select("file_month").distinct().collect()
        )
        if not pending_months:
            return []
        zoned_df = zone_map.assign(
            as_totals(prepare_trips(new_df).filter("pickup_datetime IS NOT NULL"))
        )
        totals = materialise(
            roll_up(zoned_df, *self._KEYS, "file_month").selectExpr(
                *self._KEYS, *self._FIGURES, "file_month AS last_file_month"
            )
        )
        for start in range(0, len(pending_months), deliveries_per_commit):
            batch_months = pending_months[start : start + deliveries_per_commit]
            updates = totals.filter(F.col("last_file_month").isin(batch_months))
            self.table.merge(
                updates, self._add_up, {"deliveries": [*self.deliveries, *batch_months]}
            )
        return pending_months

    def read(self) -> DataFrame:
        return self.table.read().select(
            *self._KEYS, "trips", *means("duration", "fare"), "last_file_month"
        )

    def _add_up(self, existing_df: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(updates)
            .groupBy(*self._KEYS)
            .agg(
                *(F.expr(f"sum({name}) AS {name}") for name in self._FIGURES),
                F.expr("max(last_file_month) AS last_file_month"),
            )
        )


class GeocodeCache:
    """A cache of the latest valid address for each geocoded point.

    Upserts are idempotent and order-independent, so batches can be replayed or arrive out of order.
    A batch appends only responses that supersede their point's stored entry, and reads deduplicate
    to the latest entry per point. Points are hash-partitioned into ``buckets`` partitions, and a
    batch scans only those it touches; use more buckets for a large cache.
    """

    _SCHEMA = """
        lon DOUBLE, lat DOUBLE, response_id BIGINT, requested_at TIMESTAMP_NTZ,
        area STRING, zip STRING
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 8):
        bucket = F.expr(f"pmod(xxhash64(lon, lat), {buckets})")
        self.table = MergeTable(spark, path, self._SCHEMA, bucket)
        self._layout = {"point_buckets": buckets}
        if self.table.progress not in ({}, self._layout):
            raise ValueError(f"the cache in {path} was made with {self.table.progress}")

    def upsert(self, responses: DataFrame) -> None:
        """Upsert a batch of logged responses. Invalid or older responses never replace an entry."""
        updates = get_latest_address_per_point(extract_valid_addresses(responses))
        if not self.table.is_empty():
            updates = materialise(updates)
            join_keys = ["lon", "lat"]
            existing_df = size_aware_join(
                self.table.read_beside(updates),
                updates.select(join_keys),
                join_keys,
                "left_semi",
            )
            existing_df = materialise(existing_df)
            updates = materialise(
                get_latest_address_per_point(existing_df.unionByName(updates)).subtract(
                    existing_df
                )
            )
            if updates.isEmpty():
                return
        self.table.append(updates, self._layout)

    def backfill(self, responses: DataFrame, num_batches: int = 3) -> None:
        """Upsert a full response log in equal time intervals, committing each separately."""
        start_time, end_time = responses.selectExpr(
            "min(requested_at)", "max(requested_at)"
        ).collect()[0]
        for batch_number in range(1, num_batches if start_time else 1):
            cutoff = f"TIMESTAMP_NTZ '{start_time + (end_time - start_time) * batch_number / num_batches}'"
            self.upsert(
                responses.filter(f"requested_at < {cutoff} OR requested_at IS NULL")
            )
            responses = responses.filter(f"requested_at >= {cutoff}")
        self.upsert(responses)

    def read(self) -> DataFrame:
        return get_latest_address_per_point(self.table.read())
