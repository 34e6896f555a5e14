"""Live tables that grow with trip volume. They keep state in the table, not in a state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.clock import month_index
from ridegrid.operators import spells
from ridegrid.operators.features import prepare_trips
from ridegrid.operators.joins import null_safe_join, size_aware_join
from ridegrid.operators.quality import with_ride_hash
from ridegrid.sources.merge_table import Progress
from ridegrid.sources.schemas import RIDE_SCHEMA, RIDE_FIELDS
from ridegrid.streaming.live_table import LiveTable
from ridegrid.workspace import cached, materialise

# Maximum number of hashes pushed down to the Parquet reader, which then skips non-matching pages.
_MAX_PUSHDOWN_HASHES = 1000


class DistinctRides(LiveTable):
    """Deduplicated rides, no matter how late a duplicate arrives.

    Without a watermark, ``dropDuplicates`` would keep a second copy of every ride in the state
    store indefinitely, and send all duplicates of a ride to one task. Instead, duplicates within a
    batch are combined before the shuffle, and the result is anti-joined against the table, which is
    sorted by ``ride_hash``. Only that column is scanned, and only for the batch's pickup months.
    The full ride fields are compared only where a hash matches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{RIDE_SCHEMA.toDDL()}, ride_hash BIGINT"
        super().__init__(spark, folder, schema, month_index("pickup_datetime"))

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.selectExpr(*RIDE_FIELDS)

    def commit(self, batch_df: DataFrame, progress: Progress) -> None:
        rides_df = with_ride_hash(batch_df.distinct())
        if self.table.is_empty():
            self.table.append(rides_df, progress, sort_by=["ride_hash"])
            return
        with cached(rides_df):
            new_rides_df = null_safe_join(
                rides_df, self.stored_lookalikes(rides_df), RIDE_FIELDS, "left_anti"
            )
            self.table.append(new_rides_df, progress, sort_by=["ride_hash"])

    def read(self) -> DataFrame:
        return self.table.read().drop("ride_hash")

    def stored_lookalikes(self, rides_df: DataFrame) -> DataFrame:
        """Return candidate duplicates: stored rides whose ``ride_hash`` appears in ``rides_df``."""
        existing_df = self.table.read_beside(rides_df)
        join_keys = ["ride_hash"]
        matches_df = materialise(
            size_aware_join(
                existing_df.select(join_keys),
                rides_df.select(join_keys),
                join_keys,
                "left_semi",
            )
        )
        matched_hashes = [
            row.ride_hash for row in matches_df.take(_MAX_PUSHDOWN_HASHES + 1)
        ]
        if len(matched_hashes) <= _MAX_PUSHDOWN_HASHES:
            return existing_df.filter(F.col("ride_hash").isin(matched_hashes))
        return size_aware_join(existing_df, matches_df, join_keys, "left_semi")


class PickupSpells(LiveTable):
    """Pickup sessions (spells) per cell. A late-arriving trip can extend a spell or merge two.

    Each batch only appends its own partial runs, including single pickups, and neither reads nor
    rewrites those of earlier batches. The runs are merged into spells on read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_minutes: int = spells.GAP_MINUTES
    ):
        super().__init__(spark, folder, spells.RUN_SCHEMA, spells.run_month())
        self._gap_minutes = gap_minutes

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return prepare_trips(raw_df).select(
            "pickup_x", "pickup_y", "pickup_date", "pickup_datetime"
        )

    def commit(self, batch_df: DataFrame, progress: Progress) -> None:
        self.table.append(
            spells.build_pickup_runs(batch_df, self._gap_minutes), progress
        )

    def read(self) -> DataFrame:
        runs_df = spells.merge_runs_within_months(self.table.read(), self._gap_minutes)
        return spells.finalize_spells(runs_df, self._gap_minutes)
