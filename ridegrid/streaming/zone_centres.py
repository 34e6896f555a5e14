"""Zone centres that track demand, using streaming K-Means with exponential decay."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.clock import format_month_index, month_index
from ridegrid.functions.distance import great_circle_miles
from ridegrid.functions.grid import CELL_COLUMNS
from ridegrid.functions.literals import create_local_df
from ridegrid.operators import kmeans
from ridegrid.operators.cells import CELL_PAIR, count_cells
from ridegrid.operators.features import prepare_trips
from ridegrid.operators.zoning import ZoneMap
from ridegrid.settings import TRIP_ENDS
from ridegrid.sources.merge_table import Progress
from ridegrid.streaming.live_table import LiveTable
from ridegrid.workspace import cached, materialise


class _Centre(NamedTuple):
    trip_end: str
    zone_id: int
    lon: float
    lat: float
    weight: float = 0.0
    trips: int = 0
    month: int | None = None


class ZoneCentres(LiveTable):
    """The centres of a zone map, each updated to the time-decayed mean of its assigned trips.

    Decay is based on ``file_month``, which unlike a meter's timestamp is never years off. Months
    are applied one at a time, oldest first, even when a batch contains several. A trip's weight
    halves every ``half_life_months``, and late-arriving data is decayed according to its age.
    """

    _SCHEMA = """
        trip_end STRING, zone_id BIGINT, lon DOUBLE, lat DOUBLE, weight DOUBLE, trips BIGINT,
        month INT
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        zones: ZoneMap,
        half_life_months: float = 3,
    ):
        super().__init__(spark, folder, self._SCHEMA, F.lit(0))
        self._zones = zones
        self._monthly_fade = 0.5 ** (1 / half_life_months)

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return prepare_trips(raw_df).select("file_month", *CELL_PAIR)

    def commit(self, batch_df: DataFrame, progress: Progress) -> None:
        centres = self._current_centres()
        with cached(materialise(count_cells(batch_df, by=["file_month"]))) as cells_df:
            months_df = cells_df.select("file_month").distinct()
            indexed_df = months_df.withColumn(
                "month", month_index("try_cast(file_month AS DATE)")
            )
            for file_month, month in sorted(indexed_df.collect()):
                month_cells_df = cells_df.filter(F.col("file_month") == file_month)
                centres = self._follow(centres, month_cells_df, month)
        rows = [centre for end in TRIP_ENDS for centre in centres[end]]
        centres_df = create_local_df(batch_df.sparkSession, rows, self._SCHEMA)
        self.table.merge(centres_df, lambda _, updates_df: updates_df, progress)

    def read(self) -> DataFrame:
        """Return each zone's centre, decayed ``weight``, cumulative ``trips`` and drift."""
        centres_df = self.table.read().withColumnsRenamed(
            {"lon": "new_lon", "lat": "new_lat"}
        )
        return self._zones.describe(centres_df).select(
            "trip_end",
            "zone_id",
            F.expr("new_lon AS lon"),
            F.expr("new_lat AS lat"),
            "weight",
            "trips",
            great_circle_miles("lon", "lat", "new_lon", "new_lat").alias("moved_miles"),
            format_month_index("month").alias("as_of_month"),
        )

    def _current_centres(self) -> dict[str, list[_Centre]]:
        if self.table.is_empty():
            return {
                end: [
                    _Centre(end, zone_id, *coords)
                    for zone_id, coords in self._zones.centres(end).items()
                ]
                for end in TRIP_ENDS
            }
        centres = sorted(_Centre(*row) for row in self.table.read().collect())
        return {
            end: [centre for centre in centres if centre.trip_end == end]
            for end in TRIP_ENDS
        }

    def _follow(
        self,
        centres: Mapping[str, list[_Centre]],
        cells_df: DataFrame,
        month: int | None,
    ) -> dict[str, list[_Centre]]:
        models = [(end, [(c.lon, c.lat) for c in centres[end]]) for end in TRIP_ENDS]
        return {
            fit.group: [
                self._moved(*pair, month)
                for pair in zip(centres[fit.group], fit.clusters)
            ]
            for fit in kmeans.evaluate_models(
                kmeans.WeightedPoints(cells_df, "trip_end", CELL_COLUMNS), models
            )
        }

    def _moved(
        self, centre: _Centre, cluster: kmeans.Cluster, month: int | None
    ) -> _Centre:
        latest_month = max(
            (m for m in (centre.month, month) if m is not None), default=None
        )

        def apply_decay(weight: float, from_month: int | None) -> float:
            return (
                weight
                if from_month is None
                else weight * self._monthly_fade ** (latest_month - from_month)
            )

        prior_weight = apply_decay(centre.weight, centre.month)
        added_weight = apply_decay(cluster.trips, month)
        step_size = (
            added_weight / (prior_weight + added_weight) if added_weight else 0.0
        )
        mean_lon, mean_lat = cluster.mean
        return centre._replace(
            lon=centre.lon + step_size * (mean_lon - centre.lon),
            lat=centre.lat + step_size * (mean_lat - centre.lat),
            weight=prior_weight + added_weight,
            trips=centre.trips + cluster.trips,
            month=latest_month,
        )
