"""Exactly-once ingestion of trip files into a Parquet table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridegrid.functions.grid import cell_column_names, grid_to_degrees
from ridegrid.operators.cleaning import clean, fill_defaults
from ridegrid.operators.features import prepare_trips
from ridegrid.settings import TRIP_ENDS, TRIP_FILE_PATTERN
from ridegrid.sources.tables import FILES_PER_BATCH
from ridegrid.sources.trip_files import stream_trips_csv
from ridegrid.streaming.live_table import start_stream


class TripFileLoader:
    """Applies ``transform`` to trips from new files in ``landing_dir`` and appends them to a table.

    The stream's checkpoint in ``folder`` tracks ingested files, so later runs skip them. The file
    sink's metadata log lists the Parquet files of committed batches, so partial output from an
    interrupted run is never read. No shuffle is needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        folder: str,
        transform: Callable[[DataFrame], DataFrame] = clean,
        pattern: str = TRIP_FILE_PATTERN,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        self._spark = spark
        self._folder = folder
        self._table = f"{folder}/table"
        self._trips = transform(
            stream_trips_csv(spark, landing_dir, pattern, files_per_batch)
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start ingesting from the landing folder; see :func:`start_stream`."""
        writer = self._trips.writeStream.format("parquet").option("path", self._table)
        return start_stream(writer, self._folder, every)

    def catch_up(self) -> DataFrame:
        """Ingest the files that have arrived since the last run and return the full table."""
        self.start().awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._trips.schema).parquet(self._table)


def gridded_trips(rides: DataFrame) -> DataFrame:
    """Return cleaned trips for live maps, with pickup and dropoff cells, duration and cost."""
    cell_columns = [
        grid_to_degrees(column).alias(f"{end}_{axis}_grid")
        for end in TRIP_ENDS
        for axis, column in zip(("lon", "lat"), cell_column_names(end))
    ]
    return prepare_trips(fill_defaults(rides)).select(
        "file_name",
        "pickup_datetime",
        "store_and_fwd_flag",
        *cell_columns,
        "duration_min",
        "cost",
    )
