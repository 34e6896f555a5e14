"""Jobs that ingest delivered trip files into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.clock import format_month_index, month_index
from ridegrid.operators.validation import audit_files, filter_data_lines, validate_lines
from ridegrid.plans.steps import restore_landing_files
from ridegrid.sources.line_archive import restore_files
from ridegrid.sources.outputs import write_table
from ridegrid.sources.schemas import RIDE_FIELDS
from ridegrid.sources.storage import Storage
from ridegrid.sources.tables import read_table
from ridegrid.sources.trip_files import read_trips_csv
from ridegrid.streaming.file_loader import TripFileLoader
from ridegrid.workspace import generate_unique_path, get_result_folder, get_state_folder

_LINE_KEY_COLUMNS = ("file_name", "line_no")
_ERROR_COLUMNS = ("reason", "bad_column", "line_text")


def landing_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file is selected for loading, has a valid header and is a duplicate."""
    return audit_files(read_table(spark, data_dir, "trip_file_lines"))


def load_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reporting year's trip CSV files as one typed table."""
    landing_dir = restore_landing_files(
        spark, data_dir, generate_unique_path(spark, "load_trip_files")
    )
    return read_trips_csv(spark, landing_dir)


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid trip lines as typed rows and quarantine invalid ones with a rejection reason.

    A single write produces the ``verdict=accepted`` and ``verdict=quarantined`` partitions, so each
    line is parsed once and written to exactly one of them. Returns the quarantined rows.
    """
    validated_lines = validate_lines(
        filter_data_lines(read_table(spark, data_dir, "trip_file_lines"))
    )
    result_dir = get_result_folder(spark, data_dir, output_dir, "quarantine_bad_lines")
    classified_lines = validated_lines.selectExpr(
        *_LINE_KEY_COLUMNS,
        *RIDE_FIELDS,
        "reason",
        "bad_column",
        "nvl2(reason, line_text, NULL) AS line_text",
        "nvl2(reason, 'quarantined', 'accepted') AS verdict",
    )
    write_table(classified_lines, result_dir, "verdict")

    quarantine_dir = f"{result_dir}/verdict=quarantined"
    Storage(spark, result_dir).make_folder(quarantine_dir)
    return spark.read.schema(
        validated_lines.select(*_LINE_KEY_COLUMNS, *_ERROR_COLUMNS).schema
    ).parquet(quarantine_dir)


def incremental_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Incrementally load each archived trip file exactly once into a table of clean trips.

    The archive is restored and loaded in ``runs`` batches. An interrupted or repeated load resumes
    where it left off when given the same ``output_dir``. Returns the trip count and the first and
    last pickup time per file and pickup month.
    """
    state_dir = get_state_folder(spark, output_dir, "incremental_file_load")
    landing_dir = f"{state_dir}/landing"
    lines = read_table(spark, data_dir, "trip_file_lines")
    for run in range(runs):
        restore_files(
            lines.filter(f"pmod(xxhash64(file_name), {runs}) = {run}"), landing_dir
        )
        loaded_trips = TripFileLoader(spark, landing_dir, state_dir).catch_up()
    return (
        loaded_trips.groupBy(
            "file_name", month_index("pickup_datetime").alias("pickup_month")
        )
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("min(pickup_datetime) AS first_pickup"),
            F.expr("max(pickup_datetime) AS last_pickup"),
        )
        .withColumn("pickup_month", format_month_index("pickup_month"))
    )
