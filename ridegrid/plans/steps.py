"""Read and write steps shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from ridegrid.operators.features import prepare_trips
from ridegrid.operators.totals import as_totals
from ridegrid.operators.zoning import ZoneMap
from ridegrid.sources.line_archive import restore_files
from ridegrid.sources.outputs import write_report_csv
from ridegrid.sources.tables import read_table
from ridegrid.workspace import materialise, get_result_folder


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the trips, add derived columns and convert them to the totals schema."""
    return as_totals(prepare_trips(read_table(spark, data_dir, "trips")))


def read_zone_map(spark: SparkSession, data_dir: str) -> ZoneMap:
    return ZoneMap(read_table(spark, data_dir, "zone_map"))


def read_zoned_trips(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ZoneMap]:
    """Return the clean trips with zones assigned, along with the dataset's zone map."""
    zones = read_zone_map(spark, data_dir)
    return zones.assign(read_trips(spark, data_dir)), zones


def restore_landing_files(spark: SparkSession, data_dir: str, base_dir: str) -> str:
    """Restore the archived trip files under ``base_dir`` and return the landing directory."""
    landing_dir = f"{base_dir}/landing"
    restore_files(read_table(spark, data_dir, "trip_file_lines"), landing_dir)
    return landing_dir


def publish_report(
    report: DataFrame, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    """Write a report as CSV and return it, materialising it first to avoid recomputation."""
    report = materialise(report)
    write_report_csv(
        report, get_result_folder(report.sparkSession, data_dir, output_dir, name)
    )
    return report
