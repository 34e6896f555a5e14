"""End-to-end analysis pipeline that reads trip CSV files and writes eleven CSV reports."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.literals import create_local_df
from ridegrid.operators import demand, routes
from ridegrid.operators.features import prepare_trips
from ridegrid.operators.geocoding import dedupe_zones_by_area
from ridegrid.operators.quality import raw_and_clean_profiles
from ridegrid.operators.totals import as_totals, roll_up
from ridegrid.operators.zone_fitting import fit_zone_map
from ridegrid.operators.zoning import ZONE_PAIR_KEYS
from ridegrid.plans.steps import restore_landing_files
from ridegrid.settings import TRIP_FILE_PATTERN, ZONE_COUNT
from ridegrid.sources.outputs import read_report_csv, write_report_csv, write_table
from ridegrid.sources.storage import Storage
from ridegrid.sources.tables import read_table
from ridegrid.sources.trip_files import list_files, read_trips_csv
from ridegrid.workspace import (
    materialise,
    get_result_folder,
    run_concurrently,
    get_shared_folder,
    get_state_folder,
)

# Two consecutive years, then a deliberate typo that must not overwrite the latest year's reports.
RELEASE_PATTERNS = (
    "tripdata_2013-*.csv",
    "tripdata_2014-*.csv",
    "trip_data_2014-*.csv",
)


class NoTripFilesError(FileNotFoundError):
    """Raised when no trip files match the input pattern."""


def analyse_trip_files(
    spark: SparkSession,
    input_dir: str,
    places: DataFrame,
    output_dir: str,
    pattern: str = TRIP_FILE_PATTERN,
    zone_count: int = ZONE_COUNT,
) -> DataFrame:
    """Profile and clean the trips in ``input_dir``, assign zones and write the reports.

    Each report overwrites its own subdirectory of ``output_dir``. Returns one row per report with
    ``report``, ``row_count`` and ``trips``, computed from the written files.

    Raises ``NoTripFilesError`` before writing or deleting anything if no file matches ``pattern``.
    """
    if list_files(spark, input_dir, pattern).isEmpty():
        raise NoTripFilesError(f"no file in {input_dir} matches {pattern}")
    return _run_analysis(
        read_trips_csv(spark, input_dir, pattern), places, output_dir, zone_count
    )


def full_trip_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full analysis on the archived trip files and summarise the eleven reports.

    An empty archive produces empty reports. A non-empty archive with no matching files raises
    ``NoTripFilesError``.
    """
    places = read_table(spark, data_dir, "places")
    reports_dir = get_result_folder(spark, data_dir, output_dir, "full_trip_analysis")
    with _scratch_folder(spark) as scratch_dir:
        landing_dir = restore_landing_files(spark, data_dir, scratch_dir)
        if read_table(spark, data_dir, "trip_file_lines").isEmpty():
            return _run_analysis(
                read_trips_csv(spark, landing_dir), places, reports_dir, ZONE_COUNT
            )
        return analyse_trip_files(spark, landing_dir, places, reports_dir)


def guarded_report_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    patterns: Sequence[str] = RELEASE_PATTERNS,
) -> DataFrame:
    """Publish reports for each file pattern in order, skipping patterns that match no files.

    Returns one row per run with its matching file count, its status and summary counts for the
    shared reports directory after that run.
    """
    places = read_table(spark, data_dir, "places")
    reports_dir = get_state_folder(spark, output_dir, "guarded_report_release")
    run_summaries = []
    with _scratch_folder(spark) as scratch_dir:
        landing_dir = restore_landing_files(spark, data_dir, scratch_dir)
        for run_no, pattern in enumerate(patterns, start=1):
            try:
                analyse_trip_files(spark, landing_dir, places, reports_dir, pattern)
                status = "published"
            except NoTripFilesError:
                status = "refused"
            file_count = list_files(spark, landing_dir, pattern).count()
            run_summaries.append(
                (run_no, file_count, status, *_describe_reports(spark, reports_dir))
            )
    schema = "run_no INT, files BIGINT, status STRING, reports INT, date_rows BIGINT, trips BIGINT"
    return create_local_df(spark, run_summaries, schema)


def _run_analysis(
    rides: DataFrame, places: DataFrame, output_dir: str, zone_count: int
) -> DataFrame:
    """Build and write all reports, returning one summary row per report.

    The CSV input is parsed once and staged as a temporary Parquet table in the shared directory.
    That table is scanned three times: for both profiles, for zone fitting, and for an aggregate by
    zone pair, date and hour from which all eight travel reports are rolled up.
    """
    spark = rides.sparkSession

    def publish(name: str, report: DataFrame) -> DataFrame:
        write_report_csv(report, f"{output_dir}/{name}")
        written_report = read_report_csv(spark, f"{output_dir}/{name}", report.schema)
        total_trips = (
            F.sum("trips") if "trips" in report.columns else F.expr("bigint(NULL)")
        )
        return written_report.agg(F.lit(name), F.count("*"), total_trips).toDF(
            "report", "row_count", "trips"
        )

    def publish_all(
        build_reports: Callable[..., dict[str, DataFrame]], *args
    ) -> DataFrame:
        reports = build_reports(*args).items()
        return reduce(
            DataFrame.union,
            run_concurrently(spark, [partial(publish, *r) for r in reports]),
        )

    with _scratch_folder(spark) as scratch_dir:
        raw = write_table(rides.drop("file_name"), f"{scratch_dir}/rides")
        publish_tasks = [
            partial(publish_all, _build_travel_reports, raw, places, zone_count),
            partial(publish_all, _build_quality_reports, raw),
        ]
        return materialise(
            reduce(DataFrame.union, run_concurrently(spark, publish_tasks))
        )


@contextmanager
def _scratch_folder(spark: SparkSession) -> Iterator[str]:
    shared_dir = get_shared_folder(spark)
    with Storage(spark, shared_dir).staging_folder(shared_dir) as folder:
        yield folder


def _describe_reports(spark: SparkSession, folder: str) -> tuple[int, int, int]:
    """Return the report count in ``folder`` and the row and trip counts of ``trips_by_date``."""
    report_names = Storage(spark, folder).names_in(folder)
    if "trips_by_date" not in report_names:
        return len(report_names), 0, 0
    daily_counts = read_report_csv(
        spark, f"{folder}/trips_by_date", "date_label STRING, trips BIGINT"
    )
    return (
        len(report_names),
        *daily_counts.selectExpr("count(*)", "nvl(sum(trips), 0)").first(),
    )


def _build_quality_reports(raw: DataFrame) -> dict[str, DataFrame]:
    return dict(
        zip(("raw_quality_report", "clean_quality_report"), raw_and_clean_profiles(raw))
    )


def _build_travel_reports(
    raw: DataFrame, places: DataFrame, zone_count: int
) -> dict[str, DataFrame]:
    trips = as_totals(prepare_trips(raw))
    zones = fit_zone_map(trips, places, zone_count)
    summary = materialise(
        roll_up(
            zones.assign(trips),
            *ZONE_PAIR_KEYS,
            "pickup_date",
            "dow",
            "day_name",
            "pickup_hour",
        )
    )
    return {
        "zone_list": dedupe_zones_by_area(zones.zones),
        "popular_routes": routes.popular_routes(summary, zones),
        "route_stats_by_weekday": routes.route_stats(summary, zones, "dow", "day_name"),
        "route_stats_by_hour": routes.route_stats(summary, zones, "pickup_hour"),
        "trips_by_weekday": demand.trips_by_weekday(summary),
        "trips_by_date": demand.trips_by_date(summary),
        "trips_by_hour": demand.trips_by_hour(summary),
        "duration_by_hour": demand.mean_duration_by(summary, "pickup_hour"),
        "duration_by_weekday": demand.mean_duration_by(summary, "dow", "day_name"),
    }
