"""Test trip file ingestion and report output."""

import os
from collections import defaultdict
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ridegrid.catalog import all_jobs, get_reference_sql
from ridegrid.functions.literals import create_local_df
from ridegrid.operators.cleaning import clean
from ridegrid.plans import analysis, ingest
from ridegrid.sources import line_archive
from ridegrid.sources.line_archive import LINES_PER_PART, restore_files
from ridegrid.sources.outputs import read_report_csv, write_report_csv
from ridegrid.sources.schemas import RIDE_FIELDS
from ridegrid.sources.tables import read_table
from ridegrid.sources.trip_files import read_trips_csv
from ridegrid.streaming.file_loader import TripFileLoader
from tests import awkward
from tests.awkward import HEADER, make_trip_line
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_table_df,
    add_row_ids,
    read_report_rows,
    collect_rows,
    run_sql,
    session_settings,
    write_dataset,
)

JOBS = all_jobs()


def nulls_first_key(*columns: str):
    return lambda row: [(row[column] is not None, row[column]) for column in columns]


def descending_key(column: str):
    return lambda row: (row[column] is None, -(row[column] or 0))


def by_field(row) -> int:
    return RIDE_FIELDS.index(row.column_name)


def by_date(row) -> datetime:
    return datetime.strptime(row.date_label or "01/01/0001", "%m/%d/%Y")


REPORT_SORT_KEYS = {
    "raw_quality_report": by_field,
    "clean_quality_report": by_field,
    "popular_routes": descending_key("trips"),
    "route_stats_by_weekday": nulls_first_key("pickup_area", "dropoff_area", "dow"),
    "route_stats_by_hour": nulls_first_key(
        "pickup_area", "dropoff_area", "pickup_hour"
    ),
    "trips_by_weekday": nulls_first_key("dow"),
    "trips_by_date": by_date,
    "trips_by_hour": descending_key("trips"),
    "duration_by_hour": descending_key("avg_duration_min"),
    "duration_by_weekday": descending_key("avg_duration_min"),
}


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    files = (
        path
        for path in folder.rglob("*")
        if path.is_file() and not path.name.startswith(".")
    )
    return {path.relative_to(folder).as_posix(): path.read_bytes() for path in files}


@pytest.mark.parametrize("lines_per_part", [2, LINES_PER_PART])
def test_restored_files_match_archive_byte_for_byte(
    spark, awkward_dir, tmp_path, lines_per_part
):
    expected = defaultdict(bytes)
    for name, _, text in sorted(awkward.trip_file_lines()):
        expected[name] += text.encode() + b"\n"
    restore_files(
        read_table(spark, awkward_dir, "trip_file_lines"), str(tmp_path), lines_per_part
    )
    assert read_folder_contents(tmp_path) == expected


def test_repeated_restore_writes_only_missing_files(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "trip_file_lines")
    missing_file = "tripdata_2014-06_0000.csv"
    restore_files(lines_df.filter(F.col("file_name") != missing_file), str(tmp_path))
    with patch.object(line_archive, "_place", wraps=line_archive._place) as place_spy:
        for _ in range(2):
            restore_files(lines_df, str(tmp_path))
    assert [call.args[1] for call in place_spy.call_args_list] == [missing_file]


# Synthetic malformed files: name -> (lines, expected passenger count of each parsed row).
MALFORMED_FILES = {
    "tab": ([HEADER, "\t", make_trip_line()], [None, 1]),
    "nul": ([HEADER, "\0\0\0", "\x1a"], [None, None]),
    "lone-return": (
        [HEADER, make_trip_line(vendor_id="V\rA", passenger_count="2")],
        [2],
    ),
    "crlf": (
        [" \r", f"{HEADER}\r", "\r", f"{make_trip_line()}\r", f"{make_trip_line()}\r"],
        [1, 1],
    ),
    "tab-header": (["", "\t", make_trip_line(passenger_count="3")], [3]),
    "wide": ([HEADER, make_trip_line(passenger_count="4") + "," * 1_200_000], [4]),
}


def test_parses_one_row_per_line_excluding_blanks_and_header(spark, tmp_path):
    files = {
        f"tripdata_2014-{name}.csv": file for name, file in MALFORMED_FILES.items()
    }
    archive = [
        (name, *row)
        for name, (lines, _) in files.items()
        for row in enumerate(lines, 1)
    ]
    expected = [
        (name, count) for name, (_, counts) in files.items() for count in counts
    ]
    data_dir = write_dataset(tmp_path / "data", trip_file_lines=archive)
    landing_dir = f"{tmp_path}/in"
    restore_files(read_table(spark, data_dir, "trip_file_lines"), landing_dir)

    streamed_df = TripFileLoader(
        spark, landing_dir, f"{tmp_path}/load", lambda df: df
    ).catch_up()
    for rides_df in (read_trips_csv(spark, landing_dir), streamed_df):
        assert_same_rows(
            collect_rows(rides_df.select("file_name", "passenger_count")), expected
        )
        assert rides_df.filter("passenger_count > 0 AND total_amount IS NULL").isEmpty()

    assert ingest.quarantine_bad_lines(spark, data_dir, str(tmp_path)).count() == 4
    classified_df = spark.read.parquet(f"{tmp_path}/quarantine_bad_lines")
    assert_same_rows(
        collect_rows(classified_df.select("file_name", "passenger_count")), expected
    )


def test_skips_only_header_across_splits_and_batches(spark, tmp_path):
    lines = [make_trip_line(passenger_count=str(count)) for count in range(300)]
    for name in ("tripdata_2014-01.csv", "tripdata_2014-02.csv"):
        (tmp_path / name).write_text("\n".join(["", HEADER, *lines]))
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "9000",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, small_split_settings):
        counts = collect_rows(
            read_trips_csv(spark, str(tmp_path)).select("passenger_count")
        )
    assert_same_rows(counts, [(count,) for count in range(300)] * 2)


def test_unmatched_file_pattern_preserves_existing_reports(
    spark, awkward_dir, tmp_path
):
    runs = collect_rows(
        analysis.guarded_report_release(spark, awkward_dir, str(tmp_path))
    )
    dates_sql = (
        "-- uses: clean_file_rides\nSELECT pickup_datetime::DATE FROM clean_file_rides"
    )
    pickup_dates = collect_rows(run_sql(awkward_dir, dates_sql))
    full_year_counts = (11, len(set(pickup_dates)), len(pickup_dates))
    assert runs[0] == (1, 1, "published", 11, 1, 1)
    assert runs[1:] == [
        (2, 6, "published", *full_year_counts),
        (3, 0, "refused", *full_year_counts),
    ]

    reports_dir = tmp_path / "guarded_report_release"
    landing_dir = tmp_path / "landing"
    original_contents = read_folder_contents(reports_dir)
    places_df = read_table(spark, awkward_dir, "places")
    restore_files(read_table(spark, awkward_dir, "trip_file_lines"), str(landing_dir))
    with pytest.raises(analysis.NoTripFilesError, match="trip_data"):
        analysis.analyse_trip_files(
            spark, str(landing_dir), places_df, str(reports_dir), "trip_data*"
        )
    assert read_folder_contents(reports_dir) == original_contents


def test_restore_rejects_path_traversal(spark, tmp_path):
    lines_df = make_table_df(spark, "trip_file_lines", [("../escaped.csv", 1, HEADER)])
    with pytest.raises(ValueError, match="plain file name"):
        restore_files(lines_df, str(tmp_path / "landing"))
    assert [path.name for path in tmp_path.rglob("*")] == ["landing"]


def test_every_data_line_is_accepted_or_quarantined_once(spark, data_dir, tmp_path):
    ingest.quarantine_bad_lines(spark, data_dir, str(tmp_path))
    quarantined_df = ingest.quarantine_bad_lines(spark, data_dir, str(tmp_path))
    accepted_df = spark.read.parquet(
        str(tmp_path / "quarantine_bad_lines" / "verdict=accepted")
    )
    line_keys = [
        collect_rows(df.select("file_name", "line_no"))
        for df in (accepted_df, quarantined_df)
    ]
    lines = run_sql(
        data_dir, "-- uses: file_lines\nSELECT file_name, line_no FROM file_lines"
    )
    assert_same_rows(line_keys[0] + line_keys[1], collect_rows(lines))

    clean_rides = run_sql(
        data_dir, "-- uses: clean_file_rides\nSELECT * FROM clean_file_rides"
    )
    assert set(collect_rows(accepted_df.select("file_name", *RIDE_FIELDS))) <= set(
        collect_rows(clean_rides)
    )


def test_loads_each_file_exactly_once_across_failures_and_reruns(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "load")
    landing_dir.mkdir()

    def write_trip_file(month: str, *passenger_counts: str) -> Path:
        path = landing_dir / f"tripdata_2014-{month}.csv"
        path.write_text(
            "\n".join(
                [
                    HEADER,
                    *(
                        make_trip_line(passenger_count=count)
                        for count in passenger_counts
                    ),
                ]
            )
        )
        return path

    def load_passenger_counts() -> list[int]:
        loaded_df = TripFileLoader(spark, str(landing_dir), output_dir).catch_up()
        return sorted(row.passenger_count for row in loaded_df.collect())

    write_trip_file("05", "1", "1")
    assert load_passenger_counts() == [1, 1]
    first_load_files = set(
        TripFileLoader(spark, str(landing_dir), output_dir).read().inputFiles()
    )

    write_trip_file("06", "2")
    write_trip_file("04", "3")
    failing_filter = F.expr("if(passenger_count = 3, raise_error('power cut'), true)")
    with pytest.raises(StreamingQueryException, match="power cut"):
        TripFileLoader(
            spark,
            str(landing_dir),
            output_dir,
            lambda df: clean(df).filter(failing_filter),
        ).catch_up()
    assert load_passenger_counts() == load_passenger_counts() == [1, 1, 2, 3]

    os.utime(write_trip_file("01", "4"), (10**9, 10**9))
    assert load_passenger_counts() == [1, 1, 2, 3, 4]
    assert first_load_files < set(
        TripFileLoader(spark, str(landing_dir), output_dir).read().inputFiles()
    )


@pytest.mark.parametrize(
    "name", ["incremental_file_load", "stream_trip_files", "clean_trips"]
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, name):
    JOBS[name](spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        JOBS[name](spark, awkward_dir, str(tmp_path)), JOBS[name], awkward_dir
    )


def test_report_csv_round_trip(spark, tmp_path):
    names = [
        None,
        "",
        " padded ",
        'a "b", c',
        "two\nlines",
        "back\\slash",
        "#1",
        "Évry",
    ]
    report_df = create_local_df(
        spark, [(name, 0.1 + 0.2) for name in names], "area STRING, mean DOUBLE"
    )
    write_report_csv(report_df, str(tmp_path))
    assert_same_rows(
        collect_rows(read_report_csv(spark, str(tmp_path), report_df.schema)),
        collect_rows(report_df),
    )
    assert [row["area"] for row in read_report_rows(tmp_path)] == [
        name or "" for name in names
    ]


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    report_dir = tmp_path / "reports [2014]"
    for _ in range(2):
        write_report_csv(spark.range(3), str(report_dir))
    (report_dir / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_report_csv(spark.range(3), str(report_dir))
    assert (report_dir / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("name", REPORT_SORT_KEYS)
def test_report_is_sorted_and_overwrites_previous_output(
    spark, awkward_dir, tmp_path, name
):
    (tmp_path / name).mkdir()
    (tmp_path / name / "part-earlier.csv").write_text("stale\nrow\n")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        report_df = JOBS[name](spark, awkward_dir, str(tmp_path))
    rows = report_df.collect()
    assert rows == sorted(rows, key=REPORT_SORT_KEYS[name])

    written_rows = read_report_rows(tmp_path / name)
    assert list(written_rows[0]) == report_df.columns
    for column, dtype in report_df.dtypes:
        if dtype != "double":
            expected = ["" if row[column] is None else str(row[column]) for row in rows]
            assert [row[column] for row in written_rows] == expected


def test_full_analysis_matches_individual_jobs_on_same_rides(spark, data_dir, tmp_path):
    rides = run_sql(data_dir, get_reference_sql(ingest.load_trip_files)).to_pylist()
    places = run_sql(data_dir, "SELECT * FROM places").to_pylist()
    tables = {"trips": add_row_ids(rides), "places": places}
    zone_map_df = JOBS["fitted_zone_map"](
        spark, write_dataset(tmp_path / "rides", **tables)
    )
    reference_dir = write_dataset(
        tmp_path / "zoned", **tables, zone_map=collect_rows(zone_map_df)
    )

    stale_report_dir = tmp_path / "full_trip_analysis" / "trips_by_hour"
    stale_report_dir.mkdir(parents=True)
    (stale_report_dir / "part-stopped.csv").write_text("pickup_hour,trips\n1,1\n")
    summary = collect_rows(analysis.full_trip_analysis(spark, data_dir, str(tmp_path)))

    expected_summary = []
    for name in ["zone_list", *REPORT_SORT_KEYS]:
        expected_df = JOBS[name](spark, reference_dir)
        written_df = read_report_csv(
            spark, str(tmp_path / "full_trip_analysis" / name), expected_df.schema
        )
        rows = expected_df.collect()
        assert_same_rows(collect_rows(written_df), map(tuple, rows))
        total_trips = (
            sum(row.trips for row in rows) if "trips" in expected_df.columns else None
        )
        expected_summary.append((name, len(rows), total_trips))
    assert_same_rows(summary, expected_summary)
