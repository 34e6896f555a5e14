import re
from pathlib import Path

import pytest

from ridegrid.catalog import all_jobs
from ridegrid.cli import main
from tests.awkward import HEADER, make_trip_line
from tests.support import read_report_rows


def test_list_describes_every_job(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_jobs())
    assert all(description.endswith(".") for description in descriptions.values())


def test_docs_list_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^### (\w+)$", jobs_doc, re.MULTILINE) == list(all_jobs())


def test_run_saves_result_when_job_writes_no_output(
    spark, awkward_dir, tmp_path, capsys
):
    main(
        [
            "run",
            "cleaning_funnel",
            "--data-dir",
            awkward_dir,
            "--output-dir",
            str(tmp_path),
        ]
    )
    assert "dropoff_longitude" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "cleaning_funnel")).count() == 5


@pytest.mark.usefixtures("spark")
def test_analyse_writes_eleven_reports_from_input_dir(awkward_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    reports_dir = tmp_path / "reports"
    landing_dir.mkdir()
    (landing_dir / "march.csv").write_bytes(
        "\r\n".join([HEADER, make_trip_line(), make_trip_line()]).encode()
    )
    main(
        [
            "analyse",
            *("--input-dir", str(landing_dir), "--pattern", "*.csv", "--zones", "2"),
            *(
                "--places",
                f"{awkward_dir}/places.parquet",
                "--output-dir",
                str(reports_dir),
            ),
        ]
    )
    assert len(list(reports_dir.iterdir())) == 11
    assert read_report_rows(reports_dir / "trips_by_date") == [
        {"date_label": "03/01/2014", "trips": "2"}
    ]
    assert [
        row["avg_cost"] for row in read_report_rows(reports_dir / "route_stats_by_hour")
    ] == ["10.5"]
