"""Check that each job with a single correct result matches its reference SQL."""

import pytest

from ridegrid.catalog import all_jobs, get_reference_sql
from tests import awkward
from tests.support import assert_matches_sql, write_dataset

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), JOBS[name], data_dir)


@pytest.fixture(scope="module")
def bare_dir(tmp_path_factory) -> str:
    """Write a dataset with only trips and pickup zones (no places or geocode responses)."""
    zones = [zone for zone in awkward.zone_map() if zone[0] == "pickup"]
    return write_dataset(
        tmp_path_factory.mktemp("bare"), trips=awkward.trips(), zone_map=zones
    )


@pytest.mark.parametrize(
    "name",
    [
        "label_trips",
        "popular_routes",
        "slow_trips",
        "zones_in_use",
        "zone_silhouette",
        "refresh_daily_route_stats",
        "stream_route_stats",
        "reverse_geocode_centres",
        "reverse_geocode_cells",
        "zip_flow_matrix",
        "geocode_backlog",
        "geocoded_area_demand",
    ],
)
def test_job_handles_missing_lookup_data(spark, bare_dir, name):
    assert_matches_sql(JOBS[name](spark, bare_dir), JOBS[name], bare_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    result = JOBS[name](spark, empty_dir)
    if name in JOBS_WITH_SQL:
        assert_matches_sql(result, JOBS[name], empty_dir)
    else:
        assert not any(row.asDict().get("trips") for row in result.collect())
