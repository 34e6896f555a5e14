"""Check that physical plans scale to large inputs by limiting scans and shuffles."""

import re
from unittest.mock import patch

import pytest

from ridegrid.catalog import all_jobs
from ridegrid.operators import demand, quality, routes
from ridegrid.plans import trips
from ridegrid.plans.steps import read_trips, read_zoned_trips
from ridegrid.sources.schemas import COORDINATE_COLUMNS
from ridegrid.sources.tables import read_table
from tests.support import get_executed_plan, session_settings

JOBS = all_jobs()


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def scanned_trip_columns(plan: str) -> set[str]:
    (schema,) = [
        s
        for s in re.findall(r"ReadSchema: struct<(.*)>", plan)
        if "pickup_latitude" in s
    ]
    return {field.split(":")[0] for field in schema.split(",")}


def test_report_prunes_columns_and_pushes_down_bounds_filters(spark, sample_dir):
    plan = get_executed_plan(demand.trips_by_hour(read_trips(spark, sample_dir)))
    assert scanned_trip_columns(plan) == {*COORDINATE_COLUMNS, "pickup_datetime"}
    assert "GreaterThan(pickup_latitude,38.0)" in plan
    assert "LessThan(dropoff_longitude,-71.0)" in plan


def test_routes_are_partially_aggregated_before_any_shuffle_or_join(spark, sample_dir):
    plan = get_executed_plan(
        routes.popular_routes(*read_zoned_trips(spark, sample_dir))
    )
    assert scanned_trip_columns(plan) == set(COORDINATE_COLUMNS)
    first_stage = plan[plan.rindex("partial_sum") : plan.index("FileScan")]
    assert "Exchange" not in first_stage
    assert "Join" not in first_stage


@pytest.mark.parametrize(
    "name",
    [
        "load_trip_files",
        "trip_time_and_cost",
        "clock_change_durations",
        "trip_great_circle_miles",
        "implausible_trips",
        "label_trips",
        "slow_trips",
        "predict_trip_cost",
    ],
)
def test_per_trip_jobs_do_not_shuffle_trips(spark, sample_dir, name):
    assert not re.search(
        r"\bExchange", get_executed_plan(JOBS[name](spark, sample_dir))
    )


def test_hotspots_apply_partial_top_n_before_ranking_shuffle(spark, sample_dir):
    plan = get_executed_plan(JOBS["pickup_hotspots"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_profile_scans_trips_once(spark, sample_dir):
    raw = read_table(spark, sample_dir, "trips")
    with patch.object(
        quality, "materialise", wraps=quality.materialise
    ) as materialise_spy:
        profiles = [quality.profile(raw), *quality.raw_and_clean_profiles(raw)]
    summaries = [call.args[0].select("*") for call in materialise_spy.call_args_list]
    assert [get_executed_plan(summary).count("FileScan") for summary in summaries] == [
        1,
        1,
    ]
    assert not any("FileScan" in get_executed_plan(profile) for profile in profiles)


def test_curate_trips_scans_twice_and_assigns_zones_once(spark, sample_dir, tmp_path):
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df, *args):
            plans.append(get_executed_plan(df.select("*")))
            return action(df, *args)

        return wrapper

    with (
        patch.object(df_class, "checkpoint", capture_plan(df_class.checkpoint)),
        patch.object(trips, "write_table", capture_plan(trips.write_table)),
    ):
        trips.curate_trips(spark, sample_dir, str(tmp_path))
    assert (
        sum(len(re.findall(r"FileScan .*pickup_latitude", plan)) for plan in plans) == 2
    )
    assert sum("_gap_0" in plan for plan in plans) == 1


def test_reverse_geocode_centres_scans_places_once(spark, sample_dir):
    plan = get_executed_plan(JOBS["reverse_geocode_centres"](spark, sample_dir))
    assert len(re.findall(r"FileScan .*place_id", plan)) == 1
