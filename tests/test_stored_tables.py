"""Check that stored tables handle interrupted writes, reruns and out-of-order input."""

import json
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.literals import create_local_df
from ridegrid.operators.upkeep import DailyRouteStats, GeocodeCache
from ridegrid.plans.addresses import geocode_cache_upsert
from ridegrid.plans.routes import refresh_daily_route_stats
from ridegrid.plans.steps import read_zone_map
from ridegrid.sources import merge_table
from ridegrid.sources.merge_table import MergeTable
from ridegrid.sources.storage import Storage
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_table_df,
    add_row_ids,
    ride,
    collect_rows,
    stop_at_commit,
)

SCHEMA = "key INT, value STRING"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: MergeTable(
        spark, str(tmp_path / "table"), SCHEMA, F.expr("key DIV 10")
    )


def test_upsert_rewrites_only_affected_partitions(spark, open_table):
    table = open_table()
    assert table.read().count() == 0
    table.upsert(
        create_local_df(spark, [(1, "a"), (2, "b"), (None, "c"), (25, "d")], SCHEMA),
        ["key"],
    )
    before = table.read()
    table.upsert(
        create_local_df(spark, [(2, "B"), (None, "C"), (-31, "e")], SCHEMA),
        ["key"],
        {"n": 2},
    )

    reopened = open_table()
    expected = [(1, "a"), (2, "B"), (None, "C"), (25, "d"), (-31, "e")]
    assert_same_rows(collect_rows(reopened.read()), expected)
    assert reopened.progress == {"n": 2}
    assert_same_rows(collect_rows(before), [(1, "a"), (2, "b"), (None, "c"), (25, "d")])
    unchanged_files = set(before.inputFiles()) & set(reopened.read().inputFiles())
    assert {Path(file).parent.name for file in unchanged_files} == {"part=2"}
    assert [Path(folder).name for folder in reopened.unused_folders()] == ["part=0"]


def test_interrupted_write_leaves_table_unchanged(spark, open_table):
    open_table().append(create_local_df(spark, [(1, "a")], SCHEMA), {"n": 1})
    with stop_at_commit(committed=False), pytest.raises(RuntimeError):
        open_table().append(create_local_df(spark, [(2, "b")], SCHEMA), {"n": 2})
    assert (collect_rows(open_table().read()), open_table().progress) == (
        [(1, "a")],
        {"n": 1},
    )
    open_table().append(create_local_df(spark, [(3, "c")], SCHEMA))
    assert_same_rows(collect_rows(open_table().read()), [(1, "a"), (3, "c")])


def test_merge_based_on_stale_snapshot_is_rejected(spark, open_table):
    def merge_with_concurrent_write(existing, updates):
        open_table().append(create_local_df(spark, [(2, "other")], SCHEMA))
        return existing.union(updates)

    with pytest.raises(FileExistsError):
        open_table().merge(
            create_local_df(spark, [(1, "mine")], SCHEMA), merge_with_concurrent_write
        )
    assert collect_rows(open_table().read()) == [(2, "other")]


@pytest.mark.parametrize("committed", [False, True])
def test_daily_route_stats_resume_after_failure(
    spark, awkward_dir, tmp_path, committed
):
    with stop_at_commit(committed, skip=1), pytest.raises(RuntimeError):
        refresh_daily_route_stats(spark, awkward_dir, str(tmp_path))
    resumed = refresh_daily_route_stats(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(resumed, refresh_daily_route_stats, awkward_dir)
    rerun = refresh_daily_route_stats(spark, awkward_dir, str(tmp_path))
    assert sorted(rerun.inputFiles()) == sorted(resumed.inputFiles())


def test_late_trip_updates_existing_daily_stats(spark, awkward_dir, tmp_path):
    zones = read_zone_map(spark, awkward_dir)
    stats = DailyRouteStats(spark, str(tmp_path))
    june = [ride(minutes=10), ride(minutes=20, fare_amount=None)]
    july = [ride(start=(0.0, 0.0), file_month="2014-07")]
    august = [
        ride(minutes=60, fare_amount=30.0, file_month="2014-08"),
        ride(at=datetime(2014, 8, 1), file_month="2014-08"),
    ]
    assert stats.refresh(make_table_df(spark, "trips", add_row_ids(june)), zones) == [
        "2014-06"
    ]
    all_trips = make_table_df(spark, "trips", add_row_ids(june + july + august))
    assert stats.refresh(all_trips, zones) == ["2014-07", "2014-08"]
    assert stats.refresh(all_trips, zones) == []
    metrics = [row[3:] for row in sorted(collect_rows(stats.read()))]
    assert metrics == [(3, 30.0, 20.0, "2014-08"), (1, 10.0, 10.0, "2014-08")]


def test_geocode_cache_upsert_is_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    cache = GeocodeCache(spark, str(tmp_path))
    responses = awkward.geocode_responses()
    for batch in (
        responses[0::2],
        [],
        responses[1::2],
        responses[:14],
        responses[1::2],
    ):
        cache.upsert(make_table_df(spark, "geocode_responses", batch))
    assert_matches_sql(cache.read(), geocode_cache_upsert, awkward_dir)
    with pytest.raises(ValueError, match="buckets"):
        GeocodeCache(spark, str(tmp_path), buckets=3)


def test_small_batch_writes_only_newer_responses_to_large_cache(spark, tmp_path):
    def make_responses(points: range, month: int) -> DataFrame:
        body = '{"address": {"road": "Main Street"}}'
        rows = [
            (n * 100 + month, datetime(2014, month, 1), n / 1000, 40.7, 200, body)
            for n in points
        ]
        return make_table_df(spark, "geocode_responses", rows)

    cache = GeocodeCache(spark, str(tmp_path))
    cache.upsert(make_responses(range(2000), month=6))
    before = cache.table.read()
    partition_sizes = before.groupBy(
        F.regexp_extract(F.input_file_name(), r"part=\d+", 0)
    ).count()
    assert max(row["count"] for row in partition_sizes.collect()) < 350

    for _ in range(2):
        cache.upsert(
            make_responses(range(300), month=5).union(
                make_responses(range(1990, 2020), month=7)
            )
        )
    assert set(before.inputFiles()) < set(cache.table.read().inputFiles())
    assert (cache.table.read().count(), cache.read().count()) == (2030, 2020)


def test_appends_are_compacted_to_limit_folder_count(spark, open_table, monkeypatch):
    monkeypatch.setattr(merge_table, "FOLD_APPENDS", 3)
    table, folder_counts = open_table(), []
    for i in range(11):
        table.append(create_local_df(spark, [(1, str(i))], SCHEMA))
        folder_counts.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )
    assert folder_counts == [1, 2, 3, 2, 3, 4, 3, 4, 5, 2, 3]
    assert_same_rows(
        collect_rows(open_table().read()), [(1, str(i)) for i in range(11)]
    )


@pytest.mark.parametrize("versions", [1, 2, 1023, 1024, 3000])
def test_open_table_finds_latest_version_with_few_existence_checks(
    open_table, tmp_path, versions
):
    commits_dir = tmp_path / "table" / "commits"
    commits_dir.mkdir(parents=True)
    for version in range(1, versions + 1):
        commit = {"version": version, "folders": {}, "progress": {"n": version}}
        (commits_dir / f"{version:010d}.json").write_text(json.dumps(commit))
    with patch.object(
        Storage, "exists", autospec=True, side_effect=Storage.exists
    ) as exists_spy:
        assert open_table().progress == {"n": versions}
    assert exists_spy.call_count <= 24
