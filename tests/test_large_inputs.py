"""Tests for code paths that handle tables too large to broadcast or groups too large for a task."""

import math
import random
import re
import statistics

import pytest

from ridegrid.functions.literals import create_local_df
from ridegrid.operators import geocoding, joins, routes, zone_scores
from ridegrid.operators.cells import count_cells
from ridegrid.operators.quantiles import (
    median,
    quantile,
    sort_into_slices,
    with_positions,
)
from ridegrid.operators.zoning import ZoneMap
from ridegrid.plans.addresses import zip_flow_matrix
from ridegrid.plans.routes import popular_routes
from ridegrid.plans.steps import read_trips
from ridegrid.plans.zones import refine_zone_map, zones_in_use
from ridegrid.settings import TRIP_ENDS
from ridegrid.sources.tables import read_table
from ridegrid.streaming.jobs import (
    stream_hourly_zone_demand,
    stream_route_stats,
    stream_zone_centres,
)
from tests import awkward, brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    session_settings,
    write_dataset,
)

NO_AUTOMATIC_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_for_small_and_large_lookups(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "_BUSY_KEYS", 3)
    keys = [7] * 60 + [None] * 20 + [-1] * 10 + list(range(50)) * 2
    df = create_local_df(
        spark, [(key, n) for n, key in enumerate(keys)], "key INT, n INT"
    )
    lookup_rows = [(key, f"#{key}") for key in range(5, 99, 2)]
    lookup = create_local_df(spark, lookup_rows, "key INT, name STRING")
    expected = collect_rows(df.join(lookup, "key", how))
    with session_settings(spark, NO_AUTOMATIC_BROADCASTS):
        broadcast_result = joins.lookup_join(df, lookup, ["key"], how)
        shuffle_result = joins.lookup_join(
            df, lookup, ["key"], how, broadcast_bytes=100
        )
        assert "SortMergeJoin" not in get_executed_plan(broadcast_result)
        assert "SortMergeJoin" in get_executed_plan(shuffle_result)
        assert_same_rows(collect_rows(broadcast_result), expected)
        assert_same_rows(collect_rows(shuffle_result), expected)


def test_lookup_join_accepts_count_column_for_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "_BUSY_KEYS", 1)
    df = create_local_df(spark, [(key,) for key in [7] * 30 + [1, 2, 2, 3]], "key INT")
    duplicate_keys = df.groupBy("key").count().filter("count > 1")
    joined = joins.lookup_join(
        df, duplicate_keys, ["key"], "left_semi", "count", broadcast_bytes=0
    )
    assert sorted(collect_rows(joined)) == [(2,)] * 2 + [(7,)] * 30


def test_zip_flow_matrix_is_complete_when_only_hot_cells_are_broadcast(
    spark, awkward_dir
):
    places = read_table(spark, awkward_dir, "places")
    flows = geocoding.zip_flow_matrix(
        read_trips(spark, awkward_dir), places, busy_cells=400
    )
    with session_settings(spark, NO_AUTOMATIC_BROADCASTS):
        plan = get_executed_plan(flows)
        assert_matches_sql(flows, zip_flow_matrix, awkward_dir)
    join_matches = list(re.finditer(r"SortMergeJoin \[(\w+_cell)#", plan))
    assert join_matches
    for join_match in join_matches:
        first_filter = re.search(r"Filter .*", plan[join_match.end() :])[0]
        assert f"isnotnull({join_match[1]}" in first_filter


def test_quantiles_of_group_spanning_partitions(spark):
    rng = random.Random(9)
    counts = [
        (key, rng.gauss(0, 5), rng.choice([1, 1, 2, 40]))
        for key, num_distinct in {"wide": 900, None: 30, "one": 1, "two": 2}.items()
        for _ in range(num_distinct)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        df = create_local_df(spark, counts, "key STRING, value DOUBLE, n BIGINT")
        partitioned = sort_into_slices(df, ["key"])
    assert partitioned.filter("key = 'wide'").select("_slice").distinct().count() > 4

    expected = []
    for key in {row[0] for row in counts}:
        values = sorted(value for k, value, n in counts if k == key for _ in range(n))
        quantiles = [
            values[math.ceil(len(values) * decile / 10) - 1] for decile in (1, 5, 10)
        ]
        expected.append((key, *quantiles, statistics.median(values)))
    aggregates = [quantile(0.1), quantile(0.5), quantile(1.0), median()]
    result = with_positions(partitioned, ["key"]).groupBy("key").agg(*aggregates)
    assert_same_rows(collect_rows(result), expected)

    pruned = with_positions(partitioned, ["key"], only_near=[0.1, 1.0])
    assert pruned.count() < len(counts) / 2
    result = pruned.groupBy("key").agg(quantile(0.1), quantile(1.0))
    assert_same_rows(
        collect_rows(result), [(key, p10, p100) for key, p10, _, p100, _ in expected]
    )


@pytest.fixture
def large_map(spark, awkward_dir) -> ZoneMap:
    return ZoneMap(read_table(spark, awkward_dir, "zone_map"), small_up_to=2)


def test_popular_routes_match_sql_with_large_zone_map(spark, awkward_dir, large_map):
    report = routes.popular_routes(
        large_map.assign(read_trips(spark, awkward_dir)), large_map
    )
    assert_matches_sql(report, popular_routes, awkward_dir)


def test_active_zones_match_sql_with_large_zone_map(spark, awkward_dir, large_map):
    report = zone_scores.zones_in_use(
        count_cells(read_trips(spark, awkward_dir)), large_map
    )
    assert_matches_sql(report, zones_in_use, awkward_dir)


@pytest.fixture(scope="module")
def many_zones_dir(tmp_path_factory) -> str:
    rng = random.Random(6)
    zones = [
        (
            end,
            zone_id,
            rng.uniform(-74.3, -73.7),
            rng.uniform(40.4, 41),
            f"Area {zone_id}",
            None,
        )
        for end in TRIP_ENDS
        for zone_id in range(1000)
    ]
    return write_dataset(
        tmp_path_factory.mktemp("zones"), trips=awkward.trips(), zone_map=zones
    )


@pytest.mark.parametrize(
    "job", [popular_routes, stream_route_stats, stream_hourly_zone_demand]
)
def test_reports_match_sql_with_2000_zones(spark, many_zones_dir, job):
    assert_matches_sql(job(spark, many_zones_dir), job, many_zones_dir)


def test_refine_zone_map_with_2000_zones(spark, many_zones_dir):
    refined = collect_rows(refine_zone_map(spark, many_zones_dir))
    assert_same_rows(refined, brute_force.expected_refined_zones(many_zones_dir))


def test_stream_zone_centres_with_2000_zones(spark, many_zones_dir):
    centres = [
        row[:6] for row in collect_rows(stream_zone_centres(spark, many_zones_dir))
    ]
    assert_same_rows(centres, brute_force.expected_decayed_centres(many_zones_dir))
