import math
import random

import pytest

from ridegrid.functions.literals import create_local_df
from ridegrid.operators.centres import with_nearest_centre
from ridegrid.operators.nearest import SQUARED_DEGREES, find_nearest_sites
from tests.brute_force import miles
from tests.support import assert_same_rows, get_executed_plan, collect_rows

RANDOM = random.Random(5)


def random_points(
    count: int, lon: float, lat: float, spread: float
) -> list[tuple[float, float]]:
    return [
        (lon + RANDOM.uniform(-spread, spread), lat + RANDOM.uniform(-spread, spread))
        for _ in range(count)
    ]


# A city-wide spread, a cluster a few metres across, duplicate coordinates, and outliers
# that exercise coordinate wraparound.
POSITIONS = [
    *random_points(500, -73.95, 40.75, 0.2),
    *random_points(600, -73.7, 40.9, 0.00002),
    *[(-74.0, 40.5)] * 300,
    *[
        (-74.5, 41.0),
        (-74.25, 41.0),
        (179.99, 10.0),
        (0.0, 0.0),
        (100.0, 89.9),
        (-73.9, 407.5),
    ],
]
RANDOM.shuffle(POSITIONS)
SITES = [(site_id, *position) for site_id, position in enumerate(POSITIONS)]
INVALID_SITES = [
    (-1, None, 40.75),
    (-2, float("nan"), 40.75),
    (-3, -73.9, float("inf")),
]
POINTS = [
    *[(-74.0, 40.5), (-74.375, 41.0), (-179.99, 10.0)],
    *[(-80.0, 89.9), (106.05, -40.75), (-0.1, -0.1)],
    *random_points(10, -73.7, 40.9, 0.0001),
    *random_points(150, -73.95, 40.75, 0.3),
    *random_points(50, -73.0, 41.0, 2.0),
]


def search(spark, points, sites=(*SITES, *INVALID_SITES), **options):
    return find_nearest_sites(
        create_local_df(spark, points, "lon DOUBLE, lat DOUBLE"),
        create_local_df(spark, sites, "site_id BIGINT, lon DOUBLE, lat DOUBLE"),
        **options,
    )


def brute_force_nearest(
    points, distance=miles, max_distance=float("inf")
) -> list[tuple]:
    nearest = [
        min((distance(*point, *site[1:]), site[0]) for site in SITES)
        for point in points
    ]
    return [
        (*point, site, dist)
        for point, (dist, site) in zip(points, nearest)
        if dist <= max_distance
    ]


@pytest.mark.parametrize("points", [POINTS[:20], POINTS], ids=["few", "many"])
@pytest.mark.parametrize(
    "reach", [{}, {"max_distance": 1.0}], ids=["anywhere", "within a mile"]
)
def test_finds_nearest_site(spark, points, reach):
    result = search(spark, [*points, points[0], (None, 1.0)], **reach)
    assert_same_rows(collect_rows(result), brute_force_nearest(points, **reach))


def test_finds_nearest_site_without_broadcast(spark):
    assert_same_rows(
        collect_rows(search(spark, POINTS, broadcast_rows=0)),
        brute_force_nearest(POINTS),
    )


def test_supports_squared_degrees_metric(spark):
    expected = brute_force_nearest(
        POINTS, lambda x1, y1, x2, y2: (x1 - x2) ** 2 + (y1 - y2) ** 2
    )
    assert_same_rows(
        collect_rows(search(spark, POINTS, metric=SQUARED_DEGREES)), expected
    )


@pytest.mark.parametrize("points", [POINTS[:3], POINTS], ids=["few", "many"])
def test_returns_no_rows_when_all_sites_are_invalid(spark, points):
    assert search(spark, points, INVALID_SITES).count() == 0


@pytest.mark.parametrize("decoys", [0, 50], ids=["few", "many"])
def test_nearest_centre_breaks_ties_by_lowest_id_and_propagates_nulls(spark, decoys):
    centres = {9: [0.0], 4: [2.0]} | {-n: [-5.0 - n] for n in range(decoys)}
    df = create_local_df(spark, [(0,), (1000,), (1500,), (None,)], "x INT")
    *assigned, unassigned = with_nearest_centre(df, ["x"], centres, "zone").collect()
    assert assigned == [(0, 9, 0.0), (1000, 4, 1.0), (1500, 4, 0.25)]
    assert unassigned.zone is None
    assert math.isnan(unassigned.zone_cost)
    assert {
        row.zone for row in with_nearest_centre(df, ["x"], {}, "zone").collect()
    } == {None}


def test_filter_on_nearest_centre_does_not_recompute_distances(spark):
    assigned = with_nearest_centre(
        spark.range(9), ["id"], {0: [1.25], 1: [7.5]}, "zone"
    )
    filtered = assigned.filter("zone = 1 OR zone > 5")
    assert get_executed_plan(filtered).count("1.25") == get_executed_plan(
        assigned
    ).count("1.25")
