"""K-means has many valid solutions, so these tests check fit quality and downstream results."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from ridegrid.functions.literals import create_local_df
from ridegrid.operators import kmeans, zone_fitting
from ridegrid.plans import routes, trips, zones
from ridegrid.plans.steps import read_trips, read_zone_map
from ridegrid.settings import TRIP_ENDS
from tests import brute_force
from tests.brute_force import read_cells, recompute_centres, nearest_centres
from tests.support import (
    assert_same_rows,
    make_prepared_trips,
    read_report_rows,
    ride,
    collect_rows,
    session_settings,
)


def assert_good_fit(points, centres, k, max_cost_ratio=1 / 3) -> float:
    assert len(centres) == min(k, len(np.unique(points, axis=0)))
    nearest, sq_distances = nearest_centres(points, centres)
    updated_cost = ((points - recompute_centres(points, centres)[nearest]) ** 2).sum()
    assert updated_cost >= 0.95 * sq_distances.sum()
    assert (
        sq_distances.sum()
        <= max_cost_ratio * ((points - points.mean(axis=0)) ** 2).sum()
    )
    return sq_distances.sum()


def assert_clusters(points, rows, max_cost_ratio=1 / 3) -> None:
    """Check fit quality and per-cluster totals for ``rows`` of ``(cluster_id, *centre, trips, cost)``."""
    centres = [row[1:-2] for row in sorted(rows)]
    assert_good_fit(points, centres, 12, max_cost_ratio)
    nearest, sq_distances = nearest_centres(points, centres)
    expected = [
        (
            cluster_id,
            *centre,
            int((nearest == cluster_id).sum()),
            float(sq_distances[nearest == cluster_id].sum()),
        )
        for cluster_id, centre in enumerate(centres)
    ]
    assert_same_rows(rows, expected)


@pytest.fixture
def named_zones(spark, data_dir) -> dict[str, list[tuple]]:
    """Return ``(lon, lat, area, zip)`` for each fitted zone, grouped by trip end."""
    fitted_zones = sorted(zones.fit_zones(spark, data_dir).collect())
    zones_by_end = {}
    for end in TRIP_ENDS:
        centres = [
            (zone.lon, zone.lat) for zone in fitted_zones if zone.trip_end == end
        ]
        zones_by_end[end] = [
            c + a
            for c, a in zip(
                centres, brute_force.find_nearest_addresses(data_dir, centres)
            )
        ]
    return zones_by_end


def expected_zone_tags(data_dir, named_zones) -> list[tuple]:
    table = brute_force.read_clean_columns(
        data_dir, "trip_id", "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat"
    )
    tags_by_end = []
    for end, points in zip(TRIP_ENDS, (table[:, 1:3], table[:, 3:])):
        labels = [
            (
                zone_id,
                lon,
                lat,
                "JFK Terminal" if zip_code == "11420" else area,
                zip_code,
            )
            for zone_id, (lon, lat, area, zip_code) in enumerate(named_zones[end])
        ]
        nearest, _ = nearest_centres(points, [zone[:2] for zone in named_zones[end]])
        tags_by_end.append([labels[zone_id] for zone_id in nearest])
    return [
        (int(trip_id), *pickup, *dropoff)
        for trip_id, pickup, dropoff in zip(table[:, 0], *tags_by_end)
    ]


def test_fit_zones(spark, data_dir):
    rows = collect_rows(zones.fit_zones(spark, data_dir))
    for end in TRIP_ENDS:
        assert_clusters(
            read_cells(data_dir, end), [row[1:] for row in rows if row[0] == end]
        )


def test_zones_by_daypart(spark, data_dir):
    rows = collect_rows(zones.zones_by_daypart(spark, data_dir))
    for hour in (0, 6, 12, 18):
        points = read_cells(
            data_dir, "pickup", f"pickup_hour BETWEEN {hour} AND {hour + 5}"
        )
        assert_clusters(points, [row[1:] for row in rows if row[0] == hour])


def test_trip_corridors(spark, data_dir):
    points = brute_force.read_cell_pairs(data_dir)
    assert_clusters(points, collect_rows(zones.trip_corridors(spark, data_dir)), 1 / 2)


def test_zone_cost_sweep(spark, data_dir):
    fits = zones.zone_cost_sweep(spark, data_dir).collect()
    param_grid = [("pickup", k) for k in range(10, 20)] + [
        ("dropoff", k) for k in range(10, 15)
    ]
    assert [(fit.trip_end, fit.k) for fit in fits] == param_grid
    points = {end: read_cells(data_dir, end) for end in TRIP_ENDS}
    for fit in fits:
        centres = list(zip(fit.centre_lons, fit.centre_lats))
        assert fit.cost == pytest.approx(
            assert_good_fit(points[fit.trip_end], centres, fit.k)
        )


def test_zone_fit_restarts(spark, data_dir):
    fits = zones.zone_fit_restarts(spark, data_dir).collect()
    assert [fit.seed for fit in fits] == [1, 2, 3, 4, 5]
    best = min(fits, key=lambda fit: (fit.cost, fit.seed))
    assert [fit for fit in fits if fit.best] == [best]

    points = read_cells(data_dir, "pickup")
    centres = {fit.seed: list(zip(fit.centre_lons, fit.centre_lats)) for fit in fits}
    labels = {
        seed: nearest_centres(points, centres[seed])[0].tolist() for seed in centres
    }
    for fit in fits:
        assert fit.cost == pytest.approx(assert_good_fit(points, centres[fit.seed], 12))
        contingency_table = Counter(zip(labels[fit.seed], labels[best.seed]))
        assert fit.agreement == pytest.approx(
            zone_fitting.rand_index(contingency_table)
        )


def test_rand_index_equals_pairwise_agreement_rate():
    labels = [(n % 3, n * n % 5) for n in range(40)]
    agreements = [(a[0] == b[0]) == (a[1] == b[1]) for a, b in combinations(labels, 2)]
    assert zone_fitting.rand_index(Counter(labels)) == pytest.approx(
        np.mean(agreements)
    )
    assert zone_fitting.rand_index({(0, 0): 1}) == 1


def test_refine_zone_map(spark, data_dir):
    refined = collect_rows(zones.refine_zone_map(spark, data_dir))
    assert_same_rows(refined, brute_force.expected_refined_zones(data_dir))


def test_large_fit_matches_lloyds_algorithm_on_all_cells(spark):
    rng = np.random.default_rng(3)
    grid_coords = np.rint(rng.normal((-73_950, 40_750), (90, 60), (40_000, 2))).astype(
        int
    )
    cells, counts = np.unique(grid_coords, axis=0, return_counts=True)
    assert len(cells) > 20_000
    rows = [(True, *cell, n) for cell, n in zip(cells.tolist(), counts.tolist())]
    cell_counts_df = create_local_df(
        spark, rows, "everyone BOOLEAN, x INT, y INT, trips BIGINT"
    )
    requests = [kmeans.FitRequest(True, 12, seed) for seed in (1, 2)]
    with kmeans.held(cell_counts_df, "everyone", ("x", "y")) as points:
        inits = kmeans.init_centres(points, requests)
        fits = kmeans.fit(points, requests)

    assert not set(inits[0][1]) & set(inits[1][1])
    for (_, initial_centres), fit in zip(inits, fits):
        centres, iterations = brute_force.run_lloyd_kmeans(
            grid_coords / 1000, initial_centres
        )
        assert fit.iterations == iterations
        assert_same_rows(fit.centres, map(tuple, centres.tolist()))


def test_fitted_zone_map_is_stored_as_an_input_table(
    spark, data_dir, named_zones, tmp_path
):
    zones.fitted_zone_map(spark, data_dir, str(tmp_path))
    stored_df = read_zone_map(spark, str(tmp_path / "fitted_zone_map")).zones
    expected = [
        (end, n, *zone) for end in TRIP_ENDS for n, zone in enumerate(named_zones[end])
    ]
    assert_same_rows(collect_rows(stored_df), expected)


def test_zone_list_keeps_the_first_zone_of_each_name(
    spark, data_dir, named_zones, tmp_path
):
    first_zone_by_name = {}
    for end in TRIP_ENDS:
        for zone_id, zone in enumerate(named_zones[end]):
            first_zone_by_name.setdefault(zone[2], (end, zone_id, *zone))
    assert collect_rows(zones.zone_list(spark, data_dir, str(tmp_path))) == list(
        first_zone_by_name.values()
    )
    report_rows = read_report_rows(tmp_path / "zone_list")
    written_keys = [(row["trip_end"], int(row["zone_id"])) for row in report_rows]
    assert written_keys == [zone[:2] for zone in first_zone_by_name.values()]


def test_tag_trips_with_fitted_zones(spark, data_dir, named_zones):
    tagged_df = trips.tag_trips_with_fitted_zones(spark, data_dir)
    assert_same_rows(collect_rows(tagged_df), expected_zone_tags(data_dir, named_zones))


def test_popular_fitted_routes(spark, data_dir, named_zones, tmp_path):
    pair_counts = Counter(tag[1:] for tag in expected_zone_tags(data_dir, named_zones))
    counts_by_name = Counter()
    for pair, count in pair_counts.items():
        if pair[3] is None or pair[3] != pair[8]:
            counts_by_name[pair[3], pair[8]] += count
    expected = [
        (
            p[0],
            p[5],
            *p[1:3],
            *p[6:8],
            p[3],
            p[8],
            count,
            counts_by_name.get((p[3], p[8])),
        )
        for p, count in pair_counts.items()
    ]
    result_df = routes.popular_fitted_routes(spark, data_dir, str(tmp_path))
    assert_same_rows(collect_rows(result_df), expected)
    written_counts = [
        int(row["trips"])
        for row in read_report_rows(tmp_path / "popular_fitted_routes")
    ]
    assert written_counts == sorted(counts_by_name.values(), reverse=True)


def test_fits_one_zone_per_cell_when_fewer_cells_than_k(spark):
    rides = [ride(start=(-73.9 - n / 100, 40.7)) for n in (0, 1, 2, 2, 2)]
    assert_same_rows(
        collect_rows(zone_fitting.fit_zones(make_prepared_trips(spark, rides))),
        [
            ("pickup", 0, -73.92, 40.7, 3, 0.0),
            ("pickup", 1, -73.91, 40.7, 1, 0.0),
            ("pickup", 2, -73.9, 40.7, 1, 0.0),
            ("dropoff", 0, -73.95, 40.78, 5, 0.0),
        ],
    )


def test_fit_zones_supports_large_k(spark, awkward_dir):
    zones_df = zone_fitting.fit_zones(read_trips(spark, awkward_dir), k=40)
    centres = collect_rows(zones_df.filter("trip_end = 'pickup'").select("lon", "lat"))
    assert_good_fit(read_cells(awkward_dir, "pickup"), centres, 40)


def test_centres_do_not_depend_on_partitioning(spark, sample_dir):
    def fit_centres(num_partitions: int) -> list[tuple]:
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            repartitioned_df = read_trips(spark, sample_dir).repartition(num_partitions)
            return collect_rows(zone_fitting.fit_zones(repartitioned_df).drop("cost"))

    assert fit_centres(1) == fit_centres(7)


def test_fit_cost_is_comparable_to_unweighted_mllib_kmeans(spark, sample_dir):
    trips_df = read_trips(spark, sample_dir)
    features_df = VectorAssembler(
        inputCols=["lon", "lat"], outputCol="features"
    ).transform(trips_df.selectExpr("pickup_x / 1000 AS lon", "pickup_y / 1000 AS lat"))
    baseline_cost = KMeans(k=12, seed=1).fit(features_df).summary.trainingCost
    fitted_zones = (
        zone_fitting.fit_zones(trips_df).filter("trip_end = 'pickup'").collect()
    )
    assert sum(zone.cost for zone in fitted_zones) <= 1.1 * baseline_cost
