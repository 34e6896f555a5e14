import random
from collections import Counter, defaultdict
from itertools import pairwise, product
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridegrid.functions.literals import create_local_df
from ridegrid.operators import cells as cell_operators
from ridegrid.operators import graphs
from ridegrid.operators.graphs import connected_components, page_rank
from ridegrid.plans import cells
from tests import brute_force
from tests.support import assert_same_rows, make_prepared_trips, ride, collect_rows


def reference_pagerank(edges: list[tuple], iterations: int) -> dict:
    nodes = sorted({node for edge in edges for node in edge})
    index = {node: position for position, node in enumerate(nodes)}
    source, target = (
        np.array([index[edge[side]] for edge in edges]) for side in (0, 1)
    )
    out_degree = np.bincount(source, minlength=len(nodes))
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        contribs = np.bincount(target, scores[source] / out_degree[source], len(nodes))
        scores = 0.15 / len(nodes) + 0.85 * (
            contribs + scores[out_degree == 0].sum() / len(nodes)
        )
    return dict(zip(nodes, scores.tolist()))


def reference_dense_regions(points, one_in: int) -> list[tuple]:
    counts = Counter((round(lon * 1000), round(lat * 1000)) for lon, lat in points)
    dense = {cell for cell, trips in counts.items() if trips * one_in >= len(points)}
    offsets = list(product((-1, 0, 1), repeat=2))
    roots = brute_force.components(
        dense, lambda c: [(c[0] + dx, c[1] + dy) for dx, dy in offsets]
    )
    sizes = Counter(roots.values())
    trip_totals = Counter()
    for cell in dense:
        trip_totals[roots[cell]] += counts[cell]
    return [
        (
            x / 1000,
            y / 1000,
            counts[x, y],
            root[0] / 1000,
            root[1] / 1000,
            sizes[root],
            trip_totals[root],
        )
        for (x, y), root in roots.items()
    ]


def test_flow_rank(spark, data_dir):
    cell_pairs = brute_force.read_cell_pairs(data_dir)
    edges = [((a, b), (c, d)) for a, b, c, d in cell_pairs.tolist()]
    departures, arrivals = (Counter(side) for side in zip(*edges))
    expected = [
        (*c, departures[c], arrivals[c], score)
        for c, score in reference_pagerank(edges, 20).items()
    ]
    result = collect_rows(cells.flow_rank(spark, data_dir))
    assert_same_rows(result, expected)
    assert sum(row[-1] for row in result) == pytest.approx(1)


@pytest.mark.parametrize("links_per_lane", [1, 100], ids=["split hubs", "whole hubs"])
@pytest.mark.parametrize(
    "dead_ends", [[], [(1, 8), (2, 9)]], ids=["closed", "dead ends"]
)
def test_page_rank(spark, links_per_lane, dead_ends):
    edges = [(0, 1), (0, 1), (0, 2), (1, 1), (1, 2), (2, 0), (3, 0), *dead_ends]
    expected = reference_pagerank(edges, 7)
    out_degree = Counter(source for source, _ in edges)
    nodes = [(node, out_degree[node]) for node in expected]
    scores = page_rank(
        create_local_df(spark, nodes, "node BIGINT, out_weight BIGINT"),
        create_local_df(
            spark,
            [(*edge, weight) for edge, weight in Counter(edges).items()],
            "source BIGINT, target BIGINT, weight BIGINT",
        ),
        iterations=7,
        links_per_lane=links_per_lane,
    )
    assert_same_rows(collect_rows(scores), expected.items())


def test_page_rank_splits_hub_edges_across_partitions(spark):
    nodes = spark.range(2000).selectExpr(
        "id AS node", "if(id = 0, 2000L, 0L) AS out_weight"
    )
    edges = spark.range(2000).selectExpr("0L AS source", "id AS target", "1L AS weight")
    with patch.object(graphs, "cached", wraps=graphs.cached) as cached_spy:
        scores = page_rank(nodes, edges, iterations=1, links_per_lane=50)
    partition_sizes = (
        cached_spy.call_args.args[0].groupBy(F.spark_partition_id()).count()
    )
    assert max(row["count"] for row in partition_sizes.collect()) < 1500
    assert scores.agg(F.sum("score")).first()[0] == pytest.approx(1)


def test_dense_pickup_regions(spark, data_dir):
    expected = reference_dense_regions(
        brute_force.read_cells(data_dir, "pickup").tolist(), 10_000
    )
    assert_same_rows(
        collect_rows(cells.dense_pickup_regions(spark, data_dir)), expected
    )


def test_sparse_cell_separates_regions_and_density_threshold_is_inclusive(spark):
    diagonal = [
        (round(-73.9 + n / 1000, 3), round(40.7 - n / 1000, 3)) for n in range(7)
    ]
    points = [*diagonal, *diagonal[:3], *diagonal[4:], (-73.5, 40.5)]
    result = cell_operators.dense_pickup_regions(
        make_prepared_trips(spark, map(ride, points)), one_in=7
    )
    assert_same_rows(collect_rows(result), reference_dense_regions(points, 7))
    assert [row.region_cells for row in result.collect()] == [3] * 6


@pytest.mark.parametrize("local_links", [0, 40, 1000])
def test_connected_components_on_chain_star_and_random_edges(spark, local_links):
    rng = random.Random(2)
    edges = [
        *pairwise(range(150)),
        *((200, leaf) for leaf in range(201, 300)),
        *((rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(50)),
        (-1, -1),
    ]
    neighbours = defaultdict(list)
    for source, target in edges:
        neighbours[source].append(target)
        neighbours[target].append(source)

    edges_df = create_local_df(spark, edges, "source BIGINT, target BIGINT")
    result = sorted(collect_rows(connected_components(edges_df, local_links)))
    min_nodes = {}
    min_node_labels = [
        (node, min_nodes.setdefault(component, node)) for node, component in result
    ]
    assert min_node_labels == sorted(
        brute_force.components(neighbours, neighbours.get).items()
    )
