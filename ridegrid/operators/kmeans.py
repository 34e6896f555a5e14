"""Weighted K-Means over grid points, implemented as DataFrame aggregations.

Trips in the same cell share a point, so models are fitted on distinct points weighted by trip
count; the objective is the same as with one point per trip. Each pass assigns every point to its
nearest centre and aggregates by cluster. All passes, including initialisation, scan every point
and collect only a few rows per centre to the driver.

MLlib's ``KMeans`` is not used, for four reasons. It fits one model per pass, whereas a sweep here
fits all of its models in the same passes. It doesn't accept initial centres. Its initialisation
ignores weights, which biases it towards low-traffic outlier cells. And its result depends on the
partitioning, whereas hash-based sampling and integer sums give the same centres on any cluster.
"""

import math
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import chain, count
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.grid import STEPS_PER_DEGREE
from ridegrid.functions.literals import nested_literal, sql_double
from ridegrid.operators.centres import (
    MAX_INLINE_CENTRES,
    with_nearest_centre,
    with_nearest_centre_from_array,
)
from ridegrid.workspace import cached, materialise

Point = tuple[float, ...]
Model = tuple[Hashable, Sequence[Point]]

MAX_ITERATIONS = 20
# A fit has converged when no centre moves by more than this many degrees.
TOLERANCE = 1e-4

# Number of k-means|| sampling passes after the first point is chosen.
_INIT_STEPS = 2

# Models in a pass are padded to the same size with sentinel centres that are never the nearest.
_SENTINEL_COORDINATE = 1e100


@dataclass(frozen=True)
class WeightedPoints:
    """Distinct grid points weighted by ``trips``. Each ``group`` value is fitted separately."""

    rows: DataFrame
    group: str
    axes: Sequence[str]


@dataclass(frozen=True)
class FitRequest:
    """Parameters for fitting a model to one group of points."""

    group: Hashable
    k: int
    seed: int


@dataclass(frozen=True)
class Cluster:
    """A centre in degrees, with the count, sum of squared distances and mean of its trips."""

    centre: Point
    trips: int
    cost: float
    mean: Point


@dataclass(frozen=True)
class FitResult:
    """The clusters of one model. A cluster's ID is its index in ``clusters``."""

    group: Hashable
    clusters: Sequence[Cluster]
    iterations: int = 0

    @property
    def centres(self) -> list[Point]:
        return [cluster.centre for cluster in self.clusters]

    @property
    def means(self) -> list[Point]:
        return [cluster.mean for cluster in self.clusters]

    @property
    def cost(self) -> float:
        return math.fsum(cluster.cost for cluster in self.clusters)

    @property
    def next_move(self) -> float:
        """The maximum distance between a centre and the mean of its trips."""
        return max(math.dist(cluster.centre, cluster.mean) for cluster in self.clusters)


class _SamplingRun(NamedTuple):
    """A k-means|| run shared by fits with similar ``k``.

    Each pass samples one point from each of ``lanes`` hash buckets.
    """

    group: Hashable
    seed: int
    lanes: int


@contextmanager
def held(
    counts: DataFrame, group: str, axes: Sequence[str]
) -> Iterator[WeightedPoints]:
    """Materialise the points to survive executor loss, and cache them for repeated passes."""
    with cached(materialise(counts)) as cached_df:
        yield WeightedPoints(cached_df, group, axes)


def fit(
    points: WeightedPoints,
    requests: Sequence[FitRequest],
    max_iterations: int = MAX_ITERATIONS,
) -> list[FitResult]:
    """Fit one model per request, with centres ordered from west to east.

    A group with fewer than ``k`` distinct points gets one centre per point.
    """
    initial_models = init_centres(points, requests)
    return _run_lloyd(points, initial_models, sorted, TOLERANCE, max_iterations)


def refine_centres(
    points: WeightedPoints,
    initial_centres: Mapping[Hashable, Sequence[Point]],
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> list[FitResult]:
    """Refine each group's initial centres until none moves more than ``tolerance`` degrees.

    Centre order is preserved, and centres of empty clusters are unchanged.
    """
    return _run_lloyd(
        points, list(initial_centres.items()), list, tolerance, max_iterations
    )


def init_centres(points: WeightedPoints, requests: Sequence[FitRequest]) -> list[Model]:
    """Initialise ``k`` centres per request using weighted k-means|| (Bahmani et al., 2012).

    Each pass samples points in proportion to trip count times squared distance to the nearest
    existing candidate. A final pass aggregates trips by nearest candidate, and the resulting
    clusters are merged down to ``k``.
    """
    runs = [
        _SamplingRun(r.group, r.seed, (MAX_INLINE_CENTRES - 1) * -(-r.k // 20))
        for r in requests
    ]
    candidates: dict[_SamplingRun, list[Point]] = {run: [] for run in runs}
    active_runs = list(candidates)
    for pass_index in count():
        samples = _sample_candidates(
            points, {run: candidates[run] for run in active_runs}, pass_index
        )
        for run, new_candidates in samples.items():
            candidates[run] += new_candidates
        active_runs = [
            run
            for run in samples
            if pass_index < _INIT_STEPS or len(candidates[run]) < run.lanes
        ]
        if not active_runs:
            break
    fits = dict(
        zip(
            candidates,
            evaluate_models(
                points, [(run.group, candidates[run]) for run in candidates]
            ),
        )
    )
    return [
        (r.group, _merge_clusters(fits[run].clusters, r.k))
        for r, run in zip(requests, runs)
    ]


def evaluate_models(points: WeightedPoints, models: Sequence[Model]) -> list[FitResult]:
    """Compute cluster statistics for all ``(group, centres)`` models in a single pass."""
    cluster_stats = {
        (row.model, row.cluster): row
        for row in _aggregate_clusters(points, models).collect()
    }

    def build_cluster(model_id: int, cluster_id: int, centre: Point) -> Cluster:
        row = cluster_stats.get((model_id, cluster_id))
        if row is None:
            return Cluster(centre, 0, 0.0, centre)
        mean = tuple(total / (row.trips * STEPS_PER_DEGREE) for total in row.step_sums)
        return Cluster(centre, row.trips, row.cost, mean)

    return [
        FitResult(
            group,
            [build_cluster(model_id, i, centre) for i, centre in enumerate(centres)],
        )
        for model_id, (group, centres) in enumerate(models)
    ]


def _run_lloyd(
    points: WeightedPoints,
    initial_models: Sequence[Model],
    order_centres: Callable[[list[Point]], list[Point]],
    tolerance: float,
    max_iterations: int,
) -> list[FitResult]:
    """Run Lloyd's algorithm on all models together, skipping converged models in later passes."""
    fits = evaluate_models(points, initial_models)
    active_ids = [i for i, result in enumerate(fits) if result.clusters]
    for iteration in range(1, max_iterations + 1):
        if not active_ids:
            break
        updated_fits = evaluate_models(
            points, [(fits[i].group, order_centres(fits[i].means)) for i in active_ids]
        )
        unconverged_ids = [i for i in active_ids if fits[i].next_move > tolerance]
        for i, result in zip(active_ids, updated_fits):
            fits[i] = replace(result, iterations=iteration)
        active_ids = unconverged_ids
    return fits


def _aggregate_clusters(points: WeightedPoints, models: Sequence[Model]) -> DataFrame:
    step_sums = ", ".join(f"sum(trips * {axis})" for axis in points.axes)
    return (
        _assign_clusters(points, models)
        .groupBy("model", "cluster")
        .agg(
            F.expr("sum(trips) AS trips"),
            F.expr("sum(trips * cluster_cost) AS cost"),
            F.expr(f"array({step_sums}) AS step_sums"),
        )
    )


def _assign_clusters(points: WeightedPoints, models: Sequence[Model]) -> DataFrame:
    """Return a row per point and ``model`` in its group, with ``cluster`` and ``cluster_cost``."""
    models_by_group: dict[Hashable, list[tuple[int, Sequence[Point]]]] = {}
    for model_id, (group, centres) in enumerate(models):
        models_by_group.setdefault(group, []).append((model_id, centres))

    def explode_models(encode: Callable[[list], Column], *fields: str) -> DataFrame:
        cases = (
            F.when(F.expr(points.group) == g, encode(group_models))
            for g, group_models in models_by_group.items()
        )
        return points.rows.select(
            "*", F.inline(F.coalesce(*cases)).alias("model", *fields)
        )

    def encode_as_arrays(group_models: list) -> Column:
        values = [
            {"model": model_id, "centres": centres}
            for model_id, centres in group_models
        ]
        return nested_literal(
            values, "ARRAY<STRUCT<model INT, centres ARRAY<ARRAY<DOUBLE>>>>"
        )

    def encode_as_columns(group_models: list) -> Column:
        structs = []
        for model_id, centres in group_models:
            padding = [_SENTINEL_COORDINATE] * (
                (max_k - len(centres)) * len(points.axes)
            )
            values = [str(model_id), *map(sql_double, chain(*centres, padding))]
            structs.append(f"struct({', '.join(values)})")
        return F.expr(f"array({', '.join(structs)})")

    max_k = max(len(centres) for _, centres in models)
    if max_k > MAX_INLINE_CENTRES:
        return with_nearest_centre_from_array(
            explode_models(encode_as_arrays, "list"), points.axes, "list", "cluster"
        )
    # Pass the centres as data rather than code, so every pass reuses the compiled plan.
    fields = [[f"centre_{i}_{axis}" for axis in points.axes] for i in range(max_k)]
    exploded_df = explode_models(encode_as_columns, *chain(*fields))
    return with_nearest_centre(
        exploded_df, points.axes, dict(enumerate(fields)), "cluster"
    )


def _sample_candidates(
    points: WeightedPoints,
    candidates: Mapping[_SamplingRun, Sequence[Point]],
    pass_index: int,
) -> dict[_SamplingRun, list[Point]]:
    """Sample new candidates for each run with points left. The first pass samples one point.

    Points are hashed into buckets, and the one with the smallest exponential sampling key in each
    bucket is selected, which samples in proportion to weight. A seeded hash supplies the randomness.
    """
    axes = ", ".join(points.axes)
    seeds = ", ".join(f"{run.seed}L" for run in candidates)
    bucket_counts = ", ".join(str(run.lanes if pass_index else 1) for run in candidates)
    uniform = f"(shiftrightunsigned(luck, 11) + 1) / {2**53}D"
    sampled_df = (
        _assign_clusters(
            points, [(run.group, centres) for run, centres in candidates.items()]
        )
        .selectExpr(
            "model",
            *points.axes,
            "trips * nanvl(cluster_cost, 1) AS pull",
            f"xxhash64({axes}, array({seeds})[model], {pass_index}) AS luck",
        )
        .groupBy("model", F.expr(f"pmod(luck, array({bucket_counts})[model])"))
        .agg(
            F.expr(
                f"min(if(pull > 0, struct(-ln({uniform}) / pull, {axes}), NULL)) AS winner"
            )
        )
        .filter("winner IS NOT NULL")
        .select("model", "winner")
    )
    samples: dict[_SamplingRun, list[Point]] = {}
    for model_id, (_, *steps) in sorted(sampled_df.collect()):
        point = tuple(step / STEPS_PER_DEGREE for step in steps)
        samples.setdefault(list(candidates)[model_id], []).append(point)
    return samples


def _merge_clusters(clusters: Sequence[Cluster], k: int) -> list[Point]:
    """Merge clusters down to ``k`` using Ward linkage (Ward, 1963) and return their means."""
    means = np.array([cluster.mean for cluster in clusters])
    weights = np.array([cluster.trips for cluster in clusters], float)

    def find_best_merge(i: int) -> tuple[float, int]:
        merge_costs = (
            ((means - means[i]) ** 2).sum(axis=1)
            * weights
            * weights[i]
            / (weights + weights[i])
        )
        merge_costs[weights == 0] = merge_costs[i] = math.inf
        return merge_costs.min(), int(merge_costs.argmin())

    best_merges = {i: find_best_merge(i) for i in range(len(clusters))}
    while len(best_merges) > k:
        target = min(best_merges, key=best_merges.get)
        pair = [target, best_merges[target][1]]
        means[target] = np.average(means[pair], axis=0, weights=weights[pair])
        weights[pair] = weights[pair].sum(), 0
        del best_merges[pair[1]]
        best_merges |= {
            i: find_best_merge(i) for i in best_merges if best_merges[i][1] in pair
        }
    return sorted(tuple(means[i].tolist()) for i in best_merges)
