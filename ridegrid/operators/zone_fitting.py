"""Fit zones and corridors by k-means clustering of pickup and dropoff cells."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.grid import CELL_COLUMNS, cell_column_names
from ridegrid.functions.literals import create_local_df
from ridegrid.operators import kmeans
from ridegrid.operators.cells import CELL_PAIR, count_cells
from ridegrid.operators.centres import with_nearest_centre
from ridegrid.operators.geocoding import name_centres
from ridegrid.operators.kmeans import FitResult, FitRequest
from ridegrid.operators.zoning import ZoneMap
from ridegrid.settings import DROPOFF, PICKUP, TRIP_ENDS, ZONE_COUNT, ZONE_SEED
from ridegrid.sources.schemas import TABLE_SCHEMAS

# Candidate values of k for each trip end.
SWEEP_ZONE_COUNTS = {PICKUP: range(10, 20), DROPOFF: range(10, 15)}

_ZONE_SCHEMA = "zone_id BIGINT, lon DOUBLE, lat DOUBLE, trips BIGINT"
_CENTRE_LISTS_SCHEMA = "centre_lons ARRAY<DOUBLE>, centre_lats ARRAY<DOUBLE>"


def fit_zones(
    trips: DataFrame, k: int = ZONE_COUNT, seed: int = ZONE_SEED
) -> DataFrame:
    """Fit ``k`` centres per trip end, each with its trip count and sum of squared distances."""
    requests = [FitRequest(end, k, seed) for end in TRIP_ENDS]
    with kmeans.held(count_cells(trips), "trip_end", CELL_COLUMNS) as points:
        fits = kmeans.fit(points, requests)
    schema = f"trip_end STRING, {_ZONE_SCHEMA}, cost DOUBLE"
    return create_local_df(trips.sparkSession, _cluster_rows(fits), schema)


def fit_zone_map(
    trips: DataFrame, places: DataFrame, k: int = ZONE_COUNT, seed: int = ZONE_SEED
) -> ZoneMap:
    """Fit pickup and dropoff zones and name each after the place nearest its centre."""
    return ZoneMap(
        name_centres(fit_zones(trips, k, seed), places).select(
            TABLE_SCHEMAS["zone_map"].names
        )
    )


def zone_cost_sweep(
    trips: DataFrame,
    zone_counts: Mapping[str, Iterable[int]] = SWEEP_ZONE_COUNTS,
    seed: int = ZONE_SEED,
) -> DataFrame:
    """Return the k-means cost and centres per trip end and zone count, to help choose ``k``."""
    requests = [
        FitRequest(end, k, seed)
        for end, k_values in zone_counts.items()
        for k in k_values
    ]
    with kmeans.held(count_cells(trips), "trip_end", CELL_COLUMNS) as points:
        fits = kmeans.fit(points, requests)
    rows = [
        (request.group, request.k, fit.cost, *_centre_lists(fit))
        for request, fit in zip(requests, fits)
    ]
    schema = f"trip_end STRING, k INT, cost DOUBLE, {_CENTRE_LISTS_SCHEMA}"
    return create_local_df(trips.sparkSession, rows, schema)


def zones_by_daypart(
    trips: DataFrame, daypart_hours: int = 6, k: int = ZONE_COUNT, seed: int = ZONE_SEED
) -> DataFrame:
    """Fit pickup zones separately for each block of ``daypart_hours`` hours in the day."""
    cells = (
        trips.filter("pickup_datetime IS NOT NULL")
        .groupBy(
            F.expr(
                f"int(pickup_hour DIV {daypart_hours} * {daypart_hours}) AS from_hour"
            ),
            *cell_column_names(PICKUP),
        )
        .agg(F.expr("count(*) AS trips"))
    )
    requests = [
        FitRequest(from_hour, k, seed) for from_hour in range(0, 24, daypart_hours)
    ]
    with kmeans.held(cells, "from_hour", cell_column_names(PICKUP)) as points:
        fits = kmeans.fit(points, requests)
    schema = f"from_hour INT, {_ZONE_SCHEMA}, cost DOUBLE"
    return create_local_df(trips.sparkSession, _cluster_rows(fits), schema)


def trip_corridors(
    trips: DataFrame, k: int = ZONE_COUNT, seed: int = ZONE_SEED
) -> DataFrame:
    """Find the main travel corridors by clustering pickup and dropoff cells jointly."""
    cell_pairs = trips.groupBy(*CELL_PAIR).agg(
        F.expr("count(*) AS trips"), F.expr("true AS everyone")
    )
    with kmeans.held(cell_pairs, "everyone", CELL_PAIR) as points:
        fits = kmeans.fit(points, [FitRequest(True, k, seed)])
    coordinate_fields = ", ".join(
        f"{end}_lon DOUBLE, {end}_lat DOUBLE" for end in TRIP_ENDS
    )
    schema = f"corridor_id BIGINT, {coordinate_fields}, trips BIGINT, cost DOUBLE"
    return create_local_df(
        trips.sparkSession, [row[1:] for row in _cluster_rows(fits)], schema
    )


def zone_fit_restarts(
    trips: DataFrame, seeds: Sequence[int] = range(1, 6), k: int = ZONE_COUNT
) -> DataFrame:
    """Fit pickup zones once per seed and compare each fit with the lowest-cost one.

    ``agreement`` is the Rand index: the fraction of trip pairs that both fits group together or
    both separate. It is computed from a contingency table, so pairs are never enumerated.
    """
    requests = [FitRequest(PICKUP, k, seed) for seed in seeds]
    with kmeans.held(count_cells(trips, [PICKUP]), "trip_end", CELL_COLUMNS) as points:
        fits = dict(zip(seeds, kmeans.fit(points, requests)))
        best_seed = min(seeds, key=lambda seed: (fits[seed].cost, seed))
        contingency_tables = _build_contingency_tables(
            points.rows, list(fits.values()), list(fits).index(best_seed)
        )
    rows = [
        (seed, fit.cost, seed == best_seed, rand_index(table), *_centre_lists(fit))
        for (seed, fit), table in zip(fits.items(), contingency_tables)
    ]
    schema = (
        f"seed INT, cost DOUBLE, best BOOLEAN, agreement DOUBLE, {_CENTRE_LISTS_SCHEMA}"
    )
    return create_local_df(trips.sparkSession, rows, schema)


def rand_index(contingency_table: Mapping[tuple[int, int], int]) -> float:
    """Compute the Rand index of two clusterings from the trip count per pair of cluster labels."""
    sizes_a, sizes_b = Counter(), Counter()
    for (label_a, label_b), trip_count in contingency_table.items():
        sizes_a[label_a] += trip_count
        sizes_b[label_b] += trip_count

    def count_pairs(sizes: Mapping) -> int:
        return sum(comb(size, 2) for size in sizes.values())

    discordant_pairs = (
        count_pairs(sizes_a) + count_pairs(sizes_b) - 2 * count_pairs(contingency_table)
    )
    return 1 - discordant_pairs / max(comb(sizes_a.total(), 2), 1)


def refine_zone_map(trips: DataFrame, zone_map: ZoneMap) -> DataFrame:
    """Refit zones to the trips, starting from the map's centres and preserving its zone IDs."""
    initial_centres = {end: list(zone_map.centres(end).values()) for end in TRIP_ENDS}
    with kmeans.held(count_cells(trips), "trip_end", CELL_COLUMNS) as points:
        fits = kmeans.refine_centres(points, initial_centres)
    rows = [
        (fit.group, zone_id, *cluster.centre, cluster.trips, fit.iterations)
        for fit in fits
        for zone_id, cluster in zip(zone_map.centres(fit.group), fit.clusters)
    ]
    return create_local_df(
        trips.sparkSession, rows, f"trip_end STRING, {_ZONE_SCHEMA}, rounds INT"
    )


def _cluster_rows(fits: Sequence[FitResult]) -> list[tuple]:
    return [
        (fit.group, cluster_id, *cluster.centre, cluster.trips, cluster.cost)
        for fit in fits
        for cluster_id, cluster in enumerate(fit.clusters)
    ]


def _centre_lists(fit: FitResult) -> tuple[list[float], list[float]]:
    return [lon for lon, _ in fit.centres], [lat for _, lat in fit.centres]


def _build_contingency_tables(
    cells: DataFrame, fits: Sequence[FitResult], best_index: int
) -> list[dict[tuple[int, int], int]]:
    """For each fit, count trips by their zone in that fit and their zone in the best fit."""
    for index, fit in enumerate(fits):
        cells = with_nearest_centre(
            cells, CELL_COLUMNS, dict(enumerate(fit.centres)), f"zone_{index}"
        )
    zone_columns = ", ".join(f"zone_{index}" for index in range(len(fits)))
    counts = (
        cells.selectExpr(
            f"posexplode(array({zone_columns})) AS (fit, zone)",
            f"zone_{best_index}",
            "trips",
        )
        .groupBy("fit", "zone", f"zone_{best_index}")
        .sum("trips")
    )
    tables: list[dict] = [{} for _ in fits]
    for index, zone, best_zone, trip_count in counts.collect():
        tables[index][zone, best_zone] = trip_count
    return tables
