"""Brute-force, in-memory reference implementations of the search and clustering algorithms."""

import math
import re
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

from ridegrid.settings import TRIP_ENDS
from tests.support import collect_rows, run_sql


def read_clean_columns(data_dir: str, *columns: str, where: str = "true") -> np.ndarray:
    """Read numeric columns of the clean trips into an array with one row per trip."""
    query = f"-- uses: clean\nSELECT {', '.join(columns)} FROM clean WHERE {where}"
    table = run_sql(data_dir, query)
    return np.column_stack([column.to_numpy() for column in table.columns])


def read_cells(data_dir: str, trip_end: str, where: str = "true") -> np.ndarray:
    return read_clean_columns(
        data_dir, f"{trip_end}_lon", f"{trip_end}_lat", where=where
    )


def read_cell_pairs(data_dir: str) -> np.ndarray:
    return read_clean_columns(
        data_dir, "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat"
    )


def read_zone_centres(data_dir: str) -> list[tuple]:
    return collect_rows(
        run_sql(data_dir, "SELECT trip_end, zone_id, lon, lat FROM zone_map ORDER BY 2")
    )


def snapped(degrees: float) -> float:
    return float(Decimal(repr(degrees)).quantize(Decimal("0.001"), ROUND_HALF_UP))


def miles(lon_a: float, lat_a: float, lon_b: float, lat_b: float) -> float:
    lon_term = math.sin(math.radians(lon_b - lon_a) / 2) ** 2
    lat_term = math.sin(math.radians(lat_b - lat_a) / 2) ** 2
    haversine = (
        lat_term
        + math.cos(math.radians(lat_a)) * math.cos(math.radians(lat_b)) * lon_term
    )
    return 2 * 6373 * 0.62137 * math.asin(math.sqrt(min(haversine, 1)))


def nearest_centres(points: np.ndarray, centres) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre index (lowest on ties) and squared distance to it."""
    squared_distances = (
        (points[:, None, :] - np.asarray(centres)[None, :, :]) ** 2
    ).sum(axis=2)
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1)


def recompute_centres(points: np.ndarray, centres) -> np.ndarray:
    labels, _ = nearest_centres(points, centres)
    return np.array(
        [
            (
                points[labels == cluster].mean(axis=0)
                if (labels == cluster).any()
                else centre
            )
            for cluster, centre in enumerate(centres)
        ]
    )


def run_lloyd_kmeans(points: np.ndarray, centres) -> tuple[np.ndarray, int]:
    """Run Lloyd's k-means and return the final centres and the iteration count.

    Stops when no centre moves more than 0.0001 degrees, or after 20 iterations.
    """
    for iterations in range(1, 21):
        previous_centres = np.asarray(centres)
        centres = recompute_centres(points, centres)
        if np.linalg.norm(centres - previous_centres, axis=1).max() <= 1e-4:
            break
    return centres, iterations


def expected_refined_zones(data_dir: str) -> list[tuple]:
    expected = []
    for trip_end in TRIP_ENDS:
        points, zones = read_cells(data_dir, trip_end), [
            z for z in read_zone_centres(data_dir) if z[0] == trip_end
        ]
        centres, iterations = run_lloyd_kmeans(points, [zone[2:] for zone in zones])
        sizes = np.bincount(
            nearest_centres(points, centres)[0], minlength=len(centres)
        ).tolist()
        expected += [
            (*z[:2], *c, n, iterations)
            for z, c, n in zip(zones, centres.tolist(), sizes)
        ]
    return expected


def expected_decayed_centres(data_dir: str) -> list[tuple]:
    initial_zones = read_zone_centres(data_dir)
    month_expr = "file_month[1:4]::INT * 12 + file_month[6:7]::INT"
    expected = []
    for trip_end in TRIP_ENDS:
        table = read_clean_columns(
            data_dir, month_expr, f"{trip_end}_lon", f"{trip_end}_lat"
        )
        zones = [row for row in initial_zones if row[0] == trip_end]
        centres = np.array([zone[2:] for zone in zones])
        weights = np.zeros(len(zones))
        trip_counts = np.zeros(len(zones), int)
        for month in range(int(table[:, 0].min()), int(table[:, 0].max()) + 1):
            points = table[table[:, 0] == month, 1:]
            month_counts = np.bincount(
                nearest_centres(points, centres)[0], minlength=len(zones)
            )
            weights = weights * 0.5 ** (1 / 3) + month_counts
            trip_counts = trip_counts + month_counts
            learning_rates = month_counts / np.maximum(weights, 1)
            centres += learning_rates[:, None] * (
                recompute_centres(points, centres) - centres
            )
        zone_stats = zip(
            zones, centres.tolist(), weights.tolist(), trip_counts.tolist()
        )
        expected += [
            (*zone[:2], *centre, weight, n) for zone, centre, weight, n in zone_stats
        ]
    return expected


def find_nearest_addresses(
    data_dir: str, centres
) -> list[tuple[str | None, str | None]]:
    """Return the area name and ZIP code of the place nearest to each centre's grid cell."""
    query = (
        "SELECT * FROM places WHERE isfinite(lon) AND isfinite(lat) ORDER BY place_id"
    )
    places = run_sql(data_dir, query).to_pylist()
    addresses = []
    for lon, lat in centres:
        cell = snapped(lon), snapped(lat)
        place = min(places, key=lambda place: miles(*cell, place["lon"], place["lat"]))
        names = [
            place[field] for field in ("commercial", "neighbourhood", "suburb", "road")
        ]
        zip_match = re.match("[0-9]{5}", place["postcode"] or "")
        addresses.append(
            (
                next((n for n in names if n is not None), None),
                zip_match and zip_match[0],
            )
        )
    return addresses


def components(nodes, get_neighbours) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    component_ids = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node in nodes and node not in component_ids:
                component_ids[node] = start
                stack.extend(get_neighbours(node))
    return component_ids
