"""Exact nearest-neighbour search over any number of sites.

Small point sets use a brute-force search that scans the sites once without shuffling them. Larger
point sets use a branch-and-bound search over map tiles.

The tile search aggregates sites into a hierarchy of tiles, each 1/64 of its parent. Every point
starts with the coarsest tiles as candidates and expands them to their children level by level,
pruning tiles that can't contain a site closer than the best found so far. Each point is therefore
compared with a few dozen tiles per level and then the sites of a few leaf tiles, however dense,
skewed or distant the sites are. There is no fixed search radius or candidate limit.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ridegrid.functions.distance import (
    EARTH_RADIUS_MILES,
    great_circle_miles,
    squared_degrees,
)
from ridegrid.functions.literals import nested_literal, sql_double
from ridegrid.functions.numbers import is_finite
from ridegrid.workspace import materialise

# Use brute-force search for up to this many points.
MAX_BRUTE_FORCE_POINTS = 32
# Broadcast threshold in rows. Tile and site rows are about 100 bytes each.
BROADCAST_ROWS = 1_000_000

_BITS_PER_LEVEL = 3
_FINEST_LEVEL = 15
_CHILDREN_PER_TILE = 4**_BITS_PER_LEVEL
# Levels are aggregated in batches until every tile is small enough to search exhaustively.
# Level 6 is about a city block.
_LEVEL_RANGES = (range(1, 7), range(7, 10), range(10, _FINEST_LEVEL + 1))
_SITES_PER_TILE = 256
# Tolerance added to every bound so that floating-point error never prunes a tile.
_EPSILON = 1e-12
# Spark reshuffles for every grouping on double keys. The 64-bit hash of a single double is
# collision-free, so keying points by it preserves their partitioning across all levels.
_POINT_KEY = ["lon_key", "lat_key"]


@dataclass(frozen=True)
class Metric:
    """A distance function and a projection in which Euclidean distance ranks pairs the same way."""

    distance: Callable[[str, str, str, str], Column]
    axes: tuple[str, ...]
    straight_line: Callable[[float], float]


GREAT_CIRCLE_MILES = Metric(
    distance=great_circle_miles,
    axes=(
        "cos(radians(lat)) * cos(radians(lon))",
        "cos(radians(lat)) * sin(radians(lon))",
        "sin(radians(lat))",
    ),
    straight_line=lambda miles: 2
    * math.sin(min(miles / EARTH_RADIUS_MILES, math.pi) / 2),
)
SQUARED_DEGREES = Metric(
    distance=squared_degrees, axes=("lon", "lat"), straight_line=math.sqrt
)


def find_nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    metric: Metric = GREAT_CIRCLE_MILES,
    max_distance: float | None = None,
    broadcast_rows: int = BROADCAST_ROWS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Find the nearest site for each distinct point, omitting points with no site in range.

    Returns ``(lon, lat, site_id, distance, *carry)``. Both inputs need ``lon`` and ``lat``;
    ``sites`` also needs a unique ``site_id`` and the pass-through columns in ``carry``. Ties are
    broken by lowest ``site_id``. Rows without finite coordinates are ignored.
    ``points`` is read more than once.
    """
    has_valid_coords = is_finite("lon") & is_finite("lat")
    points = points.select("lon", "lat").filter(has_valid_coords)
    sites = sites.select("site_id", "lon", "lat", *carry).filter(has_valid_coords)
    head_rows = points.take(MAX_BRUTE_FORCE_POINTS + 1)
    if 0 < len(head_rows) <= MAX_BRUTE_FORCE_POINTS:
        matches = _brute_force_search(set(head_rows), sites, metric, carry)
    else:
        radius = (
            math.inf if max_distance is None else metric.straight_line(max_distance)
        )
        matches = _tile_search(points, sites, metric, radius, broadcast_rows)
        matches = (
            matches.join(sites.select("site_id", *carry), "site_id")
            if carry
            else matches
        )
    matches = matches.select("lon", "lat", "site_id", "distance", *carry)
    return (
        matches
        if max_distance is None
        else matches.filter(F.col("distance") <= max_distance)
    )


def _brute_force_search(
    points: set[Row], sites: DataFrame, metric: Metric, carry: Sequence[str]
) -> DataFrame:
    """Find each point's nearest site by partial aggregation, without sorting or shuffling sites."""
    point_literals = [
        [sql_double(degrees) for degrees in point] for point in sorted(points)
    ]
    distances = {
        f"to_{i}": metric.distance(*coords, "lon", "lat")
        for i, coords in enumerate(point_literals)
    }
    site_cols = ", ".join(["site_id", *carry])
    nearest_exprs = ", ".join(
        f"struct({lon} AS lon, {lat} AS lat, min(struct({distance} AS distance, {site_cols})) AS best)"
        for (lon, lat), distance in zip(point_literals, distances)
    )
    matches = sites.withColumns(distances).selectExpr(f"inline(array({nearest_exprs}))")
    return F.broadcast(
        matches.filter("best IS NOT NULL").select("lon", "lat", "best.*")
    )


def _tile_search(
    points: DataFrame,
    sites: DataFrame,
    metric: Metric,
    radius: float,
    broadcast_rows: int,
) -> DataFrame:
    """Find each point's nearest site by traversing the tile hierarchy.

    The ``reach`` column is an upper bound: the Euclidean distance to the nearest site seen so far.
    """
    axes = range(len(metric.axes))
    deduplicated_sites = sites.groupBy("lon", "lat").agg(
        F.expr("min(site_id) AS site_id")
    )
    sites = _project_sites(materialise(deduplicated_sites), metric)
    levels = _build_tile_levels(sites, axes)
    # The search fans out rows, so set the partition count to prevent coalescing by input size.
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frontier = _project_points(points, metric).repartition(num_partitions, *_POINT_KEY)
    frontier = frontier.withColumn("reach", F.lit(radius + _EPSILON))

    def join_children(
        parents: DataFrame, children: DataFrame, child_count: int
    ) -> DataFrame:
        children = F.broadcast(children) if child_count <= broadcast_rows else children
        return parents.join(children, ["parent_x", "parent_y"])

    frontier = _prune_candidate_tiles(
        frontier.select("*", _inline_rows(levels[0].tiles)), axes
    )
    for level in levels[1:]:
        frontier = _prune_candidate_tiles(
            join_children(frontier, level.tiles, level.tile_count), axes
        )

    leaves = sites.selectExpr("*", *_site_tile_exprs(str(levels[-1].number), "parent"))
    candidates = join_children(frontier, leaves, levels[-1].site_count)
    return _select_nearest(
        candidates.filter(f"{_distance_expr('site', axes)} <= reach"), metric
    )


def _with_axes(df: DataFrame, metric: Metric, prefix: str) -> DataFrame:
    axis_exprs = (f"{expr} AS {prefix}_{axis}" for axis, expr in enumerate(metric.axes))
    return df.selectExpr("*", *axis_exprs)


def _project_points(points: DataFrame, metric: Metric) -> DataFrame:
    keyed_points = points.selectExpr(
        "*", "xxhash64(lon) AS lon_key", "xxhash64(lat) AS lat_key"
    )
    return _with_axes(keyed_points, metric, "point")


def _project_sites(sites: DataFrame, metric: Metric) -> DataFrame:
    projected_sites = _with_axes(sites, metric, "site")
    return projected_sites.withColumnsRenamed({"lon": "site_lon", "lat": "site_lat"})


def _inline_rows(small_df: DataFrame) -> Column:
    """Collect a DataFrame of at most a few dozen rows into an ``inline`` generator expression."""
    rows = [row.asDict() for row in small_df.collect()]
    return F.inline(nested_literal(rows, f"ARRAY<{small_df.schema.simpleString()}>"))


def _select_nearest(candidates: DataFrame, metric: Metric) -> DataFrame:
    return (
        candidates.withColumn(
            "distance", metric.distance("lon", "lat", "site_lon", "site_lat")
        )
        .groupBy(_POINT_KEY)
        .agg(F.expr("min(struct(distance, site_id, lon, lat)) AS best"))
        .select("best.lon", "best.lat", "best.site_id", "best.distance")
    )


@dataclass(frozen=True)
class _TileLevel:
    number: int
    tiles: DataFrame
    tile_count: int
    site_count: int


def _build_tile_levels(sites: DataFrame, axes: range) -> list[_TileLevel]:
    """Build search levels, from the last with few tiles to the first with few sites per tile."""
    levels: list[_TileLevel] = []
    for level_range in _LEVEL_RANGES:
        tiles = materialise(_aggregate_tiles(sites, level_range, axes))
        stats_rows = (
            tiles.groupBy("level")
            .agg(F.count("*"), F.sum("sites"), F.max("sites"))
            .collect()
        )
        stats_by_level = {level: stats for level, *stats in stats_rows}
        for level in level_range:
            tile_count, site_count, max_sites_per_tile = stats_by_level.get(
                level, (0, 0, 0)
            )
            if tile_count <= _CHILDREN_PER_TILE:
                levels.clear()
            levels.append(
                _TileLevel(
                    level, tiles.filter(f"level = {level}"), tile_count, site_count
                )
            )
            if max_sites_per_tile <= _SITES_PER_TILE:
                return levels
    return levels


def _aggregate_tiles(sites: DataFrame, levels: range, axes: range) -> DataFrame:
    """Compute each non-empty tile's bounding box and a representative site (``witness_*``)."""
    return (
        sites.selectExpr("*", f"explode(sequence({levels[0]}, {levels[-1]})) AS level")
        .selectExpr("*", *_site_tile_exprs("level", "tile"))
        .groupBy("level", "tile_x", "tile_y")
        .agg(
            F.expr("count(*) AS sites"),
            *(
                F.expr(f"shiftright(tile_{axis}, {_BITS_PER_LEVEL}) AS parent_{axis}")
                for axis in "xy"
            ),
            *(F.expr(f"min(site_{axis}) AS low_{axis}") for axis in axes),
            *(F.expr(f"max(site_{axis}) AS high_{axis}") for axis in axes),
            *(
                F.expr(f"min_by(site_{axis}, site_id) AS witness_{axis}")
                for axis in axes
            ),
        )
    )


def _site_tile_exprs(level: str, prefix: str) -> list[str]:
    tiles_per_degree = 2 ** (_BITS_PER_LEVEL * _FINEST_LEVEL) / 360
    shift = f"{_BITS_PER_LEVEL} * ({_FINEST_LEVEL} - {level})"
    return [
        f"shiftright(floor(pmod({coord_col}, 360) * {tiles_per_degree!r}D), {shift}) AS {prefix}_{axis}"
        for axis, coord_col in (("x", "site_lon"), ("y", "site_lat"))
    ]


def _prune_candidate_tiles(candidates: DataFrame, axes: range) -> DataFrame:
    """Prune tiles whose bounding box is further from the point than its nearest known site."""
    bbox_distance = _euclidean_norm_expr(
        [f"greatest(low_{a} - point_{a}, point_{a} - high_{a}, 0)" for a in axes]
    )
    point_cols = [*_POINT_KEY, "lon", "lat", *(f"point_{axis}" for axis in axes)]
    upper_bound = (
        f"min(to_witness) OVER (PARTITION BY {', '.join(_POINT_KEY)}) + {_EPSILON}"
    )
    return (
        candidates.selectExpr(
            *point_cols,
            "reach",
            "tile_x",
            "tile_y",
            f"{bbox_distance} AS to_box",
            f"{_distance_expr('witness', axes)} AS to_witness",
        )
        .filter("to_box <= reach")
        .withColumn("reach", F.expr(f"least(reach, {upper_bound})"))
        .filter("to_box <= reach")
        .selectExpr(*point_cols, "reach", "tile_x AS parent_x", "tile_y AS parent_y")
    )


def _distance_expr(target: str, axes: range) -> str:
    return _euclidean_norm_expr([f"point_{axis} - {target}_{axis}" for axis in axes])


def _euclidean_norm_expr(components: Sequence[str]) -> str:
    return f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"
