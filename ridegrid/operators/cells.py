"""Trip demand aggregated by grid cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.clock import format_month_index, month_index
from ridegrid.functions.grid import (
    CELL_COLUMNS,
    cell_coordinates,
    cell_id,
    cell_column_names,
)
from ridegrid.operators.graphs import connected_components, page_rank
from ridegrid.settings import DROPOFF, PICKUP, TRIP_ENDS
from ridegrid.workspace import materialise

CELL_PAIR = (*cell_column_names(PICKUP), *cell_column_names(DROPOFF))

# 2^14 registers per sketch give a standard error of 0.8%.
_SKETCH_BITS = 14
# Adjacency is symmetric, so only four of a cell's eight neighbours need checking.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def count_cells(
    trips: DataFrame, ends: Sequence[str] = TRIP_ENDS, by: Sequence[str] = ()
) -> DataFrame:
    """Count trips per trip end and cell in one scan, returning ``(*by, trip_end, x, y, trips)``."""
    stack_args = ", ".join(
        f"{index}, {', '.join(cell_column_names(end))}"
        for index, end in enumerate(ends)
    )
    return (
        trips.selectExpr(*by, f"stack({len(ends)}, {stack_args}) AS (end_index, x, y)")
        .groupBy(*by, "end_index", *CELL_COLUMNS)
        .agg(F.expr("count(*) AS trips"))
        .select(
            *by,
            F.get(F.lit(list(ends)), "end_index").alias("trip_end"),
            *CELL_COLUMNS,
            "trips",
        )
    )


def count_trip_ends_by_cell(trips: DataFrame) -> DataFrame:
    """Count combined pickups and dropoffs per cell, returning ``(x, y, trip_ends)``."""
    trip_ends = trips.selectExpr(f"stack(2, {', '.join(CELL_PAIR)}) AS (x, y)")
    return trip_ends.groupBy(*CELL_COLUMNS).agg(F.expr("count(*) AS trip_ends"))


def pickup_hotspots(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` pickup cells per hour of day, separately for weekdays and weekends.

    Each task emits only its local top N, so no single partition receives all cells for an hour.
    """
    slot_cols = ["weekend", "pickup_hour"]
    counts = (
        trips.filter("pickup_datetime IS NOT NULL")
        .groupBy(
            F.expr("dow >= 6 AS weekend"), "pickup_hour", *cell_column_names(PICKUP)
        )
        .agg(F.expr("count(*) AS trips"))
    )
    rank_window = Window.partitionBy(slot_cols).orderBy(
        F.desc("trips"), *cell_column_names(PICKUP)
    )
    ranked_cells = counts.withColumn("cell_rank", F.row_number().over(rank_window))
    # At most 48 rows, so this is safe to broadcast.
    slot_totals = counts.groupBy(slot_cols).agg(F.expr("sum(trips) AS slot_trips"))
    return (
        ranked_cells.filter(f"cell_rank <= {top_n}")
        .join(F.broadcast(slot_totals), slot_cols)
        .select(
            *slot_cols,
            "cell_rank",
            *cell_coordinates(*cell_column_names(PICKUP)),
            "trips",
            F.expr("trips / slot_trips AS trip_share"),
        )
    )


def monthly_coverage(trips: DataFrame) -> DataFrame:
    """Estimate distinct cells and cell pairs per month, plus an ``all`` row across months.

    Each task shuffles only small per-month HyperLogLog sketches. The ``all`` row merges them.
    """
    sketch_cols = {
        "pickup_cells": cell_id(*cell_column_names(PICKUP)),
        "dropoff_cells": cell_id(*cell_column_names(DROPOFF)),
        "cell_pairs": F.xxhash64(*CELL_PAIR),
    }
    monthly_sketches = (
        trips.filter("pickup_datetime IS NOT NULL")
        .withColumns({"month": month_index("pickup_date"), **sketch_cols})
        .groupBy("month")
        .agg(
            F.expr("count(*) AS trips"),
            *(
                F.expr(f"hll_sketch_agg({name}, {_SKETCH_BITS}) AS {name}")
                for name in sketch_cols
            ),
        )
    )
    return (
        monthly_sketches.withColumn(
            "pickup_month",
            F.explode(F.array(format_month_index("month"), F.lit("all"))),
        )
        .groupBy("pickup_month")
        .agg(
            F.expr("sum(trips) AS trips"),
            *(
                F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
                for name in sketch_cols
            ),
        )
    )


def frequent_cell_routes(trips: DataFrame, one_in: int = 2000) -> DataFrame:
    """Return the cell pairs that account for at least ``1 / one_in`` of inter-cell trips.

    Most pairs are rare, so counting them all would shuffle nearly one row per trip. Apriori pruning
    avoids this: both cells of a frequent pair must be frequent, and at most ``one_in`` cells per
    trip end are. The first scan finds those cells; the second counts the pairs among them exactly.
    """
    inter_cell_trips = trips.filter("pickup_x != dropoff_x OR pickup_y != dropoff_y")
    cells = materialise(count_cells(inter_cell_trips))
    min_support = _min_support_count(cells, one_in)
    for end in TRIP_ENDS:
        frequent_cells = cells.filter(f"trip_end = '{end}' AND trips >= {min_support}")
        frequent_cells = frequent_cells.select(*CELL_COLUMNS).toDF(
            *cell_column_names(end)
        )
        inter_cell_trips = inter_cell_trips.join(
            F.broadcast(frequent_cells), list(cell_column_names(end)), "left_semi"
        )
    return (
        inter_cell_trips.groupBy(*CELL_PAIR)
        .agg(F.expr("count(*) AS trips"))
        .filter(f"trips >= {min_support}")
        .select(
            *(
                c
                for end in TRIP_ENDS
                for c in cell_coordinates(*cell_column_names(end), f"{end}_cell")
            ),
            "trips",
        )
    )


def dense_pickup_regions(trips: DataFrame, one_in: int = 10_000) -> DataFrame:
    """Group adjacent cells that each have at least ``1 / one_in`` of all pickups into regions.

    A region is identified by its minimum ``(x, y)`` cell. There are at most ``one_in`` dense cells.
    """
    cells = materialise(count_cells(trips, [PICKUP]))
    dense_cells = cells.filter(
        f"trips >= {_min_support_count(cells, one_in)}"
    ).withColumn("node", cell_id())
    neighbours = F.array(
        *(cell_id(f"x + {dx}", f"y + {dy}") for dx, dy in _NEIGHBOUR_OFFSETS)
    )
    edges = dense_cells.select(
        F.expr("node AS source"), F.explode(neighbours).alias("target")
    ).join(dense_cells.selectExpr("node AS target"), "target")
    region_window = "OVER (PARTITION BY nvl(component, node))"
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .selectExpr(
            "*",
            f"min(struct(x, y)) {region_window} AS least_cell",
            f"count(*) {region_window} AS region_cells",
            f"sum(trips) {region_window} AS region_trips",
        )
        .select(
            *cell_coordinates(),
            "trips",
            *cell_coordinates("least_cell.x", "least_cell.y", "region"),
            "region_cells",
            "region_trips",
        )
    )


def flow_rank(
    trips: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over cells, treating each trip as an edge from pickup to dropoff."""
    edges = materialise(trips.groupBy(*CELL_PAIR).agg(F.expr("count(*) AS weight")))
    stack_args = "pickup_x, pickup_y, weight, 0L, dropoff_x, dropoff_y, 0L, weight"
    cells = materialise(
        edges.selectExpr(f"stack(2, {stack_args}) AS (x, y, departures, arrivals)")
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.expr("sum(departures) AS departures"), F.expr("sum(arrivals) AS arrivals")
        )
        .withColumn("node", cell_id())
    )
    source, target = (cell_id(*cell_column_names(end)) for end in TRIP_ENDS)
    scores = page_rank(
        cells.selectExpr("node", "departures AS out_weight"),
        edges.select(source.alias("source"), target.alias("target"), "weight"),
        iterations,
        damping,
    )
    return cells.join(scores, "node").select(
        *cell_coordinates(), "departures", "arrivals", "score"
    )


def _min_support_count(cells: DataFrame, one_in: int) -> int:
    """Return the minimum support count, ``ceil(total_trips / one_in)``."""
    total_trips = (
        cells.filter(f"trip_end = '{PICKUP}'")
        .selectExpr("nvl(sum(trips), 0)")
        .collect()[0][0]
    )
    return -(-total_trips // one_in)
