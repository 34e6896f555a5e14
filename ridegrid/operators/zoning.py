"""Assign trips to the zones of a zone map and enrich them with zone labels."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ridegrid.functions.grid import (
    CELL_COLUMNS,
    cell_column_names,
    grid_to_degrees,
    degrees_to_grid,
)
from ridegrid.functions.literals import create_local_df
from ridegrid.operators.centres import MAX_INLINE_CENTRES, with_nearest_centre
from ridegrid.operators.joins import BROADCAST_BYTES, lookup_join, estimate_size_bytes
from ridegrid.operators.nearest import SQUARED_DEGREES, find_nearest_sites
from ridegrid.settings import AREA_BY_ZIP, DROPOFF, PICKUP, TRIP_ENDS
from ridegrid.workspace import materialise

ZONE_PAIR_KEYS = ("pickup_zone", "dropoff_zone")

# Maps with at most this many zones are collected to the driver and broadcast in label joins.
SMALL_MAP_MAX_ZONES = 1024


def override_area_by_zip(area_by_zip: Mapping[str, str] = AREA_BY_ZIP) -> Column:
    """Return the area override for ``zip``, falling back to the ``area`` column."""
    overrides = (
        F.when(F.col("zip") == zip_code, area) for zip_code, area in area_by_zip.items()
    )
    return F.coalesce(*overrides, "area")


class ZoneMap:
    """Zone centres per trip end, stored as rows of ``(trip_end, zone_id, lon, lat, area, zip)``.

    Each trip end is assigned to the centre nearest its grid cell by Euclidean distance in degrees,
    with ties broken by the lowest ``zone_id``. Pickup and dropoff zone IDs are independent.

    A small set of centres is inlined as an expression, so zones are assigned during the scan. For
    larger sets, the nearest centre is computed once per distinct cell and joined to the trips.
    Streaming input always uses the expression because its cells are not known in advance.
    """

    def __init__(self, zones: DataFrame, small_up_to: int = SMALL_MAP_MAX_ZONES):
        rows = zones.take(small_up_to + 1)
        is_small = len(rows) <= small_up_to
        self._rows = rows if is_small else None
        self.zones = (
            create_local_df(zones.sparkSession, rows, zones.schema)
            if is_small
            else zones
        )

    def centres(self, end: str) -> dict[int, tuple[float, float]]:
        """Return the ``(lon, lat)`` centres for one trip end, keyed and sorted by zone ID."""
        end_zones = (zone for zone in self._centres if zone.trip_end == end)
        return dict(sorted((zone.zone_id, (zone.lon, zone.lat)) for zone in end_zones))

    def zone_ids(self, end: str) -> DataFrame:
        """Return the zone IDs for one trip end as the column ``<end>_zone``."""
        return self._of_end(end).selectExpr(f"zone_id AS {end}_zone")

    def assign(self, trips: DataFrame, ends: Sequence[str] = TRIP_ENDS) -> DataFrame:
        """Add ``<end>_zone`` for each trip end; null if the map has no zone for that end."""
        zoned_trips = trips
        for end in ends:
            can_inline = (
                self._rows is not None and len(self.centres(end)) <= MAX_INLINE_CENTRES
            )
            if can_inline or trips.isStreaming:
                zoned_trips = with_nearest_centre(
                    zoned_trips,
                    cell_column_names(end),
                    self.centres(end),
                    f"{end}_zone",
                )
            else:
                zoned_trips = lookup_join(
                    zoned_trips, self._search_cells(trips, end), cell_column_names(end)
                )
        return zoned_trips.drop(*(f"{end}_zone_cost" for end in ends))

    def assign_cells(self, cells: DataFrame) -> DataFrame:
        """Add ``zone_id`` to rows of ``(trip_end, x, y)``."""
        end_cell_columns = {
            column: F.col(axis)
            for end in TRIP_ENDS
            for column, axis in zip(cell_column_names(end), CELL_COLUMNS)
        }
        zone_id_expr = (
            f"if(trip_end = '{PICKUP}', {PICKUP}_zone, {DROPOFF}_zone) AS zone_id"
        )
        return self.assign(cells.withColumns(end_cell_columns)).selectExpr(
            *cells.columns, zone_id_expr
        )

    def label(self, df: DataFrame, ends: Sequence[str] = TRIP_ENDS) -> DataFrame:
        """Add the area, ZIP and centre of each ``<end>_zone``, applying the airport override."""
        for end in ends:
            labels = (
                self._of_end(end)
                .withColumn("area", override_area_by_zip())
                .selectExpr(
                    f"zone_id AS {end}_zone",
                    f"lon AS {end}_centre_lon",
                    f"lat AS {end}_centre_lat",
                    f"area AS {end}_area",
                    f"zip AS {end}_zip",
                )
            )
            df = self._join(df, labels, [f"{end}_zone"])
        return df

    def describe(self, df: DataFrame) -> DataFrame:
        """Left-join the zone map's columns to ``df`` on ``(trip_end, zone_id)``."""
        return self._join(df, self.zones, ["trip_end", "zone_id"])

    @cached_property
    def _centres(self) -> list[Row]:
        """Collect the zone centres to the driver.

        They are serialised with the query plan, so the broadcast size limit applies. That limit
        allows over a million zones.
        """
        if self._rows is not None:
            return self._rows
        centres = self.zones.select("trip_end", "zone_id", "lon", "lat")
        if (size_bytes := estimate_size_bytes(centres)) > BROADCAST_BYTES:
            raise ValueError(
                f"{size_bytes} bytes of zone centres are too many to send to every task"
            )
        return centres.collect()

    def _of_end(self, end: str) -> DataFrame:
        return self.zones.filter(F.col("trip_end") == end)

    def _join(self, df: DataFrame, zones: DataFrame, join_keys: list[str]) -> DataFrame:
        if self._rows is None:
            return lookup_join(df, zones, join_keys)
        return df.join(F.broadcast(zones), join_keys, "left")

    def _search_cells(self, trips: DataFrame, end: str) -> DataFrame:
        x_col, y_col = cell_column_names(end)
        cells = materialise(trips.select(x_col, y_col).distinct())
        points = cells.select(
            grid_to_degrees(x_col).alias("lon"), grid_to_degrees(y_col).alias("lat")
        )
        sites = self._of_end(end).withColumnRenamed("zone_id", "site_id")
        return find_nearest_sites(points, sites, SQUARED_DEGREES).select(
            degrees_to_grid("lon").alias(x_col),
            degrees_to_grid("lat").alias(y_col),
            F.expr(f"site_id AS {end}_zone"),
        )
