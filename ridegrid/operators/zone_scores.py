"""Clustering quality metrics for how well a zone map fits the trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.distance import great_circle_miles
from ridegrid.functions.grid import cell_coordinates
from ridegrid.operators.joins import lookup_join
from ridegrid.operators.zoning import ZoneMap
from ridegrid.workspace import materialise

_ZONE_KEYS = ["trip_end", "zone_id"]


def zones_in_use(cells: DataFrame, zone_map: ZoneMap) -> DataFrame:
    """Return trip and cell counts and mean and max miles to the centre for each zone with trips."""
    return (
        zone_map.describe(zone_map.assign_cells(cells))
        .filter("zone_id IS NOT NULL")
        .select("*", *cell_coordinates())
        .withColumn("miles", great_circle_miles("cell_lon", "cell_lat", "lon", "lat"))
        .groupBy(_ZONE_KEYS)
        .agg(
            F.expr("sum(trips) AS trips"),
            F.expr("count(*) AS cells"),
            F.expr("sum(miles * trips) / sum(trips) AS avg_miles"),
            F.expr("max(miles) AS max_miles"),
        )
    )


def zone_silhouette(cells: DataFrame, zone_map: ZoneMap) -> DataFrame:
    """Return each zone's mean silhouette score, from -1 (misassigned) to 1 (well separated).

    Distances are in squared degrees. The mean squared distance from a point to a zone's trips is
    its squared distance to their centroid plus their variance, which avoids pairwise comparisons.
    """
    zoned_df = materialise(zone_map.assign_cells(cells).filter("zone_id IS NOT NULL"))
    # Integer sums keep the variance exact, even though it is tiny relative to the squared coordinates.
    zone_stats = (
        zoned_df.withColumn("weight", F.expr("cast(trips AS DECIMAL(18, 0))"))
        .groupBy(_ZONE_KEYS)
        .agg(
            F.expr("sum(trips) AS size"),
            F.expr("sum(weight * x) AS sum_x"),
            F.expr("sum(weight * y) AS sum_y"),
            F.expr("sum(weight * x * x + weight * y * y) AS sum_squares"),
        )
        .selectExpr(
            "trip_end",
            "struct(zone_id, size, double(sum_x) / size AS x, double(sum_y) / size AS y,"
            " double(size * sum_squares - sum_x * sum_x - sum_y * sum_y) / size / size AS variance)"
            " AS shape",
        )
        .groupBy("trip_end")
        .agg(F.expr("collect_list(shape) AS shapes"))
    )

    def mean_squared_distance(zone: str) -> str:
        return f"(pow(x - {zone}.x, 2) + pow(y - {zone}.y, 2) + {zone}.variance)"

    other_zones = "filter(shapes, shape -> shape.zone_id != zone_id)"
    silhouette = "nvl(try_divide(outside - inside, greatest(inside, outside)), 0)"
    return (
        lookup_join(zoned_df, zone_stats, ["trip_end"])
        .selectExpr("*", "filter(shapes, shape -> shape.zone_id = zone_id)[0] AS own")
        .selectExpr(
            *_ZONE_KEYS,
            "trips",
            f"try_divide({mean_squared_distance('own')} * own.size, own.size - 1) AS inside",
            f"array_min(transform({other_zones}, other -> {mean_squared_distance('other')})) AS outside",
        )
        .groupBy(_ZONE_KEYS)
        .agg(
            F.expr("sum(trips) AS trips"),
            F.expr(f"sum(trips * {silhouette}) / sum(trips) AS silhouette"),
        )
    )
