"""Reports on trip costs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.numbers import is_positive_finite
from ridegrid.operators.quantiles import median, sort_into_slices, with_positions


def cost_by_distance(trips: DataFrame, max_mile_band: int = 30) -> DataFrame:
    """Return mean and exact median cost, cost per mile and mean tip by rate code and mile band.

    Sums are aggregated alongside the value counts needed for the median, so trips are scanned once.
    """
    group_keys = ["rate_code", "mile_band"]
    value_counts = (
        trips.filter(is_positive_finite("trip_distance") & is_positive_finite("cost"))
        .withColumn("mile_band", F.expr(f"int(least(trip_distance, {max_mile_band}))"))
        .groupBy(*group_keys, F.expr("cost AS value"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(trip_distance) AS miles"),
            F.expr("sum(tip_amount) AS tips"),
        )
    )
    return (
        with_positions(sort_into_slices(value_counts, group_keys), group_keys)
        .groupBy(group_keys)
        .agg(
            F.expr("sum(n) AS trips"),
            F.expr("sum(value * n) / sum(n) AS avg_cost"),
            median().alias("median_cost"),
            F.expr("sum(value * n) / sum(miles) AS cost_per_mile"),
            F.expr("sum(tips) / sum(n) AS avg_tip"),
        )
    )
