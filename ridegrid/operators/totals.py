"""Additive trip metrics that can be re-aggregated.

Means can't be merged, but their sums and counts can. A totals row holds ``trips`` and, for each
measure, ``<measure>_sum`` and ``<measure>_count``. A single trip can also be a totals row, so the
same report runs on trips, on a shared daily summary, or on a stored table plus a new delivery.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each measure to its source column. Durations use whole seconds so that sums are exact.
_MEASURES = {
    "duration": "duration_s",
    "distance": "trip_distance",
    "fare": "fare_amount",
    "cost": "cost",
}
_FIGURES = (
    "trips",
    *(f"{measure}_{suffix}" for measure in _MEASURES for suffix in ("sum", "count")),
)


def as_totals(trips: DataFrame) -> DataFrame:
    """Add the sum and count columns that make each trip a totals row."""
    metric_exprs = ["1L AS trips"]
    for measure, column in _MEASURES.items():
        metric_exprs += [
            f"{column} AS {measure}_sum",
            f"nvl2({column}, 1L, 0L) AS {measure}_count",
        ]
    return trips.selectExpr("*", *metric_exprs)


def roll_up(totals: DataFrame, *keys: str | Column) -> DataFrame:
    """Group by ``keys`` and sum the metric columns present in ``totals``."""
    metric_columns = [name for name in totals.columns if name in _FIGURES]
    return totals.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in metric_columns)
    )


def means(*measures: str) -> list[Column]:
    """Return an ``avg_<measure>`` column per measure, null when there are no values.

    Duration is returned in minutes, as ``avg_duration_min``.
    """
    return [
        (
            F.expr("try_divide(duration_sum, duration_count * 60) AS avg_duration_min")
            if measure == "duration"
            else F.expr(f"try_divide({measure}_sum, {measure}_count) AS avg_{measure}")
        )
        for measure in measures
    ]
