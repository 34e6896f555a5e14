"""Curate trips by flagging rejected rows and imputing invalid values with medians."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.numbers import is_positive_finite
from ridegrid.operators.cleaning import in_bounds
from ridegrid.operators.features import has_plausible_duration
from ridegrid.operators.joins import lookup_join
from ridegrid.operators.quality import flag_duplicates
from ridegrid.operators.quantiles import quantile, sort_into_slices, with_positions
from ridegrid.operators.zoning import ZONE_PAIR_KEYS
from ridegrid.workspace import materialise

# Maps each imputed column to the column that records the source of its value.
SOURCE_COLUMNS = {
    "duration_min": "duration_source",
    "trip_distance": "distance_source",
    "fare_amount": "fare_source",
}
# Input columns required for imputation.
IMPUTATION_COLUMNS = ("trip_id", *ZONE_PAIR_KEYS, "duration_s", *SOURCE_COLUMNS)


def with_rejection_reason(
    raw: DataFrame, first_occurrences: DataFrame | None = None
) -> DataFrame:
    """Add ``reason``: ``out_of_bounds``, else ``repeat`` for later duplicates, else null.

    ``first_occurrences`` is passed to :func:`flag_duplicates`.
    """
    is_out_of_bounds = ~in_bounds().eqNullSafe(True)
    reason = F.when(is_out_of_bounds, "out_of_bounds").when(
        F.col("is_repeat"), "repeat"
    )
    return (
        flag_duplicates(raw, first_occurrences)
        .withColumn("reason", reason)
        .drop("is_repeat")
    )


def impute_invalid_values(zoned_trips: DataFrame) -> DataFrame:
    """Replace invalid durations, distances and fares with the exact median of the valid values.

    Each source column is ``own`` (original value), ``route`` (zone pair median), ``all`` (global
    median) or ``none`` (still null). For an even count, the median is the lower middle value.
    """
    valid_values = {
        name: F.when(is_positive_finite(name), F.col(name)) for name in SOURCE_COLUMNS
    }
    valid_values["duration_min"] = F.when(
        has_plausible_duration(), F.col("duration_min")
    )
    trips = zoned_trips.withColumns({**valid_values, "route": F.array(*ZONE_PAIR_KEYS)})

    medians = materialise(_compute_medians(trips))
    global_medians = dict(
        medians.filter("route IS NULL").select("measure", "median").collect()
    )
    route_medians = (
        medians.filter("route IS NOT NULL")
        .groupBy("route")
        .agg(
            F.expr("map_from_entries(collect_list(struct(measure, median))) AS typical")
        )
    )
    imputed_cols = {}
    for measure_index, (name, source_col) in enumerate(SOURCE_COLUMNS.items()):
        candidates = {
            "own": F.col(name),
            "route": F.col("typical")[measure_index],
            "all": F.lit(global_medians.get(measure_index)),
        }
        imputed_cols[name] = F.coalesce(*candidates.values())
        source_labels = (
            F.when(value.isNotNull(), label) for label, value in candidates.items()
        )
        imputed_cols[source_col] = F.coalesce(*source_labels, F.lit("none"))
    return (
        lookup_join(trips, route_medians, ["route"])
        .withColumns(imputed_cols)
        .select("trip_id", *ZONE_PAIR_KEYS, *SOURCE_COLUMNS, *SOURCE_COLUMNS.values())
    )


def _compute_medians(trips: DataFrame) -> DataFrame:
    """Return ``(measure, route, median)`` rows, where a null route marks the global median."""
    keys = ["measure", "route"]
    value_counts = (
        trips.select(
            *ZONE_PAIR_KEYS,
            F.posexplode(F.array(*SOURCE_COLUMNS)).alias("measure", "value")
        )
        .filter("value IS NOT NULL")
        .groupBy(*ZONE_PAIR_KEYS, "measure", "value")
        .count()
        .withColumn("route", F.explode(F.array(F.array(*ZONE_PAIR_KEYS), F.lit(None))))
        .groupBy(*keys, "value")
        .agg(F.expr("sum(count) AS n"))
    )
    median_candidates = with_positions(
        sort_into_slices(value_counts, keys), keys, only_near=[0.5]
    )
    return median_candidates.groupBy(keys).agg(quantile(0.5).alias("median"))
