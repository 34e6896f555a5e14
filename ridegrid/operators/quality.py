"""Data profiling and data quality checks for ride records."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StringType

from ridegrid.functions.clock import date_label
from ridegrid.functions.literals import create_local_df
from ridegrid.functions.numbers import is_positive_finite
from ridegrid.functions.parsing import try_parse
from ridegrid.operators.cleaning import fill_defaults, in_bounds
from ridegrid.operators.features import has_plausible_duration
from ridegrid.operators.joins import lookup_join
from ridegrid.operators.quantiles import quantile, sort_into_slices, with_positions
from ridegrid.sources.schemas import COORDINATE_COLUMNS, RIDE_SCHEMA, RIDE_FIELDS
from ridegrid.workspace import materialise

# The charges that sum to a ride's total, and the allowed discrepancy in dollars.
CHARGE_COLUMNS = ("fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount")
TOTAL_TOLERANCE = 0.005

_QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
_FENCE_TOLERANCE = 1e-9
_NUMERIC_FIELDS = [
    field.name for field in RIDE_SCHEMA if isinstance(field.dataType, NumericType)
]
_TEXT_FIELDS = [field.name for field in RIDE_SCHEMA if field.dataType == StringType()]
# Drift histogram bins are about 4% wide and span 1/16 to 1,024; values outside are clamped.
_BINS_PER_DOUBLING = 16
_LOWEST_BAND, _HIGHEST_BAND = -64, 160


def profile(rides: DataFrame) -> DataFrame:
    """Compute count, mean, standard deviation, min and max for each numeric and text ride field.

    Returns one typed row per field, in schema order. For text fields, the mean and standard
    deviation cover only the values that parse as numbers.
    """
    return _profile_from_summary(materialise(summarize_fields(rides)))


def raw_and_clean_profiles(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the :func:`profile` before and after cleaning in a single scan."""
    summary = materialise(summarize_fields(raw_df, in_bounds().alias("is_clean")))
    return _profile_from_summary(summary), _profile_from_summary(
        fill_defaults(summary.filter("is_clean"))
    )


def summarize_fields(rides: DataFrame, *by: Column) -> DataFrame:
    """Compute mergeable numeric statistics, grouped by ``by`` and the low-cardinality text fields."""
    stat_exprs = (
        f"struct(count({name}) AS n, double(sum({name})) AS total, var_pop({name}) AS variance,"
        f" double(min({name})) AS least, double(max({name})) AS most) AS {name}"
        for name in _NUMERIC_FIELDS
    )
    return rides.groupBy(*by, *_TEXT_FIELDS).agg(
        F.expr("count(*) AS rides"), *map(F.expr, stat_exprs)
    )


def _profile_from_summary(summary: DataFrame) -> DataFrame:
    # A zero-weight placeholder row keeps every field in the report when the input is empty.
    placeholder_df = summary.sparkSession.range(1, numPartitions=1).selectExpr(
        "0L AS rides"
    )
    fields = [
        *(f"'{name}', {name}, NULL" for name in _NUMERIC_FIELDS),
        *(f"'{name}', NULL, {name}" for name in _TEXT_FIELDS),
    ]
    partial_stats = (
        summary.unionByName(placeholder_df, allowMissingColumns=True)
        .selectExpr(
            "rides",
            f"stack({len(fields)}, {', '.join(fields)}) AS (column_name, f, text)",
        )
        .select("*", try_parse("text", DoubleType()).alias("number"))
        .selectExpr(
            "*",
            "nvl2(number, rides, f.n) AS n",
            "nvl(rides * number, f.total) AS total",
        )
    )
    column_stats = partial_stats.groupBy("column_name").agg(
        F.expr("sum(nvl2(text, rides, nvl(n, 0))) AS non_null"),
        F.expr("try_divide(sum(total), sum(n)) AS mean"),
    )
    squared_deviations = (
        "n * (nvl(f.variance, 0) + pow(try_divide(total, n) - mean, 2))"
    )
    # Safe to broadcast: there is one row of statistics per profiled field.
    return (
        partial_stats.join(F.broadcast(column_stats), "column_name")
        .groupBy(column_stats.columns)
        .agg(
            F.expr(
                f"sqrt(try_divide(sum({squared_deviations}), sum(n) - 1)) AS stddev"
            ),
            F.expr("min(f.least) AS min_num"),
            F.expr("max(f.most) AS max_num"),
            F.expr("min(text) AS min_text"),
            F.expr("max(text) AS max_text"),
        )
        .coalesce(1)
        .sortWithinPartitions(
            F.expr(f"find_in_set(column_name, '{','.join(RIDE_FIELDS)}')")
        )
    )


def coordinate_quartiles(
    raw_df: DataFrame,
    columns: Sequence[str] = COORDINATE_COLUMNS,
    rank_error: float = 0.01,
) -> DataFrame:
    """Compute approximate quartiles of each column in one scan, using mergeable sketches."""
    probabilities = ", ".join(map(str, _QUARTILES.values()))
    row_exprs = (
        f"'{name}', count(nanvl({name}, NULL)),"
        f" percentile_approx(nanvl({name}, NULL), array({probabilities}), {round(1 / rank_error)})"
        for name in columns
    )
    return raw_df.selectExpr(
        f"stack({len(columns)}, {', '.join(row_exprs)}) AS (column_name, n_values, quartiles)"
    ).selectExpr(
        "column_name",
        "n_values",
        *(f"quartiles[{index}] AS {name}" for index, name in enumerate(_QUARTILES)),
    )


def outlier_fences(
    raw_df: DataFrame,
    columns: Sequence[str] = COORDINATE_COLUMNS,
    iqr_multiplier: float = 1.5,
) -> DataFrame:
    """Compute exact quartiles, Tukey's fences and outlier counts for each column."""
    value_counts = (
        raw_df.selectExpr(
            f"posexplode(array({', '.join(columns)})) AS (column_no, value)"
        )
        .filter("value IS NOT NULL AND NOT isnan(value)")
        .groupBy("column_no", "value")
        .agg(F.expr("count(*) AS n"))
    )
    sorted_counts = sort_into_slices(value_counts, ["column_no"])
    fences = materialise(
        with_positions(
            sorted_counts, ["column_no"], only_near=list(_QUARTILES.values())
        )
        .groupBy("column_no")
        .agg(
            *(
                quantile(probability).alias(name)
                for name, probability in _QUARTILES.items()
            )
        )
        .selectExpr(
            "*",
            f"q1 - {iqr_multiplier}D * (q3 - q1) AS low_fence",
            f"q3 + {iqr_multiplier}D * (q3 - q1) AS high_fence",
        )
    )
    # Safe to broadcast: there is one row of fences per column.
    outlier_counts = (
        sorted_counts.join(F.broadcast(fences), "column_no")
        .groupBy(fences.columns)
        .agg(
            F.expr(f"sum(if(value < low_fence - {_FENCE_TOLERANCE}, n, 0)) AS n_below"),
            F.expr(
                f"sum(if(value > high_fence + {_FENCE_TOLERANCE}, n, 0)) AS n_above"
            ),
        )
    )
    names_df = create_local_df(
        raw_df.sparkSession, enumerate(columns), "column_no INT, column_name STRING"
    )
    report = names_df.join(outlier_counts, "column_no", "left").drop("column_no")
    return report.na.fill(0, ["n_below", "n_above"])


def find_duplicate_rides(raw_df: DataFrame) -> DataFrame:
    """Return one row per group of duplicate rides, matching on all ride fields."""
    hashed_df = with_ride_hash(raw_df)
    return (
        _find_duplicate_candidates(hashed_df, among=hashed_df)
        .groupBy(*RIDE_FIELDS)
        .agg(
            F.expr("min(trip_id) AS first_trip_id"),
            F.expr("max(trip_id) AS last_trip_id"),
            F.expr("count(*) AS copies"),
            F.expr("count(DISTINCT file_month) AS deliveries"),
        )
        .filter("copies > 1")
        .drop(*RIDE_FIELDS)
    )


def flag_duplicates(
    raw_df: DataFrame, first_ids_df: DataFrame | None = None
) -> DataFrame:
    """Add ``is_repeat``: true for every copy of a ride except the one with the lowest ``trip_id``.

    Pass ``first_ids_df`` from :func:`first_ids` to skip duplicate detection. The input then needs
    a ``ride_hash`` column instead of the ride fields.
    """
    hashed_df = raw_df
    if first_ids_df is None:
        hashed_df = with_ride_hash(raw_df)
        first_ids_df = first_ids(_find_duplicate_candidates(hashed_df, among=hashed_df))
    return lookup_join(
        hashed_df, first_ids_df, ["ride_hash"], row_counts="copies"
    ).selectExpr(
        *raw_df.columns, "array_contains(first_ids, trip_id) IS FALSE AS is_repeat"
    )


def first_copies(raw_df: DataFrame, first_ids_df: DataFrame | None = None) -> DataFrame:
    """Deduplicate rides, keeping the lowest ``trip_id``.

    See :func:`flag_duplicates` for ``first_ids_df``.
    """
    return (
        flag_duplicates(raw_df, first_ids_df).filter("NOT is_repeat").drop("is_repeat")
    )


def first_ids(hashed_df: DataFrame) -> DataFrame:
    """Return ``(ride_hash, first_ids, copies)``: each ride's lowest ID and the hash's row count."""
    return (
        hashed_df.groupBy("ride_hash", *RIDE_FIELDS)
        .agg(F.expr("min(trip_id) AS first_id"), F.expr("count(*) AS copies"))
        .groupBy("ride_hash")
        .agg(
            F.expr("collect_list(first_id) AS first_ids"),
            F.expr("sum(copies) AS copies"),
        )
    )


def with_ride_hash(rides: DataFrame) -> DataFrame:
    """Add ``ride_hash``, a hash of all ride fields. Collisions are rare but possible."""
    return rides.withColumn("ride_hash", F.xxhash64(*RIDE_FIELDS))


def find_suspect_records(hashed_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Return records that are out of bounds or whose hash is duplicated in ``clean_df``."""
    return _find_duplicate_candidates(
        hashed_df, among=clean_df, also=~in_bounds().eqNullSafe(True)
    )


def _find_duplicate_candidates(
    hashed_df: DataFrame, among: DataFrame, also: Column | bool = False
) -> DataFrame:
    """Return rides whose hash is duplicated in ``among`` or that match the ``also`` predicate.

    Counting hashes rules out nearly all rows at a cost of only eight bytes each.
    """
    duplicate_hashes = (
        among.groupBy("ride_hash").agg(F.expr("count(*) AS _rows")).filter("_rows > 1")
    )
    joined_df = lookup_join(
        hashed_df, duplicate_hashes, ["ride_hash"], row_counts="_rows"
    )
    return joined_df.filter(F.col("_rows").isNotNull() | also).drop("_rows")


def implausible_trips(trips: DataFrame) -> DataFrame:
    """Return trips with an invalid duration, distance, fare or total, with a flag per check."""
    checks = {
        "bad_duration": has_plausible_duration(),
        "bad_distance": F.expr("nanvl(trip_distance, 0) > 0"),
        "bad_fare": F.expr("nanvl(fare_amount, 0) > 0"),
        "bad_total": F.expr(
            f"abs(total_amount - ({' + '.join(CHARGE_COLUMNS)})) <= {TOTAL_TOLERANCE}D"
        ),
    }
    flags = [
        (~is_valid.eqNullSafe(True)).alias(name) for name, is_valid in checks.items()
    ]
    return trips.select("trip_id", *flags).filter(" OR ".join(checks))


def longest_trips(trips: DataFrame, top_n: int = 20) -> DataFrame:
    """Rank the ``top_n`` trips by duration, using a per-partition top-N to avoid a full sort."""
    order = [F.desc("duration_min"), F.asc("trip_id")]
    columns = [
        "trip_id",
        "pickup_datetime",
        "duration_min",
        "trip_distance",
        "total_amount",
    ]
    top_trips = (
        trips.select(columns)
        .filter("duration_min IS NOT NULL")
        .orderBy(*order)
        .limit(top_n)
    )
    return top_trips.select(
        F.row_number().over(Window.orderBy(*order)).alias("trip_rank"), *columns
    )


def delivery_quality(raw_df: DataFrame) -> DataFrame:
    """Count clean, incomplete and out-of-month records per monthly delivery and vendor."""
    missing_coords = " OR ".join(f"nvl({name}, 0) = 0" for name in COORDINATE_COLUMNS)
    # Pre-aggregate by date so that only a few dates need formatting as month strings.
    daily_counts = raw_df.groupBy(
        "file_month", "vendor_id", F.expr("date(pickup_datetime) AS day")
    ).agg(
        F.expr("count(*) AS records"),
        F.count_if(in_bounds()).alias("clean"),
        F.expr(f"count_if({missing_coords}) AS no_position"),
        F.expr("count_if(store_and_fwd_flag IS NULL) AS no_flag"),
    )
    count_cols = ("records", "clean", "no_position", "no_flag")
    return (
        daily_counts.withColumn("pickup_month", date_label("day", "yyyy-MM"))
        .groupBy("file_month", "vendor_id")
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in count_cols),
            F.expr("sum(if(pickup_month < file_month, records, 0)) AS late"),
            F.expr("sum(if(pickup_month > file_month, records, 0)) AS early"),
            F.expr("sum(if(day IS NULL, records, 0)) AS undated"),
        )
    )


def delivery_drift(
    trips: DataFrame,
    measures: Sequence[str] = ("duration_min", "trip_distance", "cost"),
    alpha: float = 0.001,
    drift_threshold: float = 0.03,
) -> DataFrame:
    """Detect distribution drift between each delivery and all earlier deliveries combined.

    ``drift`` is the Kolmogorov-Smirnov statistic over narrow bins: the maximum difference between
    the two empirical CDFs. Values that aren't positive and finite go in the lowest bin. ``noise``
    is the critical value for these sample sizes at significance level ``alpha``. A delivery is
    flagged as ``changed`` (e.g. by a new unit or tariff) if its drift exceeds both ``noise`` and
    ``drift_threshold``, which allows for seasonality. The first delivery has null statistics.
    """
    bin_exprs = [
        F.when(
            is_positive_finite(name),
            F.expr(
                f"least(greatest(int(rint({_BINS_PER_DOUBLING} * log2({name}))), {_LOWEST_BAND}),"
                f" {_HIGHEST_BAND})"
            ),
        ).otherwise(_LOWEST_BAND - 1)
        for name in measures
    ]
    cumulative_window = "OVER (PARTITION BY measure, band ORDER BY file_month)"
    critical_value_squared = (
        f"{math.log(2 / alpha) / 2}D * (1 / trips + try_divide(1, trips_before))"
    )
    return (
        trips.select(
            "file_month", F.posexplode(F.array(*bin_exprs)).alias("measure", "band")
        )
        .groupBy("file_month", "measure", "band")
        .agg(F.expr("count(*) AS n"))
        .groupBy("file_month", "measure")
        .agg(
            F.expr("sum(n) AS trips"), F.expr("collect_list(struct(band, n)) AS counts")
        )
        .selectExpr(
            "*", f"explode(sequence({_LOWEST_BAND - 1}, {_HIGHEST_BAND})) AS band"
        )
        .withColumn(
            "n",
            F.expr("aggregate(counts, 0L, (n, c) -> n + if(c.band <= band, c.n, 0))"),
        )
        .selectExpr(
            "*",
            f"sum(n) {cumulative_window} - n AS n_before",
            f"sum(trips) {cumulative_window} - trips AS trips_before",
        )
        .groupBy("file_month", "measure", "trips")
        .agg(
            F.expr("max(abs(n / trips - try_divide(n_before, trips_before))) AS drift"),
            F.expr(f"max(sqrt({critical_value_squared})) AS noise"),
        )
        .withColumn(
            "changed",
            F.expr(f"nvl(drift > greatest(noise, {drift_threshold}D), false)"),
        )
        .withColumn("measure", F.get(F.lit(list(measures)), "measure"))
    )
