"""Estimate each tariff's prices from its trips using least absolute deviations regression.

Ordinary least squares is sensitive to outlier fares, so this uses iteratively reweighted least
squares (IRLS). Weighting each trip by the inverse of its previous absolute residual converges to
the minimum mean absolute error. Each iteration fits all tariffs together and shuffles about a
dozen sums per tariff, and the prices are never collected to the driver.
"""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.numbers import is_positive_finite
from ridegrid.operators.features import has_measurable_speed
from ridegrid.operators.joins import lookup_join
from ridegrid.workspace import cached, materialise

PRICE_COLUMNS = ("base_fare", "per_mile", "per_minute")
MAX_ITERATIONS = 100
# The shares below are fractions of the typical error, a geometric mean that is robust to outliers.
# A fit has converged when its mean error improves by less than this share plus this dollar amount.
_SETTLED_SHARE, _SETTLED_DOLLARS = 1e-3, 2e-4
# Residuals below this share or dollar amount get equal weight, so no single trip dominates the fit.
_FLOOR_SHARE, _FLOOR_DOLLARS = 0.03, 0.002

_FEATURE_EXPRS = ("1D", "trip_distance", "duration_min")
_EXPECTED_FARE_EXPR = " + ".join(
    f"{price} * {feature}" for price, feature in zip(PRICE_COLUMNS, _FEATURE_EXPRS)
)


def filter_billable_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a valid fare, distance and duration, at up to two miles per minute."""
    is_valid = has_measurable_speed() & is_positive_finite("fare_amount")
    return trips.filter(is_valid & F.expr("trip_distance <= 2 * duration_min"))


def fit_tariffs(
    billable_df: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Fit prices per ``rate_code``, reporting ``trips``, ``mean_abs_error`` and ``overcharged``."""
    counts_df = _add_null_safe_join_key(
        billable_df.groupBy("rate_code", *_FEATURE_EXPRS[1:], "fare_amount").count()
    )
    with cached(materialise(counts_df)) as points:
        initial_df = points.selectExpr(
            "*", *(f"0D AS {name}" for name in (*PRICE_COLUMNS, "scale"))
        )
        equations_df = materialise(
            _build_normal_equations(
                initial_df.withColumn("last_error", F.expr("double(NULL)"))
            )
        )
        tolerance = f"{_SETTLED_SHARE} * typical_error + {_SETTLED_DOLLARS}"
        for _ in range(max_iterations):
            if equations_df.filter(
                f"(last_error - mean_abs_error < {tolerance}) IS NOT TRUE"
            ).isEmpty():
                break
            priced_df = lookup_join(
                points,
                _solve_normal_equations(equations_df),
                ["tariff"],
                row_counts="trips",
            )
            equations_df = materialise(_build_normal_equations(priced_df))
    return equations_df.selectExpr(
        "tariff[0] AS rate_code",
        "trips",
        *PRICE_COLUMNS,
        "mean_abs_error",
        "overcharged",
    )


def find_overcharged_trips(billable_df: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Return trips whose fare is more than twice the expected fare for their tariff."""
    prices = _add_null_safe_join_key(tariffs).select("tariff", "trips", *PRICE_COLUMNS)
    return (
        lookup_join(
            _add_null_safe_join_key(billable_df), prices, ["tariff"], row_counts="trips"
        )
        .selectExpr(
            "trip_id", "rate_code", "fare_amount", f"{_EXPECTED_FARE_EXPR} AS due_fare"
        )
        .filter("fare_amount > 2 * due_fare")
    )


def _add_null_safe_join_key(df: DataFrame) -> DataFrame:
    """Add a ``tariff`` join key that wraps ``rate_code`` in an array so that nulls match."""
    return df.withColumn("tariff", F.array("rate_code"))


def _build_normal_equations(priced_df: DataFrame) -> DataFrame:
    """Compute each tariff's current fit metrics and the normal equations for its price update."""
    residual_floor = f"greatest({_FLOOR_SHARE} * scale, {_FLOOR_DOLLARS})"
    feature_pairs = combinations_with_replacement(enumerate(_FEATURE_EXPRS), 2)
    return (
        priced_df.selectExpr("*", f"fare_amount - ({_EXPECTED_FARE_EXPR}) AS error")
        .selectExpr("*", f"count / greatest(abs(error), {residual_floor}) AS weight")
        .groupBy("tariff", *PRICE_COLUMNS, "last_error")
        .agg(
            F.expr("sum(count) AS trips"),
            F.expr("sum(count * abs(error)) / sum(count) AS mean_abs_error"),
            F.expr(
                "expm1(sum(count * log1p(abs(error))) / sum(count)) AS typical_error"
            ),
            F.expr(
                f"sum(if(fare_amount > 2 * ({_EXPECTED_FARE_EXPR}), count, 0)) AS overcharged"
            ),
            *(
                F.expr(f"sum(weight * {x} * {y}) AS a{i}{j}")
                for (i, x), (j, y) in feature_pairs
            ),
            *(
                F.expr(f"sum(weight * {x} * error) AS b{i}")
                for i, x in enumerate(_FEATURE_EXPRS)
            ),
        )
    )


def _solve_normal_equations(equations_df: DataFrame) -> DataFrame:
    """Solve the normal equations by Gaussian elimination and return the updated prices.

    A small regularization term on the diagonal keeps every pivot positive.
    """
    solved_df = equations_df.selectExpr(
        "*",
        "a11 * 1.000000001D - a01 * a01 / a00 AS c11",
        "a12 - a01 * a02 / a00 AS c12",
        "a22 * 1.000000001D - a02 * a02 / a00 AS c22",
        "b1 - a01 * b0 / a00 AS d1",
        "b2 - a02 * b0 / a00 AS d2",
        "nvl(try_divide(d2 * c11 - c12 * d1, c22 * c11 - c12 * c12), 0) AS step2",
        "nvl(try_divide(d1 - c12 * step2, c11), 0) AS step1",
        "(b0 - a01 * step1 - a02 * step2) / a00 AS step0",
    )
    return solved_df.selectExpr(
        "tariff",
        "trips",
        "mean_abs_error AS last_error",
        "typical_error AS scale",
        *(
            f"{price} + step{index} AS {price}"
            for index, price in enumerate(PRICE_COLUMNS)
        ),
    )
