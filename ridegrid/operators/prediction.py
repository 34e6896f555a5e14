"""Pre-trip duration and cost prediction, and zone demand forecasting."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import islice, pairwise
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.numbers import is_positive_finite
from ridegrid.operators.features import add_great_circle_miles, has_plausible_duration
from ridegrid.operators.zoning import ZoneMap
from ridegrid.settings import PICKUP, REPORTING_YEAR
from ridegrid.workspace import materialise

# Rides before this date form the training set; the rest form the holdout set.
HOLDOUT_START = date(REPORTING_YEAR, 11, 1)

# Rate codes with special pricing. Any other code, or null, is treated as the standard tariff.
SPECIAL_TARIFFS = ("2", "3", "4", "5")

# The distance feature is log(1 + miles), in bins about one percent wide. Its effect is a linear
# spline with these knots in miles, flat beyond the last, where bad coordinates are the likely cause.
_BINS_PER_UNIT = 100
_SPLINE_KNOTS = (0, 0.05, 0.25, 0.5, 1, 2, 4, 8, 16, 32)
_RIDGE_PENALTY = 1e-4

# Prior strength: at this many pickups in an hour of the week, zone and city have equal weight.
_CITY_PATTERN_TRIPS = 20


@dataclass(frozen=True)
class RideModel:
    """A log-linear regression on a ride's distance, pickup time and tariff.

    The log scale makes rush-hour and tariff effects multiplicative and limits outlier influence.
    ``formula`` is SQL, so prediction is a projection that also works on streaming DataFrames.
    """

    tariffs: Sequence[str]
    formula: str

    @classmethod
    def fit(
        cls, trips: DataFrame, target: str, tariffs: Sequence[str] = ()
    ) -> "RideModel":
        """Fit a model to the positive column ``target``. With no training data, it predicts 0.

        Trips with identical features are averaged in one scan. The number of groups is bounded,
        and weighted least squares on them has the same solution as least squares on the trips.
        """
        grouped_df = materialise(
            _add_features(trips, tariffs)
            .groupBy("length_band", "time_slot", "tariff")
            .agg(F.expr(f"avg(ln({target})) AS label"), F.expr("count(*) AS trips"))
        )
        min_label, max_label = grouped_df.selectExpr(
            "min(label)", "max(label)"
        ).collect()[0]
        if min_label is None:
            return cls(tariffs, "0D")
        if math.isclose(min_label, max_label, abs_tol=1e-6):
            return cls(tariffs, f"exp({min_label!r}D)")

        terms = _build_model_terms(tariffs)
        feature_exprs = (
            f"if({term.by} = {i}, {term.value}, 0)"
            for term in terms
            for i in range(term.levels)
        )
        features = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
        regression = LinearRegression(
            weightCol="trips", solver="normal", regParam=_RIDGE_PENALTY
        )
        model = regression.fit(grouped_df.withColumn("features", features))

        coefficients = (f"{coef!r}D" for coef in model.coefficients.toArray().tolist())
        term_exprs = (
            f"get(array({', '.join(islice(coefficients, term.levels))}), {term.by}) * {term.value}"
            for term in terms
        )
        log_prediction = " + ".join([f"{model.intercept!r}D", *term_exprs])
        return cls(
            tariffs,
            f"exp(least(greatest({log_prediction}, {min_label!r}D), {max_label!r}D))",
        )

    def predict(self, trips: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``, which is null for trips without a pickup time."""
        prediction_expr = f"nvl2(time_slot, {self.formula}, NULL) AS {output_col}"
        return _add_features(trips, self.tariffs).selectExpr(
            *trips.columns, prediction_expr
        )


def fit_duration_model(trips: DataFrame) -> RideModel:
    """Fit a model of ride duration in minutes on trips with a plausible duration."""
    return RideModel.fit(trips.filter(has_plausible_duration()), "duration_min")


def fit_cost_model(trips: DataFrame) -> RideModel:
    """Fit a model of ride cost, excluding tip, on trips with a pickup time and a positive cost."""
    return RideModel.fit(
        trips.filter(_has_cost_and_pickup_time()), "cost", SPECIAL_TARIFFS
    )


def split_by_pickup(trips: DataFrame, cutoff_date: date) -> tuple[DataFrame, DataFrame]:
    """Split trips into those picked up before ``cutoff_date`` and those on or after it."""
    is_before_cutoff = F.expr(f"pickup_datetime < TIMESTAMP_NTZ '{cutoff_date}'")
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)


def predict_durations(
    trips: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Train on earlier trips and return actual and predicted minutes for the holdout set."""
    train_df, holdout_df = split_by_pickup(trips, holdout_start)
    model = fit_duration_model(train_df)
    predictions = model.predict(
        holdout_df.filter(has_plausible_duration()), "predicted_min"
    )
    return predictions.selectExpr(
        "trip_id", "duration_min AS actual_min", "predicted_min"
    )


def predict_costs(trips: DataFrame, holdout_start: date = HOLDOUT_START) -> DataFrame:
    """Train on earlier trips and return actual and predicted cost for the holdout set."""
    train_df, holdout_df = split_by_pickup(trips, holdout_start)
    predictions = fit_cost_model(train_df).predict(
        holdout_df.filter(_has_cost_and_pickup_time()), "predicted_cost"
    )
    return predictions.selectExpr("trip_id", "cost AS actual_cost", "predicted_cost")


def forecast_zone_demand(
    trips: DataFrame,
    zones: ZoneMap,
    history_start: date = date(REPORTING_YEAR, 1, 1),
    forecast_start: date = date(REPORTING_YEAR, 12, 1),
    forecast_end: date = date(REPORTING_YEAR + 1, 1, 1),
) -> DataFrame:
    """Return actual and forecast hourly pickups per zone, up to but excluding ``forecast_end``.

    The forecast is the zone's historical mean for that hour of the week. Estimates based on few
    pickups are shrunk towards the citywide weekly pattern scaled to the zone's volume, giving the
    posterior mean of a Poisson rate with that prior.
    """
    history_ts, start_ts, end_ts = (
        f"TIMESTAMP_NTZ '{day}'"
        for day in (history_start, forecast_start, forecast_end)
    )
    keys = ["pickup_zone", "pickup_date", "pickup_hour"]
    period_trips = trips.filter(
        f"pickup_datetime >= {history_ts} AND pickup_datetime < {end_ts}"
    )
    hourly_counts = (
        zones.zone_ids(PICKUP)
        .selectExpr(
            "*",
            f"explode(sequence(date({history_ts}), date({end_ts}) - 1)) AS pickup_date",
        )
        .selectExpr("*", "explode(sequence(0, 23)) AS pickup_hour")
        .join(zones.assign(period_trips, [PICKUP]).groupBy(keys).count(), keys, "left")
        .selectExpr(
            *keys, "nvl(count, 0) AS trips", f"pickup_date < date({start_ts}) AS past"
        )
    )
    weekly_profile = hourly_counts.groupBy(
        "pickup_zone", F.expr("weekday(pickup_date) AS day"), "pickup_hour"
    ).agg(
        F.expr("sum(if(past, trips, 0)) AS seen"),
        F.expr("count_if(past) AS weeks"),
        F.expr(
            "collect_list(struct(pickup_date, trips)) FILTER (WHERE NOT past) AS coming"
        ),
    )
    zone_volume = "sum(seen) OVER (PARTITION BY pickup_zone)"
    city_share = (
        "try_divide(sum(seen) OVER (PARTITION BY day, pickup_hour), sum(seen) OVER ())"
    )
    zone_factor = f"(seen + {_CITY_PATTERN_TRIPS}) / (expected + {_CITY_PATTERN_TRIPS})"
    return (
        weekly_profile.selectExpr("*", f"{zone_volume} * {city_share} AS expected")
        .selectExpr("*", "inline(coming)")
        .selectExpr(
            "pickup_zone",
            "timestampadd(HOUR, pickup_hour, cast(pickup_date AS TIMESTAMP_NTZ)) AS hour_start",
            "trips AS actual_trips",
            f"nvl(try_divide(expected * {zone_factor}, weeks), 0) AS forecast_trips",
        )
    )


def _has_cost_and_pickup_time() -> Column:
    return is_positive_finite("cost") & F.expr("pickup_datetime IS NOT NULL")


def _add_features(trips: DataFrame, tariffs: Sequence[str]) -> DataFrame:
    tariff_cases = (
        F.when(F.col("rate_code") == code, i) for i, code in enumerate(tariffs, start=1)
    )
    return add_great_circle_miles(trips).withColumns(
        {
            "length_band": F.expr(
                f"int(rint(log1p(great_circle_miles) * {_BINS_PER_UNIT}))"
            ),
            "time_slot": F.expr("pickup_hour + if(dow >= 6, 24, 0)"),
            "tariff": F.coalesce(*tariff_cases, F.lit(0)),
        }
    )


class _ModelTerm(NamedTuple):
    """A term with one coefficient on ``value`` per level of ``by``. Both are SQL expressions."""

    value: str
    by: str = "0"
    levels: int = 1


def _build_model_terms(tariffs: Sequence[str]) -> list[_ModelTerm]:
    knots = [round(math.log1p(miles) * _BINS_PER_UNIT) for miles in _SPLINE_KNOTS]
    terms = [
        _ModelTerm(f"least(greatest(length_band, {lower}), {upper})")
        for lower, upper in pairwise(knots)
    ]
    terms.append(_ModelTerm("1", "time_slot", 48))
    if tariffs:
        for value in ("1", f"least(length_band, {knots[-1]})"):
            terms.append(_ModelTerm(value, "tariff", len(tariffs) + 1))
    return terms
