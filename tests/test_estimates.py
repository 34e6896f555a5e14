"""Test that sketches meet their error bounds and models outperform baselines on held-out trips."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridegrid.operators import prediction
from ridegrid.operators.features import prepare_trips
from ridegrid.plans import cells, forecasts, quality, routes
from ridegrid.plans.steps import read_trips, read_zone_map
from ridegrid.sources.schemas import COORDINATE_COLUMNS
from ridegrid.sources.tables import read_table
from tests.brute_force import read_clean_columns
from tests.support import (
    assert_same_rows,
    make_prepared_trips,
    ride,
    collect_rows,
    run_sql,
)

DISTANCE_DEGREES_SQL = (
    "sqrt(pow(pickup_longitude - dropoff_longitude, 2)"
    " + pow(pickup_latitude - dropoff_latitude, 2))"
)


def assert_near_rank(estimate, values, quantile, rank_error):
    sorted_values = sorted(values)
    min_rank = max(math.floor((quantile - rank_error) * len(sorted_values)), 1)
    assert (
        estimate
        in sorted_values[
            min_rank - 1 : math.ceil((quantile + rank_error) * len(sorted_values))
        ]
    )


def test_coordinate_quartiles(spark, data_dir):
    result = quality.coordinate_quartiles(spark, data_dir).collect()
    assert tuple(row.column_name for row in result) == COORDINATE_COLUMNS
    for name, count, *quartiles in result:
        table = run_sql(data_dir, f"SELECT {name} FROM trips WHERE NOT isnan({name})")
        values = table[name].to_pylist()
        assert count == len(values)
        for estimate, quantile in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_near_rank(estimate, values, quantile, 0.02)


def test_quartiles_are_null_for_empty_input(spark, empty_dir):
    expected = [(name, 0, None, None, None) for name in COORDINATE_COLUMNS]
    assert collect_rows(quality.coordinate_quartiles(spark, empty_dir)) == expected


def test_route_duration_quantiles(spark, data_dir):
    groups = run_sql(
        data_dir,
        "-- uses: zoned\nSELECT pickup_zone, dropoff_zone, pickup_hour, list(duration_min)"
        " FROM zoned WHERE duration_min IS NOT NULL GROUP BY ALL",
    )
    durations = {row[:3]: row[3] for row in collect_rows(groups)}
    result = collect_rows(routes.approx_route_duration_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in result], [(*k, len(v)) for k, v in durations.items()]
    )
    for row in result:
        assert_near_rank(row[4], durations[row[:3]], 0.5, 0.01)
        assert_near_rank(row[5], durations[row[:3]], 0.9, 0.01)


def test_monthly_coverage(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """-- uses: clean
        SELECT coalesce(strftime(pickup_date, '%Y-%m'), 'all'), count(*),
               count(DISTINCT (pickup_lon, pickup_lat)), count(DISTINCT (dropoff_lon, dropoff_lat)),
               count(DISTINCT (pickup_lon, pickup_lat, dropoff_lon, dropoff_lat))
        FROM clean WHERE pickup_date IS NOT NULL GROUP BY ROLLUP (strftime(pickup_date, '%Y-%m'))
        """,
    )
    result = sorted(collect_rows(cells.approx_monthly_coverage(spark, data_dir)))
    for approx_row, exact_row in zip(
        result, sorted(collect_rows(exact_counts)), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


@pytest.mark.parametrize(
    ("job", "target", "usable"),
    [
        (
            forecasts.predict_trip_duration,
            "duration_min",
            "duration_s BETWEEN 1 AND 10800",
        ),
        (forecasts.predict_trip_cost, "cost", "cost > 0 AND isfinite(cost)"),
    ],
    ids=["duration", "cost"],
)
class TestRidePredictions:
    def test_each_held_out_trip_has_valid_prediction(
        self, spark, data_dir, job, target, usable
    ):
        holdout_filter = f"{usable} AND pickup_date >= '2014-11-01'"
        labels = read_clean_columns(
            data_dir, "trip_id", target, where=holdout_filter
        ).tolist()
        result = collect_rows(job(spark, data_dir))
        assert_same_rows(
            [row[:2] for row in result],
            [(int(trip_id), label) for trip_id, label in labels],
        )
        assert all(0 <= row[2] < math.inf for row in result)

    def test_outperforms_linear_baseline(self, spark, sample_dir, job, target, usable):
        train, holdout = (
            read_clean_columns(
                sample_dir,
                DISTANCE_DEGREES_SQL,
                target,
                where=f"{usable} AND pickup_date {date_condition}",
            ).T
            for date_condition in ("< '2014-11-01'", ">= '2014-11-01'")
        )
        baseline_mae = np.abs(
            np.polyval(np.polyfit(*train, 1), holdout[0]) - holdout[1]
        ).mean()
        errors = [
            abs(actual - predicted)
            for _, actual, predicted in collect_rows(job(spark, sample_dir))
        ]
        assert np.mean(errors) <= 0.85 * baseline_mae


def test_models_recover_known_relationship_despite_invalid_rows(spark):
    rng, rides = random.Random(8), []
    for _ in range(3000):
        pickup_time = datetime(2014, 1, 1) + timedelta(hours=rng.randrange(365 * 24))
        degrees = rng.uniform(0.01, 0.2)
        is_flat_fare = rng.random() < 0.2
        rides.append(
            ride(
                end=(-73.99, 40.75 + degrees),
                at=pickup_time,
                minutes=degrees * (500 if pickup_time.hour in (8, 17) else 250),
                rate_code="2" if is_flat_fare else rng.choice(["1", None, "X"]),
                total_amount=54.0 if is_flat_fare else 5 + degrees * 170,
            )
        )
    invalid_rides = [
        ride(at=None),
        ride(minutes=-5, total_amount=math.nan),
        ride(minutes=9999, tip_amount=None),
    ]
    trips_df = make_prepared_trips(spark, rides + invalid_rides * 100)
    for predict in (prediction.predict_durations, prediction.predict_costs):
        _, actual, predicted = zip(*collect_rows(predict(trips_df)))
        assert predicted == pytest.approx(actual, rel=0.05)


@pytest.mark.parametrize(
    "predict", [prediction.predict_durations, prediction.predict_costs]
)
def test_post_trip_columns_do_not_leak_into_predictions(spark, sample_dir, predict):
    raw_df = read_table(spark, sample_dir, "trips")
    post_trip_overrides = {
        "dropoff_datetime": "pickup_datetime + INTERVAL 7 MINUTES",
        "trip_distance": "99",
        "total_amount": "500",
    }
    altered_df = raw_df.withColumns(
        {
            name: F.expr(
                f"if(pickup_datetime >= TIMESTAMP_NTZ '2014-11-01', {value}, {name})"
            )
            for name, value in post_trip_overrides.items()
        }
    )
    before, after = (
        {row[0]: row[2] for row in collect_rows(predict(prepare_trips(rides_df)))}
        for rides_df in (raw_df, altered_df)
    )
    assert before == pytest.approx({trip_id: after[trip_id] for trip_id in before})


@pytest.mark.parametrize(
    ("history", "low", "high"),
    [
        ([], 0, 0),
        ([ride()] * 3, 11, 11),
        ([ride(), ride(end=(-73.8, 40.6), total_amount=52)], 11, 50),
    ],
    ids=["none", "one kind", "two kinds"],
)
def test_predicts_cost_with_little_or_no_training_data(spark, history, low, high):
    holdout_ride = ride(
        end=(-71.1, 43.9), at=datetime(2014, 12, 6, 3), rate_code="unheard of"
    )
    (row,) = prediction.predict_costs(
        make_prepared_trips(spark, [*history, holdout_ride])
    ).collect()
    assert low - 1e-9 <= row.predicted_cost <= high + 1e-9


def test_forecast_is_complete_and_no_worse_than_weekly_mean(spark, data_dir):
    hourly_demand = run_sql(
        data_dir,
        """-- uses: zoned
        WITH counted AS (
            SELECT zone_id, range AS hour_start, count(trip_id) AS trips
            FROM zone_map
            JOIN range(DATE '2014-01-01', DATE '2015-01-01', INTERVAL 1 HOUR) ON trip_end = 'pickup'
            LEFT JOIN zoned ON pickup_zone = zone_id AND date_trunc('hour', pickup_datetime) = range
            GROUP BY ALL
        )
        SELECT *, avg(trips) FILTER (month(hour_start) < 12)
                  OVER (PARTITION BY zone_id, isodow(hour_start), hour(hour_start))
        FROM counted QUALIFY month(hour_start) = 12
        """,
    )
    baseline = collect_rows(hourly_demand)
    result = collect_rows(forecasts.forecast_zone_demand(spark, data_dir))
    assert_same_rows([row[:3] for row in result], [row[:3] for row in baseline])
    assert all(0 <= row[3] < math.inf for row in result)

    def compute_l2_error(rows) -> float:
        return math.dist([row[2] for row in rows], [row[3] for row in rows])

    assert compute_l2_error(result) <= 1.02 * compute_l2_error(baseline)


def test_target_month_does_not_leak_into_forecast(spark, sample_dir):
    trips_df = read_trips(spark, sample_dir)
    zones = read_zone_map(spark, sample_dir)
    with_target_month, without_target_month = (
        collect_rows(
            prediction.forecast_zone_demand(input_df, zones).drop("actual_trips")
        )
        for input_df in (
            trips_df,
            prediction.split_by_pickup(trips_df, date(2014, 12, 1))[0],
        )
    )
    assert_same_rows(with_target_month, without_target_month)


def test_forecast_reproduces_weekly_seasonality(spark, awkward_dir):
    monday_rides = [
        ride(at=datetime(2014, 1, 6, 8) + timedelta(weeks=week)) for week in range(47)
    ]
    zones = read_zone_map(spark, awkward_dir)
    forecast_df = prediction.forecast_zone_demand(
        make_prepared_trips(spark, monday_rides), zones
    )
    expected = [(1, datetime(2014, 12, day, 8), 0, 1.0) for day in range(1, 32, 7)]
    assert_same_rows(collect_rows(forecast_df.filter("forecast_trips > 0")), expected)
