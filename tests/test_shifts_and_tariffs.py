"""Compare cab shifts with a reference simulation and fitted tariffs with the optimal fit."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import numpy as np
import pytest

from ridegrid.operators.shifts import build_cab_shifts
from ridegrid.operators.tariffs import fit_tariffs
from ridegrid.plans.demand import fare_audit, simulate_cab_shifts
from ridegrid.plans.steps import read_trips
from tests import brute_force
from tests.support import (
    assert_same_rows,
    add_row_ids,
    make_prepared_trips,
    ride,
    collect_rows,
    run_sql,
    write_dataset,
)

RIDES_SQL = """-- uses: clean, first_copies
    SELECT epoch(date_trunc('second', pickup_datetime))::BIGINT, trip_id, duration_s,
           [pickup_longitude, pickup_latitude], [dropoff_longitude, dropoff_latitude]
    FROM clean JOIN first_copies USING (trip_id) WHERE duration_s BETWEEN 1 AND 10800"""
BILLABLE_TRIPS_SQL = """-- uses: clean
    SELECT rate_code, trip_id, 1, trip_distance, duration_min, fare_amount FROM clean
    WHERE duration_s BETWEEN 1 AND 10800 AND fare_amount > 0 AND isfinite(fare_amount)
      AND trip_distance > 0 AND trip_distance <= 2 * duration_min"""


def reference_cab_shifts(data_dir: str) -> list[tuple]:
    def to_cell(point: list[float]) -> tuple:
        return tuple(
            Decimal(repr(coord)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for coord in point
        )

    idle_cabs, shifts = defaultdict(list), {}
    for start, trip_id, seconds, pickup, dropoff in sorted(
        collect_rows(run_sql(data_dir, RIDES_SQL))
    ):
        candidates = [
            cab for cab in idle_cabs[to_cell(pickup)] if 0 <= start - cab[0] <= 1800
        ]
        shifts[trip_id] = (trip_id, trip_id, 1, 0.0, 0.0)
        if candidates:
            idle_cabs[to_cell(pickup)].remove(min(candidates))
            idle_since, previous_id, position = min(candidates)
            first_id, _, trip_count, idle_min, empty_miles = shifts.pop(previous_id)
            idle_min = idle_min + (start - idle_since) / 60
            empty_miles = empty_miles + brute_force.miles(*position, *pickup)
            shifts[trip_id] = (first_id, trip_id, trip_count + 1, idle_min, empty_miles)
        idle_cabs[to_cell(dropoff)].append((start + seconds, trip_id, dropoff))
    return list(shifts.values())


def test_cab_shifts(spark, data_dir):
    assert_same_rows(
        collect_rows(simulate_cab_shifts(spark, data_dir)),
        reference_cab_shifts(data_dir),
    )


def test_cab_queues_in_hot_cells_carry_over_between_time_windows(spark, tmp_path):
    rng = random.Random(8)
    points = [(-73.99, 40.75), (-73.985, 40.75), (-73.95, 40.78)]
    rides = [
        ride(
            rng.choice(points),
            rng.choice(points),
            datetime(2014, 3, 8, 20) + timedelta(minutes=rng.randrange(600)),
            minutes=rng.choice([1, 5, 30, 45]),
            fare_amount=float(i),
        )
        for i in range(500)
    ]
    data_dir = write_dataset(tmp_path, trips=add_row_ids(rides))
    shifts = collect_rows(
        build_cab_shifts(read_trips(spark, data_dir), stretch_minutes=40)
    )
    assert max(shift[2] for shift in shifts) > 10
    assert_same_rows(shifts, reference_cab_shifts(data_dir))


def min_absolute_error(features: np.ndarray, fares: np.ndarray) -> float:
    """Return the minimum mean absolute error of a linear fare model.

    At least one optimal fit passes through three rides, so small inputs try every triple.
    Larger inputs approximate the optimum with iteratively reweighted least squares.
    """
    if len(fares) <= 25:
        triples = map(list, combinations(range(len(fares)), min(3, len(fares))))
        fits = (np.linalg.lstsq(features[rows], fares[rows])[0] for rows in triples)
        return min(
            np.abs(fares - features @ coefficients).mean() for coefficients in fits
        )
    errors = np.ones(len(fares))
    for _ in range(500):
        scale = np.maximum(errors, 1e-6) ** -0.5
        errors = np.abs(
            fares
            - features @ np.linalg.lstsq(features * scale[:, None], fares * scale)[0]
        )
    return errors.mean()


def test_fare_audit(spark, data_dir, tmp_path):
    rows_by_code = defaultdict(list)
    overcharged_ids = []
    for code, *values in collect_rows(run_sql(data_dir, BILLABLE_TRIPS_SQL)):
        rows_by_code[code].append(values)
    tariffs = fare_audit(spark, data_dir, str(tmp_path)).collect()
    assert {tariff.rate_code: tariff.trips for tariff in tariffs} == {
        code: len(rows) for code, rows in rows_by_code.items()
    }
    for tariff in tariffs:
        table = np.array(rows_by_code[tariff.rate_code])
        features, fares = table[:, 1:4], table[:, 4]
        predicted = features @ tariff[2:5]
        assert tariff.mean_abs_error == pytest.approx(
            np.abs(fares - predicted).mean(), abs=1e-9
        )
        assert tariff.mean_abs_error <= 0.01 + 1.05 * min_absolute_error(
            features, fares
        )
        assert tariff.overcharged == (fares > 2 * predicted).sum()
        overcharged_ids += table[fares > 2 * predicted, 0].tolist()
    audit_df = spark.read.parquet(f"{tmp_path}/fare_audit")
    assert sorted(row.trip_id for row in audit_df.collect()) == sorted(overcharged_ids)


def test_fit_tariffs_is_robust_to_outlier_fares(spark):
    rng = random.Random(1)
    trips = [(rng.uniform(0.5, 9), rng.randrange(5, 40)) for _ in range(200)]
    fares = [1e7] * 10 + [
        2.5 + 2 * miles + 0.4 * minutes for miles, minutes in trips[10:]
    ]
    rides = [
        ride(minutes=t, trip_distance=d, fare_amount=f)
        for (d, t), f in zip(trips, fares)
    ]
    (tariff,) = fit_tariffs(make_prepared_trips(spark, rides)).collect()
    assert tariff[2:5] == pytest.approx((2.5, 2, 0.4), abs=0.05)
    assert tariff.overcharged == 10
