"""Small test cases with hand-calculated expected results, independent of any reference implementation."""

import random
from datetime import datetime, timedelta

import pytest

from ridegrid.operators import cleaning, fleet, geocoding, quality
from ridegrid.operators.blurring import anonymize_trips
from ridegrid.operators.totals import as_totals
from ridegrid.operators.zoning import ZoneMap
from ridegrid.plans.trips import curate_trips
from ridegrid.sources.schemas import TABLE_SCHEMAS
from tests.support import (
    NOON,
    assert_same_rows,
    make_table_df,
    add_row_ids,
    make_prepared_trips,
    ride,
    collect_rows,
    write_dataset,
)

HERE = (-73.99, 40.75)
THERE = (-73.95, 40.78)
AWAY = (-73.8, 40.65)


def minutes_after_noon(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def test_pooling_ignores_duplicate_rides(spark):
    duplicate_rides = [ride(), ride(file_month="2014-08")]
    assert collect_rows(
        fleet.pooling_potential(make_prepared_trips(spark, duplicate_rides))
    ) == [(12, 1, 0, 0)]


def test_pooling_handles_invalid_passenger_counts(spark):
    poolable = [
        ride(at=minutes_after_noon(n), passenger_count=count)
        for n, count in enumerate([3, 255, None])
    ]
    rides = [*poolable, poolable[0], ride(at=minutes_after_noon(10)), ride(end=AWAY)]
    assert collect_rows(fleet.pooling_potential(make_prepared_trips(spark, rides))) == [
        (12, 5, 3, 1)
    ]


def test_drift_flags_unit_and_price_changes_but_not_small_unchanged_batches(spark):
    rng = random.Random(5)

    def make_batch(
        month: int, size: int, unit_factor: float = 1, price_factor: float = 1
    ) -> list[dict]:
        miles = [rng.lognormvariate(0.6, 0.7) for _ in range(size)]
        return [
            ride(
                minutes=4 * distance,
                trip_distance=unit_factor * distance,
                total_amount=2 + price_factor * (3.5 + 2.5 * distance),
                file_month=f"2014-{month:02d}",
            )
            for distance in miles
        ]

    rides = make_batch(1, 9000) + make_batch(2, 11) + make_batch(3, 2000)
    rides += make_batch(4, 300, unit_factor=1.609) + make_batch(
        5, 2000, price_factor=1.1
    )
    drifted_df = quality.delivery_drift(make_prepared_trips(spark, rides)).filter(
        "changed"
    )
    expected = [("2014-04", "trip_distance"), ("2014-05", "cost")]
    assert_same_rows(collect_rows(drifted_df.select("file_month", "measure")), expected)


def test_next_fare_wait_measures_time_to_next_pickup_in_same_cell(spark):
    zones = ZoneMap(
        make_table_df(
            spark, "zone_map", [("dropoff", 0, *THERE), ("dropoff", 1, *AWAY)]
        )
    )
    arrivals = [
        ride(HERE, THERE, minutes_after_noon(start), minutes=10) for start in (0, 5, 30)
    ]
    departures = [
        ride(THERE, AWAY, minutes_after_noon(start), minutes=15) for start in (19, 101)
    ]
    waits = collect_rows(
        fleet.next_fare_wait(make_prepared_trips(spark, arrivals + departures), zones)
    )
    assert_same_rows(
        waits, [(0, 12, 3, 2, 6.5), (1, 12, 1, 0, None), (1, 13, 1, 0, None)]
    )


def test_common_coordinate_errors_are_corrected(spark):
    rides = [
        ride(),
        ride(start=(40.75, -73.99)),
        ride(start=(73.99, 40.75), end=(-73.95, 407.8)),
        ride(end=(-739.5, 40.78)),
        ride(start=(0.0, 0.0), end=(40.78, -73.95)),
    ]
    assert_same_rows(
        collect_rows(
            cleaning.recover_out_of_bounds_trips(
                make_table_df(spark, "trips", add_row_ids(rides))
            )
        ),
        [
            (2, *HERE, "swapped", *THERE, "none"),
            (3, *HERE, "unsigned", *THERE, "tenfold_latitude"),
            (4, *HERE, "none", *THERE, "tenfold_longitude"),
        ],
    )


@pytest.mark.parametrize(
    ("number", "code"), [("1e4", None), ("10002.50", "10002"), ("-0", None)]
)
def test_numeric_address_field_preserves_original_text(spark, number, code):
    body = f'{{"note": "\\"road\\": 1.0,", "address": {{"postcode" : {number}\n}}}}'
    parsed = geocoding.parse_responses(
        make_table_df(spark, "geocode_responses", [{"body": body}])
    ).first()
    assert (parsed.postcode, parsed.zip) == (number, code)


def test_invalid_values_are_imputed_with_route_median_or_global_fallback(
    spark, tmp_path
):
    zones = [("pickup", 0, *HERE), ("dropoff", 0, *THERE), ("dropoff", 1, *AWAY)]
    rides = [
        ride(minutes=10, fare_amount=8.0, trip_distance=0.0),
        ride(minutes=180, fare_amount=12.0, trip_distance=None),
        ride(minutes=181, fare_amount=-1.0, trip_distance=float("inf")),
        ride(end=AWAY, minutes=0, fare_amount=50.0, trip_distance=float("nan")),
        ride(start=(0.0, 0.0)),
    ]
    data_dir = write_dataset(
        tmp_path / "data", trips=add_row_ids(rides + rides[::4]), zone_map=zones
    )
    assert sorted(collect_rows(curate_trips(spark, data_dir, str(tmp_path)))) == [
        (1, 0, 0, 10.0, None, 8.0, "own", "none", "own"),
        (2, 0, 0, 180.0, None, 12.0, "own", "none", "own"),
        (3, 0, 0, 10.0, None, 8.0, "route", "none", "route"),
        (4, 0, 1, 10.0, None, 50.0, "all", "none", "own"),
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/curate_trips/set_aside").select(
        "trip_id", "reason"
    )
    assert sorted(collect_rows(rejected_df)) == [
        (5, "out_of_bounds"),
        (6, "repeat"),
        (7, "out_of_bounds"),
    ]


def test_curate_trips_deduplicates_despite_id_and_hash_collisions(spark, tmp_path):
    # Synthetic hash collisions: the hash skips nulls, so shifting values by one field leaves it unchanged.
    no_distance = ride(trip_distance=None)
    shifted = ride(start=(HERE[1], None), trip_distance=HERE[0])
    taxed = ride(surcharge=None)
    surcharged = ride(mta_tax=None)
    records = [
        *((trip_id, ride()) for trip_id in (1, 1, 2, 2, None)),
        (2, ride(minutes=20)),
        *zip(
            range(3, 9), [shifted, shifted, no_distance, taxed, surcharged, surcharged]
        ),
        (9, {}),
    ]
    rows = [{"trip_id": trip_id, **fields} for trip_id, fields in records]
    hashes_df = quality.with_ride_hash(make_table_df(spark, "trips", rows)).select(
        "ride_hash"
    )
    assert hashes_df.distinct().count() == 5

    curated_df = curate_trips(
        spark, write_dataset(tmp_path / "data", trips=rows), str(tmp_path)
    )
    assert_same_rows(
        collect_rows(curated_df.select("trip_id", "duration_min")),
        [(2, 20.0), *((trip_id, 10.0) for trip_id in (1, 1, None, 5, 6, 7))],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/curate_trips/set_aside")
    assert rejected_df.columns == [*TABLE_SCHEMAS["trips"].names, "reason"]
    assert_same_rows(
        collect_rows(rejected_df.select("trip_id", "reason")),
        [
            *((n, "repeat") for n in (2, 2, 8)),
            *((n, "out_of_bounds") for n in (3, 4, 9)),
        ],
    )


def test_anonymization_uses_finest_level_with_at_least_five_rides(spark):
    times = [
        minutes_after_noon(step * n) for step in (1, 60, 1440) for n in range(1, 6)
    ]
    scattered = [
        ride(start=(-73.96 - n / 100, 40.76), at=datetime(2014, 7, 9)) for n in range(5)
    ]
    rides = [*(ride(at=time) for time in times), *scattered, *[ride(end=AWAY)] * 4]
    assert sorted(
        collect_rows(anonymize_trips(as_totals(make_prepared_trips(spark, rides))))
    ) == [
        (1, NOON, *HERE, *THERE, 5, 11.0),
        (2, datetime(2014, 6, 2), *HERE, *THERE, 5, 11.0),
        (3, datetime(2014, 6, 1), *HERE, *THERE, 5, 11.0),
        (4, datetime(2014, 7, 1), -74.0, 40.8, -74.0, 40.8, 5, 11.0),
    ]
