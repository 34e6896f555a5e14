import math
import random
from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql import Column
from pyspark.sql.types import DoubleType, IntegerType, TimestampNTZType

from ridegrid.functions import clock
from ridegrid.functions.address import normalize_postcode, parse_address_json
from ridegrid.functions.distance import great_circle_miles
from ridegrid.functions.grid import cell_id, degrees_to_grid
from ridegrid.functions.literals import create_local_df
from ridegrid.functions.numbers import fraction_sort_key
from ridegrid.functions.parsing import try_parse
from tests.brute_force import snapped
from tests.support import collect_rows, session_settings


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column: Column, schema: str, inputs) -> list:
        rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
        return [
            value
            for (value,) in collect_rows(
                create_local_df(spark, rows, schema).select(column)
            )
        ]

    return evaluate_column


def test_degrees_to_grid_matches_decimal_rounding_near_midpoints(evaluate):
    sampled_steps = random.Random(1).sample(range(-180_000, 180_000), 3000)
    midpoints = [(step + 0.5) / 1000 for step in sampled_steps]
    adjacent = [
        math.nextafter(mid, limit)
        for mid in midpoints
        for limit in (-math.inf, math.inf)
    ]
    degrees = [40.7505, -73.9855, 0.0, -0.0004, 74.0, *midpoints, *adjacent]
    steps = evaluate(degrees_to_grid("degrees"), "degrees DOUBLE", degrees)
    assert steps[:2] == [40751, -73986]
    assert [step / 1000 for step in steps] == list(map(snapped, degrees))


def test_degrees_to_grid_returns_null_for_invalid_coordinates(evaluate):
    assert (
        evaluate(degrees_to_grid("d"), "d DOUBLE", [None, math.nan, -math.inf, 1e300])
        == [None] * 4
    )


def test_cell_ids_preserve_cell_order(evaluate):
    cells = [(x, y) for x in (-74000, -1, 0, 3) for y in (-90000, -1, 0, 40750)]
    ids = evaluate(cell_id(), "x INT, y INT", cells)
    assert ids == sorted(set(ids))


def test_great_circle_miles(evaluate):
    pairs = [
        (-74.0, 40.0, -74.0, 40.0),
        (-74.0, 40.0, -74.0, 41.0),
        (0.0, 8.0, 180.0, -8.0),
    ]
    schema = "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE"
    miles = evaluate(
        great_circle_miles(*"abcd"), schema, [*pairs, (None, 40.0, -74.0, 41.0)]
    )
    half_circumference = math.pi * 6373 * 0.62137
    assert miles == [
        0,
        pytest.approx(69.1149, abs=1e-4),
        pytest.approx(half_circumference),
        None,
    ]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_durations_do_not_depend_on_session_time_zone(spark, evaluate, session_zone):
    wall_and_elapsed = {
        ("2014-03-09 01:50", "2014-03-09 03:10"): (4800, 1200),
        ("2014-03-09 02:30", "2014-03-09 03:30"): (3600, 0),
        ("2014-11-02 01:30", "2014-11-02 02:15"): (2700, 6300),
        ("2014-06-02 12:00:00.900", "2014-06-02 12:00:01.100"): (1, 1),
        ("1969-12-31 23:59:59.500", "1970-01-01 00:00:00.500"): (1, 1),
        ("2014-06-02 12:01:30", "2014-06-02 12:00"): (-90, -90),
    }
    intervals = [
        tuple(map(datetime.fromisoformat, interval)) for interval in wall_and_elapsed
    ]
    schema = "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ"
    with session_settings(spark, {"spark.sql.session.timeZone": session_zone}):
        wall_clock, elapsed = (
            evaluate(clock.seconds_between("a", "b", time_zone), schema, intervals)
            for time_zone in (None, "America/New_York")
        )
    assert list(zip(wall_clock, elapsed)) == list(wall_and_elapsed.values())


def test_weekdays_start_on_monday(evaluate):
    days = [datetime(2024, 1, 1), datetime(2024, 1, 7, 23, 59), None]
    assert evaluate(clock.iso_weekday("t"), "t TIMESTAMP_NTZ", days) == [1, 7, None]
    assert evaluate(clock.day_name("t"), "t TIMESTAMP_NTZ", days) == [
        "Mon",
        "Sun",
        None,
    ]


def test_normalize_postcode_extracts_five_leading_digits(evaluate):
    zips = {"10002:10003": "10002", "10007-1234": "10007", "07114": "07114"}
    zips |= dict.fromkeys([" 10002", "NY 10002", "1000", "١٢٣٤٥", "", None])
    assert evaluate(normalize_postcode(), "postcode STRING", zips) == list(
        zips.values()
    )


def test_parse_address_json_accepts_only_valid_json(evaluate):
    # The malformed responses are synthetic.
    response = '{"address": {"road": "Caf\\u00e9 Row", "postcode": 10002}, "seal": [1]}'
    malformed = [
        response + suffix for suffix in ("]}", "}", " {}", ',{"seal": "1"}]}', ",")
    ]
    malformed += [response[:length] for length in range(len(response))]
    malformed += ['{"x": NaN, "address": {}}', '{"x": "\\q", "address": {}}', "null"]
    valid, *invalid = evaluate(
        parse_address_json("body"), "body STRING", [response, *malformed]
    )
    assert (valid["road"], valid["postcode"], valid["suburb"]) == (
        "Café Row",
        "10002",
        None,
    )
    assert invalid == [None] * len(malformed)


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            DoubleType(),
            {" -1.5 ": -1.5, "+.5": 0.5, "1e2": 100},
            ["12f", "NaN", "inf", "0x1p3", "."],
        ),
        (IntegerType(), {"-3": -3, "007": 7}, ["1.5", "1.0", "two", "2147483648"]),
        (
            TimestampNTZType(),
            {"2014-03-09 02:30:00": datetime(2014, 3, 9, 2, 30)},
            [
                "2014",
                "2014-02-30 10:15:00",
                "2014-01-01 24:00:00",
                "2014-01-01 10:00:00Z",
            ],
        ),
    ],
)
def test_try_parse_is_strict(evaluate, data_type, readable, unreadable):
    cases = readable | dict.fromkeys([*unreadable, "", None])
    assert evaluate(try_parse("text", data_type), "text STRING", cases) == list(
        cases.values()
    )


def test_fraction_sort_key_orders_beyond_double_precision(evaluate):
    n = 10**12
    fractions = [
        (600 * n + 599, n + 1),
        (600 * n - 1, n),
        (1, 3),
        (2 * n, 6 * n),
        (7, 1),
    ]
    assert fractions[0][0] / fractions[0][1] == fractions[1][0] / fractions[1][1]
    keys = evaluate(fraction_sort_key("a", "b"), "a BIGINT, b BIGINT", fractions)
    exact = [Fraction(*fraction) for fraction in fractions]
    assert [[a < b for b in keys] for a in keys] == [
        [a < b for b in exact] for a in exact
    ]
