"""A small dataset that covers edge cases in every input table.

All data is synthetic, including the deliberately malformed lines and geocoder responses.
"""

import json
import random
from datetime import datetime, timedelta

from ridegrid.sources.schemas import COORDINATE_COLUMNS, RIDE_SCHEMA, RIDE_FIELDS
from tests.support import NOON, add_row_ids, ride

NAN, INF = float("nan"), float("inf")
RANK = (-73.993, 40.75)
AIRPORT = (-73.79, 40.65)
HEIGHTS = (-73.95, 40.8)

HEADER = ",".join(RIDE_FIELDS)
_VALID_LINE = (
    "VA,2014-03-01 08:00:00,2014-03-01 08:10:00,1,2.5,-73.99,40.75,1,N,-73.95,40.78,"
    "CRD,10,0,0.5,2,0,12.5"
)


def make_trip_line(**overrides: str) -> str:
    """Build a trip CSV line from valid defaults and the given field overrides."""
    return ",".join(
        {**dict(zip(RIDE_FIELDS, _VALID_LINE.split(","))), **overrides}.values()
    )


def make_tables() -> dict[str, list]:
    return {
        "trips": trips(),
        "trip_file_lines": trip_file_lines(),
        "places": places(),
        "geocode_responses": geocode_responses(),
        "zone_map": zone_map(),
    }


def trips() -> list[dict]:
    rng = random.Random(7)

    def jitter(hub):
        return tuple(round(degrees + rng.uniform(-0.004, 0.004), 4) for degrees in hub)

    hubs = [RANK, AIRPORT, HEIGHTS, (-74.0, 40.5), (-74.25, 40.5), (-73.9, 40.9)]
    rides = [
        ride(
            jitter(rng.choice(hubs)),
            jitter(rng.choice(hubs)),
            pickup_time := datetime(2014, 1, 1)
            + timedelta(seconds=rng.uniform(0, 365 * 86400)),
            rng.expovariate(1 / 15),
            trip_distance=round(rng.uniform(0.1, 6), 2),
            total_amount=round(rng.uniform(5, 60), 2),
            rate_code=rng.choice(["1", "1", "2", "01", " 3 ", "X", "", None]),
            file_month=f"{pickup_time + timedelta(days=rng.choice([0, 0, 0, 70, -35])):%Y-%m}",
        )
        for _ in range(300)
    ]
    double_cols = [
        field.name for field in RIDE_SCHEMA if field.dataType.typeName() == "double"
    ]
    rides += [ride(**{name: None}) for name in RIDE_FIELDS for _ in range(2)]
    rides += [
        ride(AIRPORT, AIRPORT, **{name: NAN})
        for name in double_cols
        if name != "surcharge"
    ] * 2
    rides += [ride(**{name: 0.0}) for name in COORDINATE_COLUMNS]
    rides += [
        ride(**dict.fromkeys(RIDE_FIELDS)),
        ride(start=(-75.0, 40.0)),
        ride(start=(-74.0, 37.0)),
        ride(start=(40.75, -73.99), end=(73.95, 40.78)),
        ride(start=(-73.99, 407.5), end=(-739.5, 40.78)),
        ride(start=(73.99, 40.75), end=(0.0, 0.0)),
        ride(end=(-74.0, 37.0)),
        ride(end=(-74.0, 44.0)),
        ride(start=(-73.9855, 40.7505), end=(-73.98549999, 40.75049999)),
        ride(start=(-74.125, 40.5), end=(-74.125, 40.5)),
        ride(AIRPORT, HEIGHTS, trip_distance=INF, total_amount=INF),
        ride(trip_distance=1405.0, passenger_count=255, vendor_id="va"),
        ride(
            fare_amount=-10.0,
            total_amount=-13.0,
            vendor_id="VA ",
            payment_type='É, "x"\n',
        ),
        ride(tolls_amount=-0.0, store_and_fwd_flag=""),
        ride(tolls_amount=0.0, store_and_fwd_flag=""),
        ride(payment_type="12f", vendor_id="NaN"),
        *(
            ride(minutes=minutes)
            for minutes in (0, -1.5, 20, 20.02, 180, 180.02, 40 * 24 * 60)
        ),
        ride(at=NOON + timedelta(seconds=0.9), minutes=0.2 / 60),
        ride(at=NOON + timedelta(microseconds=1), minutes=15),
        ride(at=datetime(2014, 3, 9, 1, 50), minutes=80),
        ride(at=datetime(2014, 3, 9, 2, 30), minutes=45),
        ride(at=datetime(2014, 11, 2, 1, 30), minutes=45),
        ride(at=datetime(2001, 4, 1, 1, 50), minutes=80),
        ride(at=datetime(1969, 12, 31, 23, 44, 59, 500000), minutes=20.005),
        ride(at=datetime(2013, 12, 31, 23, 55)),
        ride(at=datetime(2014, 1, 1, 0, 5)),
        ride(at=datetime(2014, 12, 31, 23, 55), file_month="2015-03"),
        ride(at=datetime(2015, 1, 1, 0, 5, 0, 1), file_month="2014-12"),
    ]
    duplicates = [
        ride(RANK, file_month=rng.choice(["2014-06", "2014-09"])) for _ in rides[::2]
    ]
    rides += duplicates
    rng.shuffle(rides)
    return add_row_ids(rides)


def zone_map() -> list[tuple]:
    return [
        ("pickup", 7, -74.0, 40.5, "Twin", "10001"),
        ("pickup", 3, -74.25, 40.5, "twin", None),
        ("pickup", 0, *AIRPORT, None, "11420"),
        ("pickup", 1, *RANK, "Dépôt, East", "10002"),
        ("pickup", 2, *HEIGHTS, None, "10003"),
        ("pickup", 4, -73.9, 40.9, "Twin", "07114"),
        ("pickup", 11, -72.1, 42.9, "Unused", "10004"),
        ("dropoff", 0, *HEIGHTS, None, "10003"),
        ("dropoff", 1, *AIRPORT, "Gate", "11420"),
        ("dropoff", 2, -73.9855, 40.7505, "Dépôt, East", "10002"),
        ("dropoff", 5, -74.0, 40.5, "Twin", "10001"),
        ("dropoff", 6, -74.0, 40.5, "Shadow", "10001"),
        ("dropoff", 8, -74.25, 40.5, "", "11420 "),
        ("dropoff", 9, -74.0, 37.5, "Far", None),
    ]


def places() -> list[dict]:
    rng = random.Random(11)
    postcodes = [
        "10002:10003",
        "10007-1234",
        "07114",
        " 10002",
        "123",
        "",
        None,
        "11420",
    ]
    rows = [
        {
            "lon": rng.uniform(-74.05, -73.75),
            "lat": rng.uniform(40.6, 40.85),
            "commercial": rng.choice([None, None, None, "", "Arcade"]),
            "neighbourhood": rng.choice([None, "Green", "GREEN", 'The "Flats", West']),
            "road": rng.choice([None, f"Road {number}"]),
            "postcode": rng.choice(postcodes),
        }
        for number in range(150)
    ]
    rows += [
        {"lon": RANK[0], "lat": RANK[1], "suburb": f"Shared {n}"} for n in range(75)
    ]
    edge_case_coords = [
        (None, 40.75),
        (-73.99, None),
        (NAN, 40.75),
        (-73.99, INF),
        (0.0, 0.0),
        (106.0, -40.0),
    ]
    rows = [
        {"lon": lon, "lat": lat, "road": "Odd"} for lon, lat in edge_case_coords
    ] + rows
    return add_row_ids(rows, "place_id")


def geocode_responses() -> list[dict]:
    def make_body(**fields) -> str:
        return json.dumps({"road": "Outside", "address": fields})

    invalid_bodies = [
        None,
        "",
        "<html></html>",
        '{"error": "nothing here"}',
        '{"address": "1, Some Road"}',
        '{"address": null}',
        '{"Address": {"road": "Capital"}}',
        '{"address": {"road": "Cut"}',
        '{"address": {"road": "Cut"}, "outline": [1,',
        '{"address": {"road": "Trailing"}} x',
        '{"address": {"road": "Twice"}},{"a": 1}',
        '[{"address": {"road": "Listed"}}]',
        "{'address': {'road': 'Quoted'}}",
        '{"nearby": {"address": {"road": "Nested"}}}',
    ]
    later = NOON + timedelta(days=90)
    responses = [(later, *RANK, body) for body in invalid_bodies]
    responses += [(NOON, -73.95, 40.78, body) for body in invalid_bodies[:3]]
    responses += [
        (NOON, *RANK, make_body(road="Tied, first", postcode="10001")),
        (NOON, *RANK, make_body(commercial=None, suburb="Tied, sécond")),
        (None, *RANK, make_body(road="Undated", postcode="10009")),
        (datetime(2014, 1, 1), *RANK, make_body(road="Old")),
        (None, *AIRPORT, make_body(road="Runway", postcode=11420)),
        (NOON, -73.99, 40.75, make_body()),
        (
            later,
            -74.125,
            40.5,
            ' {\n"address": {"commercial": "", "road": "Hidden"}}\n',
        ),
        (NOON, -73.9855, 40.7505, make_body(road="Unrounded", postcode="10002:10003")),
        (NOON, None, 40.75, make_body(road="Nowhere")),
        (NOON, NAN, INF, make_body(road="Beyond")),
        (NOON, 0.0, 0.0, make_body(road="Sea", postcode=" 10002")),
    ]
    fields = ("requested_at", "lon", "lat", "body")
    rows = add_row_ids(
        [dict(zip(fields, response), http_status=200) for response in responses],
        "response_id",
    )
    return rows + rows[::3]


def trip_file_lines() -> list[tuple]:
    invalid_lines = [
        make_trip_line() + ",",
        make_trip_line() + ",extra,fields",
        make_trip_line()[:45],
        "transfer aborted " + "x" * 6000,
        "#" + make_trip_line(),
        "," * 17,
        "," * 30_000,
        HEADER,
        make_trip_line(pickup_datetime="2014-02-30 10:15:00"),
        make_trip_line(pickup_datetime="2014", dropoff_datetime="2014-03-01T08:10:00"),
        make_trip_line(dropoff_datetime="0000-00-00 00:00:00", pickup_latitude="0"),
        make_trip_line(passenger_count="1.5"),
        make_trip_line(passenger_count="2147483648"),
        make_trip_line(trip_distance="NaN", fare_amount="12f"),
        make_trip_line(fare_amount="$9.5", total_amount='"1,012.50"'),
        make_trip_line(tip_amount=" "),
        make_trip_line(pickup_longitude="", pickup_latitude="38"),
        make_trip_line(dropoff_latitude="44"),
        make_trip_line(fare_amount="1e999", tip_amount="9" * 400),
        make_trip_line() + ',"a,b"' * 3000,
        "\t",
        "\0\0",
        "\x1a",
    ]
    valid_lines = [
        make_trip_line(),
        make_trip_line(),
        ",".join(
            f'"{field}"' for field in make_trip_line(store_and_fwd_flag="").split(",")
        ),
        make_trip_line(payment_type='"CRD,""CSH"""', vendor_id=" Vé\\ "),
        make_trip_line(
            trip_distance=" 2.5 ",
            fare_amount="+1e1",
            tip_amount="",
            store_and_fwd_flag=" ",
        ),
        make_trip_line(pickup_datetime="", pickup_longitude="-73.9855"),
        make_trip_line(
            pickup_datetime="2014-03-09 02:30:00",
            dropoff_datetime="2014-03-09 03:10:00",
        ),
        make_trip_line(pickup_datetime="2013-12-31 23:59:59", dropoff_latitude="37"),
    ]
    files = {
        "tripdata_2014-03_0000.csv": [HEADER, *valid_lines, "", "   ", *invalid_lines],
        "tripdata_2014-04 a+b%20.csv": ["", "  ", HEADER.upper(), *valid_lines],
        "tripdata_2014-05_0000.csv": [make_trip_line(), make_trip_line()],
        "tripdata_2014-05_0001.csv": [
            "\t",
            make_trip_line(),
            make_trip_line(payment_type="C\rD"),
        ],
        "tripdata_2014-06_0000.csv": [HEADER],
        "tripdata_2014-07_0000.csv": [""],
        "tripdata_2014-03_0000.csv.tmp": [HEADER, make_trip_line()],
        "TRIPDATA_2014-08_0000.csv": [HEADER, make_trip_line()],
        "tripdata_2013-12_0000.csv": [HEADER, make_trip_line()],
    }
    rows = [
        (file_name, line_number, text)
        for file_name, lines in files.items()
        for line_number, text in enumerate(lines, start=1)
    ]
    random.Random(3).shuffle(rows)
    return rows
