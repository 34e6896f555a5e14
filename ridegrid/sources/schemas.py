"""Explicit schemas for all inputs. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_WALL_CLOCK = TimestampNTZType()


def _build_schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# Ride fields, in the column order of the trip files.
RIDE_SCHEMA = _build_schema(
    vendor_id=_TEXT,
    pickup_datetime=_WALL_CLOCK,
    dropoff_datetime=_WALL_CLOCK,
    passenger_count=_INT,
    trip_distance=_DOUBLE,
    pickup_longitude=_DOUBLE,
    pickup_latitude=_DOUBLE,
    rate_code=_TEXT,
    store_and_fwd_flag=_TEXT,
    dropoff_longitude=_DOUBLE,
    dropoff_latitude=_DOUBLE,
    payment_type=_TEXT,
    fare_amount=_DOUBLE,
    surcharge=_DOUBLE,
    mta_tax=_DOUBLE,
    tip_amount=_DOUBLE,
    tolls_amount=_DOUBLE,
    total_amount=_DOUBLE,
)
RIDE_FIELDS = tuple(RIDE_SCHEMA.names)
COORDINATE_COLUMNS = tuple(
    name for name in RIDE_FIELDS if name.endswith(("_longitude", "_latitude"))
)

TABLE_SCHEMAS = {
    "trips": StructType(
        [*_build_schema(trip_id=_LONG), *RIDE_SCHEMA, *_build_schema(file_month=_TEXT)]
    ),
    "trip_file_lines": _build_schema(file_name=_TEXT, line_no=_LONG, line_text=_TEXT),
    "places": _build_schema(
        place_id=_LONG,
        lon=_DOUBLE,
        lat=_DOUBLE,
        commercial=_TEXT,
        neighbourhood=_TEXT,
        suburb=_TEXT,
        road=_TEXT,
        postcode=_TEXT,
    ),
    "geocode_responses": _build_schema(
        response_id=_LONG,
        requested_at=_WALL_CLOCK,
        lon=_DOUBLE,
        lat=_DOUBLE,
        http_status=_INT,
        body=_TEXT,
    ),
    "zone_map": _build_schema(
        trip_end=_TEXT, zone_id=_LONG, lon=_DOUBLE, lat=_DOUBLE, area=_TEXT, zip=_TEXT
    ),
}
