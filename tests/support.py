"""Helpers that build small datasets and compare results."""

import csv
import math
import os
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ridegrid.catalog import Job, get_reference_sql, resolve_sql_dependencies
from ridegrid.operators.features import prepare_trips
from ridegrid.sources.schemas import TABLE_SCHEMAS
from ridegrid.sources.storage import Storage

NOON = datetime(2014, 6, 2, 12)

_DEFAULT_RIDE = {
    "vendor_id": "VA",
    "passenger_count": 1,
    "trip_distance": 2.0,
    "rate_code": "1",
    "store_and_fwd_flag": "N",
    "payment_type": "CRD",
    "fare_amount": 10.0,
    "surcharge": 0.5,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "total_amount": 13.0,
    "file_month": "2014-06",
}


def get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def ride(
    start=(-73.99, 40.75), end=(-73.95, 40.78), at=NOON, minutes=10, **fields
) -> dict:
    """Build a ride record from valid defaults and the given field overrides."""
    return {
        **_DEFAULT_RIDE,
        "pickup_longitude": start[0],
        "pickup_latitude": start[1],
        "dropoff_longitude": end[0],
        "dropoff_latitude": end[1],
        "pickup_datetime": at,
        "dropoff_datetime": at and at + timedelta(minutes=minutes),
        **fields,
    }


def add_row_ids(rows: Iterable[Mapping], id_column: str = "trip_id") -> list[dict]:
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, start=1)]


def make_arrow_table(name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_table_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def make_prepared_trips(spark: SparkSession, rides: Iterable[Mapping]) -> DataFrame:
    return prepare_trips(make_table_df(spark, "trips", add_row_ids(rides)))


def write_dataset(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write a Parquet dataset and return its path. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against a dataset, resolving any shared SQL dependencies."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                # Materialize: with a view, DuckDB would use Parquet statistics, which exclude NaN.
                conn.read_parquet(str(source)).create(name)
        return conn.sql(resolve_sql_dependencies(sql)).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, job: Job, data_dir: str) -> None:
    """Assert that ``df`` has the columns, types and rows returned by the job's reference SQL."""
    actual = df.toArrow()
    expected = run_sql(data_dir, get_reference_sql(job))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def read_report_rows(report_dir: Path) -> list[dict[str, str]]:
    """Read the rows of a CSV report in written order, as a non-Spark consumer would."""
    rows = []
    for part_path in sorted(report_dir.glob("*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def stop_at_commit(committed: bool, skip: int = 0):
    """Inject a failure just before or after a table commit, once ``skip`` updates have succeeded."""
    original_move = Storage.move
    remaining_skips = iter(range(skip))

    def failing_move(storage: Storage, source: str, target: str) -> None:
        should_succeed = next(remaining_skips, None) is not None
        if should_succeed or committed:
            original_move(storage, source, target)
        if not should_succeed:
            raise RuntimeError("power cut")

    with patch.object(Storage, "move", failing_move):
        yield


def _sort_key(row: tuple) -> tuple:
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [
        f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted
