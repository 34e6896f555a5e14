"""Embed small Python values, such as fitted centroids, in a query plan without Python workers."""

import json
import math
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def sql_double(value: float) -> str:
    """Format a float as a SQL double without losing precision."""
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"


def nested_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal of the given SQL type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from tuples on the driver."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
