"""Strict parsing of strings into typed values.

A plain cast is too lenient for raw input: it accepts ``12f`` and ``NaN`` as numbers, ``1e999`` as
infinity and a bare year as a timestamp. These helpers validate the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructType,
    TimestampNTZType,
)

_TYPE_PATTERNS = {
    DoubleType(): " *[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)? *",
    IntegerType(): "[+-]?[0-9]+",
    TimestampNTZType(): "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def try_parse(text: str, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, returning null if it is invalid."""
    return _read(text, data_type, cast_decides="false")


def parse_fields(schema: StructType, prefix: str = "") -> dict[str, Column]:
    """Parse each ``schema`` field from string column ``<prefix><field>`` like :func:`try_parse`."""
    # Fast path: a cast is reliable for short strings of digits, dots and minus signs. The double
    # fields of almost all rows contain nothing else, so one regex per row replaces one per field.
    double_cols = [
        prefix + field.name for field in schema if field.dataType == DoubleType()
    ]
    fast_path = {
        DoubleType(): rf"concat_ws('', {', '.join(double_cols)}) RLIKE r'\A[-.0-9]{{0,300}}+\z'"
    }
    return {
        field.name: _read(
            prefix + field.name, field.dataType, fast_path.get(field.dataType, "false")
        )
        for field in schema
    }


def _read(text: str, data_type: DataType, cast_decides: str) -> Column:
    if data_type == StringType():
        return F.expr(text)
    value = f"try_cast({text} AS {data_type.simpleString()})"
    is_valid = rf"{text} RLIKE r'\A{_TYPE_PATTERNS[data_type]}\z'"
    if data_type == DoubleType():
        is_valid += f" AND abs({value}) < double('Infinity')"
    return F.expr(f"if({cast_decides} OR {is_valid}, {value}, NULL)")
