"""Readers for raw trip CSV files.

Lines end with LF or CRLF. Lines that are empty or contain only spaces are skipped. The first
remaining line of each file is its header, and every subsequent line produces one row. Fields map
to the ride schema by position. A field that can't be parsed becomes null, and the rest of the
line is kept.

Spark's CSV source would silently drop lines of tabs or other control characters, so the files are
read as text and each line is parsed by ``from_csv``. The batch reader, the stream reader and line
validation share these steps, so they agree on which lines are data and which values are valid.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ridegrid.functions.parsing import parse_fields
from ridegrid.functions.planning import computed_once
from ridegrid.settings import TRIP_FILE_PATTERN
from ridegrid.sources.schemas import RIDE_SCHEMA, RIDE_FIELDS
from ridegrid.sources.tables import FILES_PER_BATCH, create_file_stream_reader

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
CSV_DIALECT = {"quote": '"', "escape": '"'}

# Spark's CSV parser fails the whole job if a line has more fields than maxColumns.
_MAX_FIELDS = 2_000
_CSV_FIELD_PATTERN = r"""(?:"(?:[^"]++|"")*+"?)?+[^,]*+"""


def read_trips_csv(
    spark: SparkSession, folder: str, pattern: str = TRIP_FILE_PATTERN
) -> DataFrame:
    """Read rides from all files under ``folder`` that match ``pattern``, adding ``file_name``."""
    return _parse_rides(spark.read.options(**_reader_options(pattern)).text(folder))


def stream_trips_csv(
    spark: SparkSession,
    folder: str,
    pattern: str = TRIP_FILE_PATTERN,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rides from existing and newly arriving files; see :func:`read_trips_csv`."""
    reader = create_file_stream_reader(
        spark, StructType([StructField("value", StringType())]), files_per_batch
    )
    return _parse_rides(reader.options(**_reader_options(pattern)).text(folder))


def list_files(
    spark: SparkSession, folder: str, pattern: str = TRIP_FILE_PATTERN
) -> DataFrame:
    """Return the ``file_name`` of each file the readers would load, without reading its content."""
    files_df = (
        spark.read.format("binaryFile").options(**_reader_options(pattern)).load(folder)
    )
    return files_df.select(_file_name())


def is_blank_line() -> Column:
    """Check whether ``line_text`` is empty or contains only spaces."""
    return F.expr(r"ltrim(line_text) IN ('', '\r')")


def split_fields() -> Column:
    """Split ``line_text`` into string fields plus ``miscounted``, null if the field count is valid.

    A line long enough to exceed the parser's column limit is truncated after its first extra field.
    """
    line_sql = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    prefix_pattern = (
        rf"\A(?:{_CSV_FIELD_PATTERN},){{0,{len(RIDE_SCHEMA)}}}+{_CSV_FIELD_PATTERN}"
    )
    is_short = f"octet_length(line_text) < {_MAX_FIELDS}"
    truncated_sql = (
        f"if({is_short}, {line_sql}, regexp_substr({line_sql}, r'{prefix_pattern}'))"
    )
    # Any value is a valid string, so a record is corrupt only if its field count is wrong.
    return F.from_csv(
        F.expr(truncated_sql),
        ", ".join(f"{name} STRING" for name in (*RIDE_FIELDS, "miscounted")),
        {
            **CSV_DIALECT,
            "maxColumns": str(_MAX_FIELDS),
            "columnNameOfCorruptRecord": "miscounted",
        },
    )


def _reader_options(pattern: str) -> dict:
    return {"lineSep": "\n", "pathGlobFilter": pattern, "recursiveFileLookup": True}


def _parse_rides(text_df: DataFrame) -> DataFrame:
    first_split_id = F.expr(
        "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0)"
    )
    lines_df = text_df.select(
        _file_name(), F.expr("value AS line_text"), first_split_id.alias("opening")
    )
    data_lines_df = lines_df.filter(~is_blank_line()).filter(~_is_run_start("opening"))
    fields_df = computed_once(data_lines_df.withColumn("text", split_fields()), "text")
    ride_struct = F.struct(
        *(
            value.alias(name)
            for name, value in parse_fields(RIDE_SCHEMA, "text.").items()
        )
    )
    rides_df = computed_once(
        fields_df.select("file_name", ride_struct.alias("ride")), "ride"
    )
    return rides_df.select("file_name", "ride.*")


def _is_run_start(column: str) -> Column:
    """Check whether ``column`` is nonzero and differs from the previous row in the same task.

    This detects headers during the scan. No built-in function can access the previous row without
    a shuffle, so a UDF is used. Only this column, eight bytes per line, is sent to Python.
    """

    def flag_run_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        values = np.zeros(1, np.int64)
        for batch in batches:
            values = np.concatenate([values[-1:], batch.to_numpy()])
            yield pa.array((values[1:] != values[:-1]) & (values[1:] != 0))

    return F.arrow_udf(flag_run_starts, "boolean").asNondeterministic()(column)


def _file_name() -> Column:
    encoded = "_metadata.file_name"
    decoded = f"url_decode(replace({encoded}, '+', '%2B'))"
    return F.expr(f"if(contains({encoded}, '%'), {decoded}, {encoded}) AS file_name")
