"""CSV report and Parquet table outputs, written by the executors and overwritten on rerun."""

import logging

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from ridegrid.sources.storage import Storage
from ridegrid.sources.trip_files import CSV_DIALECT

_LOG = logging.getLogger(__name__)

# Files that a completed or interrupted Spark write leaves in its output folder.
_SPARK_OUTPUT_PATTERNS = ("part-*", "_*", ".*")


def write_report_csv(report_df: DataFrame, path: str) -> None:
    """Write a report as CSV with a header, overwriting any previous output.

    Row order is preserved when the files are read in name order. Nulls are written as empty
    fields and empty strings as ``""``. Whitespace is not trimmed.
    """
    _create_overwrite_writer(report_df, path).options(**CSV_DIALECT).csv(
        path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    _LOG.info("wrote report %s", path)


def read_report_csv(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a report written by :func:`write_report_csv`."""
    # With a null sentinel that no report contains, "" stays an empty string and empty fields null.
    return spark.read.options(**CSV_DIALECT).csv(
        path, schema=schema, header=True, multiLine=True, nullValue="\uffff"
    )


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a Parquet table, overwriting any previous output, and read it back."""
    _create_overwrite_writer(rows, path, *partition_by).parquet(
        path, partitionBy=list(partition_by) or None
    )
    _LOG.info("wrote table %s", path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _create_overwrite_writer(
    rows: DataFrame, path: str, *partition_by: str
) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if ``path`` contains anything but Spark output."""
    allowed_patterns = [
        *_SPARK_OUTPUT_PATTERNS,
        *(f"{column}=*" for column in partition_by),
    ]
    if not Storage(rows.sparkSession, path).holds_only(
        path, f"{{{','.join(allowed_patterns)}}}"
    ):
        raise FileExistsError(
            f"{path} holds more than an earlier output, so it is left alone"
        )
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
