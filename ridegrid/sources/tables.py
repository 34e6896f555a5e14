"""Readers for a dataset folder, which stores each table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ridegrid.sources.schemas import TABLE_SCHEMAS
from ridegrid.sources.storage import Storage

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table stored as a single Parquet file or a folder of Parquet files."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a dataset table as a stream of existing and newly arriving files."""
    path = f"{data_dir}/{name}.parquet"
    if Storage(spark, path).is_file(path):
        # The file stream source needs a folder or a glob, so pass a single file as a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    return create_file_stream_reader(
        spark, TABLE_SCHEMAS[name], files_per_batch
    ).parquet(path)


def create_file_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader with effectively no file age limit.

    By default Spark ignores files over a week older than the newest one it has seen, which would
    skip late-arriving files copied in with their original modification time.
    """
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
