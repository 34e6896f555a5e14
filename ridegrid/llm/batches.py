"""Apply Python functions to a text column on the executors in size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridegrid.llm.columns import null_to_empty, with_struct_fields
from ridegrid.sources.storage import Storage
from ridegrid.workspace import generate_unique_path

# Limits worker memory, since intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1024 * 1024

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE = "ridegrid-sources.zip"


def with_arrow_columns(
    df: DataFrame, text_col: str, schema: str, batch_fn: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to Arrow batches of ``text_col``.

    Only the text column is sent to Python, with nulls replaced by empty strings. Existing columns
    with the same names are overwritten. There is no shuffle, so a failed task is simply retried.
    """
    prepare_workers(df.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_bytes(texts):
                yield pa.record_batch(
                    list(batch_fn(texts[chunk])), schema=fields
                ).to_struct_array()

    return with_struct_fields(
        df, F.arrow_udf(compute_slices, struct)(sanitize_utf8(text_col))
    )


def sanitize_utf8(text_col: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD for safe use in Python."""
    return F.make_valid_utf8(null_to_empty(text_col))


def slice_by_bytes(texts: pa.Array) -> list[slice]:
    """Return consecutive slices of about ``SLICE_BYTES`` each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy()
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // SLICE_BYTES, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def prepare_workers(spark: SparkSession) -> None:
    """Configure the Arrow batch size and ship this library to the executors.

    By default Spark sends batches of up to 64 MB, and both the JVM and Python keep several off-heap
    copies. A smaller batch size is set unless the session already configures one.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, SLICE_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors so that it only needs to be installed on the driver.

    Skipped if the library was submitted as an archive, since the executors already have it.
    """
    sc = spark.sparkContext
    package = Path(__file__).parents[1]
    if not package.is_dir() or any(name.endswith(_ARCHIVE) for name in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    path = f"{generate_unique_path(spark, 'library')}/{_ARCHIVE}"
    Storage(spark, path).write_bytes(path, buffer.getvalue())
    sc.addPyFile(path)
