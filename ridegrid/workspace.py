"""Storage paths, checkpointing and caching for intermediate results.

Everything is written to the shared folder configured by ``spark.checkpoint.dir``,
so no result depends on a single executor or on local disk.
"""

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, defaulting to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="ridegrid-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def generate_unique_name(prefix: str) -> str:
    """Generate a unique file or folder name with the given prefix."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def generate_unique_path(spark: SparkSession, name: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{_get_application_folder(spark)}/{generate_unique_name(name)}"


def get_result_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> str:
    """Return the folder for job output that is overwritten on rerun.

    Without ``output_dir``, use one location per application and dataset in the shared folder.
    """
    if output_dir is None:
        dataset_hash = hashlib.sha256(str(data_dir).encode()).hexdigest()[:12]
        output_dir = f"{_get_application_folder(spark)}/results-{dataset_hash}"
    return f"{output_dir}/{name}"


def get_state_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the state folder that a rerun resumes from, or a new path without ``output_dir``."""
    return (
        generate_unique_path(spark, name)
        if output_dir is None
        else f"{output_dir}/{name}"
    )


def materialise(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder, truncating lineage and preserving row order."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Stage ``frame`` as Parquet in the shared folder and read it back, for large or wide data."""
    spark = frame.sparkSession
    folder = generate_unique_path(spark, name)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def with_isolated_session(
    frame: DataFrame, conf_overrides: Mapping[str, str]
) -> DataFrame:
    """Rebind ``frame`` to a copy of its session, so config overrides don't affect other queries."""
    spark = frame.sparkSession
    view_name = f"handover_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    inherited_conf = isolated_session.conf.getAll
    for key, value in {**spark.conf.getAll, **conf_overrides}.items():
        if inherited_conf.get(key) != value:
            isolated_session.conf.set(key, value)
    frame.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, inheriting the caller's job group and tags."""
    inherit_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [pool.submit(inherit_context(action)) for action in actions]
        return [future.result() for future in futures]


def _get_application_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/ridegrid/{spark.sparkContext.applicationId}"
