"""Shared live table logic: stream startup, checkpointing and exactly-once writes."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ridegrid.sources.merge_table import MergeTable, Progress
from ridegrid.sources.storage import Storage

_CHECKPOINT_DIR = "checkpoint"


def start_stream(
    writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``folder`` and resumes from that checkpoint.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped.
    Otherwise it processes all currently available input and terminates.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        writer.option("checkpointLocation", f"{folder}/{_CHECKPOINT_DIR}")
        .trigger(**trigger)
        .start()
    )


class LiveTable(ABC):
    """A table in ``folder`` that is updated incrementally from a stream of raw ride records.

    Each micro-batch is committed with its batch ID, making writes idempotent. Spark replays a batch
    if it was interrupted before marking it complete, and an already committed batch is skipped.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | StructType,
        partition: Column,
    ):
        self._folder = folder
        self.table = MergeTable(spark, f"{folder}/table", schema, partition)

    @abstractmethod
    def prepare(self, raw_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations to the raw input."""

    @abstractmethod
    def commit(self, batch_df: DataFrame, progress: Progress) -> None:
        """Apply one micro-batch of the prepared stream in a single table commit."""

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.table.read()

    def start(self, raw_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start updating the table from the stream ``raw_df``; see :func:`start_stream`."""
        checkpoint = f"{self._folder}/{_CHECKPOINT_DIR}"
        if self.table.progress and not Storage(raw_df.sparkSession, checkpoint).exists(
            checkpoint
        ):
            raise FileNotFoundError(
                f"the table can't be continued without {checkpoint}"
            )
        writer = self.prepare(raw_df).writeStream.outputMode(self.output_mode)
        return start_stream(writer.foreachBatch(self._commit_once), self._folder, every)

    def catch_up(self, raw_df: DataFrame) -> DataFrame:
        """Process the input that has arrived since the last run and return the result."""
        self.start(raw_df).awaitTermination()
        return self.read()

    def _commit_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.table.progress.get("batch", -1):
            self.commit(batch_df, {"batch": batch_id})
        else:
            # A replayed batch must still be executed so that Spark commits its state stores.
            batch_df.write.format("noop").mode("append").save()
