"""A partitioned Parquet table with atomic updates.

Overwriting Parquet partitions in place loses rows if the job fails midway, and leaves no record
of whether the batch was applied. Instead, an update writes the affected partitions to a new folder,
then writes one small commit file listing the active folders and the job's progress. Readers see
the previous snapshot until that file exists, so an interrupted update can safely be retried.

Only one writer at a time is supported. Nothing is deleted; see :meth:`MergeTable.unused_folders`.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridegrid.functions.literals import create_local_df
from ridegrid.sources.storage import Storage
from ridegrid.workspace import cached, generate_unique_name

Progress = Mapping[str, Any]

# Tiered compaction: this many appends to a partition are compacted into one folder, as are this
# many compacted folders, and so on. Folder count and write amplification grow only logarithmically.
FOLD_APPENDS = 16


class MergeTable:
    """A versioned table stored at ``path``, empty until its first commit.

    ``partition`` must map each row to a low-cardinality integer, such as its month. Rows that
    can update each other must map to the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition: Column,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition = F.coalesce(partition, F.lit(0)).cast("long").alias("part")
        self._storage = Storage(spark, path)
        self._commit = {"version": 0, "folders": {}, "progress": {}}

    @property
    def progress(self) -> Progress:
        """Metadata from the latest commit that tracks the input processed so far."""
        return self._latest_commit()["progress"]

    def is_empty(self) -> bool:
        return not self._latest_commit()["folders"]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later updates don't change the returned DataFrame."""
        return self._read(list(self._latest_commit()["folders"]))

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` map to."""
        return self._read(self._touched_by(df))

    def append(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        """Append rows in files sorted by ``sort_by``. Only compaction rewrites existing rows."""
        base_commit = self._latest_commit()
        compact_counts = {
            part: _count_folders_to_compact(count)
            for part, count in base_commit.get("appends", {}).items()
        }
        affected_parts = self._touched_by(df) if any(compact_counts.values()) else []
        to_compact = {
            part: base_commit["folders"][part][-compact_counts[part] :]
            for part in affected_parts
            if compact_counts.get(part)
        }
        if to_compact:
            df = df.unionByName(self._read_folders(chain(*to_compact.values())))
        self._write(
            base_commit, df, progress, to_compact, counted=True, sort_by=sort_by
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``.

        ``merge_fn`` may insert and update rows, but must not leave a partition empty.
        """
        base_commit = self._latest_commit()
        if not base_commit["folders"]:
            self._write(base_commit, merge_fn(self._read([]), updates_df), progress, {})
            return
        with cached(updates_df):
            merged_df = merge_fn(self.read_beside(updates_df), updates_df)
            self._write(base_commit, merged_df, progress, base_commit["folders"])

    def upsert(
        self, df: DataFrame, keys: Sequence[str], progress: Progress | None = None
    ) -> None:
        """Insert rows with new keys and replace those with existing keys. Matching is null-safe."""

        def upsert_rows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            join_condition = [
                existing_df[key].eqNullSafe(updates_df[key]) for key in keys
            ]
            return existing_df.join(
                updates_df, join_condition, "left_anti"
            ).unionByName(updates_df)

        self.merge(df, upsert_rows, progress)

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned folders, safe to delete while no job uses the table."""
        active_folders = {
            name
            for names in self._latest_commit()["folders"].values()
            for name in names
        }
        all_folders = (
            f"{update_id}/{partition}"
            for update_id in self._storage.names_in(f"{self._path}/data")
            for partition in self._partitions_of(update_id)
        )
        return [
            f"{self._path}/data/{name}"
            for name in all_folders
            if name not in active_folders
        ]

    def _touched_by(self, df: DataFrame) -> list[str]:
        return [
            f"part={row.part}"
            for row in df.select(self._partition).distinct().collect()
        ]

    def _read(self, partitions: Sequence[str]) -> DataFrame:
        folders = self._latest_commit()["folders"]
        return self._read_folders(
            name for part in partitions for name in folders.get(part, ())
        )

    def _read_folders(self, names: Iterable[str]) -> DataFrame:
        paths = [f"{self._path}/data/{name}" for name in names]
        if not paths:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(
        self,
        base_commit: dict,
        df: DataFrame,
        progress: Progress | None,
        replaced_folders: Mapping[str, Sequence[str]],
        counted: bool = False,
        sort_by: Sequence[str] = (),
    ) -> None:
        """Commit the version after ``base_commit``, failing if another writer already has.

        Each partition that receives rows drops its ``replaced_folders``. Its first folder, often
        a large initial load, isn't ``counted`` as an append and so is never compacted.
        """
        version = base_commit["version"] + 1
        update_id = generate_unique_name(f"{version:010d}")
        df = df.select(*self._schema.names, self._partition)
        writer = df.sortWithinPartitions("part", *sort_by).write.partitionBy("part")
        writer.parquet(f"{self._path}/data/{update_id}")

        folders = dict(base_commit["folders"])
        appends = dict(base_commit.get("appends", {}))
        for part in self._partitions_of(update_id):
            appends[part] = (
                appends.get(part, 0) + 1 if counted and part in folders else 0
            )
            retained_folders = [
                name
                for name in folders.get(part, ())
                if name not in replaced_folders.get(part, ())
            ]
            folders[part] = [*retained_folders, f"{update_id}/{part}"]
        progress = {**base_commit["progress"], **(progress or {})}
        commit = {
            "version": version,
            "folders": folders,
            "appends": appends,
            "progress": progress,
        }
        temp_path = f"{self._path}/commits/_{update_id}"
        self._storage.write_text(temp_path, json.dumps(commit))
        self._storage.move(temp_path, self._commit_file(version))

    def _latest_commit(self) -> dict:
        """Find the latest commit by exponential search, which relies on contiguous versions."""

        def is_missing(version: int) -> bool:
            return not self._storage.exists(self._commit_file(version))

        version, step = self._commit["version"], 1
        while not is_missing(version + step):
            version, step = version + step, 2 * step
        version += bisect_left(range(version + 1, version + step), True, key=is_missing)
        if version != self._commit["version"]:
            self._commit = json.loads(
                self._storage.read_text(self._commit_file(version))
            )
        return self._commit

    def _commit_file(self, version: int) -> str:
        return f"{self._path}/commits/{version:010d}.json"

    def _partitions_of(self, update_id: str) -> list[str]:
        names = self._storage.names_in(f"{self._path}/data/{update_id}")
        return [name for name in names if name.startswith("part=")]


def _count_folders_to_compact(appends: int) -> int:
    """Return how many of a partition's newest folders the next append compacts, across tiers."""
    quotient, remainder = divmod(appends, FOLD_APPENDS)
    return (
        remainder + _count_folders_to_compact(quotient)
        if remainder == FOLD_APPENDS - 1
        else 0
    )
