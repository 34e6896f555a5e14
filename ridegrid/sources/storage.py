"""File system operations that Spark's readers and writers don't provide.

They use the Hadoop FileSystem API, so they work on any storage that Spark can read.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from ridegrid.workspace import generate_unique_name


class Storage:
    """A wrapper around the Hadoop FileSystem for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(path).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary folder that Spark's readers ignore, and delete it on exit."""
        folder = f"{parent}/{generate_unique_name('_staging')}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._files.delete(self._path(folder), True)

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        entries = self._files.listStatus(self._path(folder))
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def holds_only(self, folder: str, pattern: str) -> bool:
        """Return True if every entry matches the glob pattern or the folder doesn't exist."""
        if not self.exists(folder):
            return True
        escaped_folder = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)
        matches = (
            self._files.globStatus(self._path(f"{escaped_folder}/{pattern}")) or ()
        )
        return len(matches) == len(self._files.listStatus(self._path(folder)))

    def move(self, source: str, target: str) -> None:
        """Rename a file, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
