"""Manage small metadata files on any file system that Spark can write to."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed using the session's Hadoop configuration. Does not read or write table data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def child(self, name: str) -> "Folder":
        """Return the named subdirectory."""
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._entry(name))

    def has_file(self, name: str) -> bool:
        """Return whether `name` is a regular file in this directory."""
        return self._files.isFile(self._entry(name))

    def size(self, name: str = ".") -> int:
        """Return the total size in bytes of a file or subdirectory. Defaults to this directory."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names starting with `prefix`, or an empty list if the directory does not exist."""
        return [entry.getPath().getName() for entry in self._sorted_entries(prefix)]

    def last_name(self, prefix: str) -> str | None:
        """Return the last entry of `names(prefix)`, if any, without fetching the others from the JVM."""
        entries = self._sorted_entries(prefix)
        return entries[-1].getPath().getName() if entries else None

    def read_json(self, name: str) -> dict:
        """Read a JSON file written by `create_json`."""
        stream = self._files.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Atomically create a new JSON file."""
        temp_path = self._entry(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name} was made by another writer")

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Create a unique staging subdirectory and yield its name.

        The directory is deleted on success but kept on failure, because it may still be in use.
        """
        name = f"draft-{uuid.uuid4().hex}"
        self._files.mkdirs(self._entry(name))
        yield name
        self._files.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _sorted_entries(self, prefix: str):
        return self._files.globStatus(self._entry(f"{prefix}*")) or []
