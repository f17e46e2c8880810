"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on the cluster's file system. Its methods never delete or overwrite files."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_of(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, pattern: str) -> list[str]:
        """List the names of entries matching a glob pattern."""
        return [entry.getPath().getName() for entry in self._matching(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, if any."""
        entries = self._matching(pattern)
        return entries[len(entries) - 1].getPath().getName() if len(entries) else None

    def size(self, pattern: str) -> int:
        """Return the total recursive size in bytes of entries matching a glob pattern."""
        paths = [entry.getPath() for entry in self._matching(pattern)]
        return sum(self._files.getContentSummary(path).getLength() for path in paths)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Fails if the file already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def _child(self, name: str):
        return self._path_of(self._path, name)

    def _matching(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []
