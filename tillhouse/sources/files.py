"""Small-file I/O through the Hadoop FileSystem API, so that any path Spark can read is supported."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        if not self._path(self.location).isAbsolute():
            # Qualify relative paths, which a catalog would otherwise resolve against its own directory.
            self.location = self._system.makeQualified(
                self._path(self.location)
            ).toString()

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def names(self, name: str) -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._at(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._at(name)):
            raise FileExistsError(
                f"{self.location}/{name} was created by another writer"
            )

    def _at(self, name: str):
        return self._path(f"{self.location}/{name}")
