"""Helpers for small metadata files on any file system that Spark is configured to access."""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. All ``name`` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the directory's fully qualified URI."""
        return self._fs.makeQualified(self._at("")).toString()

    def absolute_path(self) -> str:
        """Return the directory's absolute path, without scheme or host."""
        return self._fs.makeQualified(self._at("")).toUri().getPath().rstrip("/")

    def exists(self, name: str = "") -> bool:
        """Return whether a file or directory exists. Defaults to this directory."""
        return self._fs.exists(self._at(name))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._at(""))

    def children(self, name: str = "") -> list[str]:
        """Return the sorted names of a subdirectory's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._at(name))
        )
        child_names = (paths[index].getName() for index in range(len(paths)))
        return sorted(
            child for child in child_names if not child.startswith((".", "_"))
        )

    def modified_at(self, name: str) -> datetime:
        """Return a file's modification time in UTC."""
        return datetime.fromtimestamp(
            self._fs.getFileStatus(self._at(name)).getModificationTime() / 1000,
            timezone.utc,
        )

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, value: Any) -> None:
        """Atomically create a JSON file; raise ``FileExistsError`` if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(
            self._at(temp_name), self._at(name)
        ):
            self.discard(temp_name)
            raise FileExistsError(f"{self.path}/{name}")

    def discard(self, name: str) -> None:
        """Delete a file or subdirectory. Use only for randomly named entries that the caller created in this run."""
        if not name.strip("/."):
            raise ValueError("only an entry inside the folder can be discarded")
        self._fs.delete(self._at(name), True)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
