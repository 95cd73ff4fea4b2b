"""Minimal file system operations for any storage that Spark can access."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class StoragePath:
    """A path accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        if not self._files.mkdirs(self._path):
            raise OSError(f"could not create {self._path}")

    def _make_new_folder(self) -> None:
        if self.exists():
            raise FileExistsError(str(self._path))
        self.make_folder()

    def make_folder_until_exit(self) -> None:
        """Create a folder that is deleted when the application exits. It must not already exist."""
        self._make_new_folder()
        self._files.deleteOnExit(self._path)

    @contextmanager
    def temporary_folder(self) -> Iterator[None]:
        """Create a folder that is deleted when the context exits. It must not already exist."""
        self._make_new_folder()
        try:
            yield
        finally:
            self._files.delete(self._path, True)

    def rename(self, target: "StoragePath") -> None:
        """Rename this path in a single operation, failing if `target` exists."""
        if target.exists():
            raise FileExistsError(str(target._path))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self._path} to {target._path}")

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        self.write_bytes(json.dumps(value, indent=1).encode())

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
