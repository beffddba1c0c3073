"""Small-file I/O and directory listings on any file system Spark is configured for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path_class = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(path).getFileSystem(
            sc._jsc.hadoopConfiguration()
        )
        # Fully qualified, so equivalent input paths resolve to the same string.
        self.path: str = self._files.makeQualified(self._path_class(path)).toString()
        self._made: set[str] = set()

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._files.exists(self._at(name))

    def entries(self, name: str) -> list[str]:
        """Return the sorted names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def starts_with(self, name: str, magic: bytes) -> bool:
        """Return whether a file starts with the given magic bytes."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readNBytes(len(magic))) == magic
        finally:
            stream.close()

    def create(self, name: str) -> str:
        """Create a subfolder and return its path. Fails if it already exists."""
        if self.exists(name) or not self._files.mkdirs(self._at(name)):
            raise FileExistsError(f"{self.path}/{name}")
        self._made.add(name)
        return f"{self.path}/{name}"

    def remove_if_made_here(self, name: str) -> None:
        """Delete a subfolder only if this instance created it."""
        if name in self._made:
            self._files.delete(self._at(name), True)
            self._made.remove(name)

    @contextmanager
    def temporary_subfolder(self, keep_on_failure: bool = False) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it when the context exits."""
        name = f"scratch-{uuid.uuid4().hex}"
        path = self.create(name)
        should_keep = keep_on_failure
        try:
            yield path
            should_keep = False
        finally:
            if not should_keep:
                self.remove_if_made_here(name)

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. Fails if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name}")
