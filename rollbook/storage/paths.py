"""Paths on any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

from os import PathLike, fspath
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str | PathLike):
        self._spark = spark
        self._location = fspath(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def qualified(self) -> SharedPath:
        """Return the fully qualified path with its scheme, independent of the working directory."""
        filesystem, path = self.resolve()
        return SharedPath(self._spark, filesystem.makeQualified(path).toString())

    def exists(self) -> bool:
        filesystem, path = self.resolve()
        return filesystem.exists(path)

    def is_file(self) -> bool:
        filesystem, path = self.resolve()
        return filesystem.isFile(path)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        filesystem, path = self.resolve()
        return filesystem.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        filesystem, path = self.resolve()
        entries = filesystem.listStatus(path) if filesystem.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        filesystem, path = self.resolve()
        filesystem.mkdirs(path)

    def read_text(self) -> str:
        filesystem, path = self.resolve()
        if not filesystem.exists(path):
            raise FileNotFoundError(f"there is no file {self}")
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically, without overwriting an existing one."""
        parent_dir, _, name = self._location.rpartition("/")
        temp_file = SharedPath(self._spark, f"{parent_dir}/.{name}.{uuid4().hex}")
        filesystem, path = temp_file.resolve()
        stream = filesystem.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: SharedPath) -> None:
        """Move a file or directory to `target`, which must not exist."""
        filesystem, path = self.resolve()
        if target.exists() or not filesystem.rename(path, target.resolve()[1]):
            raise FileExistsError(f"cannot move {self} to {target}")

    def resolve(self):
        """Return the Hadoop `FileSystem` and `Path` objects."""
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path


def resolve_arrow_path(location: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path with Arrow, for Python tasks, which have no Spark session."""
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def open_in_task(location: str) -> pa.NativeFile:
    filesystem, path = resolve_arrow_path(location)
    return filesystem.open_input_file(path)
