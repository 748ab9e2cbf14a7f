"""Folder operations on any Hadoop-compatible file system (local, HDFS, object store)."""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed with the same configuration and credentials as Spark's built-in readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, such as ``hdfs://host/data``."""
        file_system, path = self.resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self.resolve()
        return file_system.exists(path)

    def is_folder(self) -> bool:
        """Return whether the path is a folder rather than a file. Raises if it does not exist."""
        file_system, path = self.resolve()
        return file_system.getFileStatus(path).isDirectory()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        file_system, path = self.resolve()
        file_system.mkdirs(path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        file_system, path = self.resolve()
        return file_system.getContentSummary(path).getLength()

    def children(self, holding: str | None = None) -> list[str]:
        """Return the sorted names of the folder's entries.

        If ``holding`` is given, return only the subfolders that contain a file with that name.
        """
        pattern = self / "*" if holding is None else self / "*" / holding
        file_system, path = pattern.resolve()
        matches = [status.getPath() for status in file_system.globStatus(path) or []]
        return sorted(
            (match.getParent() if holding else match).getName() for match in matches
        )

    def files(self) -> Iterator[tuple[str, int]]:
        """Recursively list each file's relative path and size, using a paginated listing."""
        if not self.exists():
            return iter(())
        scheme, _, local_path = self.qualified().partition(":")
        # Bypass Hadoop for mounted folders: it lists them eagerly and needs several calls per file.
        return (
            _list_mounted_files(local_path)
            if scheme == "file"
            else _list_hadoop_files(*self.resolve())
        )

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for the folder."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def resolve_task_file_system(qualified_path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the PyArrow file system and the path within it, for use in Python tasks."""
    uri = quote(qualified_path.replace("s3a://", "s3://", 1), safe="/:@")
    return arrow_fs.FileSystem.from_uri(uri)


def list_folder_entries(
    file_system: arrow_fs.FileSystem, folder: str
) -> Iterator[tuple[str, int | None]]:
    """Yield the name and size of each direct child of a folder. Subfolders have size ``None``."""
    if isinstance(file_system, arrow_fs.LocalFileSystem):
        # PyArrow lists folders eagerly, whereas os.scandir can stream a mounted folder.
        with os.scandir(folder) as entries:
            for entry in entries:
                yield entry.name, None if entry.is_dir() else entry.stat().st_size
    else:
        for info in file_system.get_file_info(arrow_fs.FileSelector(folder)):
            yield info.base_name, (
                None if info.type == arrow_fs.FileType.Directory else info.size
            )


@contextmanager
def whole_file(file_system: arrow_fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that task retries never expose partial output."""
    # Readers skip names that start with a dot, so the temporary file stays hidden.
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        yield stream
    file_system.move(temp_path, path)


def _list_mounted_files(folder: str, prefix: str = "") -> Iterator[tuple[str, int]]:
    with os.scandir(folder) as entries:
        for entry in entries:
            if entry.is_dir():
                yield from _list_mounted_files(entry.path, f"{prefix}{entry.name}/")
            else:
                yield prefix + entry.name, entry.stat().st_size


def _list_hadoop_files(
    file_system, folder, prefix: str = ""
) -> Iterator[tuple[str, int]]:
    entries = file_system.listStatusIterator(folder)
    while entries.hasNext():
        entry = entries.next()
        path = entry.getPath()
        if entry.isDirectory():
            yield from _list_hadoop_files(
                file_system, path, f"{prefix}{path.getName()}/"
            )
        else:
            yield prefix + path.getName(), entry.getLen()
