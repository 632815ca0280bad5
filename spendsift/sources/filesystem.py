"""File and directory operations missing from the DataFrame API, for any Spark file system."""

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    name: str
    size_bytes: int
    modified_s: float


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_vacant(self, path: str) -> bool:
        """Return whether the path is missing or an empty directory."""
        return (
            not self.exists(path)
            or not self._fs.listStatusIterator(self._path(path)).hasNext()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, so that it resolves the same way on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def touch(self, path: str) -> None:
        """Create an empty file and its parent directories. Fails if the file exists."""
        self._fs.create(self._path(path), False).close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. Fails if `target` exists."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Could not rename {source} to {target}.")

    def names_in(self, parent: str) -> list[str]:
        """List the file and directory names in `parent`, which need not exist."""
        return [path.getName() for path in self._glob(f"{escape_glob(parent)}/*")]

    def files_in(self, directory: str) -> Iterator[FileEntry]:
        """Lazily yield every file in a directory, including hidden and empty files."""
        uri = self._fs.makeQualified(self._path(directory)).toUri()
        if uri.getScheme() == "file":
            # Hadoop lists local directories eagerly and hides names that look like checksum files.
            with os.scandir(uri.getPath()) as entries:
                for entry in filter(os.DirEntry.is_file, entries):
                    yield FileEntry(
                        entry.name, entry.stat().st_size, entry.stat().st_mtime
                    )
            return
        if not self.exists(directory):
            raise FileNotFoundError(directory)
        statuses = self._fs.listStatusIterator(self._path(directory))
        while statuses.hasNext():
            if (status := statuses.next()).isFile():
                modified_s = status.getModificationTime() / 1000
                yield FileEntry(status.getPath().getName(), status.getLen(), modified_s)

    def folders_holding(self, parent: str, file_name: str) -> list[str]:
        """Return the sorted names of the subdirectories of `parent` that contain `file_name`."""
        matches = self._glob(f"{escape_glob(parent)}/*/{file_name}")
        return sorted(path.getParent().getName() for path in matches)

    def paths_matching(self, parent: str, pattern: str) -> list[str]:
        """Return the paths, relative to `parent`, that match a glob such as `*/*.parquet`."""
        matches = self._glob(f"{escape_glob(parent)}/{pattern}")
        return [
            "/".join(path.toString().split("/")[-1 - pattern.count("/") :])
            for path in matches
        ]

    def _glob(self, pattern: str) -> list:
        return [
            status.getPath()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def size_bytes(self, path: str) -> int:
        """Return the total size of a file or directory tree, or 0 if the path does not exist."""
        return (
            self._fs.getContentSummary(self._path(path)).getLength()
            if self.exists(path)
            else 0
        )

    def make_temporary_folder(self, path: str) -> None:
        """Create a directory that is deleted on application exit. Fails if the path exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self._fs.mkdirs(self._path(path))
        self._fs.deleteOnExit(self._path(path))

    @contextmanager
    def passing_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique temporary directory in `parent` and delete it when the block exits."""
        path = f"{parent}/step-{uuid4().hex}"
        self._fs.mkdirs(self._path(path))
        try:
            yield path
        finally:
            self._fs.delete(self._path(path), True)


def resolve_arrow_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and the path within it.

    Python workers cannot use Hadoop file systems, so they stream files through PyArrow.
    """
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def escape_glob(path: str) -> str:
    """Escape glob characters in `path`, which Spark's readers would otherwise expand."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
