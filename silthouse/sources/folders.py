"""Folder operations and atomic publishing on any Hadoop file system.

Publishing relies on an atomic folder rename, as Structured Streaming's checkpoints do.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop file system path accessible from every node in the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def partition_value(self) -> str:
        """The decoded value of a Hive-style ``column=value`` folder name."""
        return unquote(self.name.partition("=")[2])

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rpartition("/")[0])

    @property
    def uri(self) -> str:
        """The fully qualified URI, as required by the catalog."""
        return self._files.makeQualified(self._path).toString()

    @cached_property
    def _path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def create(self) -> Folder:
        self._files.mkdirs(self._path)
        return self

    def glob(self, pattern: str) -> list[Folder]:
        """Return the entries under this folder that match ``pattern``, sorted by path."""
        return [self._entry(match) for match in self._matches(pattern)]

    def last(self, pattern: str) -> Folder | None:
        """Return the last matching entry, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return self._entry(matches[len(matches) - 1]) if matches else None

    def count(self, pattern: str) -> int:
        return len(self._matches(pattern))

    def _matches(self, pattern: str) -> Sequence:
        return self._files.globStatus((self / pattern)._path) or []

    def _entry(self, status: Any) -> Folder:
        return Folder(self.spark, status.getPath().toString())

    def read_json(self, name: str) -> Any:
        stream = self._files.open((self / name)._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        """Atomically create a small JSON file."""
        with self.draft() as staging:
            stream = self._files.create(staging._path, False)
            try:
                stream.write(bytearray(json.dumps(value), "utf-8"))
            finally:
                stream.close()
            staging.publish_as(self / name)

    @contextmanager
    def draft(self) -> Iterator[Folder]:
        """Yield a unique staging path under this folder, hidden from Spark's readers.

        Anything left unpublished is deleted when the context exits. Staging paths and
        ``temporary`` folders are the only paths the library ever deletes.
        """
        staging = self / f"_draft-{uuid4().hex}"
        try:
            yield staging
        finally:
            self._files.delete(staging._path, True)

    def temporary(self) -> Folder:
        """Create a unique subfolder that is deleted when the application exits."""
        folder = (self / f"temporary-{uuid4().hex}").create()
        self._files.deleteOnExit(folder._path)
        return folder

    def publish_as(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not already exist."""
        target.parent.create()
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"{target.path} was published by another writer")
