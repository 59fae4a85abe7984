"""Folder operations on the cluster's shared storage, using the same Hadoop FileSystem API as Spark."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing
from functools import cached_property
from pathlib import Path

from pyspark.sql import SparkSession

from newsgraph.settings import is_local


class Folder:
    """A folder on the file system given by its URI. It need not exist, and cannot be deleted through this class."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified_uri(self) -> str:
        """Return the fully qualified URI, including its scheme, so that it resolves the same way on every node."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def child(self, name: str) -> Folder:
        """Return the subfolder at the relative path ``name``."""
        return Folder(self.spark, f"{self.uri}/{name}")

    def _matches(self, pattern: str):
        return self._system.globStatus(self._path.suffix(f"/{pattern}"))

    def has(self, pattern: str) -> bool:
        """Return whether any file or subfolder matches a relative path or glob pattern."""
        return bool(self._matches(pattern))

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._matches(pattern) or ()
        ]

    def file_sizes(self) -> Iterator[int]:
        """Yield file sizes recursively, listing subfolders lazily."""
        pending_paths = [self._path]
        while pending_paths:
            for status in self._system.listStatus(pending_paths.pop()):
                if status.isDirectory():
                    pending_paths.append(status.getPath())
                else:
                    yield status.getLen()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._path)

    def create_file(self, name: str, text: str = "") -> None:
        """Write a small text file, failing if it exists."""
        with closing(
            self._system.create(self._path.suffix(f"/{name}"), False)
        ) as stream:
            stream.write(text.encode())

    def read_file(self, name: str) -> str:
        """Read the contents of a small text file."""
        with closing(self._system.open(self._path.suffix(f"/{name}"))) as stream:
            return stream.readAllBytes().decode()


class OwnFolder(Folder):
    """A folder created by the current run, and the only kind that the library ever deletes.

    ``name`` gets a UUID suffix unless the caller has ``reserved`` it. Either way, the folder must not already exist.
    """

    def __init__(self, parent: Folder, name: str, reserved: bool = False):
        super().__init__(
            parent.spark,
            f"{parent.uri}/{name}" + ("" if reserved else f"-{uuid.uuid4().hex}"),
        )
        if self._system.exists(self._path):
            raise FileExistsError(self.uri)
        self.create()

    def __enter__(self) -> OwnFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._path, True)

    def until_exit(self) -> OwnFolder:
        """Mark the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._path)
        return self


def checkpoint_folder(spark: SparkSession) -> Folder:
    """The application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or _create_local_temp_folder(spark).uri)
    return Folder(
        spark, spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )


def _create_local_temp_folder(spark: SparkSession) -> OwnFolder:
    return OwnFolder(
        Folder(spark, Path(tempfile.gettempdir()).as_uri()), "newsgraph"
    ).until_exit()


def scratch_folder(spark: SparkSession) -> OwnFolder:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return OwnFolder(checkpoint_folder(spark), "newsgraph").until_exit()


def output_folder(spark: SparkSession, uri: str | None) -> Folder:
    """Return the folder at ``uri``, or a scratch folder if it is None, for callers that only need a job's result."""
    return scratch_folder(spark) if uri is None else Folder(spark, uri)
