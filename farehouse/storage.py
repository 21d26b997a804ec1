"""Path utilities for any Spark-accessible file system, and shared scratch directories."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

SCRATCH_SETTING = "spark.checkpoint.dir"

_scoped_locations: ContextVar[list[ManagedLocation]] = ContextVar("made_in_scope")


class Location:
    """A file or directory accessed through the session's Hadoop file systems.

    Used only for listings and small control files; table data is read and written by Spark.
    """

    def __init__(self, spark: SparkSession, path: str | Location):
        self.spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = self._store.makeQualified(self._path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def is_folder(self) -> bool:
        return self._store.isDirectory(self._path)

    def children(self) -> dict[str, float]:
        """Map child names to modification times in seconds; empty if the directory is missing."""
        if not self.exists():
            return {}
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in self._store.listStatus(self._path)
        }

    def matches(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match a glob ``pattern``."""
        entries = self._store.globStatus((self / pattern)._path) or ()
        return [entry.getPath().toString() for entry in entries]

    def read_text(self) -> str:
        stream = self._store.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, content: bytes) -> None:
        stream = self._store.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_file = Location(self.spark, self._path.getParent().toString()).new_child(
            ".draft"
        )
        temp_file.write(content)
        temp_file.publish_as(self)

    def new_child(self, label: str) -> ManagedLocation:
        """Return a unique child path prefixed with ``label``."""
        return ManagedLocation(self.spark, f"{self}/{label}-{uuid.uuid4().hex}")


class ManagedLocation(Location):
    """A path generated by this process. These are the only paths the library ever deletes."""

    @property
    def name(self) -> str:
        return self._path.getName()

    def remove(self) -> None:
        self._store.delete(self._path, True)
        self._store.cancelDeleteOnExit(self._path)

    def publish_as(self, target: Location) -> None:
        """Atomically rename this completed file or directory to ``target``."""
        self._store.mkdirs(target._path.getParent())
        if target.exists() or not self._store.rename(self._path, target._path):
            self.remove()
            raise FileExistsError(f"{target} was created by another writer")

    def remove_at_exit(self) -> None:
        self._store.mkdirs(self._path)
        self._store.deleteOnExit(self._path)


def scratch_folder(spark: SparkSession, label: str) -> ManagedLocation:
    """Create a scratch directory that is shared by all executors and deleted on application exit.

    It is created under ``spark.checkpoint.dir``, which must be configured unless the session runs
    in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SCRATCH_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SCRATCH_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(f"file://{tempfile.mkdtemp(prefix='farehouse-')}")
        checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = Location(spark, checkpoint_dir).new_child(label)
    scratch_dir.remove_at_exit()
    _scoped_locations.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created within the context."""
    scratch_dirs: list[ManagedLocation] = []
    token = _scoped_locations.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_locations.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()
