"""File system utilities for local, HDFS and object store paths."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# IDs are random hex: Zstandard halves them, while Snappy (Spark's default) barely compresses them.
PARQUET_CODEC = "zstd"


def unique_name() -> str:
    """Generate a unique directory name that sorts by creation time."""
    return f"t{datetime.now(UTC):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:12]}"


class Location:
    """A file or directory path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: "str | Location"):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the path is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches the glob pattern."""
        return bool(self._fs.globStatus((self / pattern)._hadoop_path))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def make_temporary_folder(self, prefix: str) -> "Location":
        """Create a unique subdirectory that is deleted when the Spark application exits."""
        temp_dir = self / f"{prefix}-{unique_name()}"
        temp_dir.make_folder()
        self._fs.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._fs.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename without overwriting."""
        self._fs.mkdirs(target._hadoop_path.getParent())
        if not target.exists() and self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            return
        if target.exists():
            raise FileExistsError(target.path)
        raise OSError(f"could not move {self} to {target}")


@contextmanager
def publishing(spark: SparkSession, output: str, name: str) -> Iterator[Location]:
    """Yield a new version directory under ``output/name`` and publish it on success.

    Publishing adds an empty marker file to ``output/name/_published``; the last marker in sort
    order identifies the current version. Nothing is renamed, so readers see either the old or the
    new version after a crash at any point, even on object stores.
    """
    marker_dir = Location(spark, f"{output}/{name}/_published")
    latest_version_number = max(
        (int(version.partition("-")[0]) for version in marker_dir.names()), default=0
    )
    version = f"{latest_version_number + 1:06d}-{unique_name()}"
    yield Location(spark, f"{output}/{name}/{version}")
    (marker_dir / version).create_text("")


def published(spark: SparkSession, output: str, name: str) -> Location:
    """Return the directory of the latest published version of ``output/name``."""
    versions = Location(spark, f"{output}/{name}/_published").names()
    if not versions:
        raise FileNotFoundError(f"{output} holds no published {name}")
    return Location(spark, f"{output}/{name}/{versions[-1]}")


@contextmanager
def replacing(spark: SparkSession, folder: str, name: str) -> Iterator[Location]:
    """Yield a staging path and rename it to ``folder/name`` on success.

    Intended for landing areas, which have fixed paths. Existing data is archived under
    ``folder/_previous``. A crash between the two renames leaves the target missing until the data
    is redelivered.
    """
    parent = Location(spark, folder)
    version = unique_name()
    staging_path = parent / f"_drafts/{version}"
    target = parent / name
    yield staging_path
    if target.exists():
        target.move_to(parent / f"_previous/{version}/{name}")
    staging_path.move_to(target)
