"""Hadoop file system utilities that use the same paths and credentials as Spark."""

import uuid
from collections.abc import Collection
from dataclasses import dataclass

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Paths this process created in a store or an inbox, and is therefore allowed to delete.
_owned_paths: set[str] = set()


@dataclass(frozen=True)
class Size:
    """A file count and total size in bytes."""

    files: int = 0
    bytes: int = 0

    def __add__(self, other: "Size") -> "Size":
        return Size(self.files + other.files, self.bytes + other.bytes)


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and fully qualified path for ``location``."""
    path = _get_hadoop_path_class(spark)(str(location))
    file_system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` with its scheme, so it resolves the same way on every machine."""
    return resolve_hadoop_path(spark, location)[1].toString()


def to_uri(spark: SparkSession, location: str) -> str:
    """Convert ``location`` to a percent-encoded URI for libraries other than Hadoop."""
    return resolve_hadoop_path(spark, location)[1].toUri().toASCIIString()


def create(spark: SparkSession, folder: str, *, remove_on_exit: bool = False) -> None:
    """Create a folder. Raise if it exists, so existing data is never marked for deletion."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(folder)
    file_system.mkdirs(path)
    if remove_on_exit:
        file_system.deleteOnExit(path)


def register_owned_path(spark: SparkSession, location: str) -> None:
    """Register a path that this process created, or is about to create under a unique name."""
    _owned_paths.add(qualify_path(spark, location))


def remove_own(spark: SparkSession, location: str) -> bool:
    """Delete a location at or under a path this process owns. Return whether it was owned."""
    file_system, path = resolve_hadoop_path(spark, location)
    parts = path.toString().split("/")
    if _owned_paths.isdisjoint(
        "/".join(parts[:length]) for length in range(1, len(parts) + 1)
    ):
        return False
    file_system.delete(path, True)
    _owned_paths.discard("/".join(parts))
    return True


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists and is a folder."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isDirectory()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob, relative to ``folder``."""
    file_system, path = resolve_hadoop_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = file_system.globStatus(path) or []
    return sorted(
        "/".join(match.getPath().toString().split("/")[-depth:]) for match in matches
    )


def get_total_size(spark: SparkSession, location: str) -> Size:
    """Return the size of a file or of all files under a folder, or zero if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return Size()
    summary = file_system.getContentSummary(path)
    return Size(summary.getFileCount(), summary.getLength())


def sizes(spark: SparkSession, locations: Collection[str]) -> dict[str, Size]:
    """Return the size of each Spark output folder without opening any files."""
    if not locations:
        return {}
    file_system, _ = resolve_hadoop_path(spark, next(iter(locations)))
    path_class = _get_hadoop_path_class(spark)
    return {
        location: Size(
            files=len(file_system.globStatus(path_class(f"{location}/part-*"))),
            bytes=file_system.getContentSummary(path_class(location)).getLength(),
        )
        for location in locations
    }


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file in place. Not atomic: readers may see an empty or partial file."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically. Raise ``FileExistsError`` if it already exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    _, temp_path = resolve_hadoop_path(spark, f"{location}.{uuid.uuid4().hex}.part")
    write_text(spark, temp_path.toString(), text)
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        file_system.delete(temp_path, False)
        raise FileExistsError(location)


def _get_hadoop_path_class(spark: SparkSession) -> JavaClass:
    return getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
