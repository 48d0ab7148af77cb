"""List, read and write whole files in shared storage from the executors.

Spark's writers cannot choose file names. Its readers skip empty files and names that start with a
dot or an underscore, and hold the entire listing in one process. A landing folder needs exact
names, must account for every file and can be very large, so tasks access it through Arrow instead.
"""

import os
import uuid
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from forecast_lake.scratch import materialize
from forecast_lake.session import register_module_by_value, task_count
from forecast_lake.sources import folders

register_module_by_value(__name__)

BATCH_BYTES = 32 * 2**20

_LISTING_BATCH_BYTES = 2**20
_ENTRY_SCHEMA = (
    "path string, is_folder boolean, byte_count bigint, modified_micros bigint"
)


def open_folder(uri: str) -> fs.FileSystem:
    """Return a file system rooted at a folder, for use inside tasks. See ``folders.to_uri``."""
    file_system, root_path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return fs.SubTreeFileSystem(root_path, file_system)


def list_files(
    spark: SparkSession, folder: str, only: DataFrame | None = None
) -> DataFrame:
    """Recursively list each file's relative ``path``, ``byte_count`` and ``modified_micros``.

    The tree, or the subfolders whose ``path`` is in ``only``, is traversed breadth-first, with each
    level distributed across tasks. Each folder is listed once and the result is materialized, so
    later steps see a consistent listing while files keep arriving. Raises ``FileNotFoundError`` if
    ``folder`` is missing.
    """
    if not folders.is_folder(spark, folder):
        raise FileNotFoundError(folder)
    uri = folders.to_uri(spark, folder)
    if only is None:
        pending_df = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    else:
        pending_df = only.select("path").repartition(task_count(spark), "path")
    file_dfs = []
    while True:
        metrics = Observation()
        entries_df = pending_df.mapInArrow(
            lambda batches: _iter_entry_batches(uri, batches), _ENTRY_SCHEMA
        )
        level_df = materialize(
            entries_df.observe(metrics, F.count_if("is_folder").alias("folders"))
        )
        file_dfs.append(level_df.filter(~F.col("is_folder")).drop("is_folder"))
        if not metrics.get["folders"]:
            return reduce(DataFrame.unionByName, file_dfs)
        pending_df = level_df.filter("is_folder").repartition(task_count(spark), "path")


def read_files(listing_df: DataFrame, folder: str) -> DataFrame:
    """Add a ``content`` column with the bytes of the file at each relative ``path``."""
    spark = listing_df.sparkSession
    uri = folders.to_uri(spark, folder)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root_fs = open_folder(uri)
        for batch in batches:
            contents = (read_file(root_fs, path) for path in batch["path"].to_pylist())
            for start, chunk in chunk_by_size(contents, len):
                batch_slice = batch.slice(start, len(chunk))
                yield batch_slice.append_column("content", pa.array(chunk, pa.binary()))

    schema = listing_df.withColumn("content", F.lit(None).cast("binary")).schema
    return listing_df.repartition(task_count(spark), "path").mapInArrow(
        read_batches, schema
    )


def write_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Eagerly write each non-null ``content`` to its relative ``path``; return the other columns.

    Each file is written under a temporary name and then renamed, so partial writes are never
    visible, and task retries and job reruns are idempotent. Paths outside the folder are rejected.
    """
    uri = folders.to_uri(files_df.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root_fs = open_folder(uri)
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                if content.is_valid:
                    write_file(root_fs, path, content.as_buffer())
            yield batch.drop_columns("content")

    return materialize(
        files_df.mapInArrow(write_batches, files_df.drop("content").schema)
    )


def move_files(files_df: DataFrame, source: str, target: str) -> int:
    """Move each relative ``path`` between two folders on one file system and return the count.

    Existing files are never overwritten. Files moved by an earlier task attempt are skipped.
    """
    spark = files_df.sparkSession
    source_uri, target_uri = (
        folders.to_uri(spark, folder) for folder in (source, target)
    )
    if f"{target_uri}/".startswith(f"{source_uri}/"):
        raise ValueError(f"{target} must lie outside {source}")

    def move_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_fs = open_folder(source_uri)
        target_fs = open_folder(target_uri)
        if not source_fs.base_fs.equals(target_fs.base_fs):
            raise ValueError(
                f"{source_uri} and {target_uri} are on different file systems"
            )
        for batch in batches:
            for path in batch["path"].to_pylist():
                target_exists = (
                    target_fs.get_file_info(path).type != fs.FileType.NotFound
                )
                if target_exists and source_fs.get_file_info(path).is_file:
                    raise FileExistsError(target_fs.base_path + path)
                if not target_exists:
                    target_fs.base_fs.create_dir(
                        target_fs.base_path + path.rpartition("/")[0]
                    )
                    target_fs.base_fs.move(
                        source_fs.base_path + path, target_fs.base_path + path
                    )
            yield batch

    paths_df = files_df.select("path").repartition(task_count(spark), "path")
    return paths_df.mapInArrow(move_batches, paths_df.schema).count()


def read_file(root_fs: fs.FileSystem, path: str) -> bytes:
    """Read a file's raw bytes without decompressing them, regardless of its extension."""
    with root_fs.open_input_stream(path, compression=None) as stream:
        return stream.read()


def write_file(root_fs: fs.FileSystem, path: str, content: bytes | pa.Buffer) -> None:
    """Write a single file atomically."""
    if {"", ".", ".."} & set(path.split("/")):
        raise ValueError(f"not a plain relative path: {path!r}")
    parent, separator, _ = path.rpartition("/")
    root_fs.base_fs.create_dir(f"{root_fs.base_path}{parent}")
    temp_path = f"{parent}{separator}.{uuid.uuid4().hex}.part"
    stream = root_fs.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            stream.write(content)
        root_fs.move(temp_path, path)
    except OSError:
        root_fs.delete_file(temp_path)
        raise


def chunk_by_size(
    items: Iterable, size_fn, limit: int = BATCH_BYTES
) -> Iterator[tuple[int, list]]:
    """Yield ``(start_index, chunk)`` for consecutive chunks of about ``limit`` bytes each."""
    start, chunk, chunk_bytes = 0, [], 0
    for item in items:
        chunk.append(item)
        chunk_bytes += size_fn(item)
        if chunk_bytes >= limit:
            yield start, chunk
            start = start + len(chunk)
            chunk = []
            chunk_bytes = 0
    if chunk:
        yield start, chunk


def _iter_entry_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    root_fs = open_folder(uri)
    paths = (path for batch in batches for path in batch["path"].to_pylist())
    entries = (entry for path in paths for entry in _iter_children(root_fs, path))
    for _, chunk in chunk_by_size(
        entries, lambda entry: len(entry.path), _LISTING_BATCH_BYTES
    ):
        yield pa.record_batch(
            {
                "path": [entry.path for entry in chunk],
                "is_folder": [entry.type == fs.FileType.Directory for entry in chunk],
                "byte_count": [entry.size or 0 for entry in chunk],
                "modified_micros": [(entry.mtime_ns or 0) // 1000 for entry in chunk],
            }
        )


def _iter_children(root_fs: fs.SubTreeFileSystem, path: str) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries. Local folders are streamed, as Arrow loads the full listing."""
    if not isinstance(root_fs.base_fs, fs.LocalFileSystem):
        yield from root_fs.get_file_info(fs.FileSelector(path, allow_not_found=True))
    elif os.path.isdir(root_fs.base_path + path):
        with os.scandir(root_fs.base_path + path) as entries:
            child_paths = (f"{path}/{entry.name}".lstrip("/") for entry in entries)
            for _, chunk in chunk_by_size(child_paths, len, _LISTING_BATCH_BYTES):
                file_infos = root_fs.get_file_info(chunk)
                yield from (
                    entry for entry in file_infos if entry.type != fs.FileType.NotFound
                )
