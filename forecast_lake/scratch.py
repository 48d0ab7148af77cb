"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A result written there survives the loss of any executor, is computed once however often it is
read, and has a known size, so Spark can decide for itself whether to broadcast it.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from forecast_lake.session import is_local
from forecast_lake.sources import folders
from forecast_lake.sources.parquet import read_parquet, build_parquet_writer

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temp folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{_get_local_temp_folder().name}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder, deleted when the scratch scope (or else the application) exits."""
    scope = _current_scope.get()
    folder = f"{scope or get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    folders.create(spark, folder, remove_on_exit=scope is None)
    return folders.qualify_path(spark, folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so long-running streams do not leak them."""
    folder = create_scratch_folder(spark, "scope")
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        file_system, path = folders.resolve_hadoop_path(spark, folder)
        file_system.cancelDeleteOnExit(path)
        file_system.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read them back, truncating their lineage."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "table")
    build_parquet_writer(rows).mode("append").parquet(folder)
    return read_parquet(spark, rows.schema, folder)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count without running an extra job."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, F.count("*").alias("rows"))),
        observation.get["rows"],
    )


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the local fallback for the shared folder, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(
        prefix="forecast-lake-", ignore_cleanup_errors=True
    )
