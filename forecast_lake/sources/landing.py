"""Read the landing folder, where downloaded snapshots are staged at ``{run_id}/{file_name}``.

File metadata includes ``path``, ``run_id``, ``file_name``, ``download_id`` and ``fetched_at``.
Modification times are a folder's only record of arrival order, so they serve as the download id,
as indicated by ``clock``. ``version`` changes whenever a file is rewritten.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.functions.names import SNAPSHOT_SUFFIX, base_name, extract_run_id
from forecast_lake.operators.revisions import ArrivalClock
from forecast_lake.sources import folders
from forecast_lake.sources.files import list_files, read_files
from forecast_lake.sources.snapshots import with_landing_metadata, filter_snapshot_files


def list_snapshots(
    spark: SparkSession,
    folder: str,
    arrivals_df: DataFrame | None = None,
    runs: DataFrame | None = None,
) -> DataFrame:
    """Recursively list the snapshots in a landing folder without reading their bodies.

    ``arrivals_df`` is an optional log with ``run_id``, ``file_name``, ``download_id`` and
    ``fetched_at``. For matching files it overrides the modification times, which are lost when
    the folder is copied. If ``runs`` is given, only its ``run_id`` folders are listed.
    """
    run_paths_df = (
        None
        if runs is None
        else runs.selectExpr("CAST(run_id AS string) AS path").distinct()
    )
    metadata_cols = _build_metadata_columns(
        F.col("path"), F.col("byte_count"), F.col("modified_micros")
    )
    files_df = filter_snapshot_files(
        list_files(spark, folder, run_paths_df).select(*metadata_cols)
    )
    if arrivals_df is None:
        return files_df
    log_cols = ("download_id", "fetched_at", "clock")
    log_df = with_landing_metadata(arrivals_df).select(
        "path", F.struct(*log_cols).alias("logged")
    )
    return (
        files_df.join(log_df, "path", "left")
        .withColumns({name: F.coalesce(f"logged.{name}", name) for name in log_cols})
        .drop("logged")
    )


def with_bodies(listing_df: DataFrame, folder: str) -> DataFrame:
    """Add a ``body`` column with the text of each listed file."""
    files_df = read_files(listing_df, folder)
    return files_df.withColumn("body", F.col("content").cast("string")).drop("content")


def stream_snapshots(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = 100_000,
    max_file_age: str = "36500d",
) -> DataFrame:
    """Stream non-empty snapshots, including their bodies, as they arrive in a landing folder.

    Spark's file source processes each path once, and tracks it in memory until it is older than
    the newest file by ``max_file_age``. A lower value bounds memory use, but files that are already
    older on arrival are skipped. ``ingest_landing`` picks up those, as well as overwritten files.
    """
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", f"*{SNAPSHOT_SUFFIX}")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", max_file_age)
        .load(folder)
    )
    path = F.substr("path", F.lit(len(folders.qualify_path(spark, folder)) + 2))
    return files_df.select(
        *_build_metadata_columns(
            path, F.col("length"), F.unix_micros("modificationTime")
        ),
        F.col("content").cast("string").alias("body"),
    )


def _build_metadata_columns(
    path: Column, byte_count: Column, modified_micros: Column
) -> list[Column]:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    # The streaming source reports modification times with only millisecond precision.
    modified_millis = F.call_function("div", modified_micros, F.lit(1000))
    return [
        path.alias("path"),
        extract_run_id(path).alias("run_id"),
        base_name(path).alias("file_name"),
        modified_micros.alias("download_id"),
        (epoch + F.expr("INTERVAL '0.000001' SECOND") * modified_micros).alias(
            "fetched_at"
        ),
        ArrivalClock.FILE_TIMES.column.alias("clock"),
        F.concat_ws("@", byte_count, modified_millis).alias("version"),
    ]
