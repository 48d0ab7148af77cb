"""Readers for the Parquet tables in a data folder, each at ``{data_dir}/{name}.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from forecast_lake import schemas
from forecast_lake.sources import folders
from forecast_lake.sources.parquet import (
    read_parquet,
    get_session_for_schema,
    get_session_for_shuffle,
)

TABLE_SCHEMAS = {
    "manifests": schemas.MANIFESTS,
    "snapshot_files": schemas.SNAPSHOT_FILES,
    "forecast_feed": schemas.FEED,
    "store_dates": schemas.DATES,
    "store_points": schemas.POINTS,
    "store_temperature": schemas.TEMPERATURE,
    "archive_files": schemas.ARCHIVE_FILES,
    "shard_points": schemas.SHARD_POINTS,
    "shard_temperature": schemas.SHARD_TEMPERATURE,
}

_ROW_GROUP_BYTES = 128 * 2**20
_BATCH_BYTES = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a single file or a folder, using its declared schema."""
    return read_parquet(spark, TABLE_SCHEMAS[name], f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in which each row holds a whole file to parse or decompress.

    Such a table can be too small to split yet still benefit from full parallelism. Only then is it
    repartitioned, by its unique first column; a table with several row groups is left unchanged.
    """
    df = read_table(spark, data_dir, name)
    if (
        folders.get_total_size(spark, f"{data_dir}/{name}.parquet").bytes
        > _ROW_GROUP_BYTES
    ):
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. If it is a folder, files added later arrive as new rows.

    A large backlog is split into several micro-batches, so a failure replays only one of them.
    For temperature streams, the number of state partitions is based on the table size at the first
    start; the checkpoint fixes that number from then on.
    """
    path = f"{data_dir}/{name}.parquet"
    if not schemas.DENSE_COLUMNS.isdisjoint(TABLE_SCHEMAS[name]) and folders.exists(
        spark, path
    ):
        spark = get_session_for_shuffle(
            spark, folders.get_total_size(spark, path).bytes
        )
    reader = get_session_for_schema(spark, TABLE_SCHEMAS[name]).readStream.schema(
        schemas.ddl(TABLE_SCHEMAS[name])
    )
    reader = reader.option("maxBytesPerTrigger", _BATCH_BYTES)
    if folders.is_folder(spark, path):
        return reader.parquet(path)
    # The streaming source rejects a single file path, but accepts a glob matching only that file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
