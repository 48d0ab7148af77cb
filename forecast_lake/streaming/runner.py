"""Run a streaming query from its checkpoint and write its output."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecast_lake.schemas import ddl
from forecast_lake.session import create_small_dataframe
from forecast_lake.sources import folders
from forecast_lake.sources.parquet import read_parquet


def run_stream(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
    *,
    output_mode: str = "append",
    every: str | None = None,
) -> None:
    """Process all data available since the checkpoint and return, or keep running on an interval.

    ``every`` is a trigger interval such as ``"1 minute"``. After a failure Spark replays the last
    batch with the same ID, so ``process_batch`` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def write_batch(
    rows: DataFrame, batch_id: int, folder: str, *partition_by: str
) -> None:
    """Write a batch idempotently by overwriting its own ``batch_no`` partitions."""
    (
        rows.withColumn("batch_no", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_no")
        .parquet(folder)
    )


def read_batches(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    subfolders: Sequence[str] = ("",),
) -> DataFrame:
    """Read the stored rows with their ``batch_no``, optionally restricted to ``subfolders``."""
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    column_types["batch_no"] = "bigint"
    if not folders.is_folder(spark, folder):
        return create_small_dataframe(spark, column_types)
    reader = spark.read.schema(ddl(column_types)).option("basePath", folder)
    return reader.parquet(*[f"{folder}/{subfolder}" for subfolder in subfolders])


def update_aggregate_table(
    aggregate_df: DataFrame, key: Sequence[str], location: str, fold_every: int = 20
) -> DataFrame:
    """Update the stored table of a streaming aggregate and return it.

    There is no watermark, so late rows are never dropped. Each batch writes only the groups that it
    changed, and the table consists of the latest row per group. A full snapshot is written every
    ``fold_every`` batches, so readers never have to scan earlier changes.
    """
    spark = aggregate_df.sparkSession
    changes_path = f"{location}/changes"
    snapshots_path = f"{location}/folded"

    def find_latest_snapshot() -> tuple[int, str | None]:
        success_markers = folders.find(spark, snapshots_path, "*/_SUCCESS")
        snapshot_name = (
            success_markers[-1].partition("/")[0] if success_markers else None
        )
        return (
            int(snapshot_name.partition("-")[0]) if snapshot_name else -1
        ), snapshot_name

    def read_latest_rows() -> DataFrame:
        snapshot_batch_id, snapshot_name = find_latest_snapshot()
        df = read_batches(spark, changes_path, aggregate_df.schema).filter(
            F.col("batch_no") > snapshot_batch_id
        )
        if snapshot_name:
            snapshot_df = read_parquet(
                spark, aggregate_df.schema, f"{snapshots_path}/{snapshot_name}"
            )
            df = df.unionByName(
                snapshot_df.withColumn("batch_no", F.lit(snapshot_batch_id))
            )
        value_cols = [column for column in aggregate_df.columns if column not in key]
        latest_values = [
            F.max_by(column, "batch_no").alias(column) for column in value_cols
        ]
        return df.groupBy(*key).agg(*latest_values).select(*aggregate_df.columns)

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, batch_id, changes_path)
        if (batch_id + 1) % fold_every == 0:
            read_latest_rows().write.parquet(
                f"{snapshots_path}/{batch_id:012d}-{uuid.uuid4().hex}"
            )

    run_stream(
        aggregate_df, f"{location}/checkpoint", process_batch, output_mode="update"
    )
    return read_latest_rows()
