"""Spark session setup and helpers shared by jobs."""

import contextvars
import sys
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecast_lake.schemas import Columns, ddl

STARTUP_SETTINGS = {
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Forecast tables compress so well that a file of a few megabytes justifies several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Streams keep one state row per forecast, which outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LOCAL_PARALLELISM_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session and apply recommended values to any settings that are not already set.

    The recommended values affect only performance, never results.
    """
    builder = SparkSession.builder.appName("forecast_lake")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()

    recommended = dict(RECOMMENDED_SETTINGS)
    if is_local(spark):
        recommended |= dict.fromkeys(
            _LOCAL_PARALLELISM_SETTINGS, spark.sparkContext.defaultParallelism
        )
    for name, value in recommended.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the partition count for rows that represent expensive work, such as file I/O.

    Adaptive query execution coalesces partitions by size and would put all such rows in one task.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def create_small_dataframe(
    spark: SparkSession, columns: Columns, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small or empty typed DataFrame whose size is known to the optimizer."""
    schema = StructType.fromDDL(ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so that small ones do not leave cores idle.

    Waits for all actions, then returns their results in order or raises the first exception.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
