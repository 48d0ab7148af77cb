"""Read and write Parquet tables, some of which store an entire file in each row.

Spark's vectorized reader decodes 4,096 rows at a time, which is fastest for narrow tables but needs
gigabytes for whole-file rows. Those tables are read row by row instead. This is a setting of the
session that opens the table, so they are opened in a cloned session to keep other scans fast.

Temperature tables have the opposite problem. A row takes about three bytes on disk but a hundred
in a sort or aggregation, so Spark's default 128 MB split expands to gigabytes. They are opened in a
cloned session with smaller splits, and written in row groups small enough to allow those splits.
Jobs that group or join them use one shuffle partition per split to keep downstream tasks as small.
"""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from forecast_lake.schemas import DENSE_COLUMNS, WHOLE_FILE_COLUMNS, Columns, ddl

_DENSE_SPLIT_BYTES = 4 * 2**20
_DENSE_ROW_GROUP_ROWS = 500_000
_FILES_PER_SPLIT = 32
# Approximate shuffle size of one input split.
_DENSE_SHUFFLE_BYTES = 32 * 2**20
# Beyond this, tracking shuffle blocks costs more than letting tasks spill.
_MAX_PARTITIONS = 2**15
_UNKNOWN_BYTES = 2**63 - 1


def read_parquet(
    spark: SparkSession, schema: Columns | StructType, *locations: str, **options: str
) -> DataFrame:
    """Read Parquet from the given locations with an explicit schema."""
    column_names = schema.names if isinstance(schema, StructType) else list(schema)
    scan_session = get_session_for_schema(spark, column_names)
    reader = scan_session.read.schema(
        schema if isinstance(schema, StructType) else ddl(schema)
    )
    df = reader.options(**options).parquet(*locations)
    return _bind_to_session(spark, df)


def get_session_for_schema(spark: SparkSession, columns: Iterable[str]) -> SparkSession:
    """Return a session configured to read a table or stream with these columns."""
    settings = _get_scan_settings(spark, set(columns))
    return _clone_session(spark, settings) if settings else spark


def with_sized_shuffles(rows: DataFrame) -> DataFrame:
    """Scale shuffle partitions to the input size for ``rows`` and its downstream transformations.

    Unlike ``repartition``, this lets partial aggregation reduce a hot key before the shuffle. If
    the input spans several splits, the result belongs to a cloned session with its own temp views.
    """
    if rows.isStreaming:
        return rows
    return _bind_to_session(
        get_session_for_shuffle(rows.sparkSession, estimate_input_bytes(rows)), rows
    )


def with_compact_shuffles(rows: DataFrame) -> DataFrame:
    """Apply ``with_sized_shuffles`` for shuffle data that compresses twice as well as usual.

    Spark coalesces partitions by compressed size, so each task would otherwise get twice the rows.
    """
    sized_df = with_sized_shuffles(rows)
    spark = sized_df.sparkSession
    if spark is not rows.sparkSession:
        advisory_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
        spark.conf.set(
            advisory_key, math.ceil(to_bytes(spark.conf.get(advisory_key)) / 2)
        )
    return sized_df


def get_session_for_shuffle(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Return a session configured to shuffle ``input_bytes`` of temperature data.

    Existing settings that produce smaller partitions are preserved.
    """
    num_splits = estimate_split_count(spark, input_bytes)
    if num_splits <= 1:
        return spark
    sql_conf = spark._jsparkSession.sessionState().conf()
    num_partitions = max(sql_conf.numShufflePartitions(), num_splits)
    advisory_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        advisory_key: min(to_bytes(spark.conf.get(advisory_key)), _DENSE_SHUFFLE_BYTES),
    }
    return _clone_session(spark, settings)


def estimate_split_count(spark: SparkSession, input_bytes: int) -> int:
    """Estimate the number of splits for ``input_bytes`` of stored temperature data."""
    return min(math.ceil(input_bytes / _get_split_bytes(spark)), _MAX_PARTITIONS)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the on-disk input size of ``rows`` from plan statistics, without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def build_parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Build a writer that limits page size for large rows and row group size for small rows."""
    options = {}
    if not WHOLE_FILE_COLUMNS.isdisjoint(rows.columns):
        options = {
            f"parquet.page.size.row.check.{bound}": 1 for bound in ("min", "max")
        }
    elif not DENSE_COLUMNS.isdisjoint(rows.columns):
        options = {"parquet.block.row.count.limit": _DENSE_ROW_GROUP_ROWS}
    return rows.write.options(**options)


def _get_scan_settings(spark: SparkSession, columns: set[str]) -> dict[str, str | int]:
    """Return scan settings for these columns, preserving any smaller sizes set on the session."""
    if columns & WHOLE_FILE_COLUMNS:
        return {"spark.sql.parquet.enableVectorizedReader": "false"}
    if not columns & DENSE_COLUMNS:
        return {}
    sql_conf = spark._jsparkSession.sessionState().conf()
    split_bytes = _get_split_bytes(spark)
    open_cost = min(
        sql_conf.filesOpenCostInBytes(), _DENSE_SPLIT_BYTES // _FILES_PER_SPLIT
    )
    return {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": open_cost,
    }


def _get_split_bytes(spark: SparkSession) -> int:
    sql_conf = spark._jsparkSession.sessionState().conf()
    return min(sql_conf.filesMaxPartitionBytes(), _DENSE_SPLIT_BYTES)


def _clone_session(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    return cloned_session


def _bind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    if rows.sparkSession is spark:
        return rows
    # A union inherits the session of its first input, and the optimizer removes empty inputs.
    return spark.range(0).select().limit(0).unionByName(rows, allowMissingColumns=True)
