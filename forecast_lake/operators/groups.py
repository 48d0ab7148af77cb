"""Per-group selection and aggregation without collecting a skewed group in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from forecast_lake.scratch import materialize
from forecast_lake.session import task_count

NUM_SALT_BUCKETS = 4096

_BUNDLES_PER_TASK = 4


def get_first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the key and ``order_by`` columns of each key's first row, ascending with nulls last.

    Uses an aggregation, so each task shuffles at most one row per key.
    """
    sort_fields = []
    for column in order_by:
        sort_fields += [F.isnull(column).alias(f"_no_{column}"), F.col(column)]
    first_rows = rows.groupBy(*key).agg(F.min(F.struct(*sort_fields)).alias("_first"))
    return first_rows.select(*key, *[f"_first.{column}" for column in order_by])


def with_group_totals(
    rows: DataFrame,
    key: Sequence[str],
    salt_columns: Sequence[str],
    **aggregations: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group aggregates to each row, like a window partitioned by the non-null ``key``.

    Each aggregation pairs ``F.sum``, ``F.min`` or ``F.max`` with its input. Groups are salted by
    ``salt_columns``, which should distinguish rows within a group. The window processes one partial
    aggregate per salt bucket, and the join back distributes a skewed group across all buckets.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_columns), F.lit(NUM_SALT_BUCKETS))
    )
    subtotals = salted.groupBy(*key, "_salt").agg(
        *[
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        ]
    )
    window = Window.partitionBy(*key)
    totals = subtotals.withColumns(
        {
            name: agg_func(F.col(name)).over(window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return salted.join(totals, [*key, "_salt"]).drop("_salt")


def bundle_rows(
    rows: DataFrame,
    key: str,
    fields: Sequence[str],
    salt_columns: Sequence[str],
    size: int,
) -> DataFrame:
    """Pack each key's rows into sorted ``items`` arrays of up to roughly ``size`` structs.

    The number of arrays per key scales with its row count. Rows are assigned by a hash of
    ``salt_columns``, which must be unique within the key. ``rows`` is read twice.
    """
    observation = Observation()
    key_counts = materialize(
        rows.groupBy(key).count().observe(observation, F.sum("count").alias("rows"))
    )
    rows_per_task = _BUNDLES_PER_TASK * size
    num_partitions = max(
        task_count(rows.sparkSession), (observation.get["rows"] or 0) // rows_per_task
    )
    num_bundles = F.ceil(F.col("count") / size)

    # Broadcast only the hot keys (those too large for one task), which cannot outnumber the tasks.
    # Their rows have no match in the second join and are salted to avoid skewing its shuffle.
    is_hot_key = F.col("count") > rows_per_task
    hot_keys = key_counts.filter(is_hot_key).select(key, num_bundles.alias("_many"))
    medium_keys = key_counts.filter(~is_hot_key & (num_bundles > 1)).select(
        key, F.lit(0).alias("_slot"), num_bundles.alias("_few")
    )
    row_hash = F.xxhash64(*salt_columns)
    return (
        rows.join(F.broadcast(hot_keys), key, "left")
        .withColumn("_slot", F.pmod(row_hash, F.coalesce("_many", F.lit(1))))
        .join(medium_keys, [key, "_slot"], "left")
        .withColumn("_slot", F.coalesce(F.pmod(row_hash, F.col("_few")), "_slot"))
        .repartition(num_partitions, key, "_slot")
        .groupBy(key, "_slot")
        .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("items"))
        .drop("_slot")
    )
