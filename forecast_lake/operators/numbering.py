"""Gapless row numbers and surrogate keys, without a global window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_lake.scratch import materialize, materialize_with_count


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_column: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start``, ascending by ``order_by``, which must be unique.

    Rows are range-partitioned, sorted and materialized so that retries cannot change the numbering.
    Only per-partition statistics are collected to the driver, to compute each partition's offset.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )

    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    for partition_id, first_serial, row_count in sorted(partition_stats):
        offsets[partition_id] = start - first_serial
        start += row_count

    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), F.col("_range"))
    return sorted_df.withColumn(output_column, F.col("_serial") + offset).drop(
        "_range", "_serial"
    )


def build_new_dimension_rows(
    dimension: DataFrame,
    candidates: DataFrame,
    id_column: str,
    order_by: Sequence[str] | None = None,
    retired: DataFrame | None = None,
) -> DataFrame:
    """Return the ``candidates`` missing from a dimension, with new surrogate keys assigned.

    ``candidates`` must be distinct. The natural key is every dimension column except ``id_column``.
    New IDs continue without gaps from the highest stored or ``retired`` ID, sorted by ``order_by``
    (default: the natural key). If no candidate is new, the result is known to be empty without
    running another job.
    """
    natural_key = [column for column in dimension.columns if column != id_column]
    new_rows, count = materialize_with_count(
        candidates.join(dimension, natural_key, "left_anti")
    )
    if not count:
        return dimension.limit(0)
    ids = dimension.select(id_column)
    ids = ids if retired is None else ids.union(retired.select(id_column))
    max_id = ids.agg(F.coalesce(F.max(id_column), F.lit(0))).scalar()
    numbered = add_row_numbers(new_rows, order_by or natural_key, id_column)
    return numbered.withColumn(id_column, F.col(id_column) + max_id).select(
        *dimension.columns
    )


def with_lag(
    df: DataFrame, group_by: str, order_by: str, output_column: str
) -> DataFrame:
    """Add the previous ``order_by`` value within each group, or null for the group's first row.

    Equivalent to ``lag``, but self-joins on row number to support groups too large for one task.
    """
    numbered = add_row_numbers(df, [group_by, order_by], "_position")
    shifted = numbered.select(
        group_by,
        (F.col("_position") + 1).alias("_position"),
        F.col(order_by).alias(output_column),
    )
    return numbered.join(shifted, [group_by, "_position"], "left").drop("_position")
