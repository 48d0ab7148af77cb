"""Checks for key constraints, which Parquet cannot declare and Spark does not enforce."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.scratch import materialize_with_count
from forecast_lake.sources.parquet import with_sized_shuffles

_MAX_BROADCAST_IDS = 500_000


class ConstraintError(ValueError):
    """Raised when data violates a constraint. None of the job's output has been published."""


def has_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return F.greatest(F.lit(False), *[F.isnull(column) for column in columns])


def find_key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, each with its ``row_count``."""
    key_counts = rows.groupBy(*key).agg(F.count("*").alias("row_count"))
    return key_counts.filter((F.col("row_count") > 1) | has_null(key))


def require_key(rows: DataFrame, key: Sequence[str], table_name: str) -> None:
    """Raise ``ConstraintError`` unless ``key`` is unique and non-null."""
    violation = find_key_violations(rows, key).first()
    if violation is not None:
        raise ConstraintError(
            f"{table_name} has a null or repeated key: {violation.asDict()}"
        )


def count_violations(rows: DataFrame, key: Sequence[str], table_name: str) -> DataFrame:
    """Return one row counting a table's rows, rows with a null key column, and duplicate keys."""
    key_counts = rows.groupBy(*key).agg(F.count("*").alias("copies"))
    copies = F.col("copies")
    return key_counts.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(key)).alias("key_columns"),
        F.zeroifnull(F.sum(copies)).alias("row_count"),
        F.zeroifnull(F.sum(F.when(has_null(key), copies))).alias("null_rows"),
        F.count_if(~has_null(key) & (copies > 1)).alias("repeated_keys"),
    )


def audit_key(rows: DataFrame, key: Sequence[str], table_name: str) -> DataFrame:
    """Return one row comparing a table's row count to its exact count of distinct non-null keys."""
    key_counts = rows.groupBy(*key).agg(F.count("*").alias("copies"))
    return key_counts.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("copies"), F.lit(0)).alias("row_count"),
        F.count_if(~has_null(key)).alias("distinct_keys"),
        F.max("point_id").alias("max_point_id"),
    ).withColumn("keys_unique", F.col("row_count") == F.col("distinct_keys"))


def flag_missing_parents(
    rows: DataFrame, parents: DataFrame, key: Sequence[str], flag_column: str
) -> DataFrame:
    """Flag rows whose foreign ``key`` is missing from ``parents``, which must be unique on it."""
    parent_keys = parents.select(*key, F.lit(False).alias(flag_column))
    return rows.join(parent_keys, list(key), "left").fillna({flag_column: True})


def flag_orphans(
    temperature: DataFrame, dates: DataFrame, points: DataFrame
) -> DataFrame:
    """Add ``missing_date`` and ``missing_point`` flags to stored fact rows.

    Orphaned point IDs are materialized first. There are usually few enough to broadcast, which
    avoids shuffling or sorting the fact table for the point lookup, regardless of mesh size.
    """
    referenced_ids = with_sized_shuffles(temperature).select("point_id").distinct()
    orphan_ids, orphan_count = materialize_with_count(
        referenced_ids.join(points, "point_id", "left_anti")
    )
    orphan_ids = orphan_ids.withColumn("missing_point", F.lit(True))
    return (
        flag_missing_parents(temperature, dates, ["date_id"], "missing_date")
        .join(
            (
                F.broadcast(orphan_ids)
                if orphan_count <= _MAX_BROADCAST_IDS
                else orphan_ids
            ),
            "point_id",
            "left",
        )
        .withColumn("missing_point", F.coalesce("missing_point", F.isnull("point_id")))
    )
