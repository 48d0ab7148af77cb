"""Helpers for joining corpus-wide results back to their source rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PARTS_PER_TASK = 4
_MIN_PART_SIZE = 200


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_key(*content_columns: str) -> Column:
    """Build a key of id and content hash to distinguish documents with null or duplicate ids."""
    return F.struct(F.col("doc_id"), hash_columns(*content_columns).alias("content"))


def hash_columns(*names: str) -> Column:
    """Return a 64-bit hash of the given columns, treating null as a distinct value."""
    return F.xxhash64(
        *[expr for name in names for expr in (F.col(name), F.isnull(name))]
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def enrich_rows(
    df: DataFrame,
    join_key: Column,
    lookup: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add ``build_columns(match)`` to each row, where ``match`` is its row in ``lookup`` or null.

    ``lookup`` must have at most one row per ``key``. Its columns are passed to ``build_columns`` as
    one struct, so they cannot collide with those of ``df``. It grows with the corpus and is never
    broadcast; a shuffle hash join avoids sorting the texts.
    """
    key_column = unique_column_name(df, "_key")
    match_column = unique_column_name(df, "_found")
    value_columns = [name for name in lookup.columns if name != "key"]
    packed_lookup = lookup.select(
        F.col("key").alias(key_column), F.struct(*value_columns).alias(match_column)
    )
    joined = df.withColumn(key_column, join_key).join(
        packed_lookup.hint("shuffle_hash"), key_column, "left"
    )
    return joined.withColumns(build_columns(F.col(match_column))).drop(
        key_column, match_column
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    *,
    count: str,
    spread: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized lookup table with one row per key, salting skewed keys.

    ``count`` names the lookup column holding each key's row count. A key that exceeds a fraction
    of the average rows per task is salted by the hash of ``spread``. Only the list of these hot
    keys is broadcast, and there can be at most a few of them per task.
    """
    total_rows = lookup.agg(F.sum(count)).first()[0] or 0
    rows_per_salt = max(
        total_rows // (_PARTS_PER_TASK * shuffle_partitions(df.sparkSession)),
        _MIN_PART_SIZE,
    )
    n_salts = F.greatest(F.ceil(F.col(count) / rows_per_salt), F.lit(1))
    hot_keys = lookup.filter(F.col(count) > rows_per_salt).select(
        *join_keys, n_salts.alias("_parts")
    )
    salted = df.join(F.broadcast(hot_keys), list(join_keys), "left").withColumn(
        "_salt", F.pmod(F.xxhash64(spread), F.coalesce("_parts", F.lit(1)))
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("_parts")
        .join(replicated_lookup.hint("merge"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows of a materialized table, keeping those above a ``count`` cutoff.

    The cutoff is derived from the histogram of counts. Counts that sum to N have fewer than
    ``sqrt(2 N)`` distinct values, so the histogram is small for any corpus.
    """
    histogram = (
        counts.groupBy("count").agg(F.count("*").alias("rows")).toArrow().to_pydict()
    )
    cumulative_rows = 0
    for count, n_rows in sorted(
        zip(histogram["count"], histogram["rows"]), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows > limit:
            return counts.filter(F.col("count") > count)
    return counts
