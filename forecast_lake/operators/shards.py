"""Merge strategies for shards, which are overlapping exports of old copies of a store.

Shard facts have ``file_id``, ``at_date`` as an unvalidated string, ``point_id`` and the two
measures; shard points have ``file_id``, ``point_id`` and a location. The lowest ``file_id`` is
preferred. Deduplication keeps whole rows, so a null is never filled from another shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.functions.geometry import PLACE
from forecast_lake.functions.times import is_valid_day, to_day
from forecast_lake.operators.groups import get_first_per_key
from forecast_lake.schemas import MEASURES, POINTS
from forecast_lake.scratch import materialize


def get_valid_facts(facts: DataFrame) -> DataFrame:
    """Return the facts with a valid date and non-null ids, parsing ``at_date`` as a date."""
    return facts.filter(_has_ids() & _has_valid_date()).withColumn(
        "at_date", to_day(F.col("at_date"))
    )


def get_rejected_facts(facts: DataFrame) -> DataFrame:
    """Return the facts with an invalid date or a null id, each with a rejection ``reason``."""
    reason = F.when(~_has_valid_date(), "bad_date").when(~_has_ids(), "no_id")
    return facts.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def merge_by_key(facts: DataFrame) -> DataFrame:
    """Deduplicate by date and point, keeping the row from the preferred shard.

    This is the default strategy because it loses no keys.
    """
    return get_first_per_key(
        get_valid_facts(facts), ["at_date", "point_id"], ["file_id", *MEASURES]
    )


def merge_by_whole_days(facts: DataFrame) -> DataFrame:
    """For each date, keep all rows from the preferred shard containing it and drop the rest."""
    facts = get_valid_facts(facts)
    # One row per valid date is small enough to broadcast, which avoids shuffling the facts.
    preferred_shards = facts.groupBy("at_date").agg(F.min("file_id").alias("file_id"))
    return facts.join(
        F.broadcast(preferred_shards), ["at_date", "file_id"], "left_semi"
    )


def merge_to_single_rows(facts: DataFrame) -> DataFrame:
    """Keep one row per date and drop its other points, to match lakes that were built this way."""
    return get_first_per_key(
        get_valid_facts(facts), ["at_date"], ["file_id", "point_id", *MEASURES]
    )


def union_points(points: DataFrame) -> DataFrame:
    """Return the distinct (id, location) pairs across all shards, including conflicting ones."""
    return points.select(*POINTS).distinct()


def find_point_conflicts(points: DataFrame) -> DataFrame:
    """Find (id, location) pairs where the id has several locations or the location several ids.

    The conflicting ids and locations are materialized first. They are usually few enough to
    broadcast; otherwise Spark can split the skewed join on a key with many conflicts.
    """
    pairs = points.groupBy(*POINTS).agg(
        F.min("file_id").alias("first_file_id"),
        F.count_distinct("file_id").alias("shard_count"),
    )
    for count_col, key in {
        "places_of_id": ["point_id"],
        "ids_of_place": list(PLACE),
    }.items():
        counts = union_points(points).groupBy(*key).agg(F.count("*").alias(count_col))
        conflicts = materialize(counts.filter(F.col(count_col) > 1))
        pairs = pairs.join(conflicts, key, "left").fillna({count_col: 1})
    return pairs.filter(F.greatest("places_of_id", "ids_of_place") > 1).select(
        *POINTS, "places_of_id", "ids_of_place", "first_file_id", "shard_count"
    )


def _has_valid_date() -> Column:
    return F.col("at_date").isNotNull() & is_valid_day(F.col("at_date"))


def _has_ids() -> Column:
    return F.col("file_id").isNotNull() & F.col("point_id").isNotNull()
