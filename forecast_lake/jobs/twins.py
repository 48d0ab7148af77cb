"""Repair a store in which coordinate drift has split a point's time series across several ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_lake.analytics.mesh import find_near_duplicate_points
from forecast_lake.operators.revisions import ORIGIN_COLUMN_BY_MEASURE
from forecast_lake.scratch import materialize, scratch_scope
from forecast_lake.session import run_concurrently
from forecast_lake.sources.store import (
    MERGED_FACTS,
    MERGED_POINTS,
    POINTS,
    TEMPERATURE_WITH_ORIGINS,
    Store,
)


def merge_duplicate_points(store: Store, tolerance: float = 1e-6) -> None:
    """Merge points within ``tolerance`` of each other, transitively, keeping the lowest id.

    Each measure of a merged fact comes from the lowest id with a non-null value. ``merged_points``
    maps removed ids to surviving ids, and ``merged_facts`` records each row's source fact count.
    Only days with facts for a removed point are rewritten. Does nothing if there are no duplicates.
    """
    table = TEMPERATURE_WITH_ORIGINS
    with scratch_scope(store.spark), store.next_release():
        points = store.read(POINTS)
        duplicates = find_near_duplicate_points(points, tolerance).withColumnRenamed(
            "original_id", "survivor_id"
        )
        duplicates = materialize(duplicates)
        if duplicates.isEmpty():
            return
        survivors = duplicates.select(
            F.col("survivor_id").alias("point_id"), "survivor_id"
        ).distinct()
        id_mapping = materialize(
            duplicates.select("point_id", "survivor_id").unionByName(survivors)
        )

        # The store is partitioned by day, so the collect is bounded by the partition count.
        affected_facts = store.read(table).join(duplicates, "point_id", "left_semi")
        affected_days = set(
            map(tuple, affected_facts.select("date_id").distinct().collect())
        )
        existing_facts = store.read(table, only=affected_days)
        merged_facts = materialize(
            _merge_duplicate_facts(existing_facts.join(id_mapping, "point_id"))
        )
        unchanged_facts = existing_facts.join(id_mapping, "point_id", "left_anti")
        facts = unchanged_facts.unionByName(merged_facts.drop("source_facts"))
        run_concurrently(
            store.spark,
            lambda: store.replace_partitions(table, table.rebalanced(facts)),
            lambda: store.replace(
                POINTS, points.join(duplicates, "point_id", "left_anti")
            ),
            lambda: store.append(MERGED_POINTS, duplicates),
            lambda: store.replace(MERGED_FACTS, merged_facts),
        )


def _merge_duplicate_facts(facts: DataFrame) -> DataFrame:
    """Merge facts by day and surviving id, preferring non-null measures and keeping their origins."""
    measure_aggs = [
        F.min(F.struct(F.isnull(measure), "point_id", measure, origin)).alias(measure)
        for measure, origin in ORIGIN_COLUMN_BY_MEASURE.items()
    ]
    fields = [
        f"{pair[0]}.{name}"
        for pair in ORIGIN_COLUMN_BY_MEASURE.items()
        for name in pair
    ]
    return (
        facts.groupBy("date_id", "survivor_id")
        .agg(F.count("*").alias("source_facts"), *measure_aggs)
        .select(
            "date_id", F.col("survivor_id").alias("point_id"), *fields, "source_facts"
        )
    )
