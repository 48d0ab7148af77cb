"""Audits of exported shards, to run before and after merging them."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecast_lake.functions.geometry import PLACE
from forecast_lake.functions.times import format_day, is_valid_day
from forecast_lake.operators.components import connected_components
from forecast_lake.operators.constraints import audit_key, flag_missing_parents
from forecast_lake.operators.groups import get_first_per_key, with_group_totals
from forecast_lake.operators.shards import (
    get_valid_facts,
    merge_by_key,
    union_points,
    get_rejected_facts,
)
from forecast_lake.schemas import MEASURES
from forecast_lake.scratch import materialize
from forecast_lake.sources.lake import FACT_COLUMNS, FACT_KEY


def audit_merge(points: DataFrame, facts: DataFrame) -> DataFrame:
    """Audit the keys of the unioned points, the exported facts and the merged facts."""
    return (
        audit_key(union_points(points), ["point_id"], "points")
        .unionByName(audit_key(facts, FACT_KEY, "shard_facts"))
        .unionByName(audit_key(merge_by_key(facts), FACT_KEY, "temperature"))
    )


def count_constraint_violations(points: DataFrame, facts: DataFrame) -> DataFrame:
    """Count null or invalid dates, unknown points, and duplicate or conflicting keys per shard."""
    point_key = ["file_id", "point_id"]
    # A measure conflicts within a key if its values differ, or if only some of them are null.
    has_min_conflict, has_max_conflict = (
        (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in MEASURES
    )
    per_key = facts.groupBy(*point_key, "at_date").agg(
        F.count("*").alias("copies"),
        (has_min_conflict | has_max_conflict).alias("varies"),
    )
    day, copies = F.col("at_date"), F.col("copies")
    per_point = per_key.groupBy(*point_key).agg(
        F.sum(copies).alias("row_count"),
        F.sum(F.when(day.isNull(), copies).otherwise(0)).alias("null_dates"),
        F.sum(F.when(~is_valid_day(day), copies).otherwise(0)).alias("bad_dates"),
        F.count_if(day.isNotNull() & (copies > 1)).alias("repeated_keys"),
        F.count_if(day.isNotNull() & F.col("varies")).alias("conflicting_keys"),
    )
    known_points = points.select(*point_key).distinct()
    flagged = flag_missing_parents(per_point, known_points, point_key, "unknown")
    count_cols = (
        "row_count",
        "null_dates",
        "bad_dates",
        "unknown_points",
        "repeated_keys",
        "conflicting_keys",
    )
    return (
        flagged.withColumn(
            "unknown_points", F.col("unknown").cast("int") * F.col("row_count")
        )
        .groupBy("file_id")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )


def find_duplicate_dates(facts: DataFrame, limit: int | None = None) -> DataFrame:
    """Return duplicate date strings with row and shard counts, or an arbitrary ``limit`` of them."""
    date_counts = facts.groupBy("at_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("file_id").alias("shard_count"),
    )
    duplicates = date_counts.filter(F.col("row_count") > 1)
    return duplicates if limit is None else duplicates.limit(limit)


def preview_merge(facts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows of the merged lake, with row numbers.

    Every day has at least one row, so only the first ``limit`` days are merged.
    """
    days = get_valid_facts(facts).select("at_date").distinct()
    days = days.withColumn("at_date", format_day(F.col("at_date")))
    earliest_facts = facts.join(
        F.broadcast(days.orderBy("at_date").limit(limit)), "at_date", "left_semi"
    )
    preview = merge_by_key(earliest_facts).orderBy(*FACT_KEY).limit(limit)
    sorted_facts = preview.agg(
        F.sort_array(F.collect_list(F.struct(*FACT_COLUMNS))).alias("facts")
    )
    numbered = sorted_facts.select(F.posexplode("facts").alias("index", "fact"))
    return numbered.select((F.col("index") + 1).alias("row_no"), "fact.*")


def find_shard_conflicts(facts: DataFrame) -> DataFrame:
    """Find the fact keys whose values differ between their two highest-priority shards."""
    versions = get_first_per_key(
        get_valid_facts(facts), [*FACT_KEY, "file_id"], list(MEASURES)
    )
    priority_window = Window.partitionBy(*FACT_KEY).orderBy("file_id")
    paired = versions.select(
        *FACT_KEY,
        F.col("file_id").alias("kept_file_id"),
        F.col("min_temp").alias("kept_min"),
        F.col("max_temp").alias("kept_max"),
        F.lead("file_id").over(priority_window).alias("other_file_id"),
        F.lead("min_temp").over(priority_window).alias("other_min"),
        F.lead("max_temp").over(priority_window).alias("other_max"),
        F.row_number().over(priority_window).alias("preference"),
    )
    values_match = F.equal_null("kept_min", "other_min") & F.equal_null(
        "kept_max", "other_max"
    )
    is_top_pair = (F.col("preference") == 1) & F.isnotnull("other_file_id")
    return paired.filter(is_top_pair & ~values_match).drop("preference")


def compute_merge_losses(facts: DataFrame) -> DataFrame:
    """Count the points per day that the whole-day and single-row merge strategies would drop."""
    per_key = (
        get_valid_facts(facts)
        .groupBy(*FACT_KEY)
        .agg(F.count("*").alias("rows"), F.min("file_id").alias("file_id"))
    )
    # A day's first shard contains a point if and only if it is also the first shard for that key.
    per_shard = per_key.groupBy("at_date", "file_id").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("points")
    )
    point_count = F.sum("points")
    return per_shard.groupBy("at_date").agg(
        F.sum("rows").alias("input_rows"),
        point_count.alias("point_count"),
        F.min("file_id").alias("first_file_id"),
        (point_count - F.min_by("points", "file_id")).alias("lost_by_whole_days"),
        (point_count - 1).alias("lost_by_single_row"),
    )


def count_shard_contributions(
    files: DataFrame, points: DataFrame, facts: DataFrame
) -> DataFrame:
    """Count the facts that a merge keeps, overrides or rejects for each ``file_id`` in ``files``.

    ``points_kept`` counts the (id, place) pairs not found in any higher-priority shard.
    ``can_retire`` is true only if the shard contributes no facts and no such points.
    """
    first_file_id = F.min("file_id").alias("file_id")
    subsets = {
        "fact_count": facts,
        "kept": get_valid_facts(facts).groupBy(*FACT_KEY).agg(first_file_id),
        "rejected": get_rejected_facts(facts),
        "points_kept": points.groupBy("point_id", *PLACE).agg(first_file_id),
    }
    tagged_dfs = [
        df.select("file_id", F.lit(name).alias("subset"))
        for name, df in subsets.items()
    ]
    counts = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("file_id")
        .agg(*[F.count_if(F.col("subset") == name).alias(name) for name in subsets])
    )
    return (
        files.join(counts, "file_id", "left")
        .fillna(0, list(subsets))
        .withColumns(
            {
                "overridden": F.col("fact_count") - F.col("kept") - F.col("rejected"),
                "can_retire": (F.col("kept") == 0) & (F.col("points_kept") == 0),
            }
        )
    )


def group_linked_point_ids(points: DataFrame) -> DataFrame:
    """Group point ids that share a place, directly or transitively, into connected components.

    Each id is linked only to the lowest id at each of its places, so a place with many ids produces
    a star graph rather than an edge for every pair.
    """
    point_id = F.col("point_id")
    point_places = materialize(
        with_group_totals(
            union_points(points), PLACE, ["point_id"], owner=(F.min, point_id)
        )
    )
    edges = point_places.filter(point_id != F.col("owner")).select(
        F.lit(0).alias("graph"), point_id.alias("node"), F.col("owner").alias("other")
    )
    components = connected_components(edges).select(
        F.col("node").alias("point_id"), "component"
    )
    point_groups = (
        point_places.groupBy("point_id")
        .agg(F.count_if(point_id == F.col("owner")).alias("places_owned"))
        .join(components, "point_id", "left")
        .withColumn("group_id", F.coalesce("component", point_id))
    )
    totals = {
        "id_count": (F.sum, F.lit(1)),
        "place_count": (F.sum, F.col("places_owned")),
    }
    return with_group_totals(point_groups, ["group_id"], ["point_id"], **totals).select(
        "point_id", "group_id", *totals
    )
