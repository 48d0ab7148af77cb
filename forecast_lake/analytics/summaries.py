"""Summaries of dated facts by period, by day and by area."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecast_lake.functions.geometry import PLACE, round_down
from forecast_lake.functions.measures import HOT_DAY_THRESHOLD


def summarize_monthly_by_point(facts: DataFrame) -> DataFrame:
    """Compute monthly statistics per point. The exact median is taken over at most 31 values."""
    month = F.trunc("at_date", "month").alias("month_start")
    return facts.groupBy("point_id", month).agg(
        F.count("*").alias("day_count"),
        *_temperature_aggregates(),
        F.median("max_temp").alias("median_max"),
        F.count_if(F.col("min_temp") < 0).alias("frost_days"),
        F.count_if(F.col("max_temp") >= HOT_DAY_THRESHOLD).alias("hot_days"),
    )


def compute_calendar_totals(facts: DataFrame) -> DataFrame:
    """Roll up facts by day, month, year and ``all``, with exact distinct point counts.

    A day has one fact per point, so it needs no distinct count. Longer periods are pre-aggregated
    by point and month, which avoids exploding every fact into three more rows.
    """
    agg_specs = {
        "fact_count": (F.count, "*", F.sum),
        "lowest_min": (F.min, "min_temp", F.min),
        "min_sum": (F.sum, "min_temp", F.sum),
        "min_count": (F.count, "min_temp", F.sum),
        "highest_max": (F.max, "max_temp", F.max),
        "max_sum": (F.sum, "max_temp", F.sum),
        "max_count": (F.count, "max_temp", F.sum),
    }
    partial_aggs = [
        agg_fn(column).alias(name) for name, (agg_fn, column, _) in agg_specs.items()
    ]
    merge_aggs = [
        merge_fn(name).alias(name) for name, (_, _, merge_fn) in agg_specs.items()
    ]

    daily_totals = facts.groupBy("at_date").agg(*partial_aggs)
    daily_totals = daily_totals.select(
        F.col("at_date").cast("string").alias("period"),
        F.col("fact_count").alias("point_count"),
        *agg_specs,
    )
    month = F.col("month").cast("string")
    periods = F.explode(F.array(month.substr(1, 7), month.substr(1, 4), F.lit("all")))
    rollups = (
        facts.groupBy(F.trunc("at_date", "month").alias("month"), "point_id")
        .agg(*partial_aggs)
        .withColumn("period", periods)
        .groupBy("period")
        .agg(F.count_distinct("point_id").alias("point_count"), *merge_aggs)
    )
    return daily_totals.unionByName(rollups).select(
        "period",
        "fact_count",
        "point_count",
        "lowest_min",
        F.try_divide("min_sum", "min_count").alias("mean_min"),
        "highest_max",
        F.try_divide("max_sum", "max_count").alias("mean_max"),
    )


def compute_daily_coverage(
    facts: DataFrame, points: DataFrame, days: DataFrame
) -> DataFrame:
    """Count the points with both measures, one, neither or no fact, for every calendar day.

    The calendar runs from the first to the last ``at_date`` of ``days``.
    """
    has_min = F.isnotnull("min_temp")
    has_max = F.isnotnull("max_temp")
    conditions = {
        "both_count": has_min & has_max,
        "min_only": has_min & ~has_max,
        "max_only": ~has_min & has_max,
        "neither_count": ~has_min & ~has_max,
    }
    counts = (
        facts.join(points, "point_id", "left_semi")
        .groupBy("at_date")
        .agg(
            F.count("*").alias("present"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )
    day_no = F.unix_date("at_date")
    calendar = (
        days.agg(F.sequence(F.min(day_no), F.max(day_no)).alias("day_nos"))
        .select(F.explode("day_nos").alias("day_no"))
        .select(F.date_from_unix_date("day_no").alias("at_date"))
    )
    absent_count = points.agg(F.count("*")).scalar() - F.col("present")
    return (
        calendar.join(counts, "at_date", "left")
        .fillna(0)
        .select("at_date", *conditions, absent_count.alias("absent_count"))
    )


def find_daily_extremes(
    facts: DataFrame, points: DataFrame, top: int = 10
) -> DataFrame:
    """Find each day's ``top`` hottest points by maximum and coldest by minimum.

    A daily temperature histogram gives each ranking's cutoff, and only facts within the cutoff are
    sorted. For rank limits of up to 1,000, Spark also applies the limit in each task before the
    shuffle, so no task receives a whole day even when many facts tie at the cutoff.
    """
    stacked = F.stack(
        F.lit(2), F.lit("hottest"), "max_temp", F.lit("coldest"), "min_temp"
    )
    temperature = F.col("temperature").cast("bigint")
    sort_key = F.when(F.col("kind") == "hottest", -temperature).otherwise(temperature)
    candidates = (
        facts.select("at_date", "point_id", stacked.alias("kind", "temperature"))
        .filter(F.isnotnull("temperature"))
        .withColumn("order", sort_key)
    )
    ranking_window = Window.partitionBy("at_date", "kind")
    preceding_count = F.sum("count").over(ranking_window.orderBy("order")) - F.col(
        "count"
    )
    cutoffs = (
        facts.join(points.hint("shuffle_hash"), "point_id", "left_semi")
        .select("at_date", stacked.alias("kind", "temperature"))
        .filter(F.isnotnull("temperature"))
        .groupBy("at_date", "kind", sort_key.alias("order"))
        .count()
        .withColumn("ahead", preceding_count)
        .filter(F.col("ahead") < top)
        .groupBy(F.struct("at_date", "kind").alias("list"))
        .agg(F.max("order").alias("end"))
    )
    # There are at most two cutoffs per day, so they are small enough to broadcast.
    return (
        candidates.join(
            F.broadcast(cutoffs), F.struct("at_date", "kind") == F.col("list")
        )
        .filter(F.col("order") <= F.col("end"))
        .join(points, "point_id")
        .withColumn(
            "rank_no", F.row_number().over(ranking_window.orderBy("order", "point_id"))
        )
        .filter(F.col("rank_no") <= top)
        .select("at_date", "kind", "rank_no", "point_id", *PLACE, "temperature")
    )


def aggregate_to_grid(
    facts: DataFrame, points: DataFrame, cell_degrees: float = 0.5
) -> DataFrame:
    """Compute daily statistics per square grid cell, keyed by its south-west corner."""
    corner = [
        round_down(F.col(axis), cell_degrees).alias(f"cell_{axis}") for axis in PLACE
    ]
    return (
        facts.join(points.select("point_id", *corner), "point_id")
        .groupBy("at_date", "cell_lon", "cell_lat")
        .agg(F.count("*").alias("point_count"), *_temperature_aggregates())
    )


def _temperature_aggregates() -> list[Column]:
    return [
        F.min("min_temp").alias("lowest_min"),
        F.avg("min_temp").alias("mean_min"),
        F.max("max_temp").alias("highest_max"),
        F.avg("max_temp").alias("mean_max"),
    ]
