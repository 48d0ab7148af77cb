"""Approximate aggregates using mergeable sketches, which stay small regardless of group size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.functions.times import seconds_between
from forecast_lake.operators.shards import get_valid_facts
from forecast_lake.schemas import MEASURES
from forecast_lake.sources.feed import with_issue_time

# 2**16 registers give a standard error of 0.4 percent, in 64 KB per sketch.
_HLL_LG_CONFIG_K = 16
# A quantile's rank error is at most 1/2000 of the row count.
_QUANTILE_ACCURACY = 2000


def estimate_shard_sizes(shard_facts: DataFrame) -> DataFrame:
    """Estimate distinct fact and point counts per shard and overall (``all``) in one pass."""
    per_shard = (
        get_valid_facts(shard_facts)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("at_date", "point_id"), _HLL_LG_CONFIG_K).alias(
                "facts"
            ),
            F.hll_sketch_agg("point_id", _HLL_LG_CONFIG_K).alias("points"),
        )
    )
    scopes = F.explode(F.array(F.col("file_id").cast("string"), F.lit("all")))
    return (
        per_shard.withColumn("scope", scopes)
        .groupBy("scope")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("facts")).alias("approx_facts"),
            F.hll_sketch_estimate(F.hll_union_agg("points")).alias("approx_points"),
        )
    )


def estimate_monthly_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate each measure's monthly 5th, 50th and 95th percentiles over the whole mesh."""
    month = F.trunc("at_date", "month").alias("month_start")
    values = facts.select(month, *MEASURES).unpivot(
        "month_start", None, "measure", "value"
    )
    return (
        values.filter(F.isnotnull("value"))
        .groupBy("month_start", "measure")
        .agg(
            F.count("*").alias("value_count"),
            *_approx_quantiles("value", {"p05": 0.05, "p50": 0.5, "p95": 0.95}),
        )
    )


def estimate_arrival_delays(feed: DataFrame) -> DataFrame:
    """Summarize issue-to-arrival delay in seconds per issue date: max and approximate quantiles."""
    issued_at = F.col("issued_at")
    delays = with_issue_time(feed).select(
        issued_at.cast("date").alias("issue_date"),
        seconds_between(issued_at, F.col("fetched_at")).alias("delay"),
    )
    per_day = delays.groupBy("issue_date").agg(
        F.count("delay").alias("row_count"),
        F.max("delay").alias("max_delay"),
        *_approx_quantiles("delay", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
    )
    return per_day.filter(F.col("row_count") > 0)


def _approx_quantiles(column: str, probabilities: Mapping[str, float]) -> list[Column]:
    """Compute several quantiles from a single sketch, which guarantees they are monotonic."""
    estimates = F.percentile_approx(
        column, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]
