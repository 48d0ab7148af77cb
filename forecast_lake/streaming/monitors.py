"""Monitoring tables for the scraper and its forecasts.

Each function takes a stream and a location for its state, processes the data that has arrived
since the last call, and returns the full stored table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecast_lake.functions.names import TARGET
from forecast_lake.functions.strict_json import allow_duplicate_json_keys
from forecast_lake.functions.text import is_blank
from forecast_lake.functions.times import format_time_number
from forecast_lake.operators.revisions import ORDER_BY_ISSUE, CELL_KEY
from forecast_lake.sources.feed import readings, with_issue_time
from forecast_lake.sources.manifests import is_readable, explode_targets
from forecast_lake.streaming.runner import update_aggregate_table


def download_queue(manifests: DataFrame, location: str) -> DataFrame:
    """Return each area's distinct targets, with first and last seen times and a run count."""
    key_cols = ["root_url", *TARGET]
    targets_df = explode_targets(manifests)
    queue_df = targets_df.groupBy(*key_cols).agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count("*").alias("run_count"),
    )
    return update_aggregate_table(queue_df, key_cols, location)


def poll_sessions(manifests: DataFrame, location: str, gap_hours: int = 8) -> DataFrame:
    """Sessionize each area's polls, starting a new session after a gap of over ``gap_hours``.

    The state is one row per area and tumbling window of ``gap_hours``, since a session cannot
    split within a window. Windows are merged into sessions at read time, so a late poll can merge
    two sessions, and a continuously polled area is no more expensive than any other.
    """
    window_start = F.window("fetched_at", f"{gap_hours} hours").start.alias("slot")
    polls_df = allow_duplicate_json_keys(manifests).select(
        "root_url",
        "fetched_at",
        window_start,
        (~is_readable(F.col("body"))).alias("failed"),
    )
    window_stats_df = polls_df.groupBy("root_url", "slot").agg(
        F.min("fetched_at").alias("first_poll"),
        F.max("fetched_at").alias("last_poll"),
        F.count("*").alias("poll_count"),
        F.count_if("failed").alias("failed_polls"),
    )
    stored_stats_df = update_aggregate_table(
        window_stats_df, ["root_url", "slot"], location
    )

    area_window = Window.partitionBy("root_url").orderBy("slot")
    poll_gap = F.col("first_poll") - F.lag("last_poll").over(area_window)
    return (
        stored_stats_df.withColumn(
            "breaks", poll_gap > F.make_dt_interval(hours=F.lit(gap_hours))
        )
        .withColumn("session", F.count_if("breaks").over(area_window))
        .groupBy("root_url", "session")
        .agg(
            F.min("first_poll").alias("first_poll"),
            F.max("last_poll").alias("last_poll"),
            F.sum("poll_count").alias("poll_count"),
            F.sum("failed_polls").alias("failed_polls"),
        )
        .drop("session")
    )


def hourly_arrivals(feed: DataFrame, location: str, late_hours: int = 6) -> DataFrame:
    """Count total, blank and late rows per arrival hour and raw element."""
    is_late = F.col("fetched_at") - F.col("issued_at") > F.make_dt_interval(
        hours=F.lit(late_hours)
    )
    counts_df = (
        with_issue_time(feed)
        .withColumn("window_start", F.window("fetched_at", "1 hour").start)
        .groupBy("window_start", "element")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_blank(F.col("value"))).alias("blank_values"),
            F.count_if(is_late).alias("late_rows"),
        )
    )
    return update_aggregate_table(counts_df, ["window_start", "element"], location)


def unsettled_forecasts(
    feed: DataFrame, location: str, min_swing: int = 5
) -> DataFrame:
    """Return cells with a value range of at least ``min_swing`` degrees, and their latest reading.

    All cells are tracked in the streaming state. A range can only grow, so a cell never has to be
    retracted and only flagged cells are written.
    """
    cell_stats_df = (
        readings(feed)
        .groupBy(*CELL_KEY)
        .agg(
            F.min("value").alias("lowest_value"),
            F.max("value").alias("highest_value"),
            F.max(F.struct(*ORDER_BY_ISSUE, "value")).alias("latest"),
        )
    )
    flagged_df = cell_stats_df.filter(
        F.col("highest_value") - F.col("lowest_value") >= min_swing
    ).select(
        *CELL_KEY,
        "lowest_value",
        "highest_value",
        format_time_number(F.col("latest.basetime")).alias("latest_basetime"),
        F.col("latest.value").alias("latest_value"),
    )
    return update_aggregate_table(flagged_df, CELL_KEY, location)
