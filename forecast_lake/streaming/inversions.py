"""Alert when the minimum temperature exceeds the maximum within a forecast issue.

A stream-stream join would need a watermark to bound its state, and would then drop late-arriving
matches. Readings are stored in a table partitioned by date instead, and each batch reads only the
affected partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecast_lake.functions.geometry import PLACE
from forecast_lake.functions.measures import MIN_ELEMENT
from forecast_lake.functions.times import seconds_between, format_time_number, to_time
from forecast_lake.schemas import ddl
from forecast_lake.scratch import materialize, scratch_scope
from forecast_lake.sources import folders
from forecast_lake.sources.feed import readings
from forecast_lake.streaming.runner import read_batches, run_stream, write_batch

ALERT_SCHEMA = {
    "min_snapshot_id": "bigint",
    "min_pos": "int",
    "max_snapshot_id": "bigint",
    "max_pos": "int",
    "basetime": "string",
    "at_date": "date",
    "lon": "double",
    "lat": "double",
    "min_temp": "int",
    "max_temp": "int",
}

_ISSUE_KEY = ["basetime", "at_date", *PLACE]


def inverted_pairs(feed: DataFrame, location: str, within_hours: int = 24) -> DataFrame:
    """Check new readings for inversions and return all alerts stored at ``location``.

    An alert pairs a minimum with a lower maximum for the same issue, date and coordinates, fetched
    at most ``within_hours`` apart. It is emitted once, by the batch that completes the pair.
    """
    history_path = f"{location}/readings"
    alerts_path = f"{location}/alerts"
    readings_df = readings(feed).select(
        "basetime",
        "at_date",
        *PLACE,
        (F.col("element") == MIN_ELEMENT).alias("is_min"),
        F.col("value").alias("temp"),
        F.col("arrival_id").alias("snapshot_id"),
        "pos",
        "fetched_at",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        write_batch(
            batch_df.hint("rebalance", "at_date"), batch_id, history_path, "at_date"
        )
        written_partitions = folders.find(
            spark, history_path, f"at_date=*/batch_no={batch_id}"
        )
        if not written_partitions:
            return
        history_df = read_batches(
            spark,
            history_path,
            batch_df.schema,
            [path.split("/")[0] for path in written_partitions],
        )
        with scratch_scope(spark):
            pairs_df = _join_inverted_pairs(
                materialize(_find_inversion_candidates(history_df, batch_id)),
                within_hours,
            )
            new_alerts_df = pairs_df.filter(
                F.greatest("min_batch_no", "max_batch_no") == batch_id
            )
            new_alerts_df = new_alerts_df.withColumn(
                "basetime", format_time_number(F.col("basetime"))
            )
            write_batch(new_alerts_df.select(*ALERT_SCHEMA), batch_id, alerts_path)

    run_stream(readings_df, f"{location}/checkpoint", process_batch)
    return read_batches(
        feed.sparkSession, alerts_path, StructType.fromDDL(ddl(ALERT_SCHEMA))
    ).select(*ALERT_SCHEMA)


def _find_inversion_candidates(history_df: DataFrame, batch_id: int) -> DataFrame:
    """Return deduplicated readings that overlap the opposite measure, for issues in this batch."""
    is_min, temp = F.col("is_min"), F.col("temp")
    overlaps_df = materialize(
        history_df.groupBy(*_ISSUE_KEY)
        .agg(
            F.max(F.when(is_min, temp)).alias("highest_min"),
            F.min(F.when(~is_min, temp)).alias("lowest_max"),
            F.max("batch_no").alias("last_batch"),
        )
        .filter(
            (F.col("highest_min") > F.col("lowest_max"))
            & (F.col("last_batch") == batch_id)
        )
    )
    return (
        history_df.join(overlaps_df, _ISSUE_KEY)
        .filter(
            F.when(is_min, temp > F.col("lowest_max")).otherwise(
                temp < F.col("highest_min")
            )
        )
        .groupBy(*history_df.drop("batch_no").columns)
        .agg(F.min("batch_no").alias("batch_no"))
    )


def _join_inverted_pairs(candidates_df: DataFrame, within_hours: int) -> DataFrame:
    """Join minima to lower maxima, at a cost that scales with the number of alerts.

    Readings of one issue are grouped by value and time bucket. The groups are joined first, and
    only those that are inverted and close in time are expanded back to individual readings.
    """
    age_seconds = seconds_between(to_time(F.col("basetime")), F.col("fetched_at"))
    bucketed_df = candidates_df.withColumn(
        "slot", F.floor(age_seconds / (within_hours * 3600))
    )
    detail_cols = [
        name for name in bucketed_df.columns if name not in (*_ISSUE_KEY, "is_min")
    ]
    min_df, max_df = (
        bucketed_df.filter(F.col("is_min") == (side == "min")).select(
            *_ISSUE_KEY, *[F.col(name).alias(f"{side}_{name}") for name in detail_cols]
        )
        for side in ("min", "max")
    )
    min_group_key, max_group_key = (
        [*_ISSUE_KEY, f"{side}_slot", f"{side}_temp"] for side in ("min", "max")
    )
    adjacent_buckets = F.explode(
        F.sequence(F.col("min_slot") - 1, F.col("min_slot") + 1)
    )
    inverted_groups_df = (
        min_df.select(*min_group_key)
        .distinct()
        .withColumn("max_slot", adjacent_buckets)
        .join(max_df.select(*max_group_key).distinct(), [*_ISSUE_KEY, "max_slot"])
        .filter(F.col("min_temp") > F.col("max_temp"))
    )
    fetch_gap = F.abs(F.col("min_fetched_at") - F.col("max_fetched_at"))
    return (
        inverted_groups_df.join(min_df, min_group_key)
        .join(max_df, max_group_key)
        .filter(fetch_gap <= F.make_dt_interval(hours=F.lit(within_hours)))
    )
