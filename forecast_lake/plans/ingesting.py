"""Queries that write to a working copy of the store and return its resulting contents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.functions.geometry import PLACE
from forecast_lake.functions.times import format_time_number, to_day
from forecast_lake.jobs import ingest
from forecast_lake.jobs.quarantine import split_feed
from forecast_lake.operators.constraints import flag_missing_parents
from forecast_lake.plans.inputs import (
    create_empty_store,
    read_valid_downloads,
    copy_store,
    store_tables,
)
from forecast_lake.schemas import MEASURES
from forecast_lake.scratch import create_scratch_folder
from forecast_lake.sources.parquet import with_sized_shuffles
from forecast_lake.sources.store import DATES, FILE_LOG, NATURAL_KEY, POINTS
from forecast_lake.sources.tables import read_table


def upsert_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension after adding the downloads' dates in arrival order."""
    store = create_empty_store(spark)
    dates = read_table(spark, data_dir, "store_dates")
    with store.next_release():
        store.replace(DATES, dates)
        ingest.add_dates_by_arrival(
            store, read_table(spark, data_dir, "snapshot_files")
        )
    return flag_missing_parents(store.read(DATES), dates, DATES.key, "is_new")


def upsert_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point dimension after adding the feed's locations in first-seen order."""
    store = create_empty_store(spark)
    points = read_table(spark, data_dir, "store_points")
    with store.next_release():
        store.replace(POINTS, points)
        ingest.add_points_by_arrival(
            store, read_table(spark, data_dir, "forecast_feed")
        )
    return flag_missing_parents(store.read(POINTS), points, POINTS.key, "is_new")


def upsert_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's facts after upserting the feed per measure, keeping the latest arrival."""
    store = copy_store(spark, data_dir)
    ingest.ingest_feed(store, read_table(spark, data_dir, "forecast_feed"))
    return with_sized_shuffles(store.facts()).select(*NATURAL_KEY, *MEASURES)


def rows_affected_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored log of how many dates, points and facts each valid download writes."""
    dates, points, _ = store_tables(spark, data_dir)
    store = create_empty_store(spark)
    valid_downloads = read_valid_downloads(spark, data_dir)
    with store.next_release():
        store.append_unseen(
            FILE_LOG, ingest.count_dimension_inserts(valid_downloads, dates, points)
        )
    return store.read(FILE_LOG).drop("path", "version")


def quarantine_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into typed valid rows and rejected rows, and return the rejected rows."""
    feed = read_table(spark, data_dir, "forecast_feed")
    _, rejected = split_feed(feed, f"{create_scratch_folder(spark, 'quarantine')}/feed")
    return rejected.select("snapshot_id", "pos", "reason", "value", "copies")


def backfill_by_issue(
    spark: SparkSession, data_dir: str, loaded_from: date = date(2024, 8, 1)
) -> DataFrame:
    """Load rows fetched since ``loaded_from``, then backfill the rest, keeping the latest issue."""
    feed = read_table(spark, data_dir, "forecast_feed")
    cutoff = F.lit(loaded_from).cast("timestamp_ntz")
    store = create_empty_store(spark)
    ingest.ingest_feed(
        store, feed.filter(F.col("fetched_at") >= cutoff), ingest.NEWEST_ISSUE
    )
    ingest.ingest_feed(
        store, feed.filter(F.col("fetched_at") < cutoff), ingest.NEWEST_ISSUE
    )
    return store.facts(with_origins=True).select(
        to_day(F.col("valid_date")).alias("at_date"),
        *PLACE,
        *MEASURES,
        format_time_number(F.col("min_origin.basetime")).alias("min_basetime"),
        format_time_number(F.col("max_origin.basetime")).alias("max_basetime"),
        (F.least("min_origin.fetched_at", "max_origin.fetched_at") < cutoff).alias(
            "backfilled"
        ),
    )
