"""Queries that read a table as a stream and return the resulting state."""

from pyspark.sql import DataFrame, SparkSession

from forecast_lake.scratch import create_scratch_folder
from forecast_lake.sources.tables import stream_table
from forecast_lake.streaming import inversions, monitors


def stream_new_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the download queue by deduplicating the targets listed in the manifests."""
    manifests = stream_table(spark, data_dir, "manifests")
    return monitors.download_queue(manifests, create_scratch_folder(spark, "queue"))


def stream_poll_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each area's polls into sessions. Gaps between sessions are outages."""
    manifests = stream_table(spark, data_dir, "manifests")
    return monitors.poll_sessions(manifests, create_scratch_folder(spark, "sessions"))


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's volume, blank values and late rows in hourly windows."""
    feed = stream_table(spark, data_dir, "forecast_feed")
    return monitors.hourly_arrivals(feed, create_scratch_folder(spark, "arrivals"))


def stream_unsettled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forecasts that have varied by five degrees or more."""
    feed = stream_table(spark, data_dir, "forecast_feed")
    return monitors.unsettled_forecasts(feed, create_scratch_folder(spark, "unsettled"))


def stream_inverted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for forecast issues whose minimum exceeds their maximum."""
    feed = stream_table(spark, data_dir, "forecast_feed")
    return inversions.inverted_pairs(feed, create_scratch_folder(spark, "inversions"))
