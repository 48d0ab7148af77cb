"""Queries on manifests and on the files downloaded from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.analytics import downloads
from forecast_lake.jobs.fetch import land_targets
from forecast_lake.jobs.quarantine import quarantine_files
from forecast_lake.jobs.reports import write_report
from forecast_lake.jobs.scrape import scrape
from forecast_lake.plans.inputs import read_valid_downloads, copy_store
from forecast_lake.schemas import MEASURES
from forecast_lake.scratch import create_scratch_folder
from forecast_lake.sources import snapshots
from forecast_lake.sources.manifests import (
    build_download_plan,
    materialize_parsed_manifests,
    scan_entries,
    find_unreadable_manifests,
)
from forecast_lake.sources.service import RecordedService
from forecast_lake.sources.store import NATURAL_KEY
from forecast_lake.sources.tables import read_documents, read_table


def scan_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per element of each manifest entry, including those not downloaded."""
    entries = scan_entries(read_documents(spark, data_dir, "manifests"))
    return entries.withColumn("element", F.explode_outer("elements")).drop("elements")


def plan_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the download URLs and landing file names, and report unreadable manifests."""
    manifests = materialize_parsed_manifests(
        read_documents(spark, data_dir, "manifests")
    )
    write_report(
        find_unreadable_manifests(manifests),
        create_scratch_folder(spark, "plan"),
        "unreadable_manifests",
    )
    return build_download_plan(manifests)


def fetch_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the planned downloads into a landing folder and return each file's status."""
    service = _recording(spark, data_dir)
    results = land_targets(
        service,
        build_download_plan(service.poll()),
        create_scratch_folder(spark, "landing"),
    )
    return results.select("run_id", "file_name", "status", "byte_count", "sha256")


def scrape_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full scrape of the recorded polls and downloads and return the published facts."""
    store = copy_store(spark, data_dir)
    scrape(_recording(spark, data_dir), create_scratch_folder(spark, "landing"), store)
    return store.facts().select(*NATURAL_KEY, *MEASURES)


def reconcile_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's download plan with the files it downloaded."""
    return downloads.reconcile(
        read_documents(spark, data_dir, "manifests"),
        read_table(spark, data_dir, "snapshot_files"),
    )


def manifest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the targets added or removed in each poll. Only added targets need fetching."""
    return downloads.find_target_changes(read_documents(spark, data_dir, "manifests"))


def repeated_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files downloaded more than once, their versions and bytes wasted on duplicates."""
    return downloads.find_repeated_downloads(
        read_table(spark, data_dir, "manifests"),
        read_table(spark, data_dir, "snapshot_files"),
    )


def discover_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List downloaded snapshots with their sizes and the metadata parsed from their names."""
    return snapshots.describe_files(read_table(spark, data_dir, "snapshot_files"))


def scan_snapshot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all downloaded GeoJSON features into typed rows and flag the invalid ones."""
    return snapshots.scan_features(
        read_documents(spark, data_dir, "snapshot_files"), "download_id"
    )


def quarantine_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid snapshots and return them with their rejection reasons."""
    files = read_documents(spark, data_dir, "snapshot_files")
    rejected = quarantine_files(files, create_scratch_folder(spark, "quarantine"))
    return rejected.select("download_id", "run_id", "file_name", "reason")


def area_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between each area's latest valid download and its latest listed issue."""
    manifests = read_documents(spark, data_dir, "manifests")
    return downloads.compute_freshness(manifests, read_valid_downloads(spark, data_dir))


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each valid download's location count with the typical count for its area."""
    manifests = read_table(spark, data_dir, "manifests")
    return downloads.compute_completeness(
        manifests, read_valid_downloads(spark, data_dir)
    )


def _recording(spark: SparkSession, data_dir: str) -> RecordedService:
    return RecordedService(
        read_documents(spark, data_dir, "manifests"),
        read_table(spark, data_dir, "snapshot_files"),
    )
