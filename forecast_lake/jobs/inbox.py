"""Incrementally update a store from downloads that reuse the same file names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_lake.functions.names import is_valid_path_segment
from forecast_lake.jobs.ingest import ingest_files
from forecast_lake.operators.revisions import ArrivalClock
from forecast_lake.scratch import create_scratch_folder, scratch_scope
from forecast_lake.sources import folders, landing
from forecast_lake.sources.files import write_files
from forecast_lake.sources.snapshots import filter_snapshot_files
from forecast_lake.sources.store import Store


class Inbox:
    """An application-owned landing folder for a single store, with one subfolder per area."""

    def __init__(self, store: Store):
        self.store = store
        self.folder = f"{create_scratch_folder(store.spark, 'inbox')}/files"

    def deliver(self, downloads: DataFrame) -> None:
        """Stage, ingest and publish a batch of downloads, clearing the inbox only on success.

        ``downloads`` has the downloads table's columns plus each file's ``root_url``. The latest
        download per area and file name overwrites earlier ones regardless of validity, and is
        ingested even if its name or body was seen before. Redelivering downloads is idempotent.
        """
        store, spark = self.store, self.store.spark
        path = F.concat_ws("/", F.sha2("root_url", 256), "file_name")
        files = filter_snapshot_files(downloads).withColumns(
            {"path": path, "version": F.col("download_id").cast("string")}
        )
        latest_downloads = files.groupBy("path").agg(
            F.max("download_id").alias("download_id")
        )
        if not folders.is_folder(spark, self.folder):
            folders.create(spark, self.folder)
            folders.register_owned_path(spark, self.folder)

        with scratch_scope(spark), store.next_release():
            pending = store.pending(
                files.join(latest_downloads, ["path", "download_id"], "left_semi")
            )
            has_safe_name = is_valid_path_segment(F.col("file_name"))
            content = F.coalesce("body", F.lit("")).cast("binary")
            files_to_write = (
                pending.filter(has_safe_name)
                .withColumn("content", content)
                .drop("body")
            )
            landed = write_files(files_to_write, self.folder)
            files_to_ingest = landing.with_bodies(landed, self.folder).unionByName(
                pending.filter(~has_safe_name)
            )
            ingest_files(
                store,
                files_to_ingest.withColumn("clock", ArrivalClock.DOWNLOAD_LOG.column),
            )
        folders.remove_own(spark, self.folder)
