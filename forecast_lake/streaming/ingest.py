"""Upsert streaming files and feed rows into the store.

The store is the only state. Each measure is stored with its origin and is overwritten only by a
later arrival, so a replayed or out-of-order batch cannot overwrite newer data.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_lake.jobs.ingest import MergePolicy, ingest_feed, ingest_files
from forecast_lake.jobs.upkeep import compact_and_vacuum_store
from forecast_lake.operators.revisions import (
    ORDER_BY_ARRIVAL,
    ORDER_BY_ARRIVAL_THEN_ISSUE,
)
from forecast_lake.sources.snapshots import filter_snapshot_files
from forecast_lake.sources.store import Store
from forecast_lake.streaming.runner import read_batches, run_stream, write_batch

MAINTENANCE_INTERVAL_BATCHES = 20

# Files in a landing folder can share a modification time; the later issue time breaks the tie.
_LATEST_FILE_POLICY = MergePolicy(ORDER_BY_ARRIVAL_THEN_ISSUE, across_batches=True)
_LATEST_ROW_POLICY = MergePolicy(ORDER_BY_ARRIVAL, across_batches=True)


def ingest_file_stream(
    files: DataFrame,
    store: Store,
    checkpoint_path: str,
    every: str | None = None,
    tidy_every: int = MAINTENANCE_INTERVAL_BATCHES,
) -> None:
    """Ingest a snapshot stream, such as ``landing.stream_snapshots``, with one release per batch.

    Files already processed by a scrape or a batch ingest are skipped.
    """

    def ingest_batch(batch_store: Store, batch_df: DataFrame) -> None:
        ingest_files(batch_store, batch_store.pending(batch_df), _LATEST_FILE_POLICY)

    _run_ingest_stream(files, store, checkpoint_path, ingest_batch, every, tidy_every)


def ingest_feed_stream(
    feed: DataFrame,
    store: Store,
    checkpoint_path: str,
    every: str | None = None,
    tidy_every: int = MAINTENANCE_INTERVAL_BATCHES,
) -> None:
    """Ingest a stream of staged feed rows. Arbitrarily late revisions may update a stored date."""
    _run_ingest_stream(
        feed,
        store,
        checkpoint_path,
        partial(ingest_feed, policy=_LATEST_ROW_POLICY),
        every,
        tidy_every,
    )


def record_files_in_ledger(files: DataFrame, location: str) -> DataFrame:
    """Record each new, non-empty snapshot in the ledger at ``location`` and return the ledger.

    The checkpoint is committed only after a batch is written, and a replayed batch overwrites its
    own entries, so each file is recorded exactly once regardless of restarts.
    """
    ledger_path = f"{location}/ledger"
    entries_df = (
        filter_snapshot_files(files)
        .filter(F.col("body") != "")
        .select(
            "run_id",
            "file_name",
            F.octet_length("body").cast("bigint").alias("byte_count"),
        )
    )
    run_stream(
        entries_df,
        f"{location}/checkpoint",
        lambda batch_df, batch_id: write_batch(batch_df, batch_id, ledger_path),
    )
    return read_batches(files.sparkSession, ledger_path, entries_df.schema)


def times_consumed(ledger_df: DataFrame) -> DataFrame:
    """Audit a ledger: return each file's entry count and the first batch that consumed it."""
    return ledger_df.groupBy("run_id", "file_name").agg(
        F.max("byte_count").alias("byte_count"),
        F.count("*").alias("times_consumed"),
        F.min("batch_no").alias("batch_no"),
    )


def _run_ingest_stream(
    stream_df: DataFrame,
    store: Store,
    checkpoint_path: str,
    ingest_batch: Callable[[Store, DataFrame], None],
    every: str | None,
    tidy_every: int,
) -> None:
    """Commit each batch exactly once with its ID; compact and vacuum every ``tidy_every`` batches."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_store = Store(spark, store.root)
        # The query ID is tied to the checkpoint: stable across restarts, new for a new checkpoint.
        progress_key = (
            f"stream-{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        )
        with batch_store.next_release():
            if batch_id > batch_store.marks.get(progress_key, -1):
                ingest_batch(batch_store, batch_df)
                batch_store.marks[progress_key] = batch_id
        if (batch_id + 1) % tidy_every == 0:
            compact_and_vacuum_store(batch_store)

    run_stream(stream_df, checkpoint_path, process_batch, every=every)
    store.refresh()
