"""End-to-end scrape job: poll, plan, fetch, ingest, compact and publish."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_lake.jobs.fetch import land_targets
from forecast_lake.jobs.ingest import MergePolicy, ingest_files
from forecast_lake.jobs.reclaim import reclaim_space
from forecast_lake.jobs.upkeep import compact_store
from forecast_lake.operators.revisions import ORDER_BY_ARRIVAL_THEN_ISSUE, ArrivalClock
from forecast_lake.scratch import materialize, scratch_scope
from forecast_lake.session import run_concurrently
from forecast_lake.sources import folders, landing
from forecast_lake.sources.manifests import (
    build_download_plan,
    find_unreadable_manifests,
)
from forecast_lake.sources.parquet import read_parquet
from forecast_lake.sources.service import Service
from forecast_lake.sources.snapshots import with_landing_path
from forecast_lake.sources.store import FAILED_DOWNLOADS, UNREADABLE_MANIFESTS, Store

log = logging.getLogger(__name__)

LATEST_RUN = MergePolicy(ORDER_BY_ARRIVAL_THEN_ISSUE, across_batches=True)

_FINISHED_SCRAPES_TABLE = "finished_scrapes"


def scrape(service: Service, landing_folder: str, store: Store) -> None:
    """Bring the store up to date with the service.

    All changes are published as a single release at the end. The plan is persisted before any
    download starts, and only planned files are ingested. A failed scrape leaves the previous
    release active and its plan open, so the next scrape picks up its downloads. Files the store
    has already processed are neither fetched nor read again.

    A run's files are fetched in parallel and have no inherent order, so the run id serves as their
    arrival order: later runs take precedence, with ties broken by the latest issue time.
    """
    spark = store.spark
    log.info("the store holds %s", folders.get_total_size(spark, store.root))
    with scratch_scope(spark), store.next_release():
        manifests = service.poll()
        plan = with_landing_path(build_download_plan(manifests))
        plan = materialize(plan.join(store.handled_files(), "path", "left_anti"))
        planned_files = _add_to_open_plans(store, plan)
        download_results = land_targets(service, plan, landing_folder)
        _, failed_poll_count, failed_download_count = run_concurrently(
            spark,
            lambda: _ingest_planned(
                store, landing_folder, planned_files, service.clock
            ),
            lambda: store.append_unseen(
                UNREADABLE_MANIFESTS, find_unreadable_manifests(manifests)
            ),
            lambda: store.append_unseen(
                FAILED_DOWNLOADS, download_results.filter("status != 'landed'")
            ),
        )
        compact_store(store)
        if store.has_changes():
            store.marks[_FINISHED_SCRAPES_TABLE] = (
                store.marks.get(_FINISHED_SCRAPES_TABLE, 0) + 1
            )
    reclaim_space(store)
    if failed_poll_count or failed_download_count:
        log.warning(
            "%d polls and %d downloads failed", failed_poll_count, failed_download_count
        )


def _add_to_open_plans(store: Store, plan: DataFrame) -> DataFrame:
    """Persist a plan and return it with the plans of scrapes that failed since the last success."""
    plans_path = (
        f"{store.root}/plans/scrape={store.marks.get(_FINISHED_SCRAPES_TABLE, 0)}"
    )
    targets = plan.select("run_id", "path")
    targets.write.mode("append").parquet(plans_path)
    return read_parquet(store.spark, targets.schema, plans_path)


def _ingest_planned(
    store: Store, landing_folder: str, planned_files: DataFrame, clock: ArrivalClock
) -> None:
    """Ingest the planned files that have landed, listing only the folders of their runs."""
    if not folders.is_folder(store.spark, landing_folder):
        return
    files = (
        landing.list_snapshots(store.spark, landing_folder, runs=planned_files)
        .join(planned_files, "path", "left_semi")
        .withColumns({"download_id": F.col("run_id"), "clock": clock.column})
    )
    ingest_files(
        store, landing.with_bodies(store.pending(files), landing_folder), LATEST_RUN
    )
