"""Upsert forecasts into the store.

Each batch is processed as a whole rather than file by file: deduplicate to the latest revision per
date, location and measure, insert new dates and points, and rewrite only the affected date
partitions. Each function publishes one release, or takes part in its caller's open release.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.functions.geometry import PLACE
from forecast_lake.functions.names import is_good_name
from forecast_lake.functions.times import format_day
from forecast_lake.jobs.quarantine import require_valid_files
from forecast_lake.operators.numbering import build_new_dimension_rows
from forecast_lake.operators.revisions import (
    ORDER_BY_ARRIVAL,
    ORDER_BY_ISSUE,
    DATE_LOCATION_KEY,
    upsert_latest_revisions,
    build_latest_revision_aggs,
)
from forecast_lake.scratch import materialize, scratch_scope
from forecast_lake.session import run_concurrently, create_small_dataframe
from forecast_lake.sources import landing, snapshots
from forecast_lake.sources.feed import checked_revisions
from forecast_lake.sources.parquet import with_sized_shuffles
from forecast_lake.sources.releases import Table
from forecast_lake.sources.store import (
    DATES,
    FILE_LOG,
    MERGED_POINTS,
    POINTS,
    REJECTED_FILES,
    REJECTED_ROWS,
    TEMPERATURE_WITH_ORIGINS,
    Store,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergePolicy:
    """Precedence rules for conflicting revisions of a measure.

    Within a batch, the revision ranked highest by ``order`` is selected. By default it overwrites
    the stored measure. With ``across_batches``, it is also ranked against the stored revision, so
    the result is independent of batch boundaries, batch order and replays.
    """

    order: Sequence[str]
    across_batches: bool = False


LAST_ARRIVAL = MergePolicy(ORDER_BY_ARRIVAL)
NEWEST_IN_BATCH = MergePolicy(ORDER_BY_ISSUE)
NEWEST_ISSUE = MergePolicy(ORDER_BY_ISSUE, across_batches=True)


def ingest_landing(
    store: Store,
    landing_folder: str,
    arrivals: DataFrame | None = None,
    policy: MergePolicy = NEWEST_IN_BATCH,
    *,
    strict: bool = False,
) -> None:
    """Ingest the pending snapshots in a landing folder.

    A processed file is read again only if its size or modification time has changed.
    """
    with scratch_scope(store.spark), store.next_release():
        pending = store.pending(
            landing.list_snapshots(store.spark, landing_folder, arrivals)
        )
        ingest_files(
            store, landing.with_bodies(pending, landing_folder), policy, strict=strict
        )


def ingest_files(
    store: Store,
    files: DataFrame,
    policy: MergePolicy = NEWEST_IN_BATCH,
    *,
    strict: bool = False,
) -> None:
    """Upsert and log valid snapshot files, and quarantine each invalid file in full.

    ``files`` has the schema of ``landing.with_bodies`` or ``snapshots.with_landing_metadata``.
    With ``strict``, an invalid file raises before anything is written.
    """
    with scratch_scope(store.spark), store.next_release():
        checked_files = materialize(snapshots.validate_files(files))
        if strict:
            require_valid_files(checked_files)
        valid_files = snapshots.get_valid_files(checked_files)
        latest_revisions = materialize(
            snapshots.extract_file_revisions(valid_files, "download_id", "path")
            .groupBy(*DATE_LOCATION_KEY)
            .agg(
                *build_latest_revision_aggs(policy.order, whole_origin=True),
                _first_file().alias("first"),
            )
        )
        point_occurrences = latest_revisions.select(*PLACE, "first.*")
        insert_counts = count_dimension_inserts(
            valid_files, store.read(DATES), store.read(POINTS), point_occurrences
        )
        _, ingested_count, rejected_count = run_concurrently(
            store.spark,
            lambda: upsert_revisions(store, latest_revisions, policy, days=valid_files),
            lambda: store.append_unseen(FILE_LOG, insert_counts),
            lambda: store.append_unseen(
                REJECTED_FILES, snapshots.get_rejected_files(checked_files)
            ),
        )
    log.info(
        "%d new files were ingested and %d rejected", ingested_count, rejected_count
    )


def ingest_feed(
    store: Store, feed: DataFrame, policy: MergePolicy = LAST_ARRIVAL
) -> None:
    """Upsert the valid rows of a staged feed and quarantine the rest.

    The feed is scanned once: rejected rows go through the same aggregation in separate groups.
    """
    with scratch_scope(store.spark), store.next_release():
        aggregated = materialize(
            checked_revisions(with_sized_shuffles(feed))
            .groupBy(*DATE_LOCATION_KEY, "rejected")
            .agg(
                *build_latest_revision_aggs(policy.order, whole_origin=True),
                F.count("*").alias("copies"),
            )
        )
        rejected = aggregated.filter(F.isnotnull("rejected")).select(
            "rejected.*", "copies"
        )
        run_concurrently(
            store.spark,
            lambda: upsert_revisions(
                store, aggregated.filter(F.isnull("rejected")), policy
            ),
            lambda: store.append_unseen(REJECTED_ROWS, rejected),
        )


def ingest_batches(
    store: Store, batches: Mapping[str, DataFrame], policy: MergePolicy = LAST_ARRIVAL
) -> None:
    """Ingest named feed batches in order, committing each batch together with its name.

    Committed batches are skipped, so repeating the call resumes after an interruption.
    """
    store.refresh()
    for name, feed in batches.items():
        if name not in store.batches:
            with store.next_release(batch=name):
                ingest_feed(store, feed, policy)


def upsert_revisions(
    store: Store,
    latest_revisions: DataFrame,
    policy: MergePolicy,
    days: DataFrame | None = None,
) -> None:
    """Upsert the date and point dimensions, then the facts that reference them.

    ``latest_revisions`` must be materialized and include full origin metadata. Pass ``days``, with
    every ``valid_date`` in the batch, if some dates may have no revisions.
    """
    table = TEMPERATURE_WITH_ORIGINS
    latest_revisions = latest_revisions.withColumn(
        "valid_date", format_day(F.col("at_date"))
    )
    with store.next_release():
        affected_dates, _ = run_concurrently(
            store.spark,
            lambda: _add_valid_days(store, latest_revisions, days),
            lambda: add_points(store, latest_revisions.select(*PLACE).distinct()),
        )
        if not affected_dates:
            return
        dates = F.broadcast(
            create_small_dataframe(store.spark, DATES.columns, affected_dates)
        )
        updates = latest_revisions.join(dates, "valid_date").join(
            store.read(POINTS), list(PLACE)
        )
        existing = store.read(table, only={(date_id,) for date_id, _ in affected_dates})
        precedence = policy.order if policy.across_batches else None
        merged = upsert_latest_revisions(
            existing, updates, table.key, unless_outranked=precedence
        )
        store.replace_partitions(table, table.rebalanced(with_sized_shuffles(merged)))


def add_dates(
    store: Store, days: DataFrame, order_by: Sequence[str] | None = None
) -> None:
    """Insert distinct ``valid_date`` values missing from the store, assigning the next ids."""
    with scratch_scope(store.spark), store.next_release():
        _create_or_append(
            store,
            DATES,
            build_new_dimension_rows(store.read(DATES), days, "date_id", order_by),
        )


def add_points(
    store: Store, locations: DataFrame, order_by: Sequence[str] | None = None
) -> None:
    """Insert distinct locations missing from the store, assigning the next ids."""
    with scratch_scope(store.spark), store.next_release():
        retired_points = store.read(MERGED_POINTS) if store.has(MERGED_POINTS) else None
        _create_or_append(
            store,
            POINTS,
            build_new_dimension_rows(
                store.read(POINTS), locations, "point_id", order_by, retired_points
            ),
        )


def add_dates_by_arrival(store: Store, files: DataFrame) -> None:
    """Insert the dates from valid file names in arrival order, without reading file contents."""
    parsed_names = snapshots.with_target(files.filter(is_good_name(F.col("file_name"))))
    days = parsed_names.groupBy("valid_date").agg(
        F.min("download_id").alias("first_seen")
    )
    add_dates(store, days, ["first_seen", "valid_date"])


def add_points_by_arrival(store: Store, feed: DataFrame) -> None:
    """Insert the feed's locations in first-seen order, even from otherwise invalid rows."""
    first_seen = F.min(F.struct("snapshot_id", "pos")).alias("first_seen")
    rows_with_coords = feed.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    locations = (
        rows_with_coords.groupBy(*PLACE).agg(first_seen).select(*PLACE, "first_seen.*")
    )
    add_points(store, locations, ["snapshot_id", "pos"])


def count_dimension_inserts(
    valid_files: DataFrame,
    dates: DataFrame,
    points: DataFrame,
    point_occurrences: DataFrame | None = None,
) -> DataFrame:
    """Count the dimension rows each valid file would insert if files were ingested sequentially.

    A new date or point is attributed to the first file, by ``download_id``, that references it.
    ``point_occurrences`` can replace the files' features if it includes each point's first file.
    """

    def attribute_inserts(
        occurrences: DataFrame,
        dimension: DataFrame,
        join_keys: list[str],
        count_col: str,
    ) -> DataFrame:
        first_files = occurrences.groupBy(*join_keys).agg(
            _first_file().path.alias("path")
        )
        return first_files.join(dimension, join_keys, "left_anti").select(
            "path", F.lit(1).alias(count_col)
        )

    if point_occurrences is None:
        point_occurrences = valid_files.select(
            "path", "download_id", F.inline("features")
        )
    facts_written = F.size("features").alias("facts_written")
    file_metadata = F.struct("version", "download_id", "file_name", facts_written)
    count_cols = ("dates_added", "points_added")
    return (
        valid_files.select("path", file_metadata.alias("file"))
        .unionByName(
            attribute_inserts(valid_files, dates, ["valid_date"], count_cols[0]),
            allowMissingColumns=True,
        )
        .unionByName(
            attribute_inserts(point_occurrences, points, list(PLACE), count_cols[1]),
            allowMissingColumns=True,
        )
        .groupBy("path")
        .agg(
            F.max("file").alias("file"),
            *[F.count(name).alias(name) for name in count_cols],
        )
        .select("path", "file.*", *count_cols)
    )


def _first_file() -> Column:
    return F.min(F.struct("download_id", "path"))


def _create_or_append(store: Store, table: Table, new_rows: DataFrame) -> None:
    if not store.has(table) or not new_rows.isEmpty():
        store.append(table, new_rows)


def _add_valid_days(
    store: Store, latest_revisions: DataFrame, days: DataFrame | None
) -> list[tuple[int, str]]:
    """Insert the batch's new dates with ids in date order; return the date rows with revisions.

    The dates are already validated, so their cardinality is bounded and they are safe to collect
    here and broadcast later.
    """
    batch_dates = latest_revisions.select("valid_date", F.lit(True).alias("revised"))
    if days is not None:
        batch_dates = batch_dates.union(days.select("valid_date", F.lit(False)))
    rows = (
        batch_dates.unionByName(store.read(DATES), allowMissingColumns=True)
        .groupBy("valid_date")
        .agg(F.max("date_id").alias("date_id"), F.max("revised").alias("revised"))
        .collect()
    )
    id_by_date = {
        row.valid_date: row.date_id for row in rows if row.date_id is not None
    }
    new_dates = sorted(row.valid_date for row in rows if row.date_id is None)
    new_rows = list(enumerate(new_dates, max(id_by_date.values(), default=0) + 1))
    _create_or_append(
        store,
        DATES,
        create_small_dataframe(store.spark, DATES.columns, new_rows).coalesce(1),
    )
    id_by_date |= {day: date_id for date_id, day in new_rows}
    return [(id_by_date[row.valid_date], row.valid_date) for row in rows if row.revised]
