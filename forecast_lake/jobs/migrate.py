"""Build the lake from archives or exported shards, and keep it in sync with the store."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from forecast_lake import schemas
from forecast_lake.functions.geometry import PLACE
from forecast_lake.jobs.export import read_exported_facts, read_exported_points
from forecast_lake.operators import shards
from forecast_lake.operators.constraints import ConstraintError, audit_key
from forecast_lake.operators.groups import get_first_per_key
from forecast_lake.operators.numbering import add_row_numbers
from forecast_lake.scratch import materialize, scratch_scope
from forecast_lake.session import run_concurrently, create_small_dataframe
from forecast_lake.sources.archives import Archives
from forecast_lake.sources.editions import get_current_edition
from forecast_lake.sources.lake import (
    FACT_COLUMNS,
    FACT_KEY,
    POINT_CONFLICTS,
    POINT_ID_MAP,
    POINTS,
    REJECTED_FACTS,
    TEMPERATURE,
    UNREADABLE_ARCHIVES,
    Lake,
    to_partitioned_layout,
)
from forecast_lake.sources.store import POINTS as STORE_POINTS
from forecast_lake.sources.store import Store

log = logging.getLogger(__name__)

Merge = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MigrationResult:
    """The migrated lake's key audit, and each point id's location in its top-priority archive."""

    audit: list[Row]
    preferred_places: DataFrame


def migrate_folder(
    archive_folder: str,
    lake: Lake,
    merge_fn: Merge = shards.merge_by_key,
    *,
    strict: bool = False,
    unpack_folder: str | None = None,
) -> MigrationResult:
    """Migrate all archives found recursively under a folder; see ``migrate_archives``."""
    edition_path = get_current_edition(lake.spark, archive_folder)
    archives = Archives.from_folder(
        lake.spark, edition_path, ["points", "facts"], unpack_folder
    )
    return migrate_archives(archives, lake, merge_fn, strict=strict)


def migrate_archives(
    archives: Archives,
    lake: Lake,
    merge_fn: Merge = shards.merge_by_key,
    *,
    strict: bool = False,
) -> MigrationResult:
    """Overwrite the lake with the merged points and facts of all readable archives.

    Each archive is unpacked once, with no intermediate JSON. The lake is audited before it is
    published, so an interruption or failed audit leaves the previous release active. With
    ``strict``, unreadable archives or ids that do not map one-to-one to locations also fail it.
    """
    points = materialize(archives.points())
    with lake.next_release():
        unreadable_count, conflict_count, _ = run_concurrently(
            lake.spark,
            lambda: lake.replace(UNREADABLE_ARCHIVES, archives.unreadable()),
            lambda: load_points(lake, points),
            lambda: load_temperature(lake, archives.facts(), merge_fn),
        )
        log.info(
            "%d archives are unreadable; see %s",
            unreadable_count,
            UNREADABLE_ARCHIVES.name,
        )
        if strict and (unreadable_count or conflict_count):
            raise ConstraintError(
                f"{unreadable_count} unreadable archives, {conflict_count} point conflicts"
            )
        audit = audit_stored_lake(lake).collect()
        log.info("audit: %s", audit)
        if any(
            row.table_name == TEMPERATURE.name and not row.keys_unique for row in audit
        ):
            raise ConstraintError(f"the migrated facts have repeated keys: {audit}")
    preferred_locations = get_first_per_key(points, ["point_id"], ["file_id", *PLACE])
    return MigrationResult(audit, preferred_locations.drop("file_id"))


def load_points(lake: Lake, shard_points: DataFrame) -> int:
    """Overwrite the lake's points with the union of shard points; record and count conflicts."""
    with lake.next_release():
        conflict_count, _ = run_concurrently(
            lake.spark,
            lambda: lake.replace(
                POINT_CONFLICTS, shards.find_point_conflicts(shard_points)
            ),
            lambda: lake.replace(
                POINTS, POINTS.in_key_ranges(shards.union_points(shard_points))
            ),
        )
    log.info(
        "%d ids and places are not one-to-one; see %s",
        conflict_count,
        POINT_CONFLICTS.name,
    )
    return conflict_count


def load_temperature(
    lake: Lake, shard_facts: DataFrame, merge_fn: Merge = shards.merge_by_key
) -> None:
    """Overwrite the lake's facts with shard facts, merged by an ``operators.shards`` strategy."""
    with lake.next_release():
        rejected_count, _ = run_concurrently(
            lake.spark,
            lambda: lake.replace(
                REJECTED_FACTS, shards.get_rejected_facts(shard_facts)
            ),
            lambda: lake.replace(
                TEMPERATURE, to_partitioned_layout(merge_fn(shard_facts))
            ),
        )
    log.info("%d facts were rejected; see %s", rejected_count, REJECTED_FACTS.name)


def load_exported_points(lake: Lake, folder: str) -> None:
    """Load points from an export folder's GeoJSON files, which have a ``point_id`` property."""
    load_points(lake, materialize(read_exported_points(lake.spark, folder)))


def load_exported_temperature(lake: Lake, folder: str) -> None:
    """Load facts from an export folder's JSON record arrays, parsing them only once."""
    load_temperature(lake, materialize(read_exported_facts(lake.spark, folder)))


def load_by_place(
    lake: Lake, shard_points: DataFrame, shard_facts: DataFrame
) -> DataFrame:
    """Rebuild the lake from shards with inconsistent point ids by joining on coordinates.

    Each location gets a new id, and ``point_id_map`` records each shard's old ids. Returns the
    merged facts with their coordinates and their source ``file_id`` and ``old_point_id``.
    """
    source_key = ["file_id", "old_point_id"]
    points = add_row_numbers(shard_points.select(*PLACE).distinct(), PLACE, "point_id")
    old_points = shard_points.withColumnRenamed("point_id", "old_point_id").distinct()
    with lake.next_release():
        lake.replace(POINT_ID_MAP, old_points.join(points, list(PLACE)))
        remapped_facts = shard_facts.withColumnRenamed("point_id", "old_point_id").join(
            lake.read(POINT_ID_MAP), source_key, "left"
        )
        rejected = shards.get_rejected_facts(remapped_facts).withColumn(
            "point_id", F.col("old_point_id")
        )
        merged = materialize(
            get_first_per_key(
                shards.get_valid_facts(remapped_facts),
                [*FACT_KEY, *PLACE],
                [*source_key, *schemas.MEASURES],
            )
        )
        run_concurrently(
            lake.spark,
            lambda: lake.replace(TEMPERATURE, to_partitioned_layout(merged)),
            lambda: lake.replace(POINTS, points),
            lambda: lake.replace(
                REJECTED_FACTS, rejected.replace("no_id", "no_place", "reason")
            ),
            lambda: lake.replace(
                POINT_CONFLICTS,
                create_small_dataframe(lake.spark, POINT_CONFLICTS.columns),
            ),
        )
    return merged


def audit_stored_lake(lake: Lake) -> DataFrame:
    """Return row counts and exact distinct key counts for the points and temperature tables."""
    return audit_key(lake.read(POINTS), ["point_id"], POINTS.name).unionByName(
        audit_key(lake.read(TEMPERATURE), FACT_KEY, TEMPERATURE.name)
    )


def sync_store(lake: Lake, store: Store, start_date: str = "") -> None:
    """Append the store's new points to the lake and sync its facts from ``start_date`` onward."""
    with scratch_scope(lake.spark), lake.next_release():
        lake.append_unseen(POINTS, store.read(STORE_POINTS))
        sync_facts(lake, store.dated_facts(start_date))


def sync_facts(lake: Lake, facts: DataFrame) -> DataFrame:
    """Upsert dated facts into the lake, replacing matched rows in full and deleting nothing.

    Only dates present on both sides are compared, and only changed partitions are written. Returns
    all facts in the updated lake, each with an ``action``: inserted, updated, unchanged or kept.
    """
    with lake.next_release():
        # Distinct dates have bounded cardinality, so they are safe to collect and broadcast.
        incoming_dates = {
            row.at_date for row in facts.select("at_date").distinct().collect()
        }
        overlapping_dates = incoming_dates & lake.days()
        new_dates = _broadcast_days(lake, incoming_dates - overlapping_dates)
        diff = materialize(
            _diff_facts(
                lake.read_on(overlapping_dates),
                facts.join(new_dates, "at_date", "left_anti"),
            )
        )
        changes = diff.filter(F.col("action").isin("inserted", "updated"))
        changed_dates = F.broadcast(changes.select("at_date").distinct())
        facts_to_rewrite = diff.join(changed_dates, "at_date", "left_semi").select(
            *FACT_COLUMNS
        )
        new_facts = facts.join(new_dates, "at_date", "left_semi").select(*FACT_COLUMNS)
        lake.replace_partitions(
            TEMPERATURE, to_partitioned_layout(facts_to_rewrite.unionByName(new_facts))
        )

    def read_facts(dates: set[date]) -> DataFrame:
        return lake.read_on(dates).select(*FACT_COLUMNS)

    return (
        read_facts(overlapping_dates)
        .join(diff.select(*FACT_KEY, "action"), list(FACT_KEY))
        .unionByName(
            read_facts(incoming_dates - overlapping_dates).withColumn(
                "action", F.lit("inserted")
            )
        )
        .unionByName(
            read_facts(lake.days() - incoming_dates).withColumn("action", F.lit("kept"))
        )
    )


def _diff_facts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    old, new = F.col("old"), F.col("new")
    measures = F.struct(*schemas.MEASURES)
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        existing.select(*FACT_KEY, measures.alias("old"))
        .join(incoming.select(*FACT_KEY, measures.alias("new")), list(FACT_KEY), "full")
        .select(*FACT_KEY, F.coalesce(new, old).alias("kept"), action.alias("action"))
        .select(*FACT_KEY, "kept.*", "action")
    )


def _broadcast_days(lake: Lake, days: set[date]) -> DataFrame:
    return F.broadcast(
        create_small_dataframe(
            lake.spark, {"at_date": "date"}, [(day,) for day in days]
        )
    )
