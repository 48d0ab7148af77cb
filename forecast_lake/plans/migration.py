"""Queries on archives, exported shards and the lake built by merging them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.analytics import estimates, summaries
from forecast_lake.analytics import shards as audits
from forecast_lake.functions.geometry import PLACE, point_wkt
from forecast_lake.functions.times import to_day
from forecast_lake.jobs import export, migrate
from forecast_lake.jobs.publish import publish_archives
from forecast_lake.operators import shards
from forecast_lake.plans.inputs import (
    create_empty_lake,
    read_shard_tables,
    copy_store,
    read_store_facts,
)
from forecast_lake.schemas import MEASURES, POINTS
from forecast_lake.scratch import materialize, create_scratch_folder
from forecast_lake.sources.archives import Archives
from forecast_lake.sources.editions import get_current_edition
from forecast_lake.sources.tables import read_documents, read_table


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List whether each archive file is readable, with its size, row counts and date range."""
    return _load_archives(spark, data_dir, "dates").inventory()


def archive_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts and points each archive adds to the lake, and flag if it can be retired."""
    archives = _load_archives(spark, data_dir, "points", "facts")
    return audits.count_shard_contributions(
        archives.readable(), archives.points(), archives.facts()
    )


def export_archive_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every readable archive's facts as JSON records, and read them back."""
    output_dir = create_scratch_folder(spark, "export")
    export.export_shards(
        _load_archives(spark, data_dir, "facts"), output_dir, ["facts"]
    )
    return export.read_exported_facts(spark, output_dir)


def export_archive_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every readable archive's points as GeoJSON, and read them back."""
    output_dir = create_scratch_folder(spark, "export")
    export.export_shards(
        _load_archives(spark, data_dir, "points"), output_dir, ["points"]
    )
    return export.read_exported_points(spark, output_dir)


def publish_store_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the store as monthly archives, and read each fact back from its own archive."""
    output_dir = create_scratch_folder(spark, "archives")
    publish_archives(copy_store(spark, data_dir), output_dir)
    archives = Archives.from_folder(
        spark, get_current_edition(spark, output_dir), ["points", "facts"]
    )
    facts = archives.located_facts().withColumn("at_date", to_day(F.col("at_date")))
    return facts.select(
        "at_date", "point_id", "date_id", *PLACE, *MEASURES, "file_path"
    )


def migrate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all readable archives into a lake, and read its facts back with their locations."""
    lake = create_empty_lake(spark)
    migration = migrate.migrate_archives(
        _load_archives(spark, data_dir, "points", "facts"), lake
    )
    facts_with_locations = lake.read_days().join(
        migration.preferred_places, "point_id", "left"
    )
    return facts_with_locations.select("at_date", *POINTS, *MEASURES)


def first_row_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the shards by date alone, keeping a single row per date."""
    return shards.merge_to_single_rows(_read_shard_facts(spark, data_dir))


def first_shard_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the shards so that all rows for a date come from a single shard."""
    return shards.merge_by_whole_days(_read_shard_facts(spark, data_dir))


def merge_shards_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the shards on date and location, assigning new point ids."""
    return migrate.load_by_place(
        create_empty_lake(spark), *read_shard_tables(spark, data_dir)
    )


def migration_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows that the merged lake would contain."""
    return audits.preview_merge(_read_shard_facts(spark, data_dir))


def migration_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the points lost per day by the whole-day and single-row merge strategies."""
    return audits.compute_merge_losses(_read_shard_facts(spark, data_dir))


def approx_lake_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct fact and point counts per shard and overall, to size a migration."""
    return estimates.estimate_shard_sizes(_read_shard_facts(spark, data_dir))


def audit_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts with exact distinct key counts, before and after the merge."""
    return audits.audit_merge(*read_shard_tables(spark, data_dir))


def check_shard_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each shard's not-null, date, uniqueness and foreign key constraint violations."""
    return audits.count_constraint_violations(*read_shard_tables(spark, data_dir))


def repeated_dates(
    spark: SparkSession, data_dir: str, probe: int | None = None
) -> DataFrame:
    """Return dates with multiple rows and the number of shards containing each.

    If ``probe`` is set, return at most that many dates, chosen arbitrarily.
    """
    return audits.find_duplicate_dates(_read_shard_facts(spark, data_dir), probe)


def shard_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature conflicts between the preferred shard and the next one."""
    return audits.find_shard_conflicts(_read_shard_facts(spark, data_dir))


def shard_point_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find point ids and locations that conflict across shards."""
    return shards.find_point_conflicts(_read_shard_points(spark, data_dir))


def point_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the point ids linked by shard conflicts, so each group can be repaired as a unit."""
    return audits.group_linked_point_ids(_read_shard_points(spark, data_dir))


def points_as_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's points with their geometry as well-known text (WKT)."""
    wkt = point_wkt(F.col("lon"), F.col("lat")).alias("wkt")
    return shards.union_points(_read_shard_points(spark, data_dir)).select(
        "point_id", wkt
    )


def lake_calendar_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the merged lake by day, month and year, with a grand total."""
    return summaries.compute_calendar_totals(
        materialize(shards.merge_by_key(_read_shard_facts(spark, data_dir)))
    )


def read_lake_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 12, 28),
    last_day: date = date(2024, 1, 8),
) -> DataFrame:
    """Write the merged lake and read back a date range without scanning other dates."""
    lake = create_empty_lake(spark)
    migrate.load_temperature(lake, _read_shard_facts(spark, data_dir))
    return lake.read_days(first_day, last_day)


def sync_store_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the store's facts into the merged lake and return each lake row with its change type."""
    lake = create_empty_lake(spark)
    migrate.load_temperature(lake, _read_shard_facts(spark, data_dir))
    return migrate.sync_facts(lake, read_store_facts(spark, data_dir))


def _load_archives(spark: SparkSession, data_dir: str, *parts: str) -> Archives:
    return Archives.from_table(read_documents(spark, data_dir, "archive_files"), parts)


def _read_shard_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shard_temperature")


def _read_shard_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shard_points")
