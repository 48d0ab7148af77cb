"""Input readers and setup helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from forecast_lake.jobs.upkeep import import_store
from forecast_lake.scratch import materialize, create_scratch_folder
from forecast_lake.sources import snapshots
from forecast_lake.sources.lake import Lake
from forecast_lake.sources.store import STAR_TABLES, Store, dated_facts
from forecast_lake.sources.tables import read_documents, read_table


def store_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the store's dates, points and temperature tables."""
    return (
        read_table(spark, data_dir, "store_dates"),
        read_table(spark, data_dir, "store_points"),
        read_table(spark, data_dir, "store_temperature"),
    )


def read_store_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store's facts that have a valid date, including those with an unknown point."""
    return dated_facts(
        read_table(spark, data_dir, "store_temperature"),
        read_table(spark, data_dir, "store_dates"),
    )


def read_store_facts_and_points(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the store's facts that have a valid date, and its points table."""
    return read_store_facts(spark, data_dir), read_table(
        spark, data_dir, "store_points"
    )


def read_shard_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the shards' points and facts."""
    return (
        read_table(spark, data_dir, "shard_points"),
        read_table(spark, data_dir, "shard_temperature"),
    )


def read_valid_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloaded snapshots that pass validation, materialized to avoid reparsing."""
    files = snapshots.with_landing_metadata(
        read_documents(spark, data_dir, "snapshot_files")
    )
    return snapshots.get_valid_files(materialize(snapshots.validate_files(files)))


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in the scratch folder."""
    return Store(spark, create_scratch_folder(spark, "store"))


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the scratch folder."""
    return Lake(spark, create_scratch_folder(spark, "lake"))


def copy_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a working copy of the store, skipping key checks as keys are known to be unique."""
    store = create_empty_store(spark)
    import_store(store, *store_tables(spark, data_dir), check_keys=False)
    return store


def copy_store_with_orphans(spark: SparkSession, data_dir: str) -> Store:
    """Create a working copy of the store, keeping facts with no matching date or point."""
    store = create_empty_store(spark)
    with store.next_release():
        for table, df in zip(STAR_TABLES, store_tables(spark, data_dir), strict=True):
            store.replace(table, table.rebalanced(df))
    return store
