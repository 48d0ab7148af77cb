"""Data quality queries that detect and help repair invalid or missing data in the store."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from forecast_lake.analytics import mesh, series, summaries
from forecast_lake.jobs.twins import merge_duplicate_points
from forecast_lake.operators.constraints import count_violations, flag_orphans
from forecast_lake.plans.inputs import (
    read_store_facts,
    read_store_facts_and_points,
    store_tables,
    copy_store_with_orphans,
)
from forecast_lake.schemas import MEASURES
from forecast_lake.sources.store import (
    MERGED_FACTS,
    POINTS,
    TEMPERATURE,
    get_key_constraints,
    get_valid_dates,
)
from forecast_lake.sources.tables import read_table


def check_store_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate values for each of the store's keys."""
    constraints = get_key_constraints(*store_tables(spark, data_dir))
    return reduce(
        DataFrame.unionByName,
        [count_violations(*constraint) for constraint in constraints],
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored facts with no matching date or point."""
    dates, points, temperature = store_tables(spark, data_dir)
    orphans = flag_orphans(temperature, dates, points).filter(
        "missing_date OR missing_point"
    )
    return orphans.select("date_id", "point_id", "missing_date", "missing_point")


def mesh_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the store's mesh coverage for each calendar day, including days with no data."""
    valid_dates = get_valid_dates(read_table(spark, data_dir, "store_dates"))
    return summaries.compute_daily_coverage(
        *read_store_facts_and_points(spark, data_dir), valid_dates
    )


def point_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each point's date ranges with no temperature data, for planning backfills."""
    return series.find_coverage_gaps(read_store_facts(spark, data_dir))


def suspect_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent temperatures and single-day spikes."""
    return series.find_suspect_facts(read_store_facts(spark, data_dir))


def neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily maxima that are outliers relative to neighbouring points."""
    return mesh.find_spatial_outliers(*read_store_facts_and_points(spark, data_dir))


def nearest_stored_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each new or drifted location in the feed to the nearest stored point."""
    return mesh.match_unknown_places(
        read_table(spark, data_dir, "forecast_feed"),
        read_table(spark, data_dir, "store_points"),
    )


def twin_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicates caused by coordinate drift that split an earlier point's time series."""
    return mesh.find_near_duplicate_points(read_table(spark, data_dir, "store_points"))


def merge_twin_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's facts after merging near-duplicate points and their time series."""
    store = copy_store_with_orphans(spark, data_dir)
    merge_duplicate_points(store)
    return (
        store.read(TEMPERATURE)
        .join(store.read(MERGED_FACTS), list(TEMPERATURE.key), "left")
        .join(store.read(POINTS), "point_id", "left")
        .select("date_id", *POINTS.columns, *MEASURES, "source_facts")
        .fillna(1, "source_facts")
    )


def interpolate_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each point's missing days from the surrounding days."""
    return series.interpolate_gaps(read_store_facts(spark, data_dir))


def fill_mesh_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each day's missing maxima from neighbouring points."""
    return mesh.impute_missing_maxima(*read_store_facts_and_points(spark, data_dir))
