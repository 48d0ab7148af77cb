"""Queries that summarise and map the stored temperatures."""

from pyspark.sql import DataFrame, SparkSession

from forecast_lake.analytics import (
    climate,
    estimates,
    isotherms,
    mesh,
    series,
    summaries,
)
from forecast_lake.jobs.export import export_daily_maps, read_daily_maps
from forecast_lake.jobs.reports import write_report
from forecast_lake.plans.inputs import read_store_facts, read_store_facts_and_points
from forecast_lake.scratch import create_scratch_folder
from forecast_lake.sources.tables import read_table


def monthly_point_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's monthly extremes, means, frost days and hot days."""
    return summaries.summarize_monthly_by_point(read_store_facts(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly quantiles of each measure across the whole mesh."""
    return estimates.estimate_monthly_quantiles(read_store_facts(spark, data_dir))


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest and ten coldest points for each day."""
    return summaries.find_daily_extremes(*read_store_facts_and_points(spark, data_dir))


def coarse_grid_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily temperatures to a half-degree grid for overview maps."""
    return summaries.aggregate_to_grid(*read_store_facts_and_points(spark, data_dir))


def trailing_week_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily maximum with the same point's mean over the previous seven days."""
    return series.compute_trailing_anomaly(read_store_facts(spark, data_dir))


def hot_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive hot days for each point."""
    return series.find_heat_spells(read_store_facts(spark, data_dir))


def hot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected regions of hot points for each day."""
    return mesh.find_hot_regions(*read_store_facts_and_points(spark, data_dir))


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date heating and cooling degree days for each point."""
    return series.accumulate_degree_days(read_store_facts(spark, data_dir))


def seasonal_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an annual curve to each point's daily maxima."""
    return climate.fit_seasonal_curves(read_store_facts(spark, data_dir))


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the points into five zones with similar temperatures."""
    return climate.cluster_temperature_zones(read_store_facts(spark, data_dir))


def isotherm_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build GeoJSON polygons of daily maxima in five-degree bands; report out-of-bounds points."""
    facts, points = read_store_facts_and_points(spark, data_dir)
    write_report(
        isotherms.find_out_of_bounds_points(points),
        create_scratch_folder(spark, "isotherms"),
        "off_globe_points",
    )
    return isotherms.build_band_polygons(facts, points)


def temperatures_at_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily temperatures at the feed's locations from nearby stored points."""
    sites = read_table(spark, data_dir, "forecast_feed")
    return mesh.interpolate_at_sites(
        sites, *read_store_facts_and_points(spark, data_dir)
    )


def export_daily_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as GeoJSON maps, one folder per day, and read them back."""
    output_dir = create_scratch_folder(spark, "maps")
    export_daily_maps(*read_store_facts_and_points(spark, data_dir), output_dir)
    return read_daily_maps(spark, output_dir)
