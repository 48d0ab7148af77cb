"""Queries on the staged feed: current forecasts, their history, and models of their revisions."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecast_lake.analytics import estimates, forecasts, revision_models
from forecast_lake.jobs.reports import write_report
from forecast_lake.plans.inputs import store_tables
from forecast_lake.scratch import materialize, create_scratch_folder
from forecast_lake.sources.feed import readings, usable_revisions
from forecast_lake.sources.tables import read_table

log = logging.getLogger(__name__)

HOLDOUT_START_DATE = date(2024, 8, 15)


def daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current forecast minimum and maximum for every day and mesh point."""
    return forecasts.get_current_forecast(usable_revisions(_read_feed(spark, data_dir)))


def forecast_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast as of noon the day before, for backtests without look-ahead bias."""
    return forecasts.get_forecast_as_of_lead(
        usable_revisions(_read_feed(spark, data_dir))
    )


def forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full version history of each forecast, which the store's upserts do not keep."""
    return forecasts.build_version_history(
        usable_revisions(_read_feed(spark, data_dir))
    )


def late_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forecasts where a late-arriving file would overwrite a newer issue with an older one."""
    return forecasts.find_stale_overwrites(
        usable_revisions(_read_feed(spark, data_dir))
    )


def revision_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how much early forecasts differ from the final one, by element and lead time."""
    return forecasts.summarize_revisions_by_lead(readings(_read_feed(spark, data_dir)))


def ingest_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts and updates that ingesting the feed would apply to the store."""
    revisions = usable_revisions(_read_feed(spark, data_dir))
    return forecasts.preview_ingest_changes(revisions, *store_tables(spark, data_dir))


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and worst-case delays from issue to arrival, per issue date."""
    return estimates.estimate_arrival_delays(_read_feed(spark, data_dir))


def forecast_bias_model(
    spark: SparkSession, data_dir: str, split_day: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict final values in the holdout set from their first issue, and report the MAE."""
    cells = revision_models.get_first_and_final_values(
        readings(_read_feed(spark, data_dir))
    )
    predictions = materialize(revision_models.predict_final_values(cells, split_day))
    _report_metrics(revision_models.compute_holdout_mae(predictions), "held_out_errors")
    return predictions


def large_revision_model(
    spark: SparkSession, data_dir: str, split_day: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict which first issues in the holdout set get large revisions, and report the ROC AUC."""
    cells = revision_models.get_first_and_final_values(
        readings(_read_feed(spark, data_dir))
    )
    predictions = materialize(revision_models.predict_large_revisions(cells, split_day))
    _report_metrics(revision_models.area_under_roc(predictions), "held_out_roc")
    return predictions


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_feed")


def _report_metrics(metrics: DataFrame, name: str) -> None:
    report = write_report(
        metrics, create_scratch_folder(metrics.sparkSession, "model"), name
    )
    log.info("%s: %s", name, report.first().asDict())
