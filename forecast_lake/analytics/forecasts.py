"""Reports on forecasts and their revision history. Inputs are revisions; see ``sources.feed``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecast_lake.functions.geometry import PLACE
from forecast_lake.functions.measures import MEASURE_OF_ELEMENT
from forecast_lake.functions.times import hours_between, format_time_number, to_time
from forecast_lake.operators.numbering import add_row_numbers
from forecast_lake.operators.revisions import (
    ORDER_BY_ARRIVAL,
    ORDER_BY_ISSUE,
    CELL_KEY,
    DATE_LOCATION_KEY,
    build_latest_revision_aggs,
    get_latest_revisions,
)
from forecast_lake.schemas import MEASURES
from forecast_lake.scratch import materialize
from forecast_lake.sources.parquet import with_compact_shuffles, with_sized_shuffles
from forecast_lake.sources.store import get_valid_dates


def get_current_forecast(revisions: DataFrame) -> DataFrame:
    """Return the latest issued minimum and maximum per date and location, with dense point ids."""
    latest = get_latest_revisions(with_sized_shuffles(revisions), ORDER_BY_ISSUE)
    forecast = materialize(latest.select(*DATE_LOCATION_KEY, *_measure_values()))
    points = add_row_numbers(forecast.select(*PLACE).distinct(), PLACE, "point_id")
    return forecast.join(points, list(PLACE)).select(
        "at_date", "point_id", *PLACE, *MEASURES
    )


def get_forecast_as_of_lead(revisions: DataFrame, lead_hours: int = 12) -> DataFrame:
    """Return each day's forecast from files fetched at least ``lead_hours`` before that day."""
    midnight = F.col("at_date").cast("timestamp_ntz")
    cutoff = midnight - F.make_dt_interval(hours=F.lit(lead_hours))
    available = with_sized_shuffles(revisions).filter(F.col("fetched_at") <= cutoff)
    latest = get_latest_revisions(available, ORDER_BY_ISSUE)
    return latest.select(
        *DATE_LOCATION_KEY,
        *_measure_values(),
        format_time_number(F.col("min_temp.basetime")).alias("min_basetime"),
        format_time_number(F.col("max_temp.basetime")).alias("max_basetime"),
    )


def build_version_history(revisions: DataFrame) -> DataFrame:
    """Build each cell's SCD Type 2 history: one row per value change, with its issue time range."""
    by_issue = Window.partitionBy(*DATE_LOCATION_KEY).orderBy("basetime")
    earlier_issues = by_issue.rowsBetween(Window.unboundedPreceding, -1)

    def get_version_start(measure: str) -> Column:
        def has_changed(name: str) -> Column:
            previous = F.last(name, ignorenulls=True).over(earlier_issues)
            return F.isnotnull(name) & ~F.col(name).eqNullSafe(previous)

        return F.when(
            has_changed(measure) | has_changed(f"{measure}_blank"), F.col("basetime")
        )

    def build_version_columns(measure: str) -> list[Column]:
        return [
            F.count(f"{measure}_start").over(by_issue).cast("int").alias("version"),
            F.col(measure).alias("value"),
            F.col(f"{measure}_start").alias("start"),
            F.expr(f"lead({measure}_start) IGNORE NULLS")
            .over(by_issue)
            .alias("next_start"),
        ]

    # An explicit null value counts as a version. The flag is null if the issue omits the measure.
    blank_flags = [
        F.when(F.isnotnull(f"{name}_validtime"), F.isnull(name)).alias(f"{name}_blank")
        for name in MEASURES
    ]
    issues = (
        _deduplicate_issues(with_compact_shuffles(revisions))
        .select("basetime", *blank_flags, *DATE_LOCATION_KEY, *MEASURES)
        .withColumns({f"{name}_start": get_version_start(name) for name in MEASURES})
    )
    versions = _unpivot_elements(issues, build_version_columns).filter(
        F.isnotnull("start")
    )
    return versions.select(
        *CELL_KEY,
        "version",
        "value",
        format_time_number(F.col("start")).alias("from_basetime"),
        format_time_number(F.col("next_start")).alias("to_basetime"),
    )


def find_stale_overwrites(revisions: DataFrame) -> DataFrame:
    """Find cells where the last file to arrive has an older issue time than an earlier arrival."""
    per_cell = with_sized_shuffles(revisions).groupBy(*CELL_KEY)
    cells = per_cell.agg(
        F.max(F.struct(*ORDER_BY_ARRIVAL, "basetime", "value")).alias("kept"),
        F.max(F.struct(*ORDER_BY_ISSUE, "value")).alias("newest"),
    )
    last_arrival = F.col("kept")
    latest_issue = F.col("newest")
    return cells.filter(last_arrival.basetime < latest_issue.basetime).select(
        *CELL_KEY,
        format_time_number(last_arrival.basetime).alias("kept_basetime"),
        last_arrival.value.alias("kept_value"),
        format_time_number(latest_issue.basetime).alias("newest_basetime"),
        latest_issue.value.alias("newest_value"),
        (~last_arrival.value.eqNullSafe(latest_issue.value)).alias("differs"),
    )


def summarize_revisions_by_lead(readings: DataFrame) -> DataFrame:
    """Summarize how earlier issues differ from a cell's final value, by element and lead time."""
    newest_first = Window.partitionBy(*DATE_LOCATION_KEY).orderBy(F.desc("basetime"))
    later_issues = newest_first.rowsBetween(Window.unboundedPreceding, -1)

    def build_revision_columns(measure: str) -> list[Column]:
        final_value = F.first(measure, ignorenulls=True).over(later_issues)
        return [
            F.col(f"{measure}_validtime").alias("validtime"),
            (final_value.cast("double") - F.col(measure)).alias("revision"),
        ]

    issues = _deduplicate_issues(with_compact_shuffles(readings))
    revision = F.col("revision")
    superseded = _unpivot_elements(issues, build_revision_columns).filter(
        revision.isNotNull()
    )
    lead_hours = hours_between(to_time(F.col("basetime")), to_time(F.col("validtime")))
    return superseded.groupBy("element", lead_hours.alias("lead_hours")).agg(
        F.count("*").alias("forecast_count"),
        F.avg(revision).alias("mean_revision"),
        F.avg(F.abs(revision)).alias("mean_abs_revision"),
        F.sqrt(F.avg(revision * revision)).alias("rms_revision"),
    )


def preview_ingest_changes(
    revisions: DataFrame, dates: DataFrame, points: DataFrame, temperature: DataFrame
) -> DataFrame:
    """Dry-run an arrival-order ingest, returning inserts and updates with old and new values."""
    latest = materialize(
        get_latest_revisions(with_sized_shuffles(revisions), ORDER_BY_ARRIVAL)
    )
    # Revisions have valid calendar dates, which bounds the broadcast size. Stored facts for all
    # other dates are filtered out during the scan.
    affected_dates = get_valid_dates(dates).join(
        latest.select("at_date").distinct(), "at_date", "left_semi"
    )
    stored = (
        temperature.join(F.broadcast(affected_dates), "date_id")
        .join(points, "point_id")
        .select(*DATE_LOCATION_KEY, F.struct(*MEASURES).alias("old"))
    )
    old, new = F.col("old"), F.col("new")
    merged_measures = [
        F.when(F.isnull(name), old[name]).otherwise(F.col(name).value).alias(name)
        for name in MEASURES
    ]
    return (
        latest.join(stored, list(DATE_LOCATION_KEY), "left")
        .withColumn("new", F.struct(*merged_measures))
        .filter(~old.eqNullSafe(new))
        .select(
            *DATE_LOCATION_KEY,
            F.when(old.isNull(), "insert").otherwise("update").alias("action"),
            old.min_temp.alias("old_min"),
            old.max_temp.alias("old_max"),
            new.min_temp.alias("new_min"),
            new.max_temp.alias("new_max"),
        )
    )


def _deduplicate_issues(revisions: DataFrame) -> DataFrame:
    """Deduplicate repeated and refetched revisions to one row per issue, date and location.

    Each measure has a ``{measure}_validtime`` column, which is null if the issue omits it.
    """
    latest_aggs = build_latest_revision_aggs(("validtime", "arrival_id", "pos"))
    # The aggregate sorts by its grouping key. With basetime first, consecutive rows share their
    # timestamps and compress far better in this shuffle and the next.
    issues = revisions.groupBy("basetime", *DATE_LOCATION_KEY).agg(*latest_aggs)
    valid_times = [
        F.col(name).validtime.alias(f"{name}_validtime") for name in MEASURES
    ]
    return issues.select(
        "basetime", *valid_times, *DATE_LOCATION_KEY, *_measure_values()
    )


def _unpivot_elements(
    issues: DataFrame, build_columns: Callable[[str], list[Column]]
) -> DataFrame:
    """Unpivot issues to one row per element, with the columns from ``build_columns(measure)``."""
    key = ["basetime", *DATE_LOCATION_KEY]
    elements = {
        element: F.struct(*build_columns(measure))
        for element, measure in MEASURE_OF_ELEMENT.items()
    }
    unpivoted = issues.withColumns(elements).unpivot(
        key, list(elements), "element", "own"
    )
    return unpivoted.select(*key, "element", "own.*")


def _measure_values() -> list[Column]:
    return [F.col(name).value.alias(name) for name in MEASURES]
