"""Validate and parse the staged feed, which has one raw row per feature of a downloaded file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.functions.measures import ELEMENTS, is_whole_number, to_degrees
from forecast_lake.functions.text import is_blank
from forecast_lake.functions.times import (
    extract_day,
    is_valid_time_number,
    parse_time_number,
    to_time,
)
from forecast_lake.operators.revisions import REVISION_COLUMNS, ArrivalClock
from forecast_lake.schemas import FEED


def usable_revisions(feed: DataFrame) -> DataFrame:
    """Return the rows that pass validation as revisions. A blank value is a revision to null."""
    df = _with_numeric_times(feed, "basetime", "validtime")
    for condition in _build_validation_checks().values():
        df = df.filter(condition)
    return _to_revisions(df)


def readings(feed: DataFrame) -> DataFrame:
    """Return the valid revisions that have a temperature value."""
    return usable_revisions(feed.filter(F.col("value") != ""))


def with_reason(feed: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation check that a row fails, or null if it is valid."""
    return _with_numeric_times(feed, "basetime", "validtime").select(
        *feed.columns, _get_rejection_reason()
    )


def checked_revisions(feed: DataFrame) -> DataFrame:
    """Convert all rows to revisions, preserving invalid input rows in the ``rejected`` struct."""
    rejected = F.when(F.isnotnull("reason"), F.struct(*FEED, "reason"))
    validated = _with_numeric_times(feed, "basetime", "validtime").select(
        "*", _get_rejection_reason()
    )
    return _to_revisions(validated.withColumn("rejected", rejected), "rejected")


def with_issue_time(feed: DataFrame) -> DataFrame:
    """Add ``issued_at``: the ``basetime`` as a timestamp, or null if it is not a valid time."""
    issued_at = to_time(F.col("basetime_number")).alias("issued_at")
    return _with_numeric_times(feed, "basetime").select(*feed.columns, issued_at)


def _build_validation_checks() -> dict[str, Column]:
    """Return the conditions a valid row must meet, in order, keyed by rejection reason."""
    return {
        "bad_time": F.isnotnull("basetime_number") & F.isnotnull("validtime_number"),
        "unknown_element": F.col("element").isin(*ELEMENTS),
        "no_place": F.isnotnull("lon") & F.isnotnull("lat"),
        "bad_value": is_blank(F.col("value")) | is_whole_number(F.col("value")),
    }


def _get_rejection_reason() -> Column:
    failures = [
        F.when(~condition.eqNullSafe(True), reason)
        for reason, condition in _build_validation_checks().items()
    ]
    return F.coalesce(*failures).alias("reason")


def _with_numeric_times(feed: DataFrame, *time_columns: str) -> DataFrame:
    """Add ``{column}_number`` for each time column, or null if the time is invalid.

    Spark would push a later filter below a plain projection and re-parse the string for each
    comparison in the calendar check. The single-row generator blocks this predicate pushdown.
    """
    parsed_times = {
        f"{name}_number": parse_time_number(F.col(name)) for name in time_columns
    }
    valid_times = [
        F.when(is_valid_time_number(F.col(name)), F.col(name)).alias(name)
        for name in parsed_times
    ]
    return feed.withColumns(parsed_times).select(
        *feed.columns, F.inline(F.array(F.struct(*valid_times)))
    )


def _to_revisions(df: DataFrame, *extra_columns: str) -> DataFrame:
    typed_columns = {
        "at_date": extract_day(F.col("validtime_number")),
        "value": to_degrees(F.col("value")),
        "basetime": F.col("basetime_number"),
        "validtime": F.col("validtime_number"),
        "arrival_id": F.col("snapshot_id"),
        "clock": ArrivalClock.STAGED_FEED.column,
    }
    return df.withColumns(typed_columns).select(*REVISION_COLUMNS, *extra_columns)
