"""Validate input and quarantine the files and rows that cannot be ingested."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_lake.functions.measures import to_degrees
from forecast_lake.jobs.reports import write_report
from forecast_lake.operators.constraints import ConstraintError
from forecast_lake.schemas import FEED
from forecast_lake.scratch import materialize
from forecast_lake.sources.feed import with_reason
from forecast_lake.sources.parquet import with_sized_shuffles
from forecast_lake.sources.snapshots import get_rejected_files, validate_files


def require_valid_files(checked_files: DataFrame) -> None:
    """Raise if any file failed validation, for callers that fail fast instead of skipping it."""
    example = (
        get_rejected_files(checked_files)
        .select("run_id", "file_name", "reason")
        .first()
    )
    if example is not None:
        raise ConstraintError(f"the batch has bad files, such as {example.asDict()}")


def quarantine_files(
    files: DataFrame, folder: str, *, strict: bool = False
) -> DataFrame:
    """Write invalid snapshots, with their body and ``reason``, to ``{folder}/rejected_files``.

    With ``strict``, an invalid file raises before anything is written there.
    """
    checked_files = materialize(validate_files(files).drop("features"))
    if strict:
        require_valid_files(checked_files)
    return write_report(get_rejected_files(checked_files), folder, "rejected_files")


def split_feed(feed: DataFrame, output_path: str) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the feed, write it partitioned by validity, and return valid and rejected rows.

    Valid rows have an integer ``value``. Rejected rows keep the raw string and get a ``reason``.
    Both record their occurrence count in ``copies``. The feed is scanned and validated once.
    """
    is_valid = F.isnull("reason")
    checked_rows = (
        with_sized_shuffles(feed)
        .groupBy(*FEED)
        .agg(F.count("*").alias("copies"))
        .transform(with_reason)
        .withColumns(
            {
                "value": F.when(is_valid, to_degrees(F.col("value"))),
                "raw_value": F.when(~is_valid, F.col("value")),
                "verdict": F.when(is_valid, "usable").otherwise("rejected"),
            }
        )
    )
    checked_rows.write.partitionBy("verdict").parquet(output_path)
    stored = feed.sparkSession.read.schema(checked_rows.schema).parquet(output_path)
    rejected = stored.filter(F.col("verdict") == "rejected").withColumn(
        "value", F.col("raw_value")
    )
    return (
        stored.filter(F.col("verdict") == "usable").select(*FEED, "copies"),
        rejected.select(*FEED, "reason", "copies"),
    )
