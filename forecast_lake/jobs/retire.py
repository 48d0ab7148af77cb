"""Retire redundant archives that contribute no data to the lake."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.analytics.shards import count_shard_contributions
from forecast_lake.operators import shards
from forecast_lake.operators.constraints import ConstraintError
from forecast_lake.scratch import materialize
from forecast_lake.sources.archives import Archives
from forecast_lake.sources.editions import get_current_edition
from forecast_lake.sources.files import move_files

log = logging.getLogger(__name__)


def retire_archives(
    spark: SparkSession,
    folder: str,
    retired_folder: str,
    unpack_folder: str | None = None,
) -> DataFrame:
    """Move archives that contribute no facts or points to ``retired_folder``.

    Before moving anything, verifies that the remaining archives yield the same facts and points.
    Returns each archive's ``file_path``, ``facts_kept``, ``points_kept`` and ``action``: ``kept``,
    ``retired`` or ``unreadable``. Unreadable archives stay in place and have null counts.
    """
    folder = get_current_edition(spark, folder)
    archives = Archives.from_folder(spark, folder, ["points", "facts"], unpack_folder)
    facts = materialize(archives.facts())
    points = materialize(archives.points())
    contributions = materialize(
        count_shard_contributions(archives.readable(), points, facts)
    )

    retained_ids = contributions.filter(~F.col("can_retire")).select("file_id")
    for merge_fn, df in ((shards.merge_by_key, facts), (shards.union_points, points)):
        _require_equal_tables(
            merge_fn(df), merge_fn(df.join(retained_ids, "file_id", "left_semi"))
        )

    paths_to_retire = contributions.filter("can_retire").select(
        F.col("file_path").alias("path")
    )
    log.info(
        "%d archives were retired", move_files(paths_to_retire, folder, retired_folder)
    )
    action = F.when(F.col("can_retire"), "retired").otherwise("kept").alias("action")
    unreadable = archives.unreadable().select(
        "file_path", F.lit("unreadable").alias("action")
    )
    report = contributions.select(
        "file_path", action, F.col("kept").alias("facts_kept"), "points_kept"
    )
    return report.unionByName(unreadable, allowMissingColumns=True)


def _require_equal_tables(before: DataFrame, after: DataFrame) -> None:
    """Raise if the two DataFrames differ. Assumes neither contains duplicate rows."""
    mismatch = (
        before.unionByName(after)
        .groupBy(*before.columns)
        .count()
        .filter("count != 2")
        .first()
    )
    if mismatch is not None:
        raise ConstraintError(
            f"retiring the archives would change the lake at {mismatch}"
        )
