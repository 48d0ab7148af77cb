"""Materialize intermediate tables for steps that shuffle about as much data as the corpus."""

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame

from forecast_lake.scratch import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_with_cleanup(
    df: DataFrame, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize ``df`` with optional temporary ``settings``, then delete its shuffle files.

    Spark otherwise keeps them until garbage collection, so disk usage accumulates across steps.
    """
    conf = df.sparkSession.conf
    overrides = {_SHUFFLE_CLEANUP_SETTING: "true", **(settings or {})}
    with ExitStack() as stack:
        for name, value in overrides.items():
            stack.callback(conf.set, name, conf.get(name))
            conf.set(name, value)
        return materialize(df)
