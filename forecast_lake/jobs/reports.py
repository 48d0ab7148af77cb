"""Side outputs that tell an operator what a job skipped or found."""

import logging
import time

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from forecast_lake.sources.parquet import read_parquet, build_parquet_writer

log = logging.getLogger(__name__)


def write_report(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a report as a new ``{folder}/{name}`` partition, log its row count and read it back."""
    output_path = f"{folder}/{name}/reported_at={time.time_ns()}"
    observation = Observation()
    build_parquet_writer(df.observe(observation, F.count("*").alias("rows"))).parquet(
        output_path
    )
    log.info("%s: %d rows in %s", name, observation.get["rows"], output_path)
    return read_parquet(df.sparkSession, df.schema, output_path)
