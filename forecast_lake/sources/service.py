"""Forecast service clients, either live or replayed from recorded tables."""

import time
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_lake.functions.names import manifest_url
from forecast_lake.operators.numbering import add_row_numbers
from forecast_lake.operators.revisions import ArrivalClock
from forecast_lake.sources.downloads import NOT_FOUND, DownloadLimits, download
from forecast_lake.sources.manifests import materialize_parsed_manifests


class Service(Protocol):
    """The source of a scrape's manifests and files. ``clock`` identifies its run id sequence."""

    clock: ClassVar[ArrivalClock]

    def poll(self) -> DataFrame:
        """Return one row per run with its poll ``error``. See ``materialize_parsed_manifests``."""

    def fetch(self, plan_df: DataFrame) -> DataFrame:
        """Return the download plan with each target's binary ``content`` or ``error``."""


@dataclass(frozen=True)
class LiveService:
    """Client for the live service or a ``file://`` mirror. ``areas`` lists each ``root_url``."""

    areas: DataFrame
    limits: DownloadLimits = field(default_factory=DownloadLimits)
    clock: ClassVar[ArrivalClock] = ArrivalClock.LIVE_RUNS

    def poll(self) -> DataFrame:
        """Poll each area once. Run ids start at the current time, so later polls get higher ids."""
        root_urls_df = self.areas.select("root_url").distinct()
        runs_df = add_row_numbers(
            root_urls_df, ["root_url"], "run_id", start=time.time_ns()
        )
        responses_df = download(
            runs_df.withColumn("url", manifest_url(F.col("root_url"))), self.limits
        )
        now = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
        body = F.col("content").cast("string")
        return materialize_parsed_manifests(
            responses_df.select(
                "run_id",
                now.alias("fetched_at"),
                "root_url",
                body.alias("body"),
                "error",
            )
        )

    def fetch(self, plan_df: DataFrame) -> DataFrame:
        return download(plan_df, self.limits)


@dataclass(frozen=True)
class RecordedService:
    """Client that replays recorded polls and downloads without network access.

    A target's response is the ``body`` of the ``files`` row with the same run id and file name.
    """

    manifests: DataFrame
    files: DataFrame
    clock: ClassVar[ArrivalClock] = ArrivalClock.RECORDED_RUNS

    def poll(self) -> DataFrame:
        return materialize_parsed_manifests(
            self.manifests.withColumn("error", F.lit(None).cast("string"))
        )

    def fetch(self, plan_df: DataFrame) -> DataFrame:
        content = F.coalesce("body", F.lit("")).cast("binary")
        responses_df = self.files.select(
            "run_id", "file_name", content.alias("content")
        )
        # Force a sort-merge join: bodies compress so well that Spark would broadcast them.
        return plan_df.join(
            responses_df.hint("merge"), ["run_id", "file_name"], "left"
        ).withColumn("error", F.when(F.isnull("content"), NOT_FOUND))
