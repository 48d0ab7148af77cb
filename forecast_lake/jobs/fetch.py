"""Execute a download plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_lake.functions.names import manifest_url
from forecast_lake.sources.downloads import NOT_FOUND
from forecast_lake.sources.files import write_files
from forecast_lake.sources.manifests import (
    build_download_plan,
    find_unreadable_manifests,
)
from forecast_lake.sources.service import Service
from forecast_lake.sources.snapshots import with_landing_path


def fetch_current(service: Service, landing_folder: str) -> DataFrame:
    """Poll each area's manifest and download the files it lists, without accessing any store.

    Returns the download results from ``land_targets``, plus a row with status ``no_manifest`` for
    each area whose poll failed.
    """
    manifests = service.poll()
    failed_polls = find_unreadable_manifests(manifests).select(
        "run_id",
        F.lit("no_manifest").alias("status"),
        manifest_url(F.col("root_url")).alias("url"),
        F.coalesce("error", "reason").alias("error"),
    )
    download_results = land_targets(
        service, build_download_plan(manifests), landing_folder
    )
    return download_results.unionByName(failed_polls, allowMissingColumns=True)


def land_targets(service: Service, plan: DataFrame, landing_folder: str) -> DataFrame:
    """Download each planned file to ``{run_id}/{file_name}`` and return one result row per file.

    ``status`` is ``landed``, ``empty``, ``missing``, or ``failed`` with an ``error``. Only
    ``landed`` files are written and have a ``byte_count`` and ``sha256``. Content is not validated.
    """
    status = (
        F.when(F.col("error") == NOT_FOUND, "missing")
        .when(F.col("error").isNotNull(), "failed")
        .when(F.length("content") == 0, "empty")
        .otherwise("landed")
    )
    payload = F.when(F.length("content") > 0, F.col("content"))
    responses = with_landing_path(service.fetch(plan)).select(
        "run_id",
        "file_name",
        status.alias("status"),
        F.length(payload).cast("bigint").alias("byte_count"),
        F.sha2(payload, 256).alias("sha256"),
        "url",
        "error",
        "path",
        payload.alias("content"),
    )
    return write_files(responses, landing_folder)
