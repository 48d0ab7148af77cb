"""Scraper monitoring: reconciliation, target changes, duplicates, freshness and completeness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_lake.functions.names import TARGET, parse_snapshot_name
from forecast_lake.functions.text import is_blank
from forecast_lake.functions.times import hours_between, is_valid_time, to_time
from forecast_lake.operators.numbering import with_lag
from forecast_lake.scratch import materialize
from forecast_lake.sources.manifests import explode_targets, with_targets


def reconcile(manifests: DataFrame, files: DataFrame) -> DataFrame:
    """Count each run's planned, received, failed, missing and unplanned files."""
    join_keys = ["run_id", "file_name"]
    planned = explode_targets(manifests).select(
        *join_keys, F.lit(True).alias("is_planned")
    )
    landed = files.select(*join_keys, is_blank(F.col("body")).alias("is_empty"))
    is_planned = F.col("is_planned")
    is_empty = F.col("is_empty")
    return (
        planned.join(landed, join_keys, "full")
        .unionByName(manifests.select("run_id"), allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            F.count_if(is_planned).alias("planned"),
            F.count_if(is_planned & ~is_empty).alias("received"),
            F.count_if(is_planned & is_empty).alias("failed"),
            F.count_if(is_planned & is_empty.isNull()).alias("missing"),
            F.count_if(is_planned.isNull() & is_empty.isNotNull()).alias("unplanned"),
        )
    )


def find_target_changes(manifests: DataFrame) -> DataFrame:
    """Find the targets each poll added or withdrew since its area's previous parseable poll."""
    parsed = with_targets(manifests).select("run_id", "root_url", "targets")
    polls = materialize(parsed).filter(F.isnotnull("targets"))
    run_pairs = with_lag(polls.drop("targets"), "root_url", "run_id", "previous_run_id")
    previous = polls.select(
        F.col("run_id").alias("previous_run_id"), F.col("targets").alias("old")
    )
    new = F.col("targets")
    old = F.coalesce("old", F.array())
    differences = F.stack(
        F.lit(2),
        *(F.lit("added"), F.array_except(new, old)),
        *(F.lit("withdrawn"), F.array_except(old, new)),
    )
    return (
        run_pairs.join(polls.drop("root_url"), "run_id")
        .join(previous, "previous_run_id", "left")
        .select("run_id", "previous_run_id", differences.alias("change", "changed"))
        .withColumn("file_name", F.explode("changed"))
        .withColumns(parse_snapshot_name(F.col("file_name")))
        .select("run_id", *TARGET, "change", "previous_run_id")
    )


def find_repeated_downloads(manifests: DataFrame, files: DataFrame) -> DataFrame:
    """Find files downloaded more than once per area, with version counts and wasted bytes.

    Bodies are hashed with SHA-256 during the scan to avoid shuffling them.
    """
    downloads = files.filter(F.col("body") != "").select(
        "run_id",
        "file_name",
        "download_id",
        F.unhex(F.sha2("body", 256)).alias("digest"),
        F.octet_length("body").cast("bigint").alias("size"),
    )
    versions = (
        downloads.join(manifests.select("run_id", "root_url"), "run_id")
        .groupBy("root_url", "file_name", "digest", "size")
        .agg(
            F.count("*").alias("copies"),
            F.min("download_id").alias("first_id"),
            F.max("download_id").alias("last_id"),
        )
    )
    return (
        versions.groupBy("root_url", "file_name")
        .agg(
            F.sum("copies").alias("downloads"),
            F.count("*").alias("versions"),
            F.min("first_id").alias("first_download_id"),
            F.max("last_id").alias("last_download_id"),
            F.sum((F.col("copies") - 1) * F.col("size")).alias("wasted_bytes"),
        )
        .filter(F.col("downloads") > 1)
    )


def compute_freshness(manifests: DataFrame, valid_files: DataFrame) -> DataFrame:
    """Compute each area's lag in hours between its latest listed and latest landed issue.

    Only valid files count as landed, since polls can succeed while every download fails. An area
    with listed issues but no valid file is flagged as ``starved``, and its lag is measured from
    its earliest listed issue.
    """
    areas = manifests.select("run_id", "root_url")
    listed = (
        explode_targets(manifests)
        .filter(is_valid_time(F.col("basetime")))
        .select("root_url", F.col("basetime").alias("listed"))
    )
    landed = valid_files.join(areas, "run_id").select(
        "root_url", F.col("basetime").alias("landed")
    )
    newest_listed = F.max("listed")
    newest_landed = F.max("landed")
    lag_start = F.coalesce(newest_landed, F.min("listed"))
    return (
        manifests.select("root_url", "fetched_at")
        .unionByName(listed, allowMissingColumns=True)
        .unionByName(landed, allowMissingColumns=True)
        .groupBy("root_url")
        .agg(
            F.max("fetched_at").alias("last_poll"),
            newest_listed.alias("newest_listed"),
            newest_landed.alias("newest_landed"),
            hours_between(to_time(lag_start), to_time(newest_listed)).alias(
                "hours_behind"
            ),
            (newest_landed.isNull() & newest_listed.isNotNull()).alias("starved"),
        )
    )


def compute_completeness(manifests: DataFrame, valid_files: DataFrame) -> DataFrame:
    """Compute each valid file's distinct location count as a fraction of its area's median.

    A file that lacks part of the mesh is valid GeoJSON and passes every other check. Files whose
    run has no manifest have a null ``root_url`` and no median to compare against.
    """
    counts = materialize(
        valid_files.select("run_id", "download_id", F.inline_outer("features"))
        .groupBy("run_id", "download_id")
        .agg(F.count_distinct("lon", "lat").alias("place_count"))
        .join(manifests.select("run_id", "root_url"), "run_id", "left")
    )
    # The median aggregate stores one counter per distinct value, not one entry per file.
    medians = materialize(
        counts.groupBy("root_url").agg(F.median("place_count").alias("usual_count"))
    )
    share = F.try_divide("place_count", "usual_count").alias("share")
    return counts.join(medians, "root_url", "left").select(
        "download_id", "root_url", "place_count", "usual_count", share
    )
