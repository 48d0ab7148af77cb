"""Export archives as shards and the store as GeoJSON maps, and read those exports back.

Each shard export creates a new edition of its folder, partitioned as ``points/file_id=N`` and
``temperature/file_id=N``. The readers also support shards exported as single files,
``points-N.geojson`` and ``temperature-N.json``.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake import schemas
from forecast_lake.jobs.reports import write_report
from forecast_lake.sources import exports
from forecast_lake.sources.archives import Archives
from forecast_lake.sources.editions import get_current_edition, next_edition

_POINT_ID = {"point_id": "bigint"}
_MAP_PROPERTIES = {**_POINT_ID, **schemas.MEASURES}


def export_shards(
    archives: Archives, folder: str, datasets: Collection[str] = ("points", "facts")
) -> None:
    """Replace the export in ``folder`` with these archives, plus a report of the unreadable ones.

    Points are written as GeoJSON features with a ``point_id``. Facts are written as JSON records
    with the archive's ``file_id`` and the date string.
    """
    spark = archives.rows.sparkSession
    fields = list(schemas.SHARD_TEMPERATURE)
    with next_edition(spark, folder) as edition_path:
        write_report(archives.unreadable(), edition_path, "unreadable_archives")
        if "points" in datasets:
            points = archives.points()
            exports.write_feature_collections(
                points, f"{edition_path}/points", "file_id", [*_POINT_ID]
            )
        if "facts" in datasets:
            facts_path = f"{edition_path}/temperature"
            exports.write_record_arrays(
                archives.facts(), facts_path, "file_id", fields, ["row_no"]
            )


def read_exported_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shard facts from an export folder."""
    path_glob = f"{get_current_edition(spark, folder)}/temperature*"
    return exports.read_record_arrays(spark, path_glob, schemas.SHARD_TEMPERATURE)


def read_exported_points(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shard points from an export folder."""
    path_glob = f"{get_current_edition(spark, folder)}/points*"
    points = exports.read_point_features(spark, path_glob, _POINT_ID)
    file_id = F.regexp_extract("file_path", r".*/(?:file_id=|points-)(-?[0-9]+)", 1)
    return points.select(file_id.try_cast("bigint").alias("file_id"), *schemas.POINTS)


def export_daily_maps(facts: DataFrame, points: DataFrame, folder: str) -> None:
    """Write facts as GeoJSON partitioned by date, overwriting existing files for those dates."""
    facts_with_coords = facts.join(points, "point_id")
    exports.write_feature_collections(
        facts_with_coords, folder, "at_date", [*_MAP_PROPERTIES]
    )


def read_daily_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Read facts and their coordinates from exported daily maps."""
    maps = exports.read_point_features(
        spark, folder, _MAP_PROPERTIES, {"at_date": "date"}
    )
    return maps.select("at_date", *schemas.POINTS, *schemas.MEASURES)
