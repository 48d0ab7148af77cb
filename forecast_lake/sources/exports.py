"""Exchange formats: GeoJSON FeatureCollections and JSON arrays of records.

JSON documents are not splittable, so each key's rows are distributed over enough files to keep
each one small. Every file is a complete document in a ``{key}={value}`` partition folder.
Writes use dynamic partition overwrite, replacing only the partitions being written.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from forecast_lake.functions.geometry import geojson_feature, point_geometry
from forecast_lake.operators.groups import bundle_rows
from forecast_lake.schemas import Columns, ddl

ROWS_PER_FILE = 100_000

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def write_feature_collections(
    df: DataFrame,
    folder: str,
    partition_key: str,
    properties: Sequence[str],
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write rows as Point features at ``lon`` and ``lat``. The first property is the row ID."""
    batches = bundle_rows(
        df, partition_key, [*properties, "lon", "lat"], properties[:1], rows_per_file
    )
    features = F.transform(
        "items",
        lambda row: geojson_feature(
            point_geometry(row.lon, row.lat),
            *[row[name].alias(name) for name in properties],
        ),
    )
    collections = batches.select(
        partition_key,
        F.lit("FeatureCollection").alias("type"),
        features.alias("features"),
    )
    _build_file_per_row_writer(collections, partition_key).options(
        **_KEEP_NULLS_OPTIONS
    ).json(folder)


def read_point_features(
    spark: SparkSession,
    paths: str | list[str],
    properties: Columns,
    partition_columns: Columns | None = None,
) -> DataFrame:
    """Read one row per feature: ``file_path``, any partition columns, ``properties``, lon and lat.

    Exports are assumed to be valid, so a malformed file or non-point geometry fails the read.
    """
    partition_columns = partition_columns or {}
    geometry_type = "struct<type string, coordinates array<double>>"
    features_type = (
        f"array<struct<geometry {geometry_type}, properties struct<{ddl(properties)}>>>"
    )
    reader = _build_json_reader(spark, {"features": features_type, **partition_columns})
    collections = reader.option("recursiveFileLookup", not partition_columns).json(
        paths
    )
    features = F.coalesce(
        "features", F.raise_error("a file is not a FeatureCollection")
    )
    coords = F.col("geometry.coordinates")
    is_point = (
        (F.col("geometry.type") == "Point")
        & (F.size(coords) == 2)
        & (F.get(coords, 0) + F.get(coords, 1)).isNotNull()
    )
    valid_coords = F.when(is_point, coords).otherwise(
        F.raise_error("a geometry is not a 2-D point")
    )
    return collections.select(
        "_metadata.file_path", *partition_columns, F.inline(features)
    ).select(
        "file_path",
        *partition_columns,
        "properties.*",
        valid_coords[0].alias("lon"),
        valid_coords[1].alias("lat"),
    )


def write_record_arrays(
    df: DataFrame,
    folder: str,
    partition_key: str,
    fields: Sequence[str],
    id_columns: Sequence[str],
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write ``fields`` as JSON arrays of records. ``id_columns`` is a unique key per partition."""
    batches = bundle_rows(df, partition_key, fields, id_columns, rows_per_file)
    _build_file_per_row_writer(
        batches.select(partition_key, F.to_json("items", _KEEP_NULLS_OPTIONS)),
        partition_key,
    ).text(folder)


def read_record_arrays(
    spark: SparkSession, paths: str | list[str], columns: Columns
) -> DataFrame:
    """Recursively read JSON arrays into one row per record. A malformed file fails the read."""
    return (
        _build_json_reader(spark, columns)
        .option("recursiveFileLookup", True)
        .json(paths)
    )


def _build_file_per_row_writer(
    documents: DataFrame, partition_key: str
) -> DataFrameWriter:
    return (
        documents.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", 1)
        .partitionBy(partition_key)
    )


def _build_json_reader(spark: SparkSession, columns: Columns) -> DataFrameReader:
    return (
        spark.read.schema(ddl(columns))
        .option("multiLine", True)
        .option("mode", "FAILFAST")
    )
