"""Parse and validate snapshots: GeoJSON files with one element of one forecast for a grid of points.

The functions expect one row per file, with at least ``file_name`` and ``body``. The rows may come
from the downloads table or from a landing folder.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.functions import names
from forecast_lake.functions.measures import INTEGER, WHOLE_NUMBER, measure_name
from forecast_lake.functions.strict_json import (
    member_json,
    parse_document,
    allow_duplicate_json_keys,
)
from forecast_lake.functions.text import is_blank, matches_fully
from forecast_lake.functions.times import extract_day, parse_time_number
from forecast_lake.operators.revisions import REVISION_COLUMNS, ArrivalClock

# Values are validated against their original text, and only integers round-trip unchanged.
# Numbers with a fraction or an exponent are therefore quoted before the body is parsed.
_FLOAT_VALUE_PATTERN = (
    r'"value"[ \t\r\n]*:[ \t\r\n]*'
    r"(-?(?:0|[1-9][0-9]*)(?=[.eE])(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?)"
)

# Patterns for members re-serialized as JSON.
_COORDINATE_PAIR_PATTERN = r"\A\[(-?[0-9][^,]*,-?[0-9][^,]*)\]\z"
_INTEGER_VALUE_PATTERN = f'"{WHOLE_NUMBER}"|{INTEGER}'
_BLANK_VALUES = ("null", '""')


def filter_snapshot_files(files_df: DataFrame) -> DataFrame:
    """Return the ingest candidates: files with the lowercase snapshot suffix."""
    return files_df.filter(F.col("file_name").endswith(names.SNAPSHOT_SUFFIX))


def with_landing_path(files_df: DataFrame) -> DataFrame:
    """Add each file's ``path`` in the landing folder, built from ``run_id`` and ``file_name``."""
    return files_df.withColumn(
        "path", names.landing_path(F.col("run_id"), F.col("file_name"))
    )


def with_landing_metadata(downloads_df: DataFrame) -> DataFrame:
    """Add the landing columns ``path``, ``version`` and ``clock`` to downloads table rows."""
    return with_landing_path(downloads_df).withColumns(
        {
            "version": F.col("download_id").cast("string"),
            "clock": ArrivalClock.DOWNLOAD_LOG.column,
        }
    )


def describe_files(files_df: DataFrame) -> DataFrame:
    """Return each snapshot's run, unvalidated file name fields, measure and size in bytes."""
    return (
        filter_snapshot_files(files_df)
        .withColumns(names.parse_snapshot_name(F.col("file_name")))
        .select(
            "run_id",
            "file_name",
            *names.TARGET,
            measure_name(F.col("element")).alias("measure"),
            F.coalesce(F.octet_length("body"), F.lit(0))
            .cast("bigint")
            .alias("byte_count"),
        )
    )


def parse_features(body: Column) -> Column:
    """Parse a body's features into an array of ``lon, lat, value, geometry_ok, value_ok``.

    Returns null unless the body is a JSON object with a ``features`` array. A malformed feature
    is flagged and does not affect the others.
    """
    quoted_body = F.regexp_replace(body, _FLOAT_VALUE_PATTERN, '"value":"$1"')
    raw_features = parse_document(
        quoted_body, "struct<features: array<variant>>"
    ).features
    return F.transform(
        F.transform(raw_features, _extract_feature_strings), _cast_feature
    )


def scan_features(files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per feature, with its file's ``passthrough_cols`` and its position ``pos``."""
    features = F.posexplode(parse_features(F.col("body"))).alias("pos", "feature")
    return (
        allow_duplicate_json_keys(files_df)
        .select(*passthrough_cols, features)
        .select(*passthrough_cols, "pos", "feature.*")
    )


def validate_files(files_df: DataFrame) -> DataFrame:
    """Validate each snapshot at the file level, without a shuffle.

    Adds ``reason``, the first check that the file fails. A valid file has a null reason and parsed
    ``features`` instead of its body; an invalid file keeps its body. Materialize the result before
    filtering it, or Spark parses every body again for the filter.
    """
    file_name = F.col("file_name")
    features = F.col("features")
    reason = F.col("reason")
    first_failure = (
        F.when(~names.starts_with_valid_times(file_name), "bad_name")
        .when(~names.is_good_name(file_name), "unknown_element")
        .when(is_blank(F.col("body")), "empty_body")
        .when(features.isNull(), "bad_json")
        .when(F.array_contains(features.geometry_ok, False), "bad_geometry")
        .when(F.array_contains(features.value_ok, False), "bad_value")
    )
    return (
        filter_snapshot_files(allow_duplicate_json_keys(files_df))
        .withColumn("features", parse_features(F.col("body")))
        .withColumn("reason", first_failure)
        .withColumns(
            {
                "features": F.when(reason.isNull(), features),
                "body": F.when(reason.isNotNull(), F.col("body")),
            }
        )
    )


def with_target(files_df: DataFrame) -> DataFrame:
    """Add the fields parsed from each file name, and the forecast's ``valid_date``."""
    parsed_df = files_df.withColumns(names.parse_snapshot_name(F.col("file_name")))
    return parsed_df.withColumn("valid_date", F.substring("validtime", 1, 8))


def get_valid_files(validated_df: DataFrame) -> DataFrame:
    """Return the files that passed validation, with their target columns."""
    return with_target(validated_df.filter(F.col("reason").isNull()))


def get_rejected_files(validated_df: DataFrame) -> DataFrame:
    """Return the files that failed validation."""
    return validated_df.filter(F.col("reason").isNotNull()).drop("features")


def extract_file_revisions(valid_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode valid files into one revision per feature, keeping ``passthrough_cols``."""
    typed_cols = {
        "at_date": extract_day(F.col("validtime")),
        "basetime": parse_time_number(F.col("basetime")),
        "validtime": parse_time_number(F.col("validtime")),
        "arrival_id": F.col("download_id"),
    }
    return (
        valid_df.withColumns(typed_cols)
        .select("*", F.posexplode("features").alias("pos", "feature"))
        .select("*", "feature.*")
        .select(*REVISION_COLUMNS, *passthrough_cols)
    )


def _extract_feature_strings(item: Column) -> Column:
    """Extract a feature's ``place`` (``lon,lat``, or empty if not a 2-D point) and JSON value."""
    is_point = F.try_variant_get(item, "$.geometry.type", "string") == "Point"
    coordinates = F.regexp_extract(
        member_json(item, "$.geometry.coordinates"), _COORDINATE_PAIR_PATTERN, 1
    )
    return F.struct(
        F.coalesce(F.when(is_point, coordinates), F.lit("")).alias("place"),
        F.coalesce(member_json(item, "$.properties.value"), F.lit("null")).alias(
            "value"
        ),
    )


def _cast_feature(texts: Column) -> Column:
    has_coordinates = texts.place != ""
    is_integer = matches_fully(texts.value, _INTEGER_VALUE_PATTERN)
    return F.struct(
        F.when(
            has_coordinates, F.substring_index(texts.place, ",", 1).cast("double")
        ).alias("lon"),
        F.when(
            has_coordinates, F.substring_index(texts.place, ",", -1).cast("double")
        ).alias("lat"),
        F.when(is_integer, F.regexp_extract(texts.value, INTEGER, 0).cast("int")).alias(
            "value"
        ),
        has_coordinates.alias("geometry_ok"),
        (is_integer | texts.value.isin(*_BLANK_VALUES)).alias("value_ok"),
    )
