"""Parse manifests, the JSON arrays that list an area's current forecast files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.functions.measures import ELEMENTS
from forecast_lake.functions.names import (
    TARGET,
    parse_snapshot_name,
    snapshot_name,
    target_url,
)
from forecast_lake.functions.strict_json import (
    member_json,
    parse_document,
    allow_duplicate_json_keys,
)
from forecast_lake.functions.text import is_blank
from forecast_lake.scratch import materialize


def is_readable(body: Column) -> Column:
    """Return whether a response is a JSON array. The result is never null."""
    return _parse_entries(body).isNotNull()


def scan_entries(manifests_df: DataFrame) -> DataFrame:
    """Explode readable manifests into one row per entry, with its position and no validation."""
    entries = F.posexplode(_parse_entries(F.col("body"))).alias("pos", "entry")
    fields = {"basetime": "string", "validtime": "string", "elements": "array<string>"}
    return (
        allow_duplicate_json_keys(manifests_df)
        .select("run_id", entries)
        .select(
            "run_id",
            "pos",
            *[
                F.try_variant_get("entry", f"$.{key}", dtype).alias(key)
                for key, dtype in fields.items()
            ],
        )
    )


def extract_target_names(body: Column) -> Column:
    """Return the distinct file names of a manifest's temperature targets, or null if unreadable.

    An entry is valid if both timestamps are 14-digit strings, and produces one target for each
    temperature element it lists. Invalid entries are skipped without affecting the rest.
    Targets are deduplicated as names because Spark hashes strings but compares structs pairwise.
    """
    supported_elements = F.array(*map(F.lit, ELEMENTS))
    entries = F.transform(
        _parse_entries(body),
        lambda entry: F.struct(
            _extract_time(entry, "basetime"),
            _extract_time(entry, "validtime"),
            F.try_variant_get(entry, "$.elements", "array<string>").alias("elements"),
        ),
    )
    valid_entries = F.filter(
        entries,
        lambda x: (x.basetime != "") & (x.validtime != "") & x.elements.isNotNull(),
    )
    file_names = F.transform(
        valid_entries,
        lambda entry: F.transform(
            F.array_intersect(supported_elements, entry.elements),
            lambda element: snapshot_name(entry.basetime, entry.validtime, element),
        ),
    )
    return F.array_distinct(F.flatten(file_names))


def with_targets(manifests_df: DataFrame) -> DataFrame:
    """Add a ``targets`` column using ``extract_target_names``, unless it already exists."""
    if "targets" in manifests_df.columns:
        return manifests_df
    return allow_duplicate_json_keys(manifests_df).withColumn(
        "targets", extract_target_names(F.col("body"))
    )


def materialize_parsed_manifests(manifests_df: DataFrame) -> DataFrame:
    """Parse and materialize manifests to avoid reparsing. Only unreadable ones keep their body."""
    body = F.when(F.isnull("targets"), F.col("body"))
    return materialize(with_targets(manifests_df).withColumn("body", body))


def explode_targets(manifests_df: DataFrame) -> DataFrame:
    """Return one row per run and target, with the run columns, target fields and ``file_name``.

    Each run is a single input row, so its targets are deduplicated without a shuffle.
    """
    # An inner explode would make Spark add a filter that parses every body two more times.
    exploded_df = with_targets(manifests_df).withColumn(
        "file_name", F.explode_outer("targets")
    )
    targets_df = exploded_df.filter(F.isnotnull("file_name")).drop("body", "targets")
    return targets_df.withColumns(parse_snapshot_name(F.col("file_name")))


def build_download_plan(manifests_df: DataFrame) -> DataFrame:
    """Return one row per run and target, with its ``url`` and landing ``file_name``."""
    url = target_url(F.col("root_url"), *map(F.col, TARGET))
    return explode_targets(manifests_df).select(
        "run_id", *TARGET, url.alias("url"), "file_name"
    )


def find_unreadable_manifests(manifests_df: DataFrame) -> DataFrame:
    """Return the runs whose response is empty or not a JSON array, each with a ``reason``."""
    body = F.col("body")
    reason = F.when(is_blank(body), "empty_body").otherwise("not_a_json_array")
    unreadable_df = (
        with_targets(manifests_df).filter(F.isnull("targets")).drop("targets")
    )
    return unreadable_df.withColumn("reason", reason)


def _parse_entries(body: Column) -> Column:
    return parse_document(body, "array<variant>")


def _extract_time(entry: Column, field_name: str) -> Column:
    field_json = member_json(entry, f"$.{field_name}")
    return F.regexp_extract(field_json, r'\A"([0-9]{14})"\z', 1).alias(field_name)
