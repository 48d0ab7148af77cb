"""Explicit table schemas. No reader uses schema inference.

Inference costs a pass over the data and gives the wrong type to a column that is all null.
"""

from collections.abc import Mapping

Columns = Mapping[str, str]

MANIFESTS = {
    "run_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "root_url": "string",
    "body": "string",
}
SNAPSHOT_FILES = {
    "download_id": "bigint",
    "run_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "file_name": "string",
    "body": "string",
}
FEED = {
    "snapshot_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "basetime": "string",
    "validtime": "string",
    "element": "string",
    "pos": "int",
    "lon": "double",
    "lat": "double",
    "value": "string",
}
ARCHIVE_FILES = {"file_path": "string", "content": "binary"}

# Columns that hold a whole file, raw or parsed, and so may take megabytes per row.
WHOLE_FILE_COLUMNS = frozenset({"body", "content", "features", "targets"})
# Columns that identify a temperature table, whose rows compress to a few bytes each.
DENSE_COLUMNS = frozenset({"element", "at_date", "min_temp", "max_temp"})

MEASURES = {"min_temp": "int", "max_temp": "int"}
DATES = {"date_id": "bigint", "valid_date": "string"}
POINTS = {"point_id": "bigint", "lon": "double", "lat": "double"}
TEMPERATURE = {"date_id": "bigint", "point_id": "bigint", **MEASURES}

SHARD_POINTS = {"file_id": "bigint", **POINTS}
SHARD_TEMPERATURE = {
    "file_id": "bigint",
    "at_date": "string",
    "point_id": "bigint",
    **MEASURES,
}


def ddl(columns: Columns) -> str:
    """Format columns as a DDL string for ``DataFrameReader.schema``."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
