"""Builders for small test inputs. All generated data is synthetic."""

import gzip
import json
import sqlite3
import struct
from collections import Counter
from contextlib import closing
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from forecast_lake.sources.tables import TABLE_SCHEMAS

MIN, MAX = "min_temp_point", "max_temp_point"
NOON = datetime(2024, 9, 9, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame's rows as tuples and count the occurrences of each."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows as a Parquet file with the schema of the named table."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in TABLE_SCHEMAS[table_name].items()
        }
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read a Parquet table from the data directory as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def write_files(base_dir: Path, files: dict[str, str | bytes]) -> str:
    """Write files by relative path."""
    for relative_path, content in files.items():
        path = base_dir / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(base_dir)


def make_feature(coords, value) -> dict:
    geometry = {"type": "Point", "coordinates": list(coords)}
    return {"type": "Feature", "geometry": geometry, "properties": {"value": value}}


def make_feature_collection(*readings) -> str:
    """Build a GeoJSON snapshot body from (coordinates, value) pairs."""
    features = [make_feature(coords, value) for coords, value in readings]
    return json.dumps({"type": "FeatureCollection", "features": features})


def make_manifest(*targets) -> str:
    """Build a JSON manifest body from (basetime, validtime, element) tuples."""
    keys = ("basetime", "validtime", "elements")
    return json.dumps(
        [dict(zip(keys, (*times, [element]))) for *times, element in targets]
    )


def make_point_blob(lon: float, lat: float, srid: int = 4326) -> bytes:
    bbox = (lon, lat, lon, lat)
    return (
        b"\x00\x01" + struct.pack("<i4dBi2d", srid, *bbox, 0x7C, 1, lon, lat) + b"\xfe"
    )


def make_database(dates=(), points=(), temperature=(), extra_sql: str = "") -> bytes:
    """Build a serialized SQLite store without key constraints, so tests can insert invalid rows."""
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript("""
            CREATE TABLE dates (date_id INTEGER, valid_date TEXT);
            CREATE TABLE points (point_id INTEGER, geometry BLOB);
            CREATE TABLE temperature (
                date_id INTEGER, point_id INTEGER, min_temp INTEGER, max_temp INTEGER);
            """)
        connection.executemany("INSERT INTO dates VALUES (?, ?)", dates)
        connection.executemany(
            "INSERT INTO points VALUES (?, ?)",
            [(point_id, make_point_blob(*coords)) for point_id, *coords in points],
        )
        connection.executemany(
            "INSERT INTO temperature VALUES (?, ?, ?, ?)", temperature
        )
        connection.executescript(extra_sql)
        return connection.serialize()


def make_archive(*tables, **options) -> bytes:
    return gzip.compress(make_database(*tables, **options))
