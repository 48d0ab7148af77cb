"""Open, validate and write a single archive (a gzipped SQLite store copy). Runs on executors."""

import gzip
import shutil
import sqlite3
import tempfile
import zlib
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from forecast_lake.session import register_module_by_value

register_module_by_value(__name__)

BATCH_ROWS = 50_000

# SpatiaLite's 60-byte BLOB layout for a 2-D point, and the values of its fixed fields.
POINT_BLOB_DTYPE = np.dtype(
    [
        ("start", "u1"),
        ("byte_order", "u1"),
        ("srid", "<i4"),
        ("box", "<f8", 4),
        ("box_end", "u1"),
        ("kind", "<i4"),
        ("lon", "<f8"),
        ("lat", "<f8"),
        ("end", "u1"),
    ]
)
POINT_BLOB_MARKERS = {
    "start": 0,
    "byte_order": 1,
    "srid": 4326,
    "box_end": 0x7C,
    "kind": 1,
    "end": 0xFE,
}

_SQLITE_MAGIC = b"SQLite format 3\x00"

_SCHEMA_DDL = """
    CREATE TABLE dates (date_id INTEGER PRIMARY KEY, valid_date TEXT NOT NULL UNIQUE);
    CREATE TABLE points (point_id INTEGER PRIMARY KEY, geometry BLOB NOT NULL UNIQUE);
    CREATE TABLE temperature (
        date_id INTEGER NOT NULL REFERENCES dates,
        point_id INTEGER NOT NULL REFERENCES points,
        min_temp INTEGER,
        max_temp INTEGER,
        PRIMARY KEY (date_id, point_id));"""

# Store integrity constraints. Each query returns a row only if its constraint is violated.
_VALIDATION_QUERIES = {
    "a store table is missing": """
        SELECT 1 WHERE 3 > (SELECT count(*) FROM sqlite_master
        WHERE type = 'table' AND lower(name) IN ('dates', 'points', 'temperature'))""",
    "the database is damaged": """
        SELECT 1 FROM pragma_integrity_check WHERE integrity_check <> 'ok'""",
    "dates has a null, mistyped or repeated key": """
        SELECT 1 FROM dates GROUP BY date_id HAVING count(*) > 1 OR typeof(date_id) <> 'integer'
        UNION ALL
        SELECT 1 FROM dates GROUP BY valid_date HAVING count(*) > 1 OR valid_date IS NULL""",
    "points has a null, mistyped or repeated key": """
        SELECT 1 FROM points GROUP BY point_id HAVING count(*) > 1 OR typeof(point_id) <> 'integer'
        UNION ALL
        SELECT 1 FROM points GROUP BY geometry HAVING count(*) > 1""",
    "a geometry is not a 2-D point in SRID 4326": """
        SELECT 1 FROM points WHERE typeof(geometry) <> 'blob' OR length(geometry) <> 60""",
    "temperature has a null, mistyped or repeated key": """
        SELECT 1 FROM (SELECT date_id, point_id, min_temp, max_temp FROM temperature)
        GROUP BY date_id, point_id
        HAVING count(*) > 1 OR date_id IS NULL OR typeof(point_id) <> 'integer'""",
}


class UnreadableArchiveError(Exception):
    """Raised when the input is not a complete gzip file containing a valid store database."""


@contextmanager
def open_archive(packed: BinaryIO, unpack_folder: str) -> Iterator[sqlite3.Connection]:
    """Decompress an archive of any size and fully validate it before yielding a connection.

    The database and SQLite's sort spill files are kept in ``unpack_folder`` until the block
    exits. Only defects in the archive itself raise ``UnreadableArchiveError``; storage errors
    propagate unchanged so that Spark retries the task.
    """
    with ExitStack() as stack:
        try:
            connection = _connect(
                gzip.GzipFile(fileobj=packed, mode="rb"), unpack_folder, stack
            )
            connection.text_factory = lambda text: text.decode(errors="replace")
            connection.execute("PRAGMA trusted_schema = OFF")
            for error_message, query in _VALIDATION_QUERIES.items():
                if connection.execute(f"{query} LIMIT 1").fetchall():
                    raise UnreadableArchiveError(error_message)
            with closing(connection.execute("SELECT geometry FROM points")) as cursor:
                while rows := cursor.fetchmany(BATCH_ROWS):
                    decode_points([blob for (blob,) in rows])
        except (gzip.BadGzipFile, EOFError, zlib.error) as exc:
            raise UnreadableArchiveError(f"not a complete gzip file: {exc}") from exc
        except (sqlite3.DatabaseError, UnicodeDecodeError) as exc:
            if _is_storage_failure(exc):
                raise
            raise UnreadableArchiveError(f"not a store database: {exc}") from exc
        yield connection


def decode_points(blobs: Sequence[bytes]) -> dict[str, np.ndarray]:
    """Decode 60-byte geometries into ``lon`` and ``lat`` arrays. All must be finite 2-D points."""
    points = np.frombuffer(b"".join(blobs), POINT_BLOB_DTYPE)
    coordinates = {axis: points[axis].copy() for axis in ("lon", "lat")}
    has_valid_markers = all(
        (points[field] == marker).all() for field, marker in POINT_BLOB_MARKERS.items()
    )
    if not (has_valid_markers and np.isfinite(list(coordinates.values())).all()):
        raise UnreadableArchiveError("a geometry is not a 2-D point in SRID 4326")
    return coordinates


def pack_archive(facts: pa.Table) -> tuple[bytes, int]:
    """Serialize facts to an archive and return its bytes and uncompressed size.

    ``facts`` must be denormalized to include ``valid_date``, ``lon`` and ``lat``.
    """

    def select_distinct(*columns: str) -> pa.Table:
        return facts.group_by(columns).aggregate([]).sort_by(columns[0])

    points = select_distinct("point_id", "lon", "lat")
    blobs = np.zeros(points.num_rows, POINT_BLOB_DTYPE)
    for field, values in (
        POINT_BLOB_MARKERS | {"lon": points["lon"], "lat": points["lat"]}
    ).items():
        blobs[field] = values
    blobs["box"] = np.column_stack([blobs["lon"], blobs["lat"]] * 2)
    tables = {
        "dates": select_distinct("date_id", "valid_date"),
        "points": pa.table(
            {"id": points["point_id"], "blob": [blob.tobytes() for blob in blobs]}
        ),
        "temperature": facts.select(
            ["date_id", "point_id", "min_temp", "max_temp"]
        ).sort_by([("date_id", "ascending"), ("point_id", "ascending")]),
    }
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(_SCHEMA_DDL)
        for name, table in tables.items():
            insert_sql = (
                f"INSERT INTO {name} VALUES ({', '.join('?' * table.num_columns)})"
            )
            for batch in table.to_batches(BATCH_ROWS):
                connection.executemany(
                    insert_sql, zip(*batch.to_pydict().values(), strict=True)
                )
        connection.commit()
        db_bytes = connection.serialize()
    return gzip.compress(db_bytes, compresslevel=6, mtime=0), len(db_bytes)


def _connect(
    db_stream: BinaryIO, unpack_folder: str, stack: ExitStack
) -> sqlite3.Connection:
    header = bytearray(db_stream.read(100))
    if not header.startswith(_SQLITE_MAGIC):
        raise UnreadableArchiveError("not an SQLite 3 file")
    # The copy has no write-ahead log file, so disable WAL mode in the header.
    header[18:20] = b"\x01\x01"

    temp_file = stack.enter_context(
        tempfile.NamedTemporaryFile(dir=unpack_folder, suffix=".db")
    )
    temp_file.write(header)
    shutil.copyfileobj(db_stream, temp_file)
    temp_file.flush()

    # The spill directory is a process-wide setting, so reset it on exit.
    pragma_connection = stack.enter_context(closing(sqlite3.connect(":memory:")))
    escaped_folder = unpack_folder.replace("'", "''")
    pragma_connection.execute(f"PRAGMA temp_store_directory = '{escaped_folder}'")
    stack.callback(pragma_connection.execute, "PRAGMA temp_store_directory = ''")
    uri = f"{Path(temp_file.name).as_uri()}?immutable=1"
    return stack.enter_context(closing(sqlite3.connect(uri, uri=True)))


def _is_storage_failure(exc: Exception) -> bool:
    code = getattr(exc, "sqlite_errorcode", 0) & 0xFF
    return code in (sqlite3.SQLITE_IOERR, sqlite3.SQLITE_FULL, sqlite3.SQLITE_CANTOPEN)
