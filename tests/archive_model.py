"""Read a data folder's archives sequentially, as a reference implementation for the Spark jobs."""

import gzip
import sqlite3
import struct
from contextlib import closing, suppress
from datetime import date

from tests.samples import read_rows


def real_day(text: str | None) -> date | None:
    if text and len(text) == 8 and text.isascii() and text.isdigit():
        with suppress(ValueError):
            return date(int(text[:4]), int(text[4:6]), int(text[6:]))
    return None


def read_archives(data_dir: str) -> dict[str, dict]:
    """Map each readable archive's path to its ``file_id``, ``dates``, ``points`` and ``facts``."""
    files = sorted(read_rows(data_dir, "archive_files"))
    archives = [
        (path, content) for path, content in files if ".db.gz" in path.split("/")[-1]
    ]
    archives_by_path = {}
    for file_id, (path, content) in enumerate(archives):
        with suppress(OSError, EOFError, sqlite3.DatabaseError):
            archives_by_path[path] = {
                "file_id": file_id,
                **_read_tables(gzip.decompress(content)),
            }
    return archives_by_path


def build_expected_lake(data_dir: str) -> list[tuple]:
    """Return date, point ID, coordinates and measures, each from the first archive that has them."""
    coordinates_by_point, facts = {}, {}
    for archive in read_archives(data_dir).values():
        for point_id, *coordinates in archive["points"]:
            coordinates_by_point.setdefault(point_id, coordinates)
        for date_str, point_id, *measures in archive["facts"]:
            if real_day(date_str):
                facts.setdefault((real_day(date_str), point_id), measures)
    return [
        (*key, *coordinates_by_point.get(key[1], [None] * 2), *values)
        for key, values in facts.items()
    ]


def _read_tables(db_bytes: bytes) -> dict:
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.deserialize(db_bytes)
        dates = dict(conn.execute("SELECT date_id, valid_date FROM dates"))
        points = conn.execute("SELECT point_id, geometry FROM points").fetchall()
        facts = conn.execute("SELECT * FROM temperature").fetchall()
    return {
        "dates": list(dates.values()),
        "points": [
            (point_id, *struct.unpack_from("<2d", blob, 43))
            for point_id, blob in points
        ],
        "facts": [
            (dates.get(date_id), point_id, *map(_to_int32_or_none, values))
            for date_id, point_id, *values in facts
        ],
    }


def _to_int32_or_none(value: object) -> int | None:
    return value if isinstance(value, int) and -(2**31) <= value < 2**31 else None
