"""A small synthetic dataset of edge cases. The corrupted text is synthetic too."""

import json
import random
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

from forecast_lake.sources.tables import TABLE_SCHEMAS
from tests.samples import (
    MAX,
    MIN,
    make_archive,
    make_feature_collection,
    make_feature,
    make_manifest,
    write_table,
)

INT32_MAX = 2**31 - 1

# A mesh across the equator and the prime meridian, with near-duplicate points, a pair exactly 0.1
# apart, and an isolated point.
MESH_COORDINATES = [(x / 16, y / 16) for x, y in product(range(-2, 3), range(-1, 2))]
COORDINATES = [
    *MESH_COORDINATES,
    (1e-7, 0.0),
    (-1e-7, 0.0625),
    (0.0, -0.1),
    (0.1, 0.1),
    (179.99, -89.5),
]
NEW_COORDINATES = [
    (0.03125, 0.0),
    (0.0, 0.3),
    (0.0, -0.30000001),
    (50.0, 50.0),
    (2e-7, 0.0),
]

# Clocks in New York skip from 02:00 to 03:00 on 10 March 2024.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)
INVALID_DATES = [
    "",
    "2024031",
    "20230229",
    "19000229",
    "00000101",
    "2024-03-01",
    "20240301\n",
    "２０２４",
]
INVALID_TIMESTAMPS = [
    "",
    "20240230000000",
    "20240310240000",
    "20240310006000",
    "2024031000000 ",
]
INVALID_VALUES = [
    "23.5",
    "n/a",
    " 24",
    "24\n",
    "２４",
    "1234567890",
    "+3",
    "24.",
    "1e1",
    "-",
]
EDGE_CASE_VALUES = [None, "", "24.00", "-0", "007", "999999999", "-999999999.0"]


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(7)
    manifests = _make_manifest_rows(rng)
    tables = {
        "manifests": manifests,
        "snapshot_files": _make_snapshot_file_rows(
            rng, [run_id for run_id, *_ in manifests]
        ),
        "forecast_feed": _make_feed_rows(rng),
        "archive_files": _make_archive_rows(),
        **_make_store_tables(rng),
        **_make_shard_tables(rng),
    }
    for table_name in TABLE_SCHEMAS:
        rng.shuffle(tables[table_name])
        write_table(data_dir / f"{table_name}.parquet", table_name, tables[table_name])
    return str(data_dir)


def _make_targets() -> list[tuple[str, str, str]]:
    basetimes = ["20240309230000", "20240310023000"]
    return list(
        product(
            basetimes,
            ["20240310000000", "20240310090000", "20240320000000"],
            [MIN, MAX],
        )
    )


def _make_manifest_rows(rng: random.Random) -> list[tuple]:
    times = {"basetime": "20240309230000", "validtime": "20240310000000"}
    edge_case_entries = [
        None,
        7,
        [times],
        times,
        {**times, "elements": MIN},
        {**times, "elements": [None, [MAX], f" {MAX}", MAX.upper(), MIN, MIN]},
        {**times, "basetime": 20240309230000, "elements": [MAX]},
        {**times, "validtime": "20240310000000\n", "elements": [MAX]},
        {**times, "validtime": "99999999999999", "elements": [MAX]},
    ]
    bodies = [
        None,
        "",
        "<html>",
        "[]",
        "[",
        "[] x",
        "null",
        json.dumps(edge_case_entries),
    ]
    bodies += [json.dumps({**times, "elements": [MIN]})]
    bodies += [make_manifest(*rng.choices(_make_targets(), k=9)) for _ in range(14)]
    rng.shuffle(bodies)
    fetch_intervals = [
        timedelta(0),
        timedelta(hours=6),
        timedelta(hours=8),
        timedelta(0, 28800, 1),
    ]
    fetch_times = dict.fromkeys(
        ["https://a.example/%s", "https://A.example/", ""], DST_GAP_TIMESTAMP
    )
    rows = []
    for index, body in enumerate(bodies):
        root_url = rng.choice(list(fetch_times))
        rows.append((index * 7 - 20, fetch_times[root_url], root_url, body))
        fetch_times[root_url] -= rng.choice(fetch_intervals)
    return rows


def _make_snapshot_file_rows(rng: random.Random, run_ids: list[int]) -> list[tuple]:
    names = ["-".join(target) + ".geojson" for target in _make_targets()]
    invalid_names = [
        "--.geojson",
        ".geojson",
        "_a:b.geojson",
        "a-b-c_point_point.x-d.geojson",
        "n.txt",
    ]
    invalid_names += [
        names[0].upper(),
        f"{names[0]}.geojson",
        names[0].replace("0309", "0230"),
    ]
    invalid_features = [
        None,
        3,
        make_feature((1, "2"), 1),
        make_feature((1, 2, 3), 1),
        make_feature((1, 2), True),
    ]
    edge_case_bodies = [
        None,
        "",
        "<html>é",
        "[]",
        '{"features": {}}',
        make_feature_collection() + "}",
        make_feature_collection(),
    ]
    edge_case_bodies += [
        json.dumps({"features": [make_feature(MESH_COORDINATES[0], 1), feature]})
        for feature in invalid_features
    ]
    edge_case_bodies += [
        make_feature_collection((MESH_COORDINATES[0], value))
        for value in INVALID_VALUES
    ]

    def make_random_body() -> str:
        values = [*EDGE_CASE_VALUES, -3, 24, 24.0, "17"]
        sampled_coords = rng.choices(COORDINATES + NEW_COORDINATES, k=8)
        return make_feature_collection(
            *[(coords, rng.choice(values)) for coords in sampled_coords]
        )

    valid_bodies = [make_random_body() for _ in range(12)]
    file_keys = rng.sample(list(product([*run_ids, 9999], names)), 140)
    files = [
        (*key, body)
        for key, body in zip(file_keys, edge_case_bodies + valid_bodies * 12)
    ]
    files += [(run_ids[0], name, make_random_body()) for name in invalid_names]
    files += [
        (
            run_ids[1],
            f"20240101000000-20240102000000-{MIN}.geojson",
            make_feature_collection(),
        )
    ]
    rng.shuffle(files)
    return [
        (3 * n - 9, run_id, DST_GAP_TIMESTAMP, name, body)
        for n, (run_id, name, body) in enumerate(files)
    ]


def _make_feed_rows(rng: random.Random) -> list[tuple]:
    days = [
        datetime(2024, 3, 10),
        datetime(2024, 3, 11),
        datetime(2024, 8, 2),
        datetime(1, 1, 5),
    ]
    delays = [
        timedelta(0),
        timedelta(hours=6),
        timedelta(0, 21600, 1),
        timedelta(0, -1, 500),
    ]
    delays += [timedelta(hours=24), timedelta(1, 0, 1), timedelta(days=3)]
    rows = []
    for snapshot_id in rng.sample(range(-50, 2**40), 120):
        day = rng.choice(days)
        issued_at = day + timedelta(hours=rng.choice([-36, -21.5, -12, 2.5]))
        fetched_at = max(issued_at, datetime(1969, 12, 31, 23)) + rng.choice(delays)
        valid_at = day + timedelta(hours=rng.choice([0, 9]))
        name_parts = [
            f"{time.year:04d}{time:%m%d%H%M%S}" for time in (issued_at, valid_at)
        ]
        name_parts.append(rng.choice([MIN, MAX]))
        if rng.random() < 0.15:
            name_parts[rng.randrange(3)] = rng.choice(
                [*INVALID_TIMESTAMPS, MIN.upper()]
            )
        for pos in range(12):
            coords = rng.choice(
                [
                    *COORDINATES[:5],
                    *NEW_COORDINATES,
                    (-0.0, 0.0),
                    (None, 1.0),
                    (1.0, None),
                ]
            )
            value = str(rng.randint(15, 25))
            if rng.random() < 0.2:
                value = rng.choice(INVALID_VALUES + EDGE_CASE_VALUES)
            rows.append((snapshot_id, fetched_at, *name_parts, pos, *coords, value))
    return rows + rng.choices(rows, k=200)


def _make_archive_rows() -> list[tuple]:
    dates = list(enumerate(["20240101", "00010101", "99991231", *INVALID_DATES]))
    points = [(-1, 0.1 + 0.2, -1e-300), (2**40, -180.0, 90.0)]
    values = [
        (None, None),
        ("cold", 23.5),
        (INT32_MAX, INT32_MAX + 1),
        (-5, b"\x00"),
        (1, 2),
    ]
    keys = list(product([0, 1, 2, 3, 4, 98, 99], [-1, 7, 2**40]))

    def make_variant(offset: int) -> bytes:
        facts = [
            (*key, *values[(n + offset) % 5])
            for n, key in enumerate(keys)
            if n % 4 != offset
        ]
        return make_archive(
            dates, [(n, lon + offset, lat) for n, lon, lat in points[offset:]], facts
        )

    return [
        ("é/forecast.db.gz", make_variant(0)),
        ("z//_forecast.db.gz.10", make_variant(1)),
        ("z//_forecast.db.gz.2", make_variant(2)),
        (".db.gz", make_archive()),
        ("a.db.gz/notes", make_variant(3)),
        ("a/FORECAST.DB.GZ", make_variant(3)),
        ("a/cut-off.db.gz", make_variant(3)[:-9]),
        ("a/plain.db.gz", b"no gzip"),
        ("a/foreign.db.gz", make_archive(extra_sql="DROP TABLE dates")),
    ]


def _make_temperature_pair(rng: random.Random) -> tuple:
    def sample_temperature(lower_bound: int) -> int | None:
        edge_cases = [None, None, None, -5, 45, INT32_MAX, -INT32_MAX - 1]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.3
            else rng.randint(lower_bound, lower_bound + 4)
        )

    return sample_temperature(17), sample_temperature(29)


def _make_store_tables(rng: random.Random) -> dict[str, list[tuple]]:
    days = [date(2023, 12, 29) + timedelta(n) for n in (0, 1, 2, 3, 4, 6)]
    days += [date(2024, 2, 28) + timedelta(n) for n in (0, 1, 2, 3, 9, 10, 11, 12)]
    date_strings = [f"{day:%Y%m%d}" for day in days] + INVALID_DATES
    rng.shuffle(date_strings)
    dates = list(enumerate(date_strings, start=-1))
    points = [
        (3 * n - 4, *coords)
        for n, coords in enumerate(rng.sample(COORDINATES, len(COORDINATES)))
    ]
    # The orphaned foreign keys match the ids that the next new date and point will be assigned.
    date_ids = [date_id for date_id, _ in dates] + [dates[-1][0] + 1]
    point_ids = [point_id for point_id, *_ in points] + [points[-1][0] + 1]
    facts = [
        (*key, *_make_temperature_pair(rng)) for key in product(date_ids, point_ids)
    ]
    return {
        "store_dates": dates,
        "store_points": points,
        "store_temperature": [fact for fact in facts if rng.random() < 0.9],
    }


def _make_shard_tables(rng: random.Random) -> dict[str, list[tuple]]:
    shard_ids = [-1, 2, 10]
    point_ids = [*range(-1, 12), 2**40]
    coordinates = [*COORDINATES, (5e-11, -4e-11), (1e15, 100.0), (1.00000000015, -1e-4)]
    points = [
        (
            shard_id,
            point_id,
            *(
                rng.choice(coordinates)
                if rng.random() < 0.3
                else coordinates[-1 - index]
            ),
        )
        for shard_id, (index, point_id) in product(shard_ids, enumerate(point_ids))
        if rng.random() < 0.9
    ]
    days = [
        "20231227",
        "20231228",
        "20240101",
        "20240108",
        "20240109",
        "00010101",
        "99991231",
    ]
    facts = [
        (
            rng.choice(shard_ids),
            rng.choice([*days * 6, *INVALID_DATES, None]),
            rng.choice(point_ids),
        )
        + _make_temperature_pair(rng)
        for _ in range(400)
    ]
    return {
        "shard_points": points + points[::4],
        "shard_temperature": facts + facts[::5],
    }
