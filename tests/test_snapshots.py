"""Tests for parsing and validating GeoJSON files. The malformed files are synthetic."""

import json
import random
from collections import Counter

import pytest

from forecast_lake.jobs.quarantine import quarantine_files, split_feed
from forecast_lake.operators.constraints import ConstraintError
from forecast_lake.schemas import FEED, SNAPSHOT_FILES
from forecast_lake.sources.snapshots import scan_features
from tests.samples import (
    MIN,
    NOON,
    make_feature_collection,
    make_feature,
    collect_row_counts,
)

SNAPSHOT_FILENAME = f"20240909080000-20240910000000-{MIN}.geojson"


def collect_features(frame, features):
    body = f'{{"extra": {{"features": 1}}, "features": [{", ".join(features)}]}}'
    return scan_features(frame({"body": "string"}, [(body,)])).orderBy("pos").collect()


def test_values_are_validated_as_raw_text(frame):
    integers = {
        "24": 24,
        '"24"': 24,
        "24.0": 24,
        "12345678.0": 12345678,
        '"\\u0032"': 2,
        "-0.00": 0,
    }
    invalid = [
        "23.5",
        "2.4e1",
        '"n/a"',
        '" 24"',
        '"24\\n"',
        "1234567890",
        "true",
        "[24]",
        '"null"',
    ]
    expected = {
        text: (value, True)
        for text, value in {**integers, "null": None, '""': None}.items()
    }
    expected |= dict.fromkeys(invalid, (None, False))
    rows = collect_features(
        frame, [f'{{"properties": {{"value": {text}}}}}' for text in expected]
    )
    assert {
        text: (row.value, row.value_ok) for text, row in zip(expected, rows)
    } == expected


def test_only_points_with_two_numeric_coordinates_are_valid(frame):
    coordinates = [
        "[1]",
        "[1, 2, 3]",
        '["1", 2]',
        "[1, null]",
        "[[1, 2]]",
        '"[1,2]"',
        "[true, 1]",
    ]
    geometries = [f'{{"type": "Point", "coordinates": {text}}}' for text in coordinates]
    geometries += [
        '{"type": "point", "coordinates": [1, 2]}',
        '{"coordinates": [1, 2]}',
    ]
    geometries += ["null", "5"]
    valid_feature = (
        '{"geometry": {"coordinates": [1.31e2, -35.0000001], "type": "Point"}}'
    )
    features = [
        "null",
        "7",
        "[]",
        *[f'{{"geometry": {text}}}' for text in geometries],
        valid_feature,
    ]

    *invalid_rows, valid_row = collect_features(frame, features)

    assert [tuple(row)[1:] for row in invalid_rows] == [
        (None, None, None, False, True)
    ] * (len(features) - 1)
    assert tuple(valid_row) == (len(features) - 1, 131.0, -35.0000001, None, True, True)


def test_coordinates_are_parsed_without_precision_loss(frame):
    rng = random.Random(8)
    coords = [
        (rng.uniform(-180, 180), rng.random() / 10 ** (n % 30)) for n in range(999)
    ]
    rows = collect_features(
        frame, [json.dumps(make_feature(coord, 1)) for coord in coords]
    )
    assert [(row.lon, row.lat) for row in rows] == coords


@pytest.fixture
def mixed_files(frame):
    invalid_files = {
        "bad_name": (SNAPSHOT_FILENAME.replace("0910", "0931"), None),
        "unknown_element": (SNAPSHOT_FILENAME.replace("min", "air"), "<html>"),
        "empty_body": (SNAPSHOT_FILENAME, ""),
        "bad_json": (SNAPSHOT_FILENAME, make_feature_collection()[:-1]),
        "bad_geometry": (
            SNAPSHOT_FILENAME,
            make_feature_collection(((1, 2), "n/a"), ((1, 2, 3), 1)),
        ),
        "bad_value": (
            SNAPSHOT_FILENAME,
            make_feature_collection(((1, 2), 1), ((1, 2), 23.5)),
        ),
    }
    passing_files = [
        (SNAPSHOT_FILENAME, make_feature_collection()),
        ("notes.txt", None),
    ]
    rows = [
        (n, n, NOON, *file)
        for n, file in enumerate([*invalid_files.values(), *passing_files])
    ]
    return invalid_files, frame(SNAPSHOT_FILES, rows)


def test_invalid_files_are_quarantined_with_body_and_first_failure_reason(
    mixed_files, tmp_path
):
    invalid_files, files_df = mixed_files
    rejected_df = quarantine_files(files_df, str(tmp_path))
    expected = Counter((reason, *file) for reason, file in invalid_files.items())
    assert collect_row_counts(rejected_df, "reason", "file_name", "body") == expected
    assert list(tmp_path.glob("rejected_files/*/*.parquet"))


def test_strict_validation_fails_before_writing(mixed_files, tmp_path):
    with pytest.raises(ConstraintError):
        quarantine_files(mixed_files[1], str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_each_distinct_feed_row_is_either_valid_or_rejected(frame, tmp_path):
    file_metadata = (1, NOON, "20240909080000", "20240910000000", MIN)
    rows = [
        (*file_metadata, pos, 1.0, 2.0, text)
        for pos, text in enumerate(["24.0", "", None, "2 4"])
    ]
    valid_df, rejected_df = split_feed(frame(FEED, rows * 2), str(tmp_path / "feed"))
    assert collect_row_counts(valid_df, "pos", "value") == Counter(
        [(0, 24), (1, None), (2, None)]
    )
    assert collect_row_counts(rejected_df, "value", "reason", "copies") == Counter(
        [("2 4", "bad_value", 2)]
    )
