"""Test JSON parsing edge cases with synthetic payloads in an unconfigured Spark session."""

from collections import Counter

import pytest

from forecast_lake.plans import monitoring, scraping
from tests.samples import MIN, NOON, collect_row_counts, write_table

SNAPSHOT_FILENAME = f"20240909080000-20240910000000-{MIN}.geojson"
MANIFEST_ENTRY = (
    f'"basetime":"20240909080000","validtime":"20240910000000","elements":["{MIN}"]'
)


def make_snapshot_body(value: str, extra_members: str = "") -> str:
    geometry = '"geometry":{"type":"Point","coordinates":[1,2]}'
    return f'{{"features":[{{{extra_members}{geometry},"properties":{{"value" : {value}}}}}]}}'


# Each case is (JSON body, expected rejection reason, expected feature values).
SNAPSHOT_CASES = [
    (make_snapshot_body("24", '"id":1,"id":2,'), None, [24]),
    (make_snapshot_body("24", '"note":"\\"value\\": 1.5",'), None, [24]),
    (make_snapshot_body("24." + "0" * 40), None, [24]),
    (make_snapshot_body("-0.0"), None, [0]),
    (make_snapshot_body("24." + "0" * 40 + "1"), "bad_value", [None]),
    (make_snapshot_body("2.4e1"), "bad_value", [None]),
    (make_snapshot_body("24E0"), "bad_value", [None]),
    (make_snapshot_body("24."), "bad_json", []),
    (make_snapshot_body("024.0"), "bad_json", []),
    (make_snapshot_body("24") + ',"x":1', "bad_json", []),
    ('null,"document":' + make_snapshot_body("24"), "bad_json", []),
]
MANIFEST_CASES = [
    f'[{{{MANIFEST_ENTRY},"id":1,"id":2}}]',
    f'[{{{MANIFEST_ENTRY}}}],"x":1',
    f'1,"document":[{{{MANIFEST_ENTRY}}}]',
]


@pytest.fixture
def folder(tmp_path):
    snapshot_rows = [
        (i, i, NOON, SNAPSHOT_FILENAME, body)
        for i, (body, _, _) in enumerate(SNAPSHOT_CASES)
    ]
    manifest_rows = [
        (i, NOON, f"area-{i}", body) for i, body in enumerate(MANIFEST_CASES)
    ]
    write_table(tmp_path / "snapshot_files.parquet", "snapshot_files", snapshot_rows)
    write_table(tmp_path / "manifests.parquet", "manifests", manifest_rows)
    return str(tmp_path)


def test_parses_valid_snapshots_and_quarantines_invalid_ones(spark, folder):
    features_df = scraping.scan_snapshot_features(spark.newSession(), folder)
    assert collect_row_counts(features_df, "download_id", "value") == Counter(
        (i, value)
        for i, (_, _, values) in enumerate(SNAPSHOT_CASES)
        for value in values
    )
    quarantined_df = scraping.quarantine_snapshot_files(spark.newSession(), folder)
    assert collect_row_counts(quarantined_df, "download_id", "reason") == Counter(
        (i, reason) for i, (_, reason, _) in enumerate(SNAPSHOT_CASES) if reason
    )


def test_batch_and_streaming_plans_reject_malformed_manifests(spark, folder):
    assert collect_row_counts(
        scraping.plan_downloads(spark.newSession(), folder), "run_id"
    ) == {(0,): 1}
    targets_df = monitoring.stream_new_targets(spark.newSession(), folder)
    assert collect_row_counts(targets_df, "root_url") == {("area-0",): 1}
    sessions_df = monitoring.stream_poll_sessions(spark.newSession(), folder)
    assert collect_row_counts(sessions_df, "failed_polls") == {(0,): 1, (1,): 2}
