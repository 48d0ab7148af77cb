"""Tests for store upserts and maintenance. The malformed input files are synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from forecast_lake import schemas
from forecast_lake.jobs import ingest, upkeep
from forecast_lake.operators.constraints import ConstraintError
from forecast_lake.plans import statements
from forecast_lake.sources import folders
from forecast_lake.sources.store import (
    DATES,
    FILE_LOG,
    ORPHAN_FACTS,
    POINTS,
    REJECTED_FILES,
    REJECTED_ROWS,
    STAR_TABLES,
    TEMPERATURE,
    Store,
)
from forecast_lake.sources.tables import read_table
from tests.duck import assert_matches_sql
from tests.samples import (
    MAX,
    MIN,
    NOON,
    make_feature_collection,
    collect_row_counts,
    write_files,
)

A = (139.75, 35.5)
B = (141.0, 43.0625)
C = (127.6875, 26.25)


def collect_temperatures(store):
    return collect_row_counts(
        store.facts(), "valid_date", "lon", "lat", "min_temp", "max_temp"
    )


def make_feed_rows(
    snapshot_id, valid_date, element, *readings, basetime="20240909080000"
):
    metadata = (basetime, f"{valid_date}000000", element)
    return [
        (snapshot_id, NOON, *metadata, pos, *coords, value)
        for pos, (coords, value) in enumerate(readings)
    ]


def test_file_batches_upsert_each_measure_independently(store, tmp_path):
    first_batch = {
        f"1/20240909080000-20240910000000-{MIN}.geojson": make_feature_collection(
            (A, 24), (B, "15")
        ),
        f"1/deep/er/20240909080000-20240910090000-{MAX}.geojson": make_feature_collection(
            (A, 33), (B, 25.0)
        ),
        f"1/20240909080000-20240912000000-{MIN}.geojson": make_feature_collection(),
        f"1/20240909080000-20240913000000-{MIN}.geojson": make_feature_collection(
            (C, 1), (A, "n/a")
        ),
        "1/notes.txt": "not a snapshot",
    }
    second_batch = {
        f"2/20240909200000-20240910000000-{MIN}.geojson": make_feature_collection(
            (A, 22), (A, 23), (B, None), (C, 27)
        ),
        f"2/20240909200000-20240911230000-{MAX}.geojson": make_feature_collection(
            (B, -1)
        ),
        f"2/20240909200000-20240914000000-{MAX}.geojson": "",
    }
    for batch in (first_batch, second_batch, {}):
        ingest.ingest_landing(store, write_files(tmp_path / "landing", batch))

    assert store.release == 2
    assert collect_temperatures(store) == Counter(
        [
            ("20240910", *A, 23, 33),
            ("20240910", *B, None, 25),
            ("20240910", *C, 27, None),
            ("20240911", *B, None, -1),
        ]
    )
    assert collect_row_counts(store.read(POINTS)) == Counter(
        [(1, *A), (2, *B), (3, *C)]
    )
    assert collect_row_counts(store.read(DATES)) == Counter(
        enumerate(["20240910", "20240912", "20240911"], 1)
    )
    assert collect_row_counts(store.read(REJECTED_FILES), "reason") == {
        ("bad_value",): 1,
        ("empty_body",): 1,
    }
    file_log = collect_row_counts(
        store.read(FILE_LOG), "dates_added", "points_added", "facts_written"
    )
    assert file_log == Counter([(1, 2, 2), (0, 0, 2), (1, 0, 0), (0, 1, 4), (1, 0, 1)])


def test_file_is_reingested_only_when_rewritten(store, tmp_path):
    min_path, max_path = (
        f"1/20240909080000-20240910000000-{element}.geojson" for element in (MIN, MAX)
    )
    full_body = make_feature_collection((A, 30))
    first_batch = {min_path: make_feature_collection((A, 20)), max_path: full_body[:40]}
    rewritten_batch = {min_path: make_feature_collection((A, 21)), max_path: full_body}
    for batch in (first_batch, rewritten_batch, {}):
        ingest.ingest_landing(store, write_files(tmp_path / "landing", batch))
    assert (store.release, collect_temperatures(store)) == (
        2,
        Counter([("20240910", *A, 21, 30)]),
    )
    assert collect_row_counts(store.read(FILE_LOG), "path") == {
        (min_path,): 2,
        (max_path,): 1,
    }


def test_strict_ingest_writes_nothing_on_invalid_file(store, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing", {"1/misnamed.geojson": make_feature_collection((A, 1))}
    )
    with pytest.raises(ConstraintError, match="bad_name"):
        ingest.ingest_landing(store, landing_dir, strict=True)
    assert not (tmp_path / "store").exists()


@pytest.mark.parametrize(
    ("policy", "kept"), [(ingest.LAST_ARRIVAL, 30), (ingest.NEWEST_ISSUE, 33)]
)
def test_late_arriving_forecast_follows_conflict_policy(store, frame, policy, kept):
    newer_rows = make_feed_rows(1, "20240910", MAX, (A, "33"))
    late_rows = make_feed_rows(2, "20240910", MAX, (A, "30"), basetime="20240909020000")
    ingest.ingest_feed(store, frame(schemas.FEED, newer_rows), policy)
    ingest.ingest_feed(store, frame(schemas.FEED, late_rows), policy)
    assert collect_temperatures(store) == Counter([("20240910", *A, None, kept)])


def test_newest_issue_policy_is_invariant_to_batching_replay_and_compaction(
    spark, store, odd_dir
):
    feed_df = read_table(spark, odd_dir, "forecast_feed")
    in_first_batch = F.xxhash64("snapshot_id", "pos") > 0
    ingest.ingest_feed(store, feed_df.filter(in_first_batch), ingest.NEWEST_ISSUE)
    ingest.ingest_feed(store, feed_df.filter(~in_first_batch), ingest.NEWEST_ISSUE)
    upkeep.compact_store(store)
    ingest.ingest_feed(store, feed_df.filter(in_first_batch), ingest.NEWEST_ISSUE)

    sql = statements.load()
    assert_matches_sql(
        store.facts().select("valid_date", "lon", "lat", *schemas.MEASURES),
        "SELECT replace(at_date::TEXT, '-', '') AS valid_date, lon, lat, min_temp, max_temp "
        f"FROM ({sql['daily_temperature']})",
        odd_dir,
    )
    rejected_df = store.read(REJECTED_ROWS).select(
        "snapshot_id", "pos", "reason", "value", "copies"
    )
    assert_matches_sql(rejected_df, sql["quarantine_feed_rows"], odd_dir)


def test_point_ids_are_assigned_once_in_arrival_order(store, frame):
    rows = make_feed_rows(2, "bad day", MIN, (C, "1"), (B, "1")) + make_feed_rows(
        1, "", MAX, (B, "n/a")
    )
    for _ in range(2):
        ingest.add_points_by_arrival(store, frame(schemas.FEED, rows))
    assert (store.release, collect_row_counts(store.read(POINTS))) == (
        1,
        Counter([(1, *B), (2, *C)]),
    )


def test_interrupted_ingest_is_atomic_and_resumable(spark, store, frame, monkeypatch):
    first_df = frame(schemas.FEED, make_feed_rows(1, "20240910", MIN, (B, "1")))
    second_df = frame(
        schemas.FEED, make_feed_rows(2, "20240911", MIN, (A, "2"), (B, "3"))
    )
    ingest.ingest_batches(store, {"one": first_df})
    initial_locations = store.locations(TEMPERATURE)

    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(store, "replace_partitions", raise_interrupted)
    with pytest.raises(InterruptedError):
        ingest.ingest_batches(store, {"one": first_df, "two": second_df})
    reopened_store = Store(spark, store.root)
    assert any("/points/" in location for location in reopened_store.unused_locations())
    assert collect_row_counts(reopened_store.read(POINTS)) == Counter([(1, *B)])

    ingest.ingest_batches(reopened_store, {"one": None, "two": second_df})
    assert reopened_store.batches == ["one", "two"]
    assert collect_row_counts(reopened_store.read(POINTS)) == Counter(
        [(1, *B), (2, *A)]
    )
    assert initial_locations.items() < reopened_store.locations(TEMPERATURE).items()
    expected_checksums = [("20240910", 1, 1, None), ("20240911", 2, 5, None)]
    assert collect_row_counts(
        upkeep.compute_daily_checksums(reopened_store)
    ) == Counter(expected_checksums)


def test_import_quarantines_orphans_and_rejects_duplicate_keys_or_non_empty_store(
    store, frame
):
    dates_df = frame(DATES.columns, [(7, "20240910")])
    points_df = frame(POINTS.columns, [(3, *A)])
    facts = [(7, 3, 1, 2), (8, 3, 0, 0), (7, 4, 0, 0)]

    with pytest.raises(ConstraintError, match="repeated key"):
        upkeep.import_store(
            store, dates_df, points_df, frame(TEMPERATURE.columns, facts * 2)
        )
    upkeep.import_store(store, dates_df, points_df, frame(TEMPERATURE.columns, facts))
    with pytest.raises(ConstraintError, match="not empty"):
        upkeep.import_store(store, dates_df, points_df, frame(TEMPERATURE.columns, []))

    assert collect_row_counts(store.read(TEMPERATURE)) == Counter(facts[:1])
    assert collect_row_counts(
        store.read(ORPHAN_FACTS), *TEMPERATURE.columns
    ) == Counter(facts[1:])


def test_init_creates_only_missing_tables_and_is_idempotent(store, frame, tmp_path):
    with store.next_release():
        store.append(DATES, frame(DATES.columns, [(1, "20240910")]))
    upkeep.init_store(store)
    initial_paths = set(tmp_path.rglob("*"))
    upkeep.init_store(store)

    assert set(tmp_path.rglob("*")) == initial_paths
    for table in STAR_TABLES:
        assert store.has(table)
        assert dict(store.read(table).dtypes) == table.columns
    counts = collect_row_counts(upkeep.describe_store(store), "table_name", "row_count")
    assert counts == Counter([("dates", 1), ("points", 0), ("temperature", 0)])


def get_table_size(store, table, partitions=None):
    return sum(
        folders.sizes(store.spark, store.locations(table, partitions)).values(),
        folders.Size(),
    )


def test_compaction_merges_small_files_splits_large_partitions_and_preserves_rows(
    store, frame
):
    large_partition = [(1, n * n, n * 7919 % 1009, None) for n in range(20_000)]
    small_partition = [(2, n, None, n) for n in range(30)]
    compact_partition = [(3, 1, 0, 0)]
    with store.next_release():
        store.append(
            TEMPERATURE,
            frame(TEMPERATURE.columns, large_partition + small_partition).repartition(
                12
            ),
        )
        store.append(TEMPERATURE, frame(TEMPERATURE.columns, compact_partition))
    old_locations = store.locations(TEMPERATURE)
    compact_location = store.locations(TEMPERATURE, {(3,)})
    size_before = get_table_size(store, TEMPERATURE)

    (result,) = upkeep.compact_store(
        store, get_table_size(store, TEMPERATURE, {(1,)}).bytes // 3 + 1
    )

    assert [
        get_table_size(store, TEMPERATURE, {(date_id,)}).files for date_id in (1, 2, 3)
    ] == [3, 1, 1]
    assert result == upkeep.CompactionResult(
        "temperature", size_before, get_table_size(store, TEMPERATURE)
    )
    assert result.before.bytes > result.after.bytes > 0
    assert store.locations(TEMPERATURE, {(3,)}) == compact_location
    assert all(
        Path(location.removeprefix("file:")).is_dir() for location in old_locations
    )
    assert collect_row_counts(store.read(TEMPERATURE)) == Counter(
        large_partition + small_partition + compact_partition
    )


def test_compaction_skips_files_at_target_size_and_is_idempotent(store, frame):
    points = [(n, n / 7, n / 11) for n in range(5000)]
    with store.next_release():
        store.append(POINTS, frame(POINTS.columns, points[2:]).coalesce(1))
        (large_file_location,), target_bytes = (
            store.locations(POINTS),
            get_table_size(store, POINTS).bytes,
        )
        store.append(POINTS, frame(POINTS.columns, points[:1]).coalesce(1))
        store.append(POINTS, frame(POINTS.columns, points[1:2]).coalesce(1))

    (first_run,), (second_run,) = (
        upkeep.compact_store(store, target_bytes) for _ in range(2)
    )

    assert (first_run.before.files, first_run.after.files, second_run.after) == (
        3,
        2,
        first_run.after,
    )
    assert large_file_location in store.locations(POINTS)
    assert store.release == 2
    assert collect_row_counts(store.read(POINTS)) == Counter(points)
