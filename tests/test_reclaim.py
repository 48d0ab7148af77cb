"""Tests for reclaiming space, reopening a store, and merging duplicate points."""

import shutil
from collections import Counter
from pathlib import Path

import pytest

from forecast_lake.jobs import ingest
from forecast_lake.jobs.inbox import Inbox
from forecast_lake.jobs.reclaim import reclaim_space
from forecast_lake.jobs.twins import merge_duplicate_points
from forecast_lake.jobs.upkeep import import_store, compact_and_vacuum_store
from forecast_lake.schemas import SNAPSHOT_FILES
from forecast_lake.sources import folders
from forecast_lake.sources.store import (
    MERGED_POINTS,
    POINTS,
    REJECTED_FILES,
    STAR_TABLES,
    TEMPERATURE,
    Store,
)
from tests.samples import MIN, NOON, make_feature_collection, collect_row_counts


@pytest.fixture
def aged(store, frame):
    """A store with four releases: day 1 is written once, and day 2 holds the release number."""
    for release in range(1, 5):
        rows = [(day, 1, release, None) for day in ((1, 2) if release == 1 else (2,))]
        with store.next_release():
            store.replace_partitions(TEMPERATURE, frame(TEMPERATURE.columns, rows))
    return store


def collect_min_temperatures(view):
    return sorted(collect_row_counts(view.read(TEMPERATURE), "date_id", "min_temp"))


def test_reclaim_removes_unused_files_and_preserves_retained_releases(
    aged, frame, tmp_path
):
    with pytest.raises(InterruptedError), aged.next_release():
        aged.append(POINTS, frame(POINTS.columns, [(1, 0.0, 0.0)]))
        raise InterruptedError
    reader = aged.as_of(3)

    first, second = (reclaim_space(aged, keep=2) for _ in range(2))

    assert (
        first.after.files < first.before.files
        and first.after.bytes < first.before.bytes
    )
    assert (second.removed, second.left, second.after) == ([], [], first.after)
    assert len(list(tmp_path.glob("store/**/*.parquet"))) == 3
    assert (collect_min_temperatures(reader), collect_min_temperatures(aged)) == (
        [(1, 1), (2, 3)],
        [(1, 1), (2, 4)],
    )


def test_interrupted_reclaim_loses_no_rows(spark, aged, monkeypatch):
    original_remove = folders.remove_own
    allowed_calls = iter(range(3))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            folders,
            "remove_own",
            lambda *args: (next(allowed_calls), original_remove(*args)),
        )
        reclaim_space(aged, keep=1)
    assert collect_min_temperatures(Store(spark, aged.root)) == [(1, 1), (2, 4)]
    assert len(reclaim_space(aged, keep=1).removed) == 3


def test_reclaim_reports_but_keeps_files_from_other_applications(spark, aged, tmp_path):
    external_store = Store(
        spark, str(shutil.copytree(tmp_path / "store", tmp_path / "foreign"))
    )
    report = reclaim_space(external_store, keep=1)
    assert (report.removed, len(report.left), report.after) == ([], 6, report.before)


def test_compact_and_vacuum_reduces_file_count(store, frame, tmp_path):
    rows = [(1, point_id, 0, 0) for point_id in range(20)]
    with store.next_release():
        store.append(TEMPERATURE, frame(TEMPERATURE.columns, rows).repartition(5))
    report = compact_and_vacuum_store(store, keep=1)
    assert report.after.files < report.before.files
    assert len(list(tmp_path.glob("store/**/*.parquet"))) == 1
    assert collect_row_counts(store.read(TEMPERATURE)) == Counter(rows)


@pytest.mark.parametrize(("note", "listings"), [("4", 0), ("2", 0), ("", 1), ("77", 1)])
def test_opening_store_lists_releases_only_if_release_hint_is_invalid(
    spark, aged, monkeypatch, note, listings
):
    folders.write_text(spark, f"{aged.root}/releases/newest", note)
    original_find, calls = folders.find, []
    monkeypatch.setattr(
        folders, "find", lambda *args: calls.append(args) or original_find(*args)
    )
    assert (Store(spark, aged.root).release, len(calls)) == (4, listings)


def test_inbox_accepts_repeated_filename_and_is_cleared_only_after_publishing(
    store, frame, monkeypatch
):
    def make_downloads(snapshot_id, body):
        file_name = f"20240909080000-20240910000000-{MIN}.geojson"
        return frame(
            {**SNAPSHOT_FILES, "root_url": "string"},
            [(snapshot_id, 1, NOON, file_name, body, "a")],
        )

    inbox = Inbox(store)
    full_body = make_feature_collection(((1, 2), 20))
    inbox_dir = Path(inbox.folder.removeprefix("file:"))
    inbox.deliver(make_downloads(1, full_body[:30]))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(store, "replace_partitions", None)
        inbox.deliver(make_downloads(2, full_body))
    assert [path.read_text() for path in inbox_dir.glob("*/*")] == [full_body]

    for _ in range(2):
        inbox.deliver(make_downloads(2, full_body))
    assert (store.release, collect_row_counts(store.facts(), "min_temp")) == (
        2,
        {(20,): 1},
    )
    assert collect_row_counts(store.read(REJECTED_FILES), "body") == {
        (full_body[:30],): 1
    }
    assert not inbox_dir.exists()


def test_point_merge_is_transitive_and_idempotent_and_ids_are_not_reused(store, frame):
    points = [
        (1, 10.0, 0.0),
        (2, 50.0, 0.0),
        (3, 10.0000008, 0.0),
        (4, 10.0000016, 0.0),
    ]
    facts = [
        (1, 1, None, 30),
        (1, 3, 21, 31),
        (1, 4, 22, 32),
        (1, 2, 5, 6),
        (2, 4, None, None),
    ]
    table_rows = ([(1, "20240910"), (2, "20240911")], points, facts)
    import_store(
        store,
        *[frame(table.columns, rows) for table, rows in zip(STAR_TABLES, table_rows)],
    )

    for _ in range(2):
        merge_duplicate_points(store)

    assert store.release == 2
    expected = [(1, 1, 21, 30), (1, 2, 5, 6), (2, 1, None, None)]
    assert collect_row_counts(store.read(TEMPERATURE)) == Counter(expected)
    assert collect_row_counts(store.read(MERGED_POINTS), "point_id", "survivor_id") == {
        (3, 1): 1,
        (4, 1): 1,
    }
    ingest.add_points(store, frame({"lon": "double", "lat": "double"}, [(70.0, 0.0)]))
    assert sorted(collect_row_counts(store.read(POINTS), "point_id")) == [
        (1,),
        (2,),
        (5,),
    ]
