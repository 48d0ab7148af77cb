"""Tests for whole-file I/O, scratch space and store releases."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow import fs

from forecast_lake import scratch
from forecast_lake.operators.constraints import ConstraintError
from forecast_lake.session import run_concurrently
from forecast_lake.sources import files
from forecast_lake.sources.store import DATES, TEMPERATURE, Store
from tests.samples import collect_row_counts, write_files


def to_local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def test_files_of_any_name_and_size_round_trip(spark, frame, tmp_path):
    folder = str(tmp_path / "a 100% new földer")
    contents = {
        "top.gz": b"\x00\xff",
        "_a/.b/c:d %41.geojson": "é".encode(),
        "1/empty": b"",
    }
    rows = [*contents.items(), ("1/skipped", None)]

    for _ in range(2):
        files.write_files(frame({"path": "string", "content": "binary"}, rows), folder)

    files_df = files.read_files(files.list_files(spark, folder), folder)
    expected = Counter(
        (path, len(content), content) for path, content in contents.items()
    )
    assert collect_row_counts(files_df, "path", "byte_count", "content") == expected


def test_listing_can_be_filtered_by_subfolder(spark, frame, tmp_path):
    folder = write_files(tmp_path, {"1/a": "", "2/a": "", "2/1/a": ""})
    listing_df = files.list_files(
        spark, folder, only=frame({"path": "string"}, [("2",), ("3",)])
    )
    assert collect_row_counts(listing_df, "path") == Counter([("2/a",), ("2/1/a",)])


def test_listing_missing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        files.list_files(spark, str(tmp_path / "missing"))


@pytest.mark.parametrize("path", ["../outside", "/absolute", "a/../../b", ""])
def test_write_file_rejects_path_traversal(tmp_path, path):
    with pytest.raises(ValueError, match="relative path"):
        files.write_file(files.open_folder(tmp_path.as_uri()), path, b"x")


def test_failed_write_preserves_existing_file_and_leaves_no_temp_file(tmp_path):
    class FailingFileSystem(fs.SubTreeFileSystem):
        def move(self, source, target):
            raise OSError("lost the storage")

    (tmp_path / "map").write_bytes(b"old")
    with pytest.raises(OSError, match="lost"):
        files.write_file(
            FailingFileSystem(str(tmp_path), fs.LocalFileSystem()), "map", b"new"
        )
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "map": b"old"
    }


def test_chunk_by_size_splits_at_limit():
    chunks = files.chunk_by_size(["aa", "b", "cccc", "d"], len, limit=3)
    assert list(chunks) == [(0, ["aa", "b"]), (2, ["cccc"]), (3, ["d"])]


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    unscoped_folder = scratch.create_scratch_folder(spark, "outside")
    with scratch.scratch_scope(spark):
        scoped_folders = run_concurrently(
            spark, *[lambda: scratch.create_scratch_folder(spark, "inside")] * 2
        )
        assert all(to_local_path(folder).is_dir() for folder in scoped_folders)
    assert not any(to_local_path(folder).exists() for folder in scoped_folders)
    assert to_local_path(unscoped_folder).parent == to_local_path(
        scratch.get_shared_folder(spark)
    )
    assert to_local_path(unscoped_folder).is_dir()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_release_is_visible_to_readers_only_after_publishing(spark, store, frame):
    with store.next_release(batch="first"):
        store.append(DATES, frame(DATES.columns, [(1, "20240910")]))
        assert store.read(DATES).count() == 1
        early_reader = Store(spark, store.root)
    late_reader = Store(spark, store.root)
    assert (early_reader.read(DATES).count(), early_reader.batches) == (0, [])
    assert (late_reader.read(DATES).count(), late_reader.batches) == (1, ["first"])


def test_null_key_rolls_back_entire_release(store, frame):
    with pytest.raises(ConstraintError), store.next_release(batch="broken"):
        store.append(DATES, frame(DATES.columns, [(1, "20240910")]))
        store.append(TEMPERATURE, frame(TEMPERATURE.columns, [(None, 1, 2, 3)]))
    assert (store.release, store.batches, store.has(DATES)) == (0, [], False)


def test_replace_partitions_preserves_other_partitions_and_old_files(
    spark, store, frame
):
    with store.next_release():
        store.append(
            TEMPERATURE, frame(TEMPERATURE.columns, [(-1, 1, 0, 0), (2**40, 1, 0, 0)])
        )
    old_reader = Store(spark, store.root)
    with store.next_release():
        store.replace_partitions(
            TEMPERATURE, frame(TEMPERATURE.columns, [(-1, 2, 5, None)])
        )

    assert collect_row_counts(store.read(TEMPERATURE)) == Counter(
        [(-1, 2, 5, None), (2**40, 1, 0, 0)]
    )
    assert collect_row_counts(old_reader.read(TEMPERATURE, {(-1,)})) == Counter(
        [(-1, 1, 0, 0)]
    )
    assert store.unused_locations()[1:] == list(
        old_reader.locations(TEMPERATURE, {(-1,)})
    )


def test_concurrent_write_conflict_rejects_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.next_release(batch="slow"):
        with Store(spark, store.root).next_release(batch="fast"):
            pass
    assert store.batches == ["fast"]
