"""Tests that streams match batch results despite edge-case rows, out-of-order data and restarts."""

import os
from collections import Counter

import pytest

from forecast_lake import schemas
from forecast_lake.jobs.upkeep import import_store
from forecast_lake.plans import statements
from forecast_lake.plans.inputs import store_tables
from forecast_lake.sources.landing import stream_snapshots
from forecast_lake.sources.store import FILE_LOG, POINTS, REJECTED_FILES
from forecast_lake.sources.tables import stream_table
from forecast_lake.streaming import ingest, inversions, monitors, runner
from tests.duck import assert_matches_sql
from tests.samples import (
    MAX,
    MIN,
    make_feature_collection,
    read_rows,
    collect_row_counts,
    write_table,
    write_files,
)

STATEMENTS = statements.load()
A, B = (139.75, 35.5), (127.0, 26.25)


def stream_in_two_batches(spark, source_dir, tmp_path, table):
    """Write the table's unordered rows in two halves, yielding its stream after each write."""
    input_dir = tmp_path / f"{table}.parquet"
    input_dir.mkdir()
    for part in range(2):
        write_table(
            input_dir / f"{part}.parquet", table, read_rows(source_dir, table)[part::2]
        )
        yield stream_table(spark, str(tmp_path), table)


def crash_after(monkeypatch, module, function_name):
    """Patch a function so its next call completes, then raises before progress is checkpointed."""
    original = getattr(module, function_name)

    def call_then_crash(*args):
        monkeypatch.setattr(module, function_name, original)
        original(*args)
        raise InterruptedError("lost the application")

    monkeypatch.setattr(module, function_name, call_then_crash)
    return pytest.raises(Exception, match="lost the application")


@pytest.mark.parametrize(
    ("name", "job", "table"),
    [
        ("stream_new_targets", monitors.download_queue, "manifests"),
        ("stream_poll_sessions", monitors.poll_sessions, "manifests"),
        ("stream_arrival_windows", monitors.hourly_arrivals, "forecast_feed"),
        ("stream_unsettled_forecasts", monitors.unsettled_forecasts, "forecast_feed"),
        ("stream_inverted_pairs", inversions.inverted_pairs, "forecast_feed"),
    ],
)
def test_monitors_match_batch_result_after_restart(
    spark, odd_dir, tmp_path, monkeypatch, name, job, table
):
    state_dir = str(tmp_path / "state")
    streams = stream_in_two_batches(spark, odd_dir, tmp_path, table)
    job(next(streams), state_dir)
    stream = next(streams)
    writer_module = inversions if job is inversions.inverted_pairs else runner
    with crash_after(monkeypatch, writer_module, "write_batch"):
        job(stream, state_dir)
    assert_matches_sql(job(stream, state_dir), STATEMENTS[name], odd_dir)


def test_compacted_aggregate_does_not_read_earlier_changes(spark, tmp_path):
    input_dir = tmp_path / "store_dates.parquet"
    state_dir = tmp_path / "state"
    input_dir.mkdir()
    counts_stream = (
        stream_table(spark, str(tmp_path), "store_dates").groupBy("valid_date").count()
    )
    for batch_no, days in enumerate(["ab", "bc", "cd"]):
        write_table(
            input_dir / f"{batch_no}.parquet", "store_dates", list(enumerate(days))
        )
        result_df = runner.update_aggregate_table(
            counts_stream, ["valid_date"], str(state_dir), fold_every=2
        )
    # Deliberately corrupt the earlier change files so that reading them would fail.
    for path in state_dir.glob("changes/batch_no=[01]/*.parquet"):
        path.write_bytes(b"")
    assert collect_row_counts(result_df) == Counter(
        [("a", 1), ("b", 2), ("c", 2), ("d", 1)]
    )


def test_feed_stream_upserts_into_existing_store(spark, store, odd_dir, tmp_path):
    import_store(store, *store_tables(spark, odd_dir), check_keys=False)
    for feed_stream in stream_in_two_batches(spark, odd_dir, tmp_path, "forecast_feed"):
        ingest.ingest_feed_stream(feed_stream, store, str(tmp_path / "checkpoint"))
    facts_df = store.facts().select("valid_date", "lon", "lat", *schemas.MEASURES)
    assert_matches_sql(facts_df, STATEMENTS["upsert_measures"], odd_dir)


def test_landing_files_are_merged_into_store(spark, store, tmp_path, monkeypatch):
    make_filename = "20240909080000-20240910000000-{}.geojson".format
    landing_dir = tmp_path / "landing zone"
    checkpoint_dir = str(tmp_path / "checkpoint")
    # The misnamed file is synthetic test data.
    write_files(
        landing_dir,
        {
            f"2/{make_filename(MIN)}": make_feature_collection((A, 20)),
            "2/misnamed.geojson": "{}",
        },
    )
    file_stream = stream_snapshots(spark, str(landing_dir))
    with crash_after(monkeypatch, ingest, "ingest_files"):
        ingest.ingest_file_stream(file_stream, store, checkpoint_dir)

    older_files = {
        f"1/{make_filename(MIN)}": make_feature_collection((A, 1), (B, 2)),
        f"1/{make_filename(MAX)}": make_feature_collection((A, 30)),
    }
    write_files(landing_dir, older_files)
    for path in older_files:
        os.utime(landing_dir / path, (1e9, 1e9))
    ingest.ingest_file_stream(file_stream, store, checkpoint_dir)

    facts = collect_row_counts(store.facts(), "lon", "lat", *schemas.MEASURES)
    assert facts == Counter([(*A, 20, 30), (*B, 2, None)])
    assert collect_row_counts(store.read(POINTS)) == Counter([(1, *A), (2, *B)])
    assert collect_row_counts(store.read(FILE_LOG), "path") == Counter(
        zip([*older_files, f"2/{make_filename(MIN)}"])
    )
    assert collect_row_counts(
        store.read(REJECTED_FILES), "run_id", "reason"
    ) == Counter([(2, "bad_name")])


def test_files_are_consumed_exactly_once_despite_crash(spark, tmp_path, monkeypatch):
    initial_files = {"1/a.geojson": "é", "1/empty.geojson": "", "1/b.GEOJSON": "x"}
    file_stream = stream_snapshots(
        spark, write_files(tmp_path / "landing", initial_files)
    )
    state_dir = str(tmp_path / "consumer")
    with crash_after(monkeypatch, ingest, "write_batch"):
        ingest.record_files_in_ledger(file_stream, state_dir)
    write_files(tmp_path / "landing", {"2/a.geojson": "abc"})
    ingest.record_files_in_ledger(file_stream, state_dir)

    ledger_df = ingest.times_consumed(
        ingest.record_files_in_ledger(file_stream, state_dir)
    )
    assert collect_row_counts(ledger_df) == Counter(
        [(1, "a.geojson", 2, 1, 0), (2, "a.geojson", 3, 1, 1)]
    )
