"""Tests for downloads and end-to-end scrapes of a local mirror. All responses are synthetic."""

import io
from collections import Counter
from urllib.error import HTTPError, URLError

import pytest

from forecast_lake.analytics.downloads import (
    compute_completeness,
    compute_freshness,
    find_target_changes,
)
from forecast_lake.jobs import scrape
from forecast_lake.jobs.fetch import fetch_current
from forecast_lake.jobs.ingest import ingest_landing
from forecast_lake.schemas import MANIFESTS, SNAPSHOT_FILES
from forecast_lake.sources import downloads, landing, snapshots
from forecast_lake.sources.downloads import NOT_FOUND, DownloadLimits
from forecast_lake.sources.service import LiveService, RecordedService
from forecast_lake.sources.store import (
    FAILED_DOWNLOADS,
    FILE_LOG,
    REJECTED_FILES,
    UNREADABLE_MANIFESTS,
)
from forecast_lake.sources.tables import stream_table
from forecast_lake.streaming.ingest import ingest_feed_stream, ingest_file_stream
from tests.samples import (
    MAX,
    MIN,
    NOON,
    make_feature_collection,
    make_manifest,
    collect_row_counts,
    write_table,
    write_files,
)

COORDINATE = (139.75, 35.5)
URL = "https://forecasts.example/file"


class FakeResponse(io.BytesIO):
    def __init__(self, content, announced=None):
        super().__init__(content)
        self.headers = {"Content-Length": str(announced or len(content))}


def status(code):
    return HTTPError(URL, code, "", {}, io.BytesIO(b"<html>error page</html>"))


@pytest.mark.parametrize(
    ("outcomes", "expected"),
    [
        ([status(503), TimeoutError(), FakeResponse(b"map")], (b"map", None)),
        (
            [FakeResponse(b"ma", announced=3), status(429), FakeResponse(b"map")],
            (b"map", None),
        ),
        ([status(404)], (None, NOT_FOUND)),
        ([status(403)], (None, "HTTP 403")),
        (
            [status(500), status(500), URLError("no route")],
            (None, "URLError: no route"),
        ),
    ],
)
def test_only_transient_failures_are_retried(monkeypatch, outcomes, expected):
    remaining = list(outcomes)

    def fake_urlopen(url, timeout):
        assert (url, timeout) == (URL, 5)
        if isinstance(outcome := remaining.pop(0), Exception):
            raise outcome
        return outcome

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert (
        downloads.get(URL, DownloadLimits(timeout_seconds=5, pause_seconds=0))
        == expected
    )
    assert not remaining


def test_endless_response_times_out(monkeypatch):
    class EndlessResponse(FakeResponse):
        def read1(self, size):
            return b"."

    monkeypatch.setattr(
        "urllib.request.urlopen", lambda url, timeout: EndlessResponse(b"")
    )
    content, error = downloads.get(
        URL, DownloadLimits(timeout_seconds=0.01, attempts=1)
    )
    assert (content, error) == (None, "TimeoutError: the response took too long")


def test_connection_limit_caps_partition_count(frame):
    requests_df = frame({"url": "string"}, [(f"no address {n}",) for n in range(9)])
    responses_df = downloads.download(requests_df, DownloadLimits(connections=2))
    assert responses_df.rdd.getNumPartitions() == 2
    assert responses_df.filter("error LIKE 'bad address%'").count() == 9


def test_large_manifests_are_compared_without_truncation(frame):
    targets = [(f"{n:014d}", "20240910000000", MIN) for n in range(100_001)]
    polls = [
        (1, NOON, URL, make_manifest(*targets[:-1])),
        (2, NOON, URL, make_manifest(*targets[1:])),
    ]
    changes_df = (
        find_target_changes(frame(MANIFESTS, polls)).groupBy("run_id", "change").count()
    )
    assert set(collect_row_counts(changes_df)) == {
        (1, "added", 100_000),
        (2, "added", 1),
        (2, "withdrawn", 1),
    }


def publish_files(area_dir, files):
    """Write an area's manifest of the targets in ``files``, plus a file for each non-None body."""
    bodies_by_path = {
        "{}/none/{}/surf/{}/data.geojson".format(*target): body
        for target, body in files.items()
        if body is not None
    }
    write_files(area_dir, {"targetTimes.json": make_manifest(*files), **bodies_by_path})


@pytest.fixture
def service(frame, tmp_path):
    publish_files(
        tmp_path / "north",
        {
            ("20240909080000", "20240910000000", MIN): make_feature_collection(
                (COORDINATE, 20)
            ),
            ("20240909080000", "20240910090000", MAX): make_feature_collection(
                (COORDINATE, 30)
            ),
            ("20240909080000", "20240911000000", MIN): "<html>busy</html>",
            ("20240909080000", "20240911090000", MAX): "",
            ("20240909080000", "20240912000000", MIN): None,
        },
    )
    areas = [((tmp_path / name).as_uri(),) for name in ("north", "north", "offline")]
    return LiveService(
        frame({"root_url": "string"}, areas), DownloadLimits(connections=2)
    )


def test_fetch_writes_successful_downloads_and_reports_failures(service, tmp_path):
    landing_dir = tmp_path / "landing"
    results = fetch_current(service, str(landing_dir)).collect()

    assert Counter(row.status for row in results) == Counter(
        landed=3, empty=1, missing=1, no_manifest=1
    )
    file_sizes = {
        str(path.relative_to(landing_dir)): path.stat().st_size
        for path in landing_dir.glob("*/*")
    }
    assert file_sizes == {
        row.path: row.byte_count for row in results if row.status == "landed"
    }


def test_failed_scrape_publishes_nothing_and_next_run_ingests_its_files(
    spark, service, store, tmp_path, monkeypatch
):
    def raise_interrupted(_):
        raise InterruptedError

    landing_dir = str(tmp_path / "landing")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(scrape, "compact_store", raise_interrupted)
        scrape.scrape(service, landing_dir, store)
    assert store.release == 0

    older_issue = ("20240909020000", "20240910000000", MIN)
    publish_files(
        tmp_path / "north", {older_issue: make_feature_collection((COORDINATE, 18))}
    )
    scrape.scrape(service, landing_dir, store)

    assert store.release == 1
    facts = collect_row_counts(store.facts(), "valid_date", "min_temp", "max_temp")
    assert facts == Counter([("20240910", 18, 30)])
    assert store.pending(landing.list_snapshots(spark, landing_dir)).isEmpty()
    error_tables = (REJECTED_FILES, UNREADABLE_MANIFESTS, FAILED_DOWNLOADS)
    assert [store.read(table).count() for table in error_tables] == [1, 1, 0]


def test_recorded_scrape_is_idempotent(store, frame, tmp_path):
    found, missing = (
        ("20240909080000", "20240910000000", element) for element in (MIN, MAX)
    )
    polls = [(1, NOON, URL, make_manifest(found, missing)), (2, NOON, URL, None)]
    files = [
        (
            5,
            1,
            NOON,
            f"{'-'.join(found)}.geojson",
            make_feature_collection((COORDINATE, 20)),
        )
    ]
    service = RecordedService(frame(MANIFESTS, polls), frame(SNAPSHOT_FILES, files))

    for _ in range(2):
        scrape.scrape(service, str(tmp_path / "landing"), store)

    assert store.release == 1
    assert collect_row_counts(store.facts(), "min_temp", "max_temp") == {(20, None): 1}
    assert collect_row_counts(store.read(FAILED_DOWNLOADS), "status") == {
        ("missing",): 1
    }


def test_unplanned_file_is_not_ingested(store, frame, tmp_path):
    planned, unplanned = (
        ("20240909080000", "20240910000000", element) for element in (MIN, MAX)
    )
    landing_dir = write_files(
        tmp_path / "in",
        {f"1/{'-'.join(unplanned)}.geojson": make_feature_collection((COORDINATE, 99))},
    )
    files = [
        (
            5,
            1,
            NOON,
            f"{'-'.join(planned)}.geojson",
            make_feature_collection((COORDINATE, 20)),
        )
    ]
    polls_df = frame(MANIFESTS, [(1, NOON, URL, make_manifest(planned))])
    scrape.scrape(
        RecordedService(polls_df, frame(SNAPSHOT_FILES, files)), landing_dir, store
    )
    assert collect_row_counts(store.facts(), "min_temp", "max_temp") == {(20, None): 1}


def test_each_source_type_can_update_values_ingested_by_another(
    spark, service, store, tmp_path
):
    def get_min_temp():
        return store.facts().first().min_temp

    landing_dir = tmp_path / "landing"
    issue = ("20240909080000", "20240910000000", MIN)
    scrape.scrape(service, str(landing_dir), store)
    assert get_min_temp() == 20

    write_files(
        landing_dir,
        {f"later/{'-'.join(issue)}.geojson": make_feature_collection((COORDINATE, 9))},
    )
    file_stream = landing.stream_snapshots(spark, str(landing_dir))
    ingest_file_stream(file_stream, store, str(tmp_path / "files"))
    assert get_min_temp() == 9

    row = (1, NOON, *issue, 0, *COORDINATE, "5")
    write_table(tmp_path / "forecast_feed.parquet", "forecast_feed", [row])
    feed_stream = stream_table(spark, str(tmp_path), "forecast_feed")
    ingest_feed_stream(feed_stream, store, str(tmp_path / "feed"))
    assert get_min_temp() == 5

    write_files(
        landing_dir,
        {f"last/{'-'.join(issue)}.geojson": make_feature_collection((COORDINATE, 7))},
    )
    ingest_landing(store, str(landing_dir))
    assert get_min_temp() == 7

    # A stream that lost its last commit replays that batch; a new stream rereads every file.
    for commit in (tmp_path / "feed" / "commits").iterdir():
        commit.unlink()
    ingest_feed_stream(feed_stream, store, str(tmp_path / "feed"))
    ingest_file_stream(file_stream, store, str(tmp_path / "files again"), tidy_every=1)
    assert get_min_temp() == 7
    assert len(store.locations(FILE_LOG)) == 1


def test_area_is_flagged_as_starved_when_all_downloads_fail(frame):
    first, last = (
        (f"20240909{hour}0000", "20240910000000", MIN) for hour in ("02", "20")
    )
    polls_df = frame(
        MANIFESTS,
        [(1, NOON, URL, make_manifest(first)), (2, NOON, URL, make_manifest(last))],
    )
    files = [
        (
            7,
            99,
            NOON,
            f"{'-'.join(first)}.geojson",
            make_feature_collection((COORDINATE, 1), (COORDINATE, 2)),
        )
    ]
    valid_df = snapshots.get_valid_files(
        snapshots.validate_files(frame(SNAPSHOT_FILES, files))
    )
    assert collect_row_counts(
        compute_freshness(polls_df, valid_df), "hours_behind", "starved"
    ) == {(18, True): 1}
    assert collect_row_counts(compute_completeness(polls_df, valid_df)) == {
        (7, None, 1, None, None): 1
    }
