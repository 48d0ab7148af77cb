"""Tests that jobs produce the same result when tasks fail midway and are retried."""

from collections import Counter

from pyspark import TaskContext

from forecast_lake import schemas
from forecast_lake.jobs.ingest import ingest_feed
from forecast_lake.operators.numbering import add_row_numbers
from forecast_lake.sources.files import write_files
from tests.samples import MIN, NOON, collect_row_counts


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it emits half a batch."""

    def pass_through_or_fail(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(batch.num_rows // 2)
                raise ConnectionError("lost the executor")
            yield batch

    return df.mapInArrow(pass_through_or_fail, df.schema)


def test_add_row_numbers_tolerates_task_retries(spark):
    numbered_df = add_row_numbers(
        fail_first_task_attempt(spark.range(0, 3000, 3)), ["id"], "n", start=0
    )
    assert collect_row_counts(numbered_df) == Counter((3 * n, n) for n in range(1000))


def test_write_files_tolerates_task_retries(frame, tmp_path):
    files = {f"{n}.geojson": bytes([n]) for n in range(12)}
    files_df = frame({"path": "string", "content": "binary"}, files.items())
    assert collect_row_counts(
        write_files(fail_first_task_attempt(files_df), str(tmp_path))
    ) == Counter(zip(files))
    assert {
        path.name: path.read_bytes() for path in tmp_path.glob("*.geojson")
    } == files


def test_ingest_feed_tolerates_task_retries(store, frame):
    file_metadata = (1, NOON, "20240909080000", "20240910000000", MIN)
    feed_df = frame(
        schemas.FEED,
        [(*file_metadata, n, float(n), 0.0, str(-n)) for n in range(1, 31)],
    )
    ingest_feed(store, fail_first_task_attempt(feed_df))
    facts = collect_row_counts(store.facts(), "point_id", "lon", "min_temp")
    assert facts == Counter((n, n, -n) for n in range(1, 31))
