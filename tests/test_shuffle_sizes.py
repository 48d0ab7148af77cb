"""Tests that post-shuffle tasks stay small even if the session sets few shuffle partitions."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from forecast_lake.analytics.revision_models import get_first_and_final_values
from forecast_lake.jobs.ingest import ingest_batches
from forecast_lake.jobs.quarantine import split_feed
from forecast_lake.plans.catalogue import get_all_queries
from forecast_lake.plans.inputs import copy_store
from forecast_lake.sources.feed import readings
from forecast_lake.sources.parquet import get_session_for_shuffle, with_sized_shuffles
from forecast_lake.sources.store import Store
from forecast_lake.sources.tables import TABLE_SCHEMAS, read_table, stream_table
from forecast_lake.streaming.ingest import ingest_feed_stream
from forecast_lake.streaming.monitors import unsettled_forecasts

NUM_POINTS = 4000
NUM_ISSUES = 3
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
REPORTS = [
    "daily_temperature",
    "forecast_as_of",
    "ingest_change_feed",
    "forecast_history",
    "late_overwrites",
    "stream_unsettled_forecasts",
    "revision_by_lead",
]


@pytest.fixture(scope="module")
def narrow(spark):
    """A session with one shuffle partition, in which the test tables span several input splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "12k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def mesh_dir(spark, tmp_path_factory):
    """A synthetic one-day store and a feed whose issues for that day arrive newest first."""
    data_dir = tmp_path_factory.mktemp("mesh")
    issue_expr = f"(id div {NUM_POINTS})"
    feed_exprs = [
        issue_expr,
        "'2024-08-01'",
        f"20240801050000 - {issue_expr} * 10000",
        "20240802090000",
    ]
    feed_exprs += [
        "'max_temp_point'",
        "id",
        f"id % {NUM_POINTS}",
        "35",
        f"20 + {issue_expr} * (id % 5)",
    ]
    tables = {
        "forecast_feed": (NUM_POINTS * NUM_ISSUES, feed_exprs),
        "store_dates": (1, ["1", "20240802"]),
        "store_points": (NUM_POINTS, ["id", "id", "35"]),
        "store_temperature": (NUM_POINTS, ["1", "id", "10", "15"]),
    }
    for name, (num_rows, exprs) in tables.items():
        columns = zip(exprs, TABLE_SCHEMAS[name].items(), strict=True)
        typed_columns = [
            F.expr(expr).cast(dtype).alias(column) for expr, (column, dtype) in columns
        ]
        spark.range(num_rows, numPartitions=1).select(typed_columns).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def fewest_partitions(monkeypatch, capsys):
    """A function returning the minimum partition count of shuffles on a column in captured plans."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(self, *args, **options):
        self._df.explain()
        original_write(self, *args, **options)

    def get_min_partitions(column, partitioning="hash"):
        pattern = (
            rf"Exchange {partitioning}partitioning\(.*\b{column}#.*, (\d+)\), [A-Z]"
        )
        return min(map(int, re.findall(pattern, capsys.readouterr().out)))

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return get_min_partitions


def collect_measure_counts(store):
    return Counter(map(tuple, store.facts().select("min_temp", "max_temp").collect()))


def get_expected_measure_counts():
    return {(10, 20 + (NUM_ISSUES - 1) * step): NUM_POINTS // 5 for step in range(5)}


def test_shuffle_partitions_scale_with_input_without_modifying_session(spark):
    original_conf = spark.conf.getAll
    small_conf, large_conf = (
        get_session_for_shuffle(spark, size).conf for size in (2**30, 10 * 2**30)
    )
    assert [
        conf.get("spark.sql.shuffle.partitions") for conf in (small_conf, large_conf)
    ] == ["256", "2560"]
    assert int(large_conf.get(ADVISORY_PARTITION_SIZE_KEY)) == 32 * 2**20
    assert spark.conf.getAll == original_conf


def test_finer_partition_settings_are_preserved(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "999")
    session.conf.set(ADVISORY_PARTITION_SIZE_KEY, "16k")
    conf = get_session_for_shuffle(session, 2**30).conf
    assert (
        conf.get("spark.sql.shuffle.partitions"),
        conf.get(ADVISORY_PARTITION_SIZE_KEY),
    ) == ("999", "16384")


def test_dataframes_of_small_or_unknown_size_are_returned_unchanged(spark):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "id int"
    )
    for df in (
        spark.range(10),
        unknown_size_df,
        spark.readStream.format("rate").load(),
    ):
        assert with_sized_shuffles(df) is df


def test_batch_aggregation_uses_multiple_partitions(
    narrow, mesh_dir, tmp_path, fewest_partitions
):
    store = Store(narrow, str(tmp_path))
    ingest_batches(store, {"all": read_table(narrow, mesh_dir, "forecast_feed")})
    assert fewest_partitions("lon") > 1
    assert store.facts().count() == NUM_POINTS


def test_batch_merge_uses_multiple_partitions(
    narrow, mesh_dir, capsys, fewest_partitions
):
    store = copy_store(narrow, mesh_dir)
    capsys.readouterr()
    ingest_batches(store, {"all": read_table(narrow, mesh_dir, "forecast_feed")})
    assert fewest_partitions("date_id") > 1
    assert collect_measure_counts(store) == get_expected_measure_counts()


def test_import_uses_more_range_partitions_than_cores(
    narrow, mesh_dir, monkeypatch, fewest_partitions
):
    monkeypatch.setattr("forecast_lake.sources.releases.task_count", lambda spark: 1)
    store = copy_store(narrow, mesh_dir)
    assert fewest_partitions("point_id", "range") > 1
    assert collect_measure_counts(store) == {(10, 15): NUM_POINTS}


def test_fact_to_point_join_uses_multiple_partitions(
    narrow, mesh_dir, fewest_partitions
):
    get_all_queries()["upsert_measures"](narrow, mesh_dir).explain()
    assert fewest_partitions("point_id") > 1


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_same_rows_with_multiple_partitions(
    spark, narrow, mesh_dir, fewest_partitions, name
):
    query = get_all_queries()[name]
    report_df = query(narrow, mesh_dir)
    report_df.explain()
    assert fewest_partitions("lon") > 1
    row_counts = Counter(report_df.collect())
    assert row_counts and row_counts == Counter(query(spark, mesh_dir).collect())


def test_first_and_final_values_use_multiple_partitions(
    narrow, mesh_dir, fewest_partitions
):
    values_df = get_first_and_final_values(
        readings(read_table(narrow, mesh_dir, "forecast_feed"))
    )
    values_df.explain()
    assert fewest_partitions("lon") > 1
    assert Counter(row.final_value for row in values_df.collect()) == {20: NUM_POINTS}


def test_stream_state_partitions_scale_with_backlog(narrow, mesh_dir, tmp_path):
    flagged_df = unsettled_forecasts(
        stream_table(narrow, mesh_dir, "forecast_feed"), str(tmp_path)
    )
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) > 1
    assert flagged_df.count() == NUM_POINTS * 2 // 5


def test_duplicate_counting_uses_multiple_partitions(
    narrow, mesh_dir, tmp_path, fewest_partitions
):
    feed_df = read_table(narrow, mesh_dir, "forecast_feed")
    valid_df, rejected_df = split_feed(feed_df.union(feed_df), f"{tmp_path}/feed")
    assert fewest_partitions("snapshot_id") > 1
    assert Counter(row.copies for row in valid_df.collect()) == {
        2: NUM_POINTS * NUM_ISSUES
    }
    assert rejected_df.isEmpty()
    assert valid_df.sparkSession is narrow


def test_micro_batch_aggregation_uses_multiple_partitions(
    narrow, mesh_dir, tmp_path, fewest_partitions
):
    store = copy_store(narrow, mesh_dir)
    schema = read_table(narrow, mesh_dir, "forecast_feed").schema
    feed_stream = narrow.readStream.schema(schema).parquet(
        f"{mesh_dir}/forecast_feed.parquet"
    )
    ingest_feed_stream(feed_stream, store, str(tmp_path))
    assert fewest_partitions("lon") > 1
    assert collect_measure_counts(store) == get_expected_measure_counts()
