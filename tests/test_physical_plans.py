"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from forecast_lake.jobs.ingest import ingest_feed
from forecast_lake.plans.catalogue import get_all_queries
from forecast_lake.sources.feed import checked_revisions, usable_revisions
from forecast_lake.sources.manifests import build_download_plan
from forecast_lake.sources.service import RecordedService
from forecast_lake.sources.tables import read_table

# Expected shuffles per query when no table is below the auto-broadcast threshold.
EXPECTED_SHUFFLE_COUNTS = {
    "discover_snapshot_files": 0,
    "forecast_as_of": 1,
    "late_overwrites": 1,
    "forecast_history": 2,
    "first_row_per_date": 1,
    "first_shard_per_date": 1,
    "points_as_wkt": 1,
    "point_gaps": 1,
    "suspect_temperatures": 1,
    "interpolate_missing_days": 1,
    "trailing_week_anomaly": 1,
    "hot_spells": 1,
    "degree_days": 1,
    "monthly_point_summary": 1,
    "seasonal_curve_fit": 1,
    "approx_temperature_quantiles": 1,
}


@pytest.fixture
def plan_of(cluster_like, data_dir, capsys):
    def explain(name, mode="simple"):
        get_all_queries()[name](cluster_like, data_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_queries_run_in_jvm_with_expected_shuffle_count(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange ", plan)) == EXPECTED_SHUFFLE_COUNTS[name]
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|InArrow", plan)


@pytest.mark.parametrize("name", ["reconcile_downloads", "scan_snapshot_features"])
def test_each_json_body_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


def test_feed_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("late_overwrites", "formatted")
    assert re.search(r"PushedFilters: .*In\(element", plan)
    assert "fetched_at" not in plan
    assert "partial_max" in plan
    assert not re.search(r"Condition : .*concat", plan)


def test_feed_validation_codegen_stays_below_jit_method_size_limit(
    spark, data_dir, capsys
):
    feed_df = read_table(spark, data_dir, "forecast_feed")
    for revisions_df in (usable_revisions(feed_df), checked_revisions(feed_df)):
        revisions_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JIT limit is 8,000 bytes. Leave headroom, as downstream operators add to the same method.
    assert 0 < max(map(int, method_sizes)) < 6000


def test_daily_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("daily_extremes"))


def test_bodies_are_hashed_before_any_shuffle(plan_of):
    plan = plan_of("repeated_downloads", "formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs
    assert not any("body" in columns for columns in shuffle_inputs)


def test_vectorized_reader_is_disabled_only_for_file_body_tables(
    spark, data_dir, capsys
):
    files_df, feed_df = (
        read_table(spark, data_dir, name)
        for name in ("snapshot_files", "forecast_feed")
    )
    joined_df = files_df.join(feed_df, "fetched_at")
    joined_df.explain()
    scans = re.findall(
        r"FileScan parquet \[(\w+).*Batched: (\w+)", capsys.readouterr().out
    )
    assert sorted(scans) == [("download_id", "false"), ("snapshot_id", "true")]
    assert joined_df.sparkSession is spark


def test_recorded_bodies_are_shuffled_once_and_never_broadcast(spark, data_dir, capsys):
    tables = (
        read_table(spark, data_dir, name) for name in ("manifests", "snapshot_files")
    )
    service = RecordedService(*tables)
    service.fetch(build_download_plan(service.poll())).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 2
    assert not re.search("Broadcast|from_json", plan)


def test_upsert_write_avoids_range_partition_sampling(
    spark, store, data_dir, capsys, monkeypatch
):
    monkeypatch.setattr(store, "replace_partitions", lambda table, df: df.explain())
    ingest_feed(store, read_table(spark, data_dir, "forecast_feed"))
    plan = capsys.readouterr().out
    assert "REBALANCE" in plan and "rangepartitioning" not in plan
