"""Test that partition and row group sizes are bounded.

Temperature tables compress so well that sizing partitions by bytes would give each task too many rows.
"""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forecast_lake.scratch import materialize
from forecast_lake.sources.feed import (
    checked_revisions,
    readings,
    usable_revisions,
    with_reason,
)
from forecast_lake.sources.parquet import build_parquet_writer
from forecast_lake.sources.tables import TABLE_SCHEMAS, read_table, stream_table
from forecast_lake.streaming.runner import run_stream

NUM_ROWS = 1_200_000


def make_synthetic_table(spark, table_name):
    """Generate synthetic rows for a table, using random coordinates so that a feed is about 20 MB."""
    timestamp = F.lit("20240801090000")
    overrides = {
        "lon": F.rand(1),
        "lat": F.rand(2),
        "basetime": timestamp,
        "validtime": timestamp,
    }
    overrides |= {"element": F.lit("max_temp_point"), "fetched_at": F.lit("2024-08-01")}
    columns = [
        overrides.get(name, F.lit(1)).cast(dtype).alias(name)
        for name, dtype in TABLE_SCHEMAS[table_name].items()
    ]
    return spark.range(NUM_ROWS, numPartitions=12).select(columns)


def get_max_partition_row_count(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture(scope="module")
def one_core(spark):
    """Return a session that allows single-partition scans, simulating the full partitions of a large table."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("dense")
    make_synthetic_table(spark, "forecast_feed").write.parquet(
        f"{data_dir}/forecast_feed.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "step", [checked_revisions, usable_revisions, readings, with_reason]
)
def test_feed_partition_size_is_bounded(one_core, feed_dir, step):
    df = step(read_table(one_core, feed_dir, "forecast_feed"))
    assert get_max_partition_row_count(df) <= NUM_ROWS // 4


def test_micro_batch_partition_size_is_bounded(one_core, feed_dir, tmp_path):
    batch_stats = []
    feed_df = stream_table(one_core, feed_dir, "forecast_feed")
    run_stream(
        feed_df,
        str(tmp_path),
        lambda df, _: batch_stats.append((df.count(), get_max_partition_row_count(df))),
    )
    [(total_rows, max_partition_rows)] = batch_stats
    assert total_rows == NUM_ROWS
    assert max_partition_rows <= NUM_ROWS // 4


def test_materialize_bounds_partition_size_and_preserves_session(one_core):
    original_conf = one_core.conf.getAll
    materialized_df = materialize(make_synthetic_table(one_core, "forecast_feed"))
    assert get_max_partition_row_count(materialized_df) <= NUM_ROWS // 4
    assert materialized_df.sparkSession is one_core
    assert one_core.conf.getAll == original_conf


def test_parquet_writer_limits_temperature_row_group_size(spark, tmp_path):
    build_parquet_writer(
        make_synthetic_table(spark, "store_temperature").coalesce(1)
    ).parquet(f"{tmp_path}/facts")
    [metadata] = map(pq.read_metadata, (tmp_path / "facts").glob("*.parquet"))
    row_group_sizes = [
        metadata.row_group(i).num_rows for i in range(metadata.num_row_groups)
    ]
    assert row_group_sizes == [500_000, 500_000, 200_000]
