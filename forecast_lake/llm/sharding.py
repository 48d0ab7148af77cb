"""Split a corpus into contiguous shards of nearly equal byte size, using only DataFrame operations.

Documents are range-partitioned by id. Prefix sums of the range sizes give each range's starting
byte offset; a running sum inside each range then gives every document its global offset. No window
partition is larger than one range, and the texts are shuffled once.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecast_lake.llm.expressions import constant_array, text_or_empty
from forecast_lake.llm.joins import unique_column_name, hash_columns, shuffle_partitions
from forecast_lake.scratch import materialize

_SORT_KEY_TYPE = "struct<id: bigint, content: bigint, size: bigint>"
_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 16
_MAX_RANGES = 100_000


def assign_shards(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """Add each document's ``size``, ``byte_offset``, ``shard`` and gapless ``slot`` in the shard.

    ``size`` is the text's UTF-8 bytes plus one for a separator, so null and empty texts have size
    1. Documents are ordered by integer ``doc_id`` and assigned to the shard containing their
    midpoint, so a shard's size differs from the target by at most the size of the largest document.
    A document larger than the target can leave neighbouring shards empty.

    Null ids sort first. Ties are broken by a hash of the text, and duplicate rows get
    consecutive slots. The result does not depend on how the input is partitioned.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    sort_col = unique_column_name(docs, "_order")
    keyed_docs = docs.withColumn(
        sort_col,
        F.struct(
            F.col("doc_id").cast("long").alias("id"),
            hash_columns("text").alias("content"),
            (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        ),
    )
    sort_keys = materialize(keyed_docs.select(sort_col))
    size = F.col(sort_col)["size"]
    range_index = _find_range_index(F.col(sort_col), _sample_range_bounds(sort_keys))

    range_totals = (
        sort_keys.groupBy(range_index.alias("part"))
        .agg(F.sum(size), F.count("*"))
        .collect()
    )
    byte_offsets = _prefix_sums({index: n_bytes for index, n_bytes, _ in range_totals})
    row_offsets = _prefix_sums({index: n_rows for index, _, n_rows in range_totals})

    def add_shard_columns(df: DataFrame) -> DataFrame:
        range_col = unique_column_name(df, "_part")
        range_window = Window.partitionBy(range_col).orderBy(sort_col)
        running_bytes = F.sum(size).over(
            range_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        doubled_midpoint = (2 * F.col("byte_offset") + size).cast("decimal(20)")
        shard = F.call_function(
            "div", doubled_midpoint * n_shards, F.lit(2 * byte_offsets[-1] or 1)
        )
        with_offsets = df.withColumn(range_col, range_index).withColumns(
            {
                "size": size,
                "byte_offset": constant_array(byte_offsets, "bigint")[F.col(range_col)]
                + running_bytes
                - size,
                "slot": constant_array(row_offsets, "bigint")[F.col(range_col)]
                + (F.row_number().over(range_window) - 1),
            }
        )
        return with_offsets.withColumn("shard", shard.cast("int")).drop(
            range_col, sort_col
        )

    first_slots = _prefix_sums(
        dict(add_shard_columns(sort_keys).groupBy("shard").count().collect())
    )
    first_slot = constant_array(first_slots, "bigint")[F.col("shard")]
    return add_shard_columns(keyed_docs).withColumn("slot", F.col("slot") - first_slot)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new folder, as Parquet partitioned by ``shard``.

    Each task writes its own ranges, so a shard consists of many files, each sorted by ``slot``.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _sample_range_bounds(sort_keys: DataFrame) -> list[dict]:
    """Sample sort keys to use as range boundaries. They affect the plan, but never the result."""
    n_ranges = min(
        _RANGES_PER_TASK * shuffle_partitions(sort_keys.sparkSession), _MAX_RANGES
    )
    fraction = min(1.0, n_ranges * _SAMPLES_PER_RANGE / max(sort_keys.count(), 1))
    sample = (
        sort_keys.sample(fraction, seed=0)
        .distinct()
        .orderBy(*sort_keys.columns)
        .toArrow()
    )
    keys = sample.column(0)
    return [
        keys[i].as_py()
        for i in range(_SAMPLES_PER_RANGE, len(keys), _SAMPLES_PER_RANGE)
    ]


def _find_range_index(key: Column, range_starts: list[dict]) -> Column:
    """Count the sorted ``range_starts`` that are at most ``key``, using binary search."""
    bounds = constant_array(range_starts, _SORT_KEY_TYPE)
    steps = [2**bit for bit in reversed(range(len(range_starts).bit_length()))]
    return F.aggregate(
        constant_array(steps, "int"),
        F.lit(0),
        lambda low, step: F.when(
            F.get(bounds, low + step - 1) <= key, low + step
        ).otherwise(low),
    )


def _prefix_sums(totals: dict[int, int]) -> list[int]:
    """Return the exclusive prefix sums of ``totals`` from index 0, followed by the grand total."""
    ordered_totals = (
        totals.get(index, 0) for index in range(max(totals, default=0) + 1)
    )
    return list(accumulate(ordered_totals, initial=0))
