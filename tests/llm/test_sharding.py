import random
from collections import defaultdict
from itertools import accumulate

from forecast_lake.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_numbered_documents,
    with_conflicting_columns,
)

PLACEMENT_COLUMNS = ("shard", "slot", "doc_id", "text", "size", "byte_offset")


def collect_placements(df):
    return df.select(*PLACEMENT_COLUMNS).orderBy("shard", "slot").collect()


def test_shards_are_contiguous_gapless_balanced_and_deterministic(cluster_like):
    rng = random.Random(0)
    rows = [
        (rng.randint(-(2**62), 2**62), "é" * rng.randint(0, 300)) for _ in range(900)
    ]
    rows += (
        [(7, str(n)) for n in range(400)]
        + [(None, text) for text in EDGE_CASE_TEXTS]
        + rows[:20]
    )
    docs = with_conflicting_columns(make_documents(cluster_like, rows))
    result = collect_placements(assign_shards(docs, 5))

    assert result == collect_placements(assign_shards(docs.repartition(5), 5))
    ids = [row.doc_id for row in result]
    assert ids == [None] * len(EDGE_CASE_TEXTS) + sorted(
        i for i, _ in rows if i is not None
    )
    sizes = [len((row.text or "").encode()) + 1 for row in result]
    assert [row.size for row in result] == sizes
    assert [row.byte_offset for row in result] == list(
        accumulate(sizes[:-1], initial=0)
    )
    shards = defaultdict(list)
    for row in result:
        shards[row.shard].append(row)
    assert list(shards) == list(range(5))
    for shard_rows in shards.values():
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - sum(sizes) / 5) <= 601


def test_oversized_document_leaves_adjacent_shards_empty(spark, tmp_path):
    write_shards(
        assign_shards(make_numbered_documents(spark, ["a", "x" * 10**6, None]), 5),
        str(tmp_path / "out"),
    )
    stored = collect_placements(spark.read.parquet(str(tmp_path / "out")))
    assert [row[:3] for row in stored] == [(0, 0, 0), (2, 0, 1), (4, 0, 2)]
    assert len(stored[1].text) == 10**6


def test_plan_has_one_shuffle_and_no_single_partition_exchange(cluster_like, capsys):
    assign_shards(make_numbered_documents(cluster_like, ["text"] * 500)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1 and "SinglePartition" not in plan


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(make_numbered_documents(spark, [])).collect() == []
