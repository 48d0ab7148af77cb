"""Tests that orphan detection avoids sorting facts when the mesh is too large to broadcast."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from forecast_lake import schemas
from forecast_lake.jobs.upkeep import import_store
from forecast_lake.operators.constraints import flag_orphans
from forecast_lake.scratch import materialize
from forecast_lake.session import create_small_dataframe
from forecast_lake.sources.store import ORPHAN_FACTS, TEMPERATURE, Store

NUM_POINTS = 4000


@pytest.fixture(scope="module")
def frugal(spark):
    """Return a session whose auto-broadcast threshold fits the dates but not the points."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    return session


def make_synthetic_store(spark, orphans):
    """Build one day's tables with a fact per point, plus `orphans` facts with unknown point IDs."""
    dates_df = create_small_dataframe(spark, schemas.DATES, [(1, "20240802")])
    points_df = spark.range(NUM_POINTS).selectExpr(
        "id point_id", "double(id) lon", "35d lat"
    )
    facts_df = spark.range(NUM_POINTS + orphans).selectExpr(
        "1L date_id", "id point_id", "10 min_temp", "15 max_temp"
    )
    return dates_df, materialize(points_df), materialize(facts_df)


def test_import_does_not_shuffle_facts_for_point_lookup(
    frugal, tmp_path, monkeypatch, capsys
):
    tables = make_synthetic_store(frugal, orphans=7)
    original_write = DataFrameWriter.parquet

    def explain_and_write(self, *args, **kwargs):
        if "missing_point" in self._df.columns:
            self._df.explain()
        original_write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    store = Store(frugal, str(tmp_path))
    import_store(store, *tables)
    plans = capsys.readouterr().out
    assert re.search(r"Join \[point_id", plans)
    assert not re.search("SortMergeJoin|hashpartitioning", plans)
    assert store.read(TEMPERATURE).count() == NUM_POINTS
    orphan_ids = sorted(row.point_id for row in store.read(ORPHAN_FACTS).collect())
    assert orphan_ids == list(range(NUM_POINTS, NUM_POINTS + 7))


def test_large_orphan_set_is_fully_flagged_without_broadcast(frugal, capsys):
    dates_df, points_df, facts_df = make_synthetic_store(frugal, orphans=600_000)
    flagged_df = flag_orphans(facts_df, dates_df, points_df)
    flagged_df.explain()
    assert "BroadcastHashJoin [point_id" not in capsys.readouterr().out
    counts = dict(flagged_df.groupBy("missing_point").count().collect())
    assert counts == {False: NUM_POINTS, True: 600_000}


def test_null_foreign_keys_are_flagged_and_duplicate_facts_are_preserved(frame):
    expected = [
        (1, 1, False, False),
        (1, 9, False, True),
        (2, 1, True, False),
        (2, 9, True, True),
        (1, None, False, True),
        (None, 1, True, False),
    ] * 2
    flagged_df = flag_orphans(
        frame(schemas.TEMPERATURE, [(*row[:2], 10, 15) for row in expected]),
        frame(schemas.DATES, [(1, "20240802")]),
        frame(schemas.POINTS, [(1, 135.0, 35.0)]),
    ).select("date_id", "point_id", "missing_date", "missing_point")
    assert Counter(map(tuple, flagged_df.collect())) == Counter(expected)
