"""Tests that mesh operations avoid repeatedly shuffling or sorting the fact rows."""

from datetime import date, timedelta

import pytest

from forecast_lake import schemas
from forecast_lake.analytics import mesh, summaries
from forecast_lake.session import create_small_dataframe

FACT_SCHEMA = {"at_date": "date", "point_id": "bigint", **schemas.MEASURES}
DAYS = [date(2024, 1, 1) + timedelta(offset) for offset in range(150)]


@pytest.fixture
def square(cluster_like):
    """Return facts and points for a 3x3 mesh whose centre is ten degrees warmer every day."""
    points = [(n, 130 + n % 3 / 16, 30 + n // 3 / 16) for n in range(9)]
    facts = [(day, n, None, day.day + 10 * (n == 4)) for day in DAYS for n in range(9)]
    tables = (FACT_SCHEMA, facts), (schemas.POINTS, points)
    return [create_small_dataframe(cluster_like, *table) for table in tables]


def get_aggregate_input_stage(plan, aggregate):
    """Return the plan text between a partial aggregate and its upstream shuffle."""
    return plan.partition(aggregate)[2].partition("Exchange ")[0]


def test_neighbour_series_are_exploded_in_the_aggregation_stage(
    square, capsys, monkeypatch
):
    original_materialize = mesh.materialize
    monkeypatch.setattr(
        mesh, "materialize", lambda df: df.explain() or original_materialize(df)
    )
    outliers = mesh.find_spatial_outliers(*square).collect()
    assert sorted(map(tuple, outliers)) == [
        (day, 4, day.day + 10, 8, day.day) for day in DAYS
    ]
    stage = get_aggregate_input_stage(capsys.readouterr().out, "partial_min(value")
    assert "Generate inline" in stage and "Join" not in stage


def test_interpolation_colocates_source_points_before_weighting(square, capsys):
    facts_df, points_df = square
    site_df = create_small_dataframe(
        facts_df.sparkSession, schemas.POINTS, [(0, 129.91, 30.0)]
    )
    estimates_df = mesh.interpolate_at_sites(site_df, facts_df, points_df)
    estimates_df.explain()
    stage = get_aggregate_input_stage(capsys.readouterr().out, "partial_sum")
    assert "Generate inline" in stage and "Join" not in stage
    expected = [(day, 129.91, 30.0, None, day.day, 0, 1) for day in DAYS]
    assert sorted(map(tuple, estimates_df.collect())) == expected


def test_top_n_filters_facts_by_cutoff_before_sorting(square, capsys):
    extremes_df = summaries.find_daily_extremes(*square, top=3)
    extremes_df.explain()
    assert "<= end#" in capsys.readouterr().out.rpartition("WindowGroupLimit")[2]
    ranked = extremes_df.select("at_date", "kind", "rank_no", "point_id").collect()
    expected = [
        (day, "hottest", *ranked_point)
        for day in DAYS
        for ranked_point in enumerate((4, 0, 1), 1)
    ]
    assert sorted(map(tuple, ranked)) == expected
