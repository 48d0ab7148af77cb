"""Boundary tests with hand-computed results for rows at and just beyond each query's limits."""

from collections import Counter
from datetime import date, timedelta

import pytest

from forecast_lake.analytics.isotherms import find_out_of_bounds_points
from forecast_lake.plans.catalogue import get_all_queries
from forecast_lake.schemas import POINTS
from tests.samples import MAX, MIN, NOON, collect_row_counts, write_table

DAY = date(2024, 9, 10)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, tables, **options):
        for table_name, rows in tables.items():
            write_table(tmp_path / f"{table_name}.parquet", table_name, rows)
        return collect_row_counts(
            get_all_queries()[query_name](spark, str(tmp_path), **options)
        )

    return run_query


def make_single_day_store(*readings):
    """Build one day's store tables from (lon, lat, max_temp) tuples. Point ids start at 1."""
    indexed_readings = list(enumerate(readings, 1))
    return {
        "store_dates": [(1, "20240910")],
        "store_points": [
            (point_id, lon, lat) for point_id, (lon, lat, _) in indexed_readings
        ],
        "store_temperature": [
            (1, point_id, None, max_temp)
            for point_id, (_, _, max_temp) in indexed_readings
        ],
    }


def make_basetime(hour):
    return f"20240909{hour:02}0000"


def make_feed_row(snapshot_id, hour, value, element=MAX, lon=0.0, fetched_at=NOON):
    return (
        snapshot_id,
        fetched_at,
        make_basetime(hour),
        "20240910000000",
        element,
        0,
        lon,
        0.0,
        value,
    )


def test_fill_mesh_holes_stops_after_ten_iterations(run):
    long_gap = [(n / 16, 0.0, None if n else 20) for n in range(12)]
    interior_gap = [
        (0.0, 5.0, 10),
        (0.1, 5.0, None),
        (0.1875, 5.0, None),
        (0.25, 5.0, 31),
    ]
    assert run(
        "fill_mesh_holes", make_single_day_store(*long_gap, *interior_gap)
    ) == Counter(
        [
            *((DAY, step + 1, step, 20.0) for step in range(1, 11)),
            (DAY, 12, None, None),
            (DAY, 14, 1, 10.0),
            (DAY, 15, 1, 31.0),
        ]
    )


def test_hot_regions_connect_at_max_distance_but_not_across_antimeridian(run):
    tables = make_single_day_store(
        (0.0, 0.0, 30),
        (0.1, 0.1, 35),
        (-0.1001, 0.0, 31),
        (-0.05, 0.0, 29),
        (179.99, 0.0, 30),
        (-179.99, 0.0, 30),
    )
    assert run("hot_regions", tables) == Counter(
        [
            (DAY, 1, 2, 35, 0.0, 0.1, 0.0, 0.1),
            (DAY, 3, 1, 31, -0.1001, -0.1001, 0.0, 0.0),
            (DAY, 5, 1, 30, 179.99, 179.99, 0.0, 0.0),
            (DAY, 6, 1, 30, -179.99, -179.99, 0.0, 0.0),
        ]
    )


def test_outlier_requires_three_neighbours_and_eight_degree_deviation(run):
    groups = ([28, 19, 20, 21], [28, 20, 20, 21, 21], [40, 20, 20, None])
    tables = make_single_day_store(
        *[
            (x / 100, y, v)
            for y, group in enumerate(groups)
            for x, v in enumerate(group)
        ]
    )
    assert run("neighbour_outliers", tables) == {(DAY, 1, 28, 3, 20.0): 1}


def test_site_temperature_uses_exact_match_or_weighted_mean_within_radius(run):
    tables = make_single_day_store(
        (0.0, 0.1, 10), (0.05, 0.0, 20), (0.08, 0.08, 99), (0.0, 0.0, None)
    )
    tables["forecast_feed"] = [
        make_feed_row(n, 0, "", lon=x) for n, x in enumerate([0.0, 0.05, 9.0])
    ]
    assert run("temperatures_at_sites", tables) == Counter(
        [(DAY, 0.0, 0.0, None, 18.0, 0, 2), (DAY, 0.05, 0.0, None, 20.0, 0, 1)]
    )


def test_history_creates_new_version_on_value_change(run):
    values = [(1, "24"), (2, "99"), (2, "24.0"), (3, ""), (4, None), (5, "24")]
    feed = [make_feed_row(n, hour, value) for n, (hour, value) in enumerate(values)]
    versions = [
        (1, 24, make_basetime(1), make_basetime(3)),
        (2, None, make_basetime(3), make_basetime(5)),
        (3, 24, make_basetime(5), None),
    ]
    expected = Counter((DAY, 0.0, 0.0, MAX, *version) for version in versions)
    assert run("forecast_history", {"forecast_feed": feed * 2}) == expected


def test_forecast_as_of_includes_rows_fetched_exactly_at_cutoff(run):
    after_cutoff = NOON + timedelta(microseconds=1)
    feed = [
        make_feed_row(1, 8, "30"),
        make_feed_row(2, 2, "29"),
        make_feed_row(3, 9, "31", fetched_at=after_cutoff),
        make_feed_row(4, 2, "20", MIN),
        make_feed_row(5, 8, "", MIN),
        make_feed_row(6, 2, "1", lon=1.0, fetched_at=after_cutoff),
    ]
    expected = {(DAY, 0.0, 0.0, None, 30, make_basetime(8), make_basetime(8)): 1}
    assert run("forecast_as_of", {"forecast_feed": feed}) == expected


def test_change_feed_includes_null_inserts_and_updates_but_not_unchanged_rows(run):
    tables = make_single_day_store((0.0, 0.0, 30), (1.0, 0.0, 30), (2.0, 0.0, 30))
    tables["forecast_feed"] = [
        make_feed_row(1, 8, "31"),
        make_feed_row(2, 2, "30.0"),
        make_feed_row(3, 2, "", lon=1.0),
        make_feed_row(4, 2, "20", MIN, lon=2.0),
        make_feed_row(5, 2, None, lon=3.0),
    ]
    assert run("ingest_change_feed", tables) == Counter(
        [
            (DAY, 1.0, 0.0, "update", None, 30, None, None),
            (DAY, 2.0, 0.0, "update", None, 30, 20, 30),
            (DAY, 3.0, 0.0, "insert", None, None, None, None),
        ]
    )


def test_probe_returns_subset_of_repeated_dates(run):
    days = [None, "", *map(str, range(12))]
    facts = [(shard_id, day, 1, 0, 0) for day in days for shard_id in (0, 0, 1)] + [
        (0, "once", 1, 0, 0)
    ]
    tables = {"shard_temperature": facts}
    all_rows, probe_rows = (
        run("repeated_dates", tables, probe=limit) for limit in (None, 10)
    )
    assert all_rows == Counter((day, 3, 2) for day in days)
    assert probe_rows.total() == 10 and probe_rows <= all_rows


def test_finds_out_of_bounds_points(frame):
    points_df = frame(POINTS, [(1, 360.0, -90.0), (2, 360.5, 0.0), (3, 0.0, 90.5)])
    assert collect_row_counts(find_out_of_bounds_points(points_df), "point_id") == {
        (2,): 1,
        (3,): 1,
    }
