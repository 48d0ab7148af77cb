"""Tests for temperature band polygons, verified by rasterizing them back onto the mesh."""

import json
import random
from collections import Counter
from datetime import date
from itertools import pairwise, product

from pyspark.sql import functions as F

from forecast_lake.analytics.isotherms import build_band_polygons
from forecast_lake.plans import statements
from forecast_lake.plans.climate import isotherm_polygons
from forecast_lake.schemas import POINTS
from tests.duck import assert_matches_sql

FACT_SCHEMA = {"at_date": "date", "point_id": "bigint", "max_temp": "int"}
DAY = date(2024, 7, 1)


def compute_polygons(frame, readings, **options):
    """Return a (row, rings) pair per polygon, given temperatures keyed by (lon, lat)."""
    points = [
        (point_id, float(x), float(y)) for point_id, (x, y) in enumerate(readings)
    ]
    facts = [(DAY, point_id, value) for point_id, value in enumerate(readings.values())]
    rows = build_band_polygons(
        frame(FACT_SCHEMA, facts), frame(POINTS, points), **options
    ).collect()
    return [(row, json.loads(row.geometry)["coordinates"]) for row in rows]


def signed_area(ring):
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in pairwise(ring)) / 2


def contains(rings, x, y):
    edges = [edge for ring in rings for edge in pairwise(ring)]
    return sum(x1 > x and (y1 > y) != (y2 > y) for (x1, y1), (_, y2) in edges) % 2 == 1


def test_near_duplicate_points_snap_to_one_square_cell(frame):
    ((row, rings),) = compute_polygons(
        frame, {(131.0, 30.0): 28, (130.9999999, 30.0): 33, (500.0, 0.0): 1}
    )
    west = 130.96875
    east = 131.03125
    south = 29.96875
    north = 30.03125
    assert tuple(row)[:-1] == (DAY, 131.0, 30.0, 30, 35, 1)
    assert rings == [
        [[west, south], [east, south], [east, north], [west, north], [west, south]]
    ]


def test_polygons_are_valid_and_cover_each_cell_once_with_correct_band(frame):
    rng = random.Random(6)
    values = [None, -1, 25, *[20, 24] * 3]
    readings = {cell: rng.choice(values) for cell in product(range(-12, 12), repeat=2)}

    polygons = compute_polygons(frame, readings, mesh_degrees=1.0, tile_cells=12)

    assert any(len(rings) > 2 for _, rings in polygons)
    for row, (exterior, *holes) in polygons:
        assert signed_area(exterior) > 0
        assert all(signed_area(hole) < 0 for hole in holes)
        assert sum(map(signed_area, [exterior, *holes])) == row.cell_count <= 12 * 12
        for ring in (exterior, *holes):
            assert ring[0] == ring[-1]
            assert len(set(map(tuple, ring))) == len(ring) - 1
    rasterized = Counter(
        (cell, row.band_from)
        for (row, rings), cell in product(polygons, readings)
        if contains(rings, *cell)
    )
    assert rasterized == Counter(
        (cell, temp // 5 * 5) for cell, temp in readings.items() if temp is not None
    )


def test_area_per_date_and_band_matches_sql(spark, data_dir):
    polygons_df = isotherm_polygons(spark, data_dir)
    areas_df = polygons_df.groupBy("at_date", "band_from").agg(
        F.sum("cell_count").alias("cells")
    )
    expected_sql = """-- uses: mesh_facts
        SELECT at_date, band_from, count(*) AS cells
        FROM (
            SELECT at_date, floor(avg(max_temp) / 5)::BIGINT * 5 AS band_from
            FROM mesh_facts WHERE max_temp IS NOT NULL
            GROUP BY at_date, round(lon * 16), round(lat * 16)
        )
        GROUP BY ALL"""
    assert_matches_sql(areas_df, statements.prepend_views(expected_sql), data_dir)
