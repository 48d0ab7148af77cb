"""Tests comparing generic operators with brute force on skewed keys and dense point clusters."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from forecast_lake.operators.components import connected_components
from forecast_lake.operators.constraints import (
    ConstraintError,
    find_key_violations,
    require_key,
)
from forecast_lake.operators.groups import (
    bundle_rows,
    get_first_per_key,
    with_group_totals,
)
from forecast_lake.operators.numbering import (
    build_new_dimension_rows,
    add_row_numbers,
    with_lag,
)
from forecast_lake.operators.proximity import (
    BLOCK_KEY,
    find_neighbourhoods,
    find_nearest_points,
)
from forecast_lake.schemas import DATES, POINTS
from forecast_lake.session import create_small_dataframe
from tests.samples import collect_row_counts

KEY_VALUE_SCHEMA = {"key": "bigint", "value": "bigint"}
EDGE_SCHEMA = {"graph": "int", "node": "bigint", "other": "bigint"}


@pytest.fixture
def frame(cluster_like):
    return lambda schema, rows: create_small_dataframe(cluster_like, schema, list(rows))


@pytest.fixture(scope="module")
def skewed_pairs():
    rng = random.Random(1)
    return [
        (rng.choice([0, rng.randrange(40)]), v)
        for v in rng.sample(range(-9000, 9000), 3000)
    ]


def test_row_numbers_are_contiguous_across_partitions(frame, skewed_pairs):
    numbered_df = add_row_numbers(
        frame(KEY_VALUE_SCHEMA, skewed_pairs), ["key", "value"], "n", start=2**40
    )
    expected = [(*pair, n) for n, pair in enumerate(sorted(skewed_pairs), 2**40)]
    assert collect_row_counts(numbered_df) == Counter(expected)


def test_row_numbering_handles_empty_input(frame):
    assert add_row_numbers(frame(KEY_VALUE_SCHEMA, []), ["key"], "n").collect() == []


@pytest.mark.parametrize(
    ("stored", "first_id"), [([], 1), ([(-5, "x")], -4), ([(9, "x")], 10)]
)
def test_new_surrogate_keys_continue_from_max_id(frame, stored, first_id):
    candidates_df = frame(
        {"valid_date": "string"}, [("b",), ("a",), *[row[1:] for row in stored]]
    )
    new_rows_df = build_new_dimension_rows(
        frame(DATES, stored), candidates_df, "date_id"
    )
    assert collect_row_counts(new_rows_df) == Counter(
        [(first_id, "a"), (first_id + 1, "b")]
    )


def test_lag_crosses_partition_boundaries_but_not_groups(frame, skewed_pairs):
    expected = [
        (key, value, prev_value if prev_key == key else None)
        for (prev_key, prev_value), (key, value) in pairwise(
            [(None, None), *sorted(skewed_pairs)]
        )
    ]
    result_df = with_lag(
        frame(KEY_VALUE_SCHEMA, skewed_pairs), "key", "value", "before"
    )
    assert collect_row_counts(result_df, "key", "value", "before") == Counter(expected)


def test_first_per_key_keeps_rows_intact_and_orders_nulls_last(frame):
    rows = [
        (1, None, 0),
        (1, 5, None),
        (1, 6, 1),
        (2, None, None),
        (2, None, 3),
        (None, 1, 1),
    ]
    result_df = get_first_per_key(
        frame({**KEY_VALUE_SCHEMA, "other": "int"}, rows), ["key"], ["value", "other"]
    )
    assert collect_row_counts(result_df) == Counter(
        [(1, 5, None), (2, None, 3), (None, 1, 1)]
    )


def test_group_totals_match_window_aggregation(frame, skewed_pairs):
    aggregations = {"size": (F.sum, F.lit(1)), "lowest": (F.min, F.col("value"))}
    result_df = with_group_totals(
        frame(KEY_VALUE_SCHEMA, skewed_pairs), ["key"], ["value"], **aggregations
    )
    count_by_key = Counter(key for key, _ in skewed_pairs)
    min_by_key = dict(sorted(skewed_pairs, reverse=True))
    assert collect_row_counts(result_df) == Counter(
        (k, v, count_by_key[k], min_by_key[k]) for k, v in skewed_pairs
    )


def test_bundles_have_bounded_size_and_preserve_all_rows(frame, skewed_pairs):
    bundles = bundle_rows(
        frame(KEY_VALUE_SCHEMA, skewed_pairs), "key", ["value"], ["value"], size=200
    ).collect()
    assert max(len(row["items"]) for row in bundles) < 260
    flattened = [(row.key, item.value) for row in bundles for item in row["items"]]
    assert Counter(flattened) == Counter(skewed_pairs)


def test_null_and_duplicate_keys_are_violations(frame):
    df = frame(KEY_VALUE_SCHEMA, [(1, 1), (1, 1), (1, 2), (None, 3)])
    assert collect_row_counts(
        find_key_violations(df, list(KEY_VALUE_SCHEMA))
    ) == Counter([(1, 1, 2), (None, 3, 1)])
    with pytest.raises(ConstraintError, match="pairs"):
        require_key(df, ["value"], "pairs")


@pytest.mark.parametrize("slice_edges", [60, 100_000])
def test_connected_components_of_long_paths_stars_and_random_graphs(frame, slice_edges):
    rng = random.Random(2)
    edges = [
        (0, a, b) for a, b in pairwise(rng.sample(range(-(2**62), 2**62 - 1), 500))
    ]
    edges += [(1, a, b) for a, b in pairwise(range(500))]
    edges += [(2, 250, leaf) for leaf in range(500)]
    edges += [(-3, rng.randrange(500), rng.randrange(500)) for _ in range(300)] * 2

    component_by_node = {}
    for graph, *endpoints in edges:
        merged = set().union(
            *(
                component_by_node.get((graph, endpoint), {endpoint})
                for endpoint in endpoints
            )
        )
        component_by_node.update({(graph, node): merged for node in merged})

    result_df = connected_components(frame(EDGE_SCHEMA, edges), slice_edges)
    assert collect_row_counts(result_df) == Counter(
        (*node, min(members)) for node, members in component_by_node.items()
    )


def make_point_cluster(rng, centre, radius, size):
    return [
        tuple(coord + rng.uniform(-radius, radius) for coord in centre)
        for _ in range(size)
    ]


def assign_random_ids(rng, locations):
    locations = list(dict.fromkeys(locations))
    return [
        (point_id, *coords)
        for point_id, coords in zip(
            rng.sample(range(-9999, 9999), len(locations)), locations
        )
    ]


MESH_COORDINATES = [(x / 16, y / 16) for x, y in product(range(-4, 5), repeat=2)]


def test_neighbourhoods_contain_each_neighbour_exactly_once(frame):
    rng = random.Random(3)
    boundary_coords = [(5 + x / 10, y / 10) for x, y in product(range(5), repeat=2)]
    dense_coords = make_point_cluster(rng, (0, 0), 1e-6, 40) + make_point_cluster(
        rng, (0.1, 0.1), 1e-6, 40
    )
    points = assign_random_ids(
        rng,
        MESH_COORDINATES
        + boundary_coords
        + dense_coords
        + make_point_cluster(rng, (0, 0), 0.3, 150),
    )

    neighbourhoods = find_neighbourhoods(frame(POINTS, points), 0.1)
    pairs_df = neighbourhoods.in_reach.join(
        neighbourhoods.members.withColumnRenamed("point_id", "other"), list(BLOCK_KEY)
    )

    assert collect_row_counts(pairs_df, "point_id", "other") == Counter(
        (a, b)
        for (a, a_lon, a_lat), (b, b_lon, b_lat) in product(points, repeat=2)
        if abs(a_lon - b_lon) <= 0.1 and abs(a_lat - b_lat) <= 0.1
    )


def test_dense_cluster_avoids_quadratic_self_join(frame):
    rng = random.Random(4)
    points = assign_random_ids(
        rng, MESH_COORDINATES + make_point_cluster(rng, (0, 0), 1e-4, 5000)
    )
    neighbourhoods = find_neighbourhoods(frame(POINTS, points), 0.1)
    assert neighbourhoods.in_reach.count() <= 9 * len(points)
    assert neighbourhoods.around_homes().count() <= 9 * len(MESH_COORDINATES)


def test_nearest_points_match_brute_force_including_ties(frame):
    rng = random.Random(5)
    points = assign_random_ids(
        rng,
        MESH_COORDINATES + make_point_cluster(rng, (0, 0), 1e-5, 300) + [(9.0, 0.0)],
    )
    ties = [(1 / 32, 0.125), (3 / 32, 3 / 32)]
    query_points = (
        make_point_cluster(rng, (0, 0), 2e-5, 80)
        + make_point_cluster(rng, (0, 0), 0.6, 150)
        + ties
        + [(9.0, 0.2)]
    )

    expected = []
    for lon, lat in query_points:
        distance, point_id = min(
            (math.sqrt((lon - x) * (lon - x) + (lat - y) * (lat - y)), candidate_id)
            for candidate_id, x, y in points
        )
        expected += [(lon, lat, point_id, distance)] if distance <= 0.2 else []

    query_points = frame({"lon": "double", "lat": "double"}, query_points)
    assert collect_row_counts(
        find_nearest_points(query_points, frame(POINTS, points), 0.2)
    ) == Counter(expected)
