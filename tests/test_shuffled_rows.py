"""Tests for the number of rows that reports shuffle. All tables are synthetic."""

import random
import re
from collections import Counter
from datetime import date, timedelta
from statistics import median

import pytest
from pyspark.sql import DataFrameWriter

from forecast_lake import schemas
from forecast_lake.analytics import forecasts, mesh
from forecast_lake.sources.feed import readings, usable_revisions
from forecast_lake.sources.parquet import with_compact_shuffles, with_sized_shuffles
from forecast_lake.sources.tables import read_table
from tests.samples import MAX, MIN, NOON, collect_row_counts, write_table

NUM_POINTS = 20
NUM_ISSUES = 4
FACT_SCHEMA = {"at_date": "date", "point_id": "bigint", "max_temp": "int"}
DAYS = [date(2024, 1, 1) + timedelta(offset) for offset in range(150)]
GRID_POINTS = [(n, 130 + n % 3 / 16, 30 + n // 3 / 16) for n in range(9)]


@pytest.fixture
def shuffled_rows(capsys):
    """A function that executes a DataFrame and returns the row count of each shuffle stage."""

    def get_shuffle_row_counts(df):
        df.collect()
        df.explain("formatted")
        counts = re.findall(
            r"ShuffleQueryStage .*rowCount=([^,)]+)", capsys.readouterr().out
        )
        return [float(count) for count in counts]

    return get_shuffle_row_counts


def make_basetime(hour):
    return f"20240909{hour:02}0000"


def make_feed_row(snapshot_id, hour, element, value, lon=0.0, valid_hour=0, pos=0):
    times = make_basetime(hour), f"20240910{valid_hour:02}0000"
    return (snapshot_id, NOON, *times, element, pos, lon, 0.0, value)


@pytest.fixture
def crowded_feed(spark, tmp_path):
    """A skewed feed with issues of both elements, where one point dominates the first file."""
    rows = [
        make_feed_row(
            2 * hour + element_index,
            hour,
            element,
            str(hour),
            lon=float(point),
            pos=point,
        )
        for hour in range(NUM_ISSUES)
        for element_index, element in enumerate((MIN, MAX))
        for point in range(NUM_POINTS)
    ]
    duplicates = [make_feed_row(0, 0, MIN, "0", pos=NUM_POINTS + n) for n in range(500)]
    write_table(tmp_path / "forecast_feed.parquet", "forecast_feed", rows + duplicates)
    return read_table(spark, str(tmp_path), "forecast_feed")


@pytest.fixture
def ragged_feed(frame):
    """Separately issued elements with blanks, refetches, signed zeros, bad rows and duplicates."""
    rows = [
        make_feed_row(1, 1, MIN, "10"),
        make_feed_row(2, 1, MAX, "20", valid_hour=9),
        make_feed_row(3, 1, MAX, "99"),
        make_feed_row(4, 2, MAX, "98", valid_hour=9),
        make_feed_row(5, 2, MAX, "97", valid_hour=9),
        make_feed_row(5, 2, MAX, "23", valid_hour=9, pos=1),
        make_feed_row(6, 3, MIN, "10.0", lon=-0.0),
        make_feed_row(7, 4, MIN, "14"),
        make_feed_row(8, 4, MAX, ""),
        make_feed_row(9, 5, MAX, None),
        make_feed_row(10, 6, MIN, "96", lon=None),
        make_feed_row(11, 6, None, "95"),
        make_feed_row(12, 1, MAX, "30", lon=1.0),
        make_feed_row(13, 2, MIN, None, lon=1.0),
    ]
    return frame(schemas.FEED, rows * 2)


def test_compact_shuffles_halve_advisory_size_without_modifying_session(spark):
    original_conf = spark.conf.getAll
    small_df = spark.range(10)
    large_df = spark.range(10**8)
    standard_size, compact_size = (
        int(
            configure(large_df).sparkSession.conf.get(
                "spark.sql.adaptive.advisoryPartitionSizeInBytes"
            )
        )
        for configure in (with_sized_shuffles, with_compact_shuffles)
    )
    assert compact_size == standard_size / 2
    assert with_compact_shuffles(small_df) is small_df
    assert spark.conf.getAll == original_conf


def test_revisions_by_lead_shuffles_one_row_per_point_and_issue(
    crowded_feed, shuffled_rows
):
    report_df = forecasts.summarize_revisions_by_lead(readings(crowded_feed))
    assert max(shuffled_rows(report_df)) == NUM_POINTS * NUM_ISSUES


def test_each_element_is_compared_with_its_own_final_issue(ragged_feed):
    assert collect_row_counts(
        forecasts.summarize_revisions_by_lead(readings(ragged_feed))
    ) == Counter(
        [
            (MIN, 23, 1, 4.0, 4.0, 4.0),
            (MIN, 21, 1, 4.0, 4.0, 4.0),
            (MAX, 32, 1, 3.0, 3.0, 3.0),
        ]
    )
    assert forecasts.summarize_revisions_by_lead(
        readings(ragged_feed.limit(0))
    ).isEmpty()


def test_history_shuffles_one_row_per_point_and_issue(crowded_feed, shuffled_rows):
    history_df = forecasts.build_version_history(usable_revisions(crowded_feed))
    assert shuffled_rows(history_df) == [NUM_POINTS * NUM_ISSUES] * 2


def test_version_stays_open_when_issue_omits_its_element(ragged_feed):
    versions = [
        (0.0, 0.0, MIN, 1, 10, make_basetime(1), make_basetime(4)),
        (0.0, 0.0, MIN, 2, 14, make_basetime(4), None),
        (0.0, 0.0, MAX, 1, 20, make_basetime(1), make_basetime(2)),
        (0.0, 0.0, MAX, 2, 23, make_basetime(2), make_basetime(4)),
        (0.0, 0.0, MAX, 3, None, make_basetime(4), None),
        (1.0, 0.0, MAX, 1, 30, make_basetime(1), None),
        (1.0, 0.0, MIN, 1, None, make_basetime(2), None),
    ]
    history_df = forecasts.build_version_history(usable_revisions(ragged_feed))
    assert collect_row_counts(history_df) == Counter(
        (date(2024, 9, 10), *version) for version in versions
    )
    assert forecasts.build_version_history(
        usable_revisions(ragged_feed.limit(0))
    ).isEmpty()


def test_max_temps_far_from_any_outlier_are_shuffled_once(
    frame, shuffled_rows, monkeypatch
):
    counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(self, *args, **options):
        counts.extend(shuffled_rows(self._df))
        original_write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    facts = [
        (day, n, 30 if (day, n) == (DAYS[0], 4) else 20)
        for day in DAYS
        for n in range(9)
    ]
    outliers_df = mesh.find_spatial_outliers(
        frame(FACT_SCHEMA, facts), frame(schemas.POINTS, GRID_POINTS)
    )
    counts.extend(shuffled_rows(outliers_df))
    assert [count for count in counts if count > len(facts) / 5] == [len(facts)]
    assert collect_row_counts(outliers_df) == {(DAYS[0], 4, 30, 8, 20.0): 1}


def test_outliers_match_brute_force_across_tiles_and_dense_clusters(frame):
    rng = random.Random(5)
    coords = [(x / 16, y / 16) for x in range(3, 11) for y in range(3, 11)]
    for centre in (0.3, 0.4):
        coords += [tuple(rng.gauss(centre, 1e-4) for _ in "xy") for _ in range(6)]
    facts = [
        (day, n, rng.choice([0, 40]) if rng.random() < 0.03 else rng.randint(18, 22))
        for day in DAYS[::10]
        for n in range(len(coords))
        if rng.random() < 0.8
    ]
    expected = Counter()
    for day, point_id, value in facts:
        neighbour_values = [
            other_value
            for other_day, other_id, other_value in facts
            if other_day == day and other_id != point_id
            if all(
                abs(a - b) <= mesh.NEIGHBOUR_RADIUS
                for a, b in zip(coords[point_id], coords[other_id], strict=True)
            )
        ]
        if len(neighbour_values) >= 3 and abs(value - median(neighbour_values)) >= 8:
            expected[
                day, point_id, value, len(neighbour_values), median(neighbour_values)
            ] += 1
    points_df = frame(schemas.POINTS, [(n, *coord) for n, coord in enumerate(coords)])
    assert (
        expected
        and collect_row_counts(
            mesh.find_spatial_outliers(frame(FACT_SCHEMA, facts), points_df)
        )
        == expected
    )


def test_outliers_skip_null_and_unknown_keys_and_count_duplicate_rows(frame):
    first_day_rows, second_day_rows = (
        [(day, n, 30 if n == 4 else 20) for n in range(9)] for day in DAYS[:2]
    )
    null_date_rows = [(None, n, value) for _, n, value in first_day_rows]
    invalid_rows = [
        (DAYS[0], None, 99),
        (DAYS[0], 77, 99),
        (DAYS[0], 9, 99),
        (DAYS[0], 10, None),
    ]
    facts_df = frame(
        FACT_SCHEMA,
        first_day_rows + second_day_rows * 2 + null_date_rows + invalid_rows,
    )
    points_df = frame(
        schemas.POINTS,
        [*GRID_POINTS, (9, None, 30.0), (10, 130.03, 30.0), (8, 50.0, 50.0)],
    )
    assert collect_row_counts(
        mesh.find_spatial_outliers(facts_df, points_df)
    ) == Counter([(DAYS[0], 4, 30, 9, 20.0), (DAYS[1], 4, 30, 39, 20.0)])
    assert mesh.find_spatial_outliers(facts_df.limit(0), points_df).isEmpty()
    assert mesh.find_spatial_outliers(facts_df, points_df.limit(0)).isEmpty()
