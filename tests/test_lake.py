"""Tests for the lake's storage layout and the JSON exports."""

import json
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from forecast_lake import schemas
from forecast_lake.jobs import export, migrate
from forecast_lake.operators.shards import merge_to_single_rows
from forecast_lake.sources import exports
from forecast_lake.sources.lake import (
    FACT_COLUMNS,
    POINT_ID_MAP,
    REJECTED_FACTS,
    TEMPERATURE,
)
from tests.samples import (
    make_feature_collection,
    make_feature,
    collect_row_counts,
    write_files,
)

FACT_SCHEMA = {"at_date": "date", "point_id": "bigint", **schemas.MEASURES}
EVE = date(2023, 12, 31)
NEW_YEAR = date(2024, 1, 1)
NEXT_DAY = date(2024, 1, 2)


def test_daily_partitions_are_sorted_and_pruned_by_date_range(lake, frame, tmp_path):
    days = ["20231230", "20231231", "20240101", "20240102"]
    facts = [(0, day, (n * 37) % 101, n, None) for day in days for n in range(101)]
    migrate.load_temperature(
        lake, frame(schemas.SHARD_TEMPERATURE, [(0, "20200101", 1, 0, 0)])
    )
    migrate.load_temperature(lake, frame(schemas.SHARD_TEMPERATURE, facts))

    assert len(lake.days()) == 4
    scanned_partitions = {
        tuple(path.split("/")[-4:-1])
        for path in lake.read_days(EVE, NEW_YEAR).inputFiles()
    }
    assert scanned_partitions == {
        ("year=2023", "month=12", "day=31"),
        ("year=2024", "month=1", "day=1"),
    }
    for path in (tmp_path / "lake" / "temperature").rglob("*.parquet"):
        point_ids = pq.ParquetFile(path).read()["point_id"].to_pylist()
        assert point_ids == sorted(point_ids)


def test_shards_exported_as_single_files_can_be_loaded(spark, lake, tmp_path):
    feature = make_feature((141, 43.5), None) | {"properties": {"point_id": 1}}
    records = [
        dict(zip(schemas.SHARD_TEMPERATURE, (12, "20240101", n, n, None)))
        for n in (2, 1)
    ]
    files = {
        "points-12.geojson": {"features": [feature]},
        "temperature-12.json": records,
    }
    serialized_files = {
        name: json.dumps(content, indent=2) for name, content in files.items()
    }
    export_dir = write_files(tmp_path / "points-0 exports", serialized_files)

    assert collect_row_counts(export.read_exported_points(spark, export_dir)) == {
        (12, 1, 141.0, 43.5): 1
    }
    migrate.load_temperature(
        lake, export.read_exported_facts(spark, export_dir), merge_to_single_rows
    )
    assert collect_row_counts(lake.read_days(), *FACT_COLUMNS) == {
        (NEW_YEAR, 1, 1, None): 1
    }


def test_sync_rewrites_only_changed_partitions(lake, frame):
    existing_rows = [
        (0, day, point_id, 1, 2)
        for day in ("20231231", "20240101")
        for point_id in (1, 2)
    ]
    migrate.load_temperature(lake, frame(schemas.SHARD_TEMPERATURE, existing_rows))
    old_locations = lake.locations(TEMPERATURE)
    facts_df = frame(
        FACT_SCHEMA, [(EVE, 1, 1, 2), (NEW_YEAR, 1, None, 2), (NEXT_DAY, 1, None, None)]
    )

    assert collect_row_counts(migrate.sync_facts(lake, facts_df)) == Counter(
        [
            (EVE, 1, 1, 2, "unchanged"),
            (EVE, 2, 1, 2, "kept"),
            (NEW_YEAR, 1, None, 2, "updated"),
            (NEW_YEAR, 2, 1, 2, "kept"),
            (NEXT_DAY, 1, None, None, "inserted"),
        ]
    )
    unchanged_partitions = [
        day
        for location, day in lake.locations(TEMPERATURE).items()
        if location in old_locations
    ]
    assert unchanged_partitions == [(2023, 12, 31)]

    release = lake.release
    migrate.sync_facts(lake, facts_df)
    assert lake.release == release


def test_merge_by_coordinates_persists_id_map_and_rejected_facts(lake, frame):
    points = [(0, 7, 2.0, 0.0), (1, 7, 1.0, 0.0), (1, 8, 2.0, 0.0)] * 2
    facts = [(1, "20240101", 8, 1, 1), (0, "20240101", 8, 2, 2), (0, None, 7, 3, 3)]
    migrate.load_by_place(
        lake,
        frame(schemas.SHARD_POINTS, points),
        frame(schemas.SHARD_TEMPERATURE, facts),
    )
    id_map = collect_row_counts(
        lake.read(POINT_ID_MAP), "file_id", "old_point_id", "point_id"
    )
    assert id_map == Counter([(0, 7, 2), (1, 7, 1), (1, 8, 2)])
    assert collect_row_counts(lake.read_days(), *FACT_COLUMNS) == Counter(
        [(NEW_YEAR, 2, 1, 1)]
    )
    rejected = [(*facts[1], "no_place"), (*facts[2], "bad_date")]
    assert collect_row_counts(lake.read(REJECTED_FACTS)) == Counter(rejected)


def test_daily_maps_are_valid_geojson_and_reexport_overwrites_partition(
    spark, frame, tmp_path
):
    coords = (0.1 + 0.2, -1e-300)
    points_df = frame(schemas.POINTS, [(1, *coords), (2, 1.0, 2.0)])
    export_dir = str(tmp_path)
    export.export_daily_maps(
        frame(FACT_SCHEMA, [(EVE, 2, 1, 2), (NEW_YEAR, 2, 1, 2)]), points_df, export_dir
    )
    export.export_daily_maps(
        frame(FACT_SCHEMA, [(NEW_YEAR, 1, None, 5)]), points_df, export_dir
    )

    (path,) = tmp_path.glob("at_date=2024-01-01/*.json")
    feature = make_feature(coords, None) | {
        "properties": {"point_id": 1, "min_temp": None, "max_temp": 5}
    }
    assert json.loads(path.read_text()) == {
        "type": "FeatureCollection",
        "features": [feature],
    }
    expected = [(EVE, 2, 1.0, 2.0, 1, 2), (NEW_YEAR, 1, *coords, None, 5)]
    assert collect_row_counts(export.read_daily_maps(spark, export_dir)) == Counter(
        expected
    )


def test_duplicate_records_are_split_across_valid_json_arrays(spark, frame, tmp_path):
    schema = schemas.SHARD_TEMPERATURE
    record = (4, None, 1, None, 5)
    df = frame({**schema, "row_no": "int"}, [(*record, n) for n in range(400)])
    exports.write_record_arrays(
        df, str(tmp_path), "file_id", list(schema), ["row_no"], 100
    )

    arrays = [
        json.loads(path.read_text()) for path in tmp_path.glob("file_id=4/part-*")
    ]
    assert len(arrays) == 4
    assert [item for array in arrays for item in array] == [
        dict(zip(schema, record))
    ] * 400
    assert collect_row_counts(
        exports.read_record_arrays(spark, str(tmp_path), schema)
    ) == {record: 400}


# These malformed exports are synthetic.
@pytest.mark.parametrize(
    "body",
    [
        make_feature_collection(((1, 2, 3), 1)),
        make_feature_collection(((1, 2), 1))[:-9],
        "{}",
    ],
)
def test_reading_malformed_export_raises_instead_of_dropping_points(
    spark, tmp_path, body
):
    export_dir = write_files(tmp_path, {"points/file_id=0/points.geojson": body})
    with pytest.raises(Exception, match="2-D point|FeatureCollection|FAILED_READ_FILE"):
        export.read_exported_points(spark, export_dir).collect()
