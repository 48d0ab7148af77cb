from collections import Counter
from datetime import date

from forecast_lake.cli import main
from forecast_lake.sources.lake import FACT_COLUMNS, POINTS
from tests.samples import (
    MIN,
    make_archive,
    make_feature_collection,
    collect_row_counts,
    write_files,
)


def test_pipeline_merges_archives_and_snapshots_into_lake(lake, tmp_path, capsys):
    archive = make_archive([(1, "20240909")], [(1, 1.0, 2.0)], [(1, 1, 20, 30)])
    snapshot = make_feature_collection(((1, 2), 21), ((3, 4), 22))
    write_files(
        tmp_path,
        {
            "archives/old.db.gz": archive,
            f"landing/1/20240909080000-20240910000000-{MIN}.geojson": snapshot,
        },
    )

    for command, *dir_names in [
        ("export", "archives", "exports"),
        ("load", "exports", "lake"),
        ("init", "store"),
        ("ingest", "landing", "store"),
        ("compact", "store"),
        ("sync", "store", "lake"),
        ("maps", "store", "maps"),
        ("audit", "lake"),
    ]:
        main([command, *[str(tmp_path / dir_name) for dir_name in dir_names]])

    lake.refresh()
    assert collect_row_counts(lake.read(POINTS)) == Counter(
        [(1, 1.0, 2.0), (2, 3.0, 4.0)]
    )
    assert collect_row_counts(lake.read_days(), *FACT_COLUMNS) == Counter(
        [
            (date(2024, 9, 9), 1, 20, 30),
            (date(2024, 9, 10), 1, 21, None),
            (date(2024, 9, 10), 2, 22, None),
        ]
    )
    assert list(tmp_path.glob("maps/at_date=2024-09-10/*.json"))
    assert "keys_unique" in capsys.readouterr().out


def test_query_command_writes_parquet(spark, data_dir, tmp_path):
    main(
        ["query", "migration_preview", data_dir, "--output", str(tmp_path / "preview")]
    )
    assert spark.read.parquet(str(tmp_path / "preview")).count() == 10
