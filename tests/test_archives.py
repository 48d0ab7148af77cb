"""Tests for reading, exporting and migrating archives. The corrupt archives are synthetic."""

import gzip
import io
from collections import Counter
from datetime import date

import pytest

from forecast_lake.cli import main
from forecast_lake.jobs.migrate import migrate_folder
from forecast_lake.jobs.publish import publish_archives
from forecast_lake.jobs.retire import retire_archives
from forecast_lake.jobs.upkeep import import_store, restore_store
from forecast_lake.operators.constraints import ConstraintError
from forecast_lake.plans import migration, statements
from forecast_lake.schemas import ARCHIVE_FILES
from forecast_lake.session import create_small_dataframe
from forecast_lake.sources.archive_file import UnreadableArchiveError, open_archive
from forecast_lake.sources.archives import UNPACK_DIR_SETTING, Archives
from forecast_lake.sources.editions import get_current_edition
from forecast_lake.sources.lake import (
    FACT_COLUMNS,
    POINT_CONFLICTS,
    REJECTED_FACTS,
    UNREADABLE_ARCHIVES,
)
from forecast_lake.sources.store import STAR_TABLES, TEMPERATURE
from tests.archive_model import build_expected_lake, read_archives, real_day
from tests.duck import assert_matches_sql
from tests.samples import (
    make_archive,
    make_database,
    make_point_blob,
    read_rows,
    collect_row_counts,
    write_files,
)

TABLES = ([(1, "20240910")], [(1, 139.75, 35.5)], [(1, 1, 20, 30)])


def make_modified_archive(statement: str) -> bytes:
    return make_archive(*TABLES, extra_sql=statement)


INVALID_ARCHIVES = {
    "no bytes": b"",
    "not gzipped": make_database(*TABLES),
    "cut-off gzip": make_archive(*TABLES)[:-4],
    "wrong checksum": make_archive(*TABLES)[:-8] + bytes(8),
    "not a database": gzip.compress(b"hello"),
    "cut-off database": gzip.compress(make_database(*TABLES)[:-4096]),
    "damaged page": gzip.compress(make_database(*TABLES)[:-4096] + b"\xff" * 4096),
    "missing table": make_modified_archive("DROP TABLE points"),
    "missing column": make_modified_archive(
        "ALTER TABLE temperature DROP COLUMN max_temp"
    ),
    "view": make_modified_archive(
        "ALTER TABLE dates RENAME TO d; CREATE VIEW dates AS SELECT * FROM d"
    ),
    "null date": make_modified_archive("INSERT INTO dates VALUES (2, NULL)"),
    "repeated date": make_modified_archive("INSERT INTO dates VALUES (2, '20240910')"),
    "repeated place": make_modified_archive(
        "INSERT INTO points SELECT 2, geometry FROM points"
    ),
    "repeated fact": make_modified_archive(
        "INSERT INTO temperature VALUES (1, 1, 0, 0)"
    ),
    "other SRID": make_modified_archive(
        f"UPDATE points SET geometry = x'{make_point_blob(1, 2, 3857).hex()}'"
    ),
    "short geometry": make_modified_archive(
        "UPDATE points SET geometry = substr(geometry, 1, 59)"
    ),
    "no geometry": make_modified_archive("UPDATE points SET geometry = NULL"),
    "text geometry": make_modified_archive(
        "UPDATE points SET geometry = CAST(geometry AS TEXT)"
    ),
}


@pytest.mark.parametrize("fault", INVALID_ARCHIVES)
def test_invalid_archive_raises_unreadable_error(fault, tmp_path):
    with (
        pytest.raises(UnreadableArchiveError),
        open_archive(io.BytesIO(INVALID_ARCHIVES[fault]), str(tmp_path)),
    ):
        pass
    assert not list(tmp_path.iterdir())


def test_storage_error_propagates_unwrapped(tmp_path):
    class FailingStream(io.BytesIO):
        def read(self, size=-1):
            raise ConnectionError

    with pytest.raises(ConnectionError), open_archive(FailingStream(), str(tmp_path)):
        pass


def test_wal_mode_archive_opens_and_leaves_no_temp_files(tmp_path):
    db_bytes = bytearray(make_database(*TABLES))
    db_bytes[18:20] = b"\x02\x02"
    with open_archive(io.BytesIO(gzip.compress(db_bytes)), str(tmp_path)) as connection:
        assert connection.execute("SELECT * FROM temperature").fetchall() == TABLES[2]
        assert len(list(tmp_path.iterdir())) == 1
    assert not list(tmp_path.iterdir())


def test_unpack_dir_is_validated_up_front_and_configurable_per_session(spark, tmp_path):
    session = spark.newSession()
    files_df = create_small_dataframe(
        session, ARCHIVE_FILES, [("a.db.gz", make_archive(*TABLES))]
    )
    mount_key = "fs.viewfs.mounttable.unmounted.link./scratch"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", "viewfs://unmounted/scratch")
    with pytest.raises(ValueError, match=UNPACK_DIR_SETTING):
        Archives.from_table(files_df, ["facts"])
    session.conf.set(UNPACK_DIR_SETTING, str(tmp_path / "mounted"))
    assert Archives.from_table(files_df, ["facts"]).facts().count() == 1


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_inventory_matches_serial_read(spark, folder):
    readable_archives = read_archives(folder)
    expected = Counter()
    for path, content in read_rows(folder, "archive_files"):
        status = "unreadable" if ".db.gz" in path.split("/")[-1] else "ignored"
        stats = [None] * 5
        if archive := readable_archives.get(path):
            days = sorted(filter(None, map(real_day, archive["dates"]))) or [None]
            counts = [len(archive[part]) for part in ("dates", "points", "facts")]
            status, stats = "ok", [*counts, days[0], days[-1]]
        expected[path, status, len(content), *stats] += 1
    assert collect_row_counts(migration.archive_inventory(spark, folder)) == expected


@pytest.mark.parametrize("part", ["facts", "points"])
def test_exports_match_serial_read(spark, folder, part):
    archives = read_archives(folder).values()
    expected = Counter(
        (archive["file_id"], *row) for archive in archives for row in archive[part]
    )
    assert (
        collect_row_counts(getattr(migration, f"export_archive_{part}")(spark, folder))
        == expected
    )


def test_migrated_lake_matches_serial_merge(spark, folder):
    assert collect_row_counts(migration.migrate_archives(spark, folder)) == Counter(
        build_expected_lake(folder)
    )


def test_contributions_match_serial_merge(spark, folder):
    seen, expected = set(), Counter()
    for path, archive in read_archives(folder).items():
        valid_keys = [fact[:2] for fact in archive["facts"] if real_day(fact[0])]
        fact_count = len(archive["facts"])
        new_fact_count = len(set(valid_keys) - seen)
        new_point_count = len(set(archive["points"]) - seen)
        stats = (
            fact_count,
            new_fact_count,
            fact_count - len(valid_keys),
            new_point_count,
            len(valid_keys) - new_fact_count,
            new_fact_count + new_point_count == 0,
        )
        expected[archive["file_id"], path, *stats] += 1
        seen.update(valid_keys, archive["points"])
    assert (
        collect_row_counts(migration.archive_contributions(spark, folder)) == expected
    )


def test_restore_store_preserves_archive_ids(store, tmp_path):
    tables = ([(7, "20240910")], [(3, 139.75, 35.5)], [(7, 3, 20, None)])
    write_files(
        tmp_path / "old",
        {"a.db.gz": make_archive(*tables), "b.db.gz": INVALID_ARCHIVES["null date"]},
    )
    with pytest.raises(UnreadableArchiveError, match="null"):
        restore_store(store, str(tmp_path / "old" / "b.db.gz"))
    restore_store(store, str(tmp_path / "old" / "a.db.gz"))
    assert [collect_row_counts(store.read(table)) for table in STAR_TABLES] == list(
        map(Counter, tables)
    )


def test_migration_deduplicates_by_path_order_and_reports_skipped_data(lake, tmp_path):
    files = {
        "a/forecast.db.gz.0": INVALID_ARCHIVES["cut-off gzip"],
        "a/forecast.db.gz.10": make_archive(
            [(5, "20240910"), (6, "20240230")],
            [(1, 139.75, 35.5)],
            [(5, 1, None, 2**31), (6, 1, 0, 0), (7, 1, 0, 0)],
        ),
        "a/forecast.db.gz.2": make_archive(
            [(1, "20240910"), (5, "20231231")],
            [(1, 139.7500001, 35.5)],
            [(1, 1, 20, 30), (1, 2, "cold", 25), (5, 1, -3, 23.5)],
        ),
        "a.db.gz/forecast.bak": make_archive([(1, "20200101")], [], [(1, 1, 0, 0)]),
        "b/_empty.db.gz": make_archive(),
    }
    archive_dir = write_files(tmp_path / "archives", files)

    with pytest.raises(
        ConstraintError, match="1 unreadable archives, 2 point conflicts"
    ):
        migrate_folder(archive_dir, lake, strict=True)
    assert lake.release == 0
    result = migrate_folder(archive_dir, lake)

    assert collect_row_counts(lake.read_days(), *FACT_COLUMNS) == Counter(
        [
            (date(2024, 9, 10), 1, None, None),
            (date(2024, 9, 10), 2, None, 25),
            (date(2023, 12, 31), 1, -3, None),
        ]
    )
    assert collect_row_counts(result.preferred_places) == Counter([(1, 139.75, 35.5)])
    expected_audit = {("points", 2, 1, 1, False), ("temperature", 3, 3, 2, True)}
    assert set(map(tuple, result.audit)) == expected_audit
    assert lake.read(POINT_CONFLICTS).count() == 2
    assert collect_row_counts(lake.read(UNREADABLE_ARCHIVES), "file_id") == Counter(
        [(0,)]
    )
    assert collect_row_counts(lake.read(REJECTED_FACTS), "at_date") == Counter(
        [("20240230",), (None,)]
    )


def test_export_fully_overwrites_previous_export(lake, tmp_path):
    def make_archive_with_value(value):
        return make_archive(*TABLES[:2], [(1, 1, value, None), (1, value, value, None)])

    write_files(
        tmp_path / "first",
        {f"{n}.db.gz": make_archive_with_value(10 + n) for n in range(3)},
    )
    write_files(
        tmp_path / "second",
        {
            "0.db.gz": INVALID_ARCHIVES["cut-off gzip"],
            "1.db.gz": make_archive_with_value(11),
        },
    )
    for dir_name in ("first", "second"):
        main(["export", str(tmp_path / dir_name), str(tmp_path / "exports")])
    main(["load", str(tmp_path / "exports"), lake.root])
    lake.refresh()
    assert collect_row_counts(lake.read_days(), "point_id", "min_temp") == Counter(
        [(1, 11), (11, 11)]
    )


def test_retires_only_archives_contributing_no_facts_or_points(spark, tmp_path):
    files = {
        "a/forecast.db.gz": make_archive(*TABLES),
        "a/forecast.db.gz.1": make_modified_archive(
            "UPDATE temperature SET min_temp = 5"
        ),
        "a/forecast.db.gz.2": make_archive([], [(2, 141.0, 43.0)]),
        "b/forecast.db.gz": INVALID_ARCHIVES["cut-off gzip"],
        "b/notes.txt": b"not an archive",
    }
    archive_dir = write_files(tmp_path / "archives", files)
    retired_dir = tmp_path / "retired"
    expected_retained = [
        ("a/forecast.db.gz", "kept", 1, 1),
        ("a/forecast.db.gz.2", "kept", 0, 1),
        ("b/forecast.db.gz", "unreadable", None, None),
    ]
    first_report, second_report = (
        collect_row_counts(retire_archives(spark, archive_dir, str(retired_dir)))
        for _ in range(2)
    )
    assert first_report == Counter(
        [*expected_retained, ("a/forecast.db.gz.1", "retired", 0, 0)]
    )
    assert second_report == Counter(expected_retained)
    assert [path.read_bytes() for path in retired_dir.glob("*/*")] == [
        files["a/forecast.db.gz.1"]
    ]
    assert len(list(tmp_path.glob("archives/*/*"))) == len(files) - 1


def test_published_archives_match_store_facts(spark, folder):
    facts_df = migration.publish_store_archives(spark, folder)
    expected_sql = """-- uses: store_days
        SELECT at_date, point_id, date_id, lon, lat, min_temp, max_temp
        FROM store_temperature JOIN store_days USING (date_id) JOIN store_points USING (point_id)"""
    assert_matches_sql(
        facts_df.drop("file_path"), statements.prepend_views(expected_sql), folder
    )
    for day, path in collect_row_counts(facts_df, "at_date", "file_path"):
        assert path.startswith(day.isoformat()[:7]) and path.endswith(".db.gz")


def test_publish_splits_months_quarantines_invalid_facts_and_replaces_output(
    spark, store, lake, frame, tmp_path
):
    points = [(n, n / 16, 35.5) for n in range(40)]
    facts = [*((1, n, n, None) for n in range(40)), (2, 0, 0, 0), (1, 99, 0, 0)]
    tables = ([(1, "20240910"), (2, "20240231")], points, facts)
    import_store(
        store, *[frame(table.columns, rows) for table, rows in zip(STAR_TABLES, tables)]
    )
    output_dir = str(tmp_path / "published")

    report = publish_archives(store, output_dir, facts_per_archive=15).collect()
    assert (len(report), sum(row.fact_count for row in report)) == (3, 40)
    assert all(0 < row.packed_bytes < row.database_bytes for row in report)
    quarantine_df = spark.read.parquet(
        f"{get_current_edition(spark, output_dir)}/quarantine"
    )
    reasons = collect_row_counts(quarantine_df, "point_id", "reason")
    assert reasons == Counter([(0, "no_real_day"), (99, "no_point")])

    with store.next_release():
        store.replace(TEMPERATURE, frame(TEMPERATURE.columns, [(1, 7, None, 3)]))
    publish_archives(store, output_dir)
    migrate_folder(output_dir, lake, strict=True)
    assert collect_row_counts(lake.read_days(), *FACT_COLUMNS) == Counter(
        [(date(2024, 9, 10), 7, None, 3)]
    )
