"""Command-line interface. Run as ``python -m forecast_lake COMMAND ...`` or via spark-submit."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from forecast_lake.jobs import export, ingest, migrate, upkeep
from forecast_lake.jobs.publish import publish_archives
from forecast_lake.jobs.reclaim import RETAINED_RELEASES
from forecast_lake.jobs.retire import retire_archives
from forecast_lake.jobs.scrape import scrape
from forecast_lake.jobs.twins import merge_duplicate_points
from forecast_lake.operators import shards
from forecast_lake.plans.catalogue import get_all_queries
from forecast_lake.plans.inputs import store_tables
from forecast_lake.session import build_session, create_small_dataframe
from forecast_lake.sources.archives import UNPACK_DIR_SETTING, Archives
from forecast_lake.sources.downloads import DownloadLimits
from forecast_lake.sources.editions import get_current_edition
from forecast_lake.sources.lake import Lake
from forecast_lake.sources.landing import stream_snapshots
from forecast_lake.sources.service import LiveService
from forecast_lake.sources.store import POINTS, Store
from forecast_lake.streaming.ingest import ingest_file_stream

_MERGES = {
    "every-key": shards.merge_by_key,
    "whole-days": shards.merge_by_whole_days,
    "one-row-per-day": shards.merge_to_single_rows,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, or in a new one."""
    options = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("forecast_lake").setLevel(logging.INFO)
    command = options.pop("command")
    spark = SparkSession.getActiveSession() or build_session()
    if unpack_dir := options.pop("unpack_dir"):
        spark.conf.set(UNPACK_DIR_SETTING, unpack_dir)
    command(spark, **options)


def _init(spark: SparkSession, store: str) -> None:
    """Create the store's tables where they are absent."""
    target_store = Store(spark, store)
    upkeep.init_store(target_store)
    upkeep.describe_store(target_store).show(truncate=False)


def _import(spark: SparkSession, data_dir: str, store: str) -> None:
    """Fill an empty store from the store tables of a data folder."""
    upkeep.import_store(Store(spark, store), *store_tables(spark, data_dir))


def _restore(spark: SparkSession, archive: str, store: str) -> None:
    """Fill an empty store from one gzipped SQLite archive, keeping its ids."""
    upkeep.restore_store(Store(spark, store), archive)


def _scrape(
    spark: SparkSession,
    area: list[str],
    landing: str,
    store: str,
    connections: int,
    timeout: float,
) -> None:
    """Poll the areas, download their files, ingest them, compact and publish."""
    areas = create_small_dataframe(
        spark, {"root_url": "string"}, [(url,) for url in area]
    )
    scrape(
        LiveService(areas, DownloadLimits(connections, timeout)),
        landing,
        Store(spark, store),
    )


def _ingest(
    spark: SparkSession, landing: str, store: str, strict: bool, backfill: bool
) -> None:
    """Ingest the pending GeoJSON files of a landing folder."""
    policy = ingest.NEWEST_ISSUE if backfill else ingest.NEWEST_IN_BATCH
    ingest.ingest_landing(Store(spark, store), landing, policy=policy, strict=strict)


def _follow(
    spark: SparkSession, landing: str, store: str, checkpoint: str, every: str | None
) -> None:
    """Ingest GeoJSON files as a stream, as they land."""
    ingest_file_stream(
        stream_snapshots(spark, landing), Store(spark, store), checkpoint, every
    )


def _compact(spark: SparkSession, store: str, keep: int) -> None:
    """Merge the store's small files, and print the locations that may now be deleted."""
    for location in upkeep.compact_and_vacuum_store(Store(spark, store), keep).left:
        print(location)


def _merge_twins(spark: SparkSession, store: str, tolerance: float) -> None:
    """Fold drifted copies of a point into one point and one series."""
    merge_duplicate_points(Store(spark, store), tolerance)


def _publish(spark: SparkSession, store: str, archives: str) -> None:
    """Publish the store as gzipped SQLite archives, month by month."""
    publish_archives(Store(spark, store), archives).show(truncate=False)


def _retire(spark: SparkSession, archives: str, retired: str) -> None:
    """Move the archives that add nothing to the lake into another folder."""
    retire_archives(spark, archives, retired).groupBy("action").count().show()


def _migrate(
    spark: SparkSession, archives: str, lake: str, keep: str, strict: bool
) -> None:
    """Replace the lake with the merged content of a folder of archives."""
    migrate.migrate_folder(archives, Lake(spark, lake), _MERGES[keep], strict=strict)


def _export(spark: SparkSession, archives: str, exports: str) -> None:
    """Export a folder of archives as GeoJSON points and JSON records."""
    unpacked = Archives.from_folder(
        spark, get_current_edition(spark, archives), ["points", "facts"]
    )
    export.export_shards(unpacked, exports)


def _load(spark: SparkSession, exports: str, lake: str) -> None:
    """Replace the lake with the merged content of exported archives."""
    target_lake = Lake(spark, lake)
    edition = get_current_edition(spark, exports)
    with target_lake.next_release():
        migrate.load_exported_points(target_lake, edition)
        migrate.load_exported_temperature(target_lake, edition)


def _audit(spark: SparkSession, lake: str) -> None:
    """Set the lake's row counts beside its distinct key counts."""
    migrate.audit_stored_lake(Lake(spark, lake)).show(truncate=False)


def _sync(spark: SparkSession, store: str, lake: str, since: str) -> None:
    """Bring the lake up to date from the store."""
    migrate.sync_store(Lake(spark, lake), Store(spark, store), since)


def _maps(spark: SparkSession, store: str, folder: str, since: str) -> None:
    """Export the store as GeoJSON maps, one folder per day."""
    source_store = Store(spark, store)
    export.export_daily_maps(
        source_store.dated_facts(since), source_store.read(POINTS), folder
    )


def _query(spark: SparkSession, name: str, data_dir: str, output: str | None) -> None:
    """Run a named query on a data folder."""
    result = get_all_queries()[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forecast_lake")
    parser.add_argument(
        "--unpack-dir", help="a folder for opening archives, mounted everywhere"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    add_command("init", _init, "store")
    add_command("import", _import, "data_dir", "store")
    add_command("restore", _restore, "archive", "store")

    scrape_parser = add_command("scrape", _scrape, "landing", "store")
    scrape_parser.add_argument(
        "--area", action="append", required=True, help="an area's root address"
    )
    scrape_parser.add_argument(
        "--connections", type=int, default=DownloadLimits.connections
    )
    scrape_parser.add_argument(
        "--timeout", type=float, default=DownloadLimits.timeout_seconds
    )

    ingest_parser = add_command("ingest", _ingest, "landing", "store")
    ingest_parser.add_argument(
        "--strict", action="store_true", help="fail on a bad file"
    )
    ingest_parser.add_argument(
        "--backfill", action="store_true", help="keep newer stored issues"
    )

    follow_parser = add_command("follow", _follow, "landing", "store", "checkpoint")
    follow_parser.add_argument(
        "--every", help="keep running at an interval, such as '1 minute'"
    )

    compact_parser = add_command("compact", _compact, "store")
    compact_parser.add_argument(
        "--keep", type=int, default=RETAINED_RELEASES, help="releases to keep"
    )

    add_command("merge-twins", _merge_twins, "store").add_argument(
        "--tolerance", type=float, default=1e-6
    )
    add_command("publish", _publish, "store", "archives")
    add_command("retire", _retire, "archives", "retired")

    migrate_parser = add_command("migrate", _migrate, "archives", "lake")
    migrate_parser.add_argument("--keep", choices=_MERGES, default="every-key")
    migrate_parser.add_argument(
        "--strict", action="store_true", help="fail on bad archives or ids"
    )

    add_command("export", _export, "archives", "exports")
    add_command("load", _load, "exports", "lake")
    add_command("audit", _audit, "lake")
    for daily_parser in (
        add_command("sync", _sync, "store", "lake"),
        add_command("maps", _maps, "store", "folder"),
    ):
        daily_parser.add_argument(
            "--since", default="", help="the first day to take, as yyyyMMdd"
        )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    return parser
