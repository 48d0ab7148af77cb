"""Initialize, load, inspect and compact a store."""

import logging
import math
from collections import defaultdict
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_lake.jobs.reclaim import RETAINED_RELEASES, ReclaimResult, reclaim_space
from forecast_lake.operators.constraints import (
    ConstraintError,
    flag_orphans,
    require_key,
)
from forecast_lake.scratch import materialize, scratch_scope
from forecast_lake.session import run_concurrently, create_small_dataframe, task_count
from forecast_lake.sources import folders
from forecast_lake.sources.archives import Archives
from forecast_lake.sources.folders import Size
from forecast_lake.sources.parquet import with_sized_shuffles
from forecast_lake.sources.releases import Partition, ReleasedTables, Table
from forecast_lake.sources.store import (
    ALL_TABLES,
    DATES,
    ORPHAN_FACTS,
    POINTS,
    STAR_TABLES,
    TEMPERATURE,
    Store,
    get_key_constraints,
)

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 2**20


@dataclass(frozen=True)
class CompactionResult:
    """The size of a table's current files before and after compaction."""

    table: str
    before: Size
    after: Size


def init_store(store: Store) -> None:
    """Create the dates, points and temperature tables if they do not already exist."""
    with store.next_release():
        for table in STAR_TABLES:
            if not store.has(table):
                store.replace(table, create_small_dataframe(store.spark, table.columns))


def describe_store(store: Store) -> DataFrame:
    """Return the column names and row counts of the dates, points and temperature tables."""

    def describe_table(table: Table) -> DataFrame:
        df = store.read(table)
        return df.agg(
            F.lit(table.name).alias("table_name"),
            F.lit(",".join(sorted(df.columns))).alias("column_names"),
            F.count("*").alias("row_count"),
        )

    return reduce(DataFrame.unionByName, map(describe_table, STAR_TABLES))


def compute_daily_checksums(store: Store) -> DataFrame:
    """Return daily fact counts and temperature sums as a cheap check of what a release changed."""
    daily_totals = (
        store.read(TEMPERATURE)
        .groupBy("date_id")
        .agg(
            F.count("*").alias("fact_count"),
            F.sum("min_temp").alias("min_sum"),
            F.sum("max_temp").alias("max_sum"),
        )
    )
    return store.read(DATES).join(daily_totals, "date_id").drop("date_id")


def import_store(
    store: Store,
    dates: DataFrame,
    points: DataFrame,
    temperature: DataFrame,
    *,
    check_keys: bool = True,
) -> None:
    """Load existing tables into an empty store, preserving their ids.

    Facts with no matching date or point are quarantined in ``orphan_facts``. Otherwise they would
    join to whichever date or point is later assigned the id they reference.
    """
    is_orphan = F.col("missing_date") | F.col("missing_point")

    def write_facts() -> None:
        flagged_facts = materialize(
            flag_orphans(with_sized_shuffles(temperature), dates, points)
        )
        valid_facts = flagged_facts.filter(~is_orphan).select(*TEMPERATURE.columns)
        run_concurrently(
            store.spark,
            partial(store.replace, TEMPERATURE, TEMPERATURE.in_key_ranges(valid_facts)),
            partial(store.replace, ORPHAN_FACTS, flagged_facts.filter(is_orphan)),
        )

    steps = [
        write_facts,
        partial(store.replace, DATES, dates),
        partial(store.replace, POINTS, points),
    ]
    if check_keys:
        steps += [
            partial(require_key, *key)
            for key in get_key_constraints(dates, points, temperature)
        ]
    with scratch_scope(store.spark), store.next_release():
        if any(
            store.has(table) and not store.read(table).isEmpty()
            for table in STAR_TABLES
        ):
            raise ConstraintError(f"the store at {store.root} is not empty")
        run_concurrently(store.spark, *steps)


def restore_store(store: Store, archive: str, unpack_folder: str | None = None) -> None:
    """Restore an archived database into an empty store so scraping can resume with the same ids."""
    folder, _, name = folders.qualify_path(store.spark, archive).rpartition("/")
    parts = ["dates", "points", "facts"]
    archives = Archives.from_folder(
        store.spark, folder, parts, unpack_folder, only=[name]
    )
    import_store(store, *archives.store_tables(name), check_keys=False)


def compact_and_vacuum_store(
    store: Store, keep: int = RETAINED_RELEASES
) -> ReclaimResult:
    """Compact the store, publish the result, then delete files that no retained release needs."""
    size_before = folders.get_total_size(store.spark, store.root)
    compact_store(store)
    return replace(reclaim_space(store, keep), before=size_before)


def compact_store(
    store: Store, file_bytes: int = TARGET_FILE_BYTES
) -> list[CompactionResult]:
    """Compact every table in the store and publish them in a single release."""
    with store.next_release():
        tables = [table for table in ALL_TABLES if store.has(table)]
        steps = [partial(compact_table, store, table, file_bytes) for table in tables]
        return run_concurrently(store.spark, *steps)


def compact_table(
    tables: ReleasedTables, table: Table, file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Merge each partition's small files if that reduces the file count. Rows are unchanged.

    Folders whose files average at least half of ``file_bytes`` are skipped, so the cost scales with
    the data added since the last compaction rather than with table size. A large partition is
    hashed into as many files as it needs and is never written by a single task.
    """
    with tables.next_release():
        partition_by_folder = tables.locations(table)
        folder_sizes = tables.sizes(table)
        size_before = sum(folder_sizes.values(), Size())
        small_file_folders = [
            folder
            for folder, size in folder_sizes.items()
            if 2 * size.bytes < size.files * file_bytes
        ]
        small_file_totals = defaultdict(Size)
        for folder in small_file_folders:
            small_file_totals[partition_by_folder[folder]] += folder_sizes[folder]
        target_file_counts = {
            partition: n_files
            for partition, size in small_file_totals.items()
            if size.files > (n_files := math.ceil(size.bytes / file_bytes))
        }
        if target_file_counts:
            to_compact = {
                folder
                for folder in small_file_folders
                if partition_by_folder[folder] in target_file_counts
            }
            tables.rewrite(
                table,
                to_compact,
                partial(_repartition_for_compaction, table, target_file_counts),
            )
        result = CompactionResult(
            table.name, size_before, sum(tables.sizes(table).values(), Size())
        )
    log.info("%s", result)
    return result


def _repartition_for_compaction(
    table: Table, wanted: dict[Partition, int], rows: DataFrame
) -> DataFrame:
    """Repartition ``rows`` to produce the per-partition file counts in ``wanted``.

    Files are assigned to tasks round-robin. A task writes one file per table partition it receives.
    """
    if not table.partition_by:
        return rows.repartitionByRange(wanted[()], *table.key)
    spark = rows.sparkSession
    partition_columns = {name: table.columns[name] for name in table.partition_by}
    file_offsets = accumulate(wanted.values(), initial=0)
    file_plan = create_small_dataframe(
        spark,
        {**partition_columns, "_files": "int", "_first_file": "int"},
        [
            (*partition, n_files, offset)
            for (partition, n_files), offset in zip(wanted.items(), file_offsets)
        ],
    )
    n_tasks = max(task_count(spark), *wanted.values())
    file_index = F.col("_first_file") + F.pmod(F.hash(*table.key), F.col("_files"))
    return rows.join(file_plan, list(partition_columns)).repartitionById(
        n_tasks, file_index % n_tasks
    )
