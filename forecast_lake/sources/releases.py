"""Atomic commits across multiple Parquet tables: write the data, then publish a release.

Overwriting Parquet in place is not atomic across partitions or tables. Jobs therefore write only
to new folders, and commit with one small release file that lists the active folders::

    {root}/temperature/segment=s2-9f1c04ab/date_id=181/part-*.parquet
    {root}/releases/000000002.json

A job that fails before publishing has no effect on readers and can safely be rerun. Published files
are immutable; see ``jobs.reclaim`` for their removal. Concurrent writers are not supported.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Container, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from forecast_lake.operators.constraints import ConstraintError, has_null
from forecast_lake.schemas import Columns
from forecast_lake.scratch import materialize
from forecast_lake.session import create_small_dataframe, task_count
from forecast_lake.sources import folders
from forecast_lake.sources.folders import Size
from forecast_lake.sources.parquet import (
    estimate_input_bytes,
    read_parquet,
    estimate_split_count,
    build_parquet_writer,
)

log = logging.getLogger(__name__)

# The integer values of a table's partition columns; empty for an unpartitioned table.
Partition = tuple[int, ...]


@dataclass(frozen=True)
class Table:
    """A table's schema and layout. Files are sorted by ``key``, which is never null.

    ``revised_by`` lists any additional columns that distinguish rows with the same key.
    """

    name: str
    columns: Columns
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    revised_by: tuple[str, ...] = ()

    @property
    def order(self) -> list[str]:
        """The columns that define the on-disk sort order."""
        return list(dict.fromkeys(self.partition_by + self.key))

    def in_key_ranges(self, df: DataFrame) -> DataFrame:
        """Range-partition by key to write few files per partition and split large ones evenly."""
        if not self.partition_by:
            return df.repartitionByRange(*self.key)
        spark = df.sparkSession
        num_ranges = max(
            task_count(spark), estimate_split_count(spark, estimate_input_bytes(df))
        )
        return df.repartitionByRange(num_ranges, *self.key)

    def rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition columns, if any, avoiding range sampling of an expensive input."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df


class ReleasedTables:
    """A view of the latest release at ``root``, as of construction or the last ``refresh``.

    ``marks`` are progress counters that jobs commit with their writes to track where to resume.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = folders.qualify_path(spark, root)
        self._note = f"{self.root}/releases/newest"
        self._drafting = False
        self.refresh()

    def refresh(self) -> None:
        """Load the latest release. This is a no-op inside ``next_release``."""
        if not self._drafting:
            self._load(self._newest_release())

    def as_of(self, release: int) -> Self:
        """Return a view of an earlier release that is still retained."""
        view = type(self)(self.spark, self.root)
        view._load(release)
        return view

    @contextmanager
    def next_release(self, batch: str | None = None) -> Iterator[None]:
        """Publish the block's writes atomically on success, and none of them on failure.

        ``batch`` is added to ``batches`` in the same commit. A nested block joins the outer one.
        """
        if self._drafting:
            yield
            self.batches += [batch] if batch else []
            return
        self.refresh()
        self._drafting = True
        try:
            with self.next_release(batch):
                yield
            if self.has_changes():
                self._publish()
        finally:
            self._drafting = False
            self.refresh()

    def has_changes(self) -> bool:
        """Return whether the pending release differs from the published one."""
        return json.dumps(self._content()) != self._published

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written. An unwritten table reads as empty."""
        return table.name in self._tables

    def folder_of(self, table: Table) -> str:
        """Return the folder that holds all of the table's segments, active or not."""
        return f"{self.root}/{table.name}"

    def partitions(self, table: Table) -> set[Partition]:
        """Return the values of the table's active partitions."""
        return set(map(_parse_partition, self._tables.get(table.name, [])))

    def locations(
        self, table: Table, only: Container[Partition] | None = None
    ) -> dict[str, Partition]:
        """Map active folders to partitions, optionally filtered by ``only``, for any reader."""
        return {
            f"{self.folder_of(table)}/{folder}": _parse_partition(folder)
            for folder in self._tables.get(table.name, [])
            if only is None or _parse_partition(folder) in only
        }

    def sizes(self, table: Table) -> dict[str, Size]:
        """Return each active folder's size. Sizes never change, so the next release caches them."""
        names = {
            f"{self.folder_of(table)}/{name}": name
            for name in self._tables.get(table.name, [])
        }
        uncached = [
            location for location, name in names.items() if name not in self._sizes
        ]
        for location, size in folders.sizes(self.spark, uncached).items():
            self._sizes[names[location]] = [size.files, size.bytes]
        return {location: Size(*self._sizes[name]) for location, name in names.items()}

    def unused_locations(self, keep: int = 1) -> list[str]:
        """List the release files, then the folders, not needed by the latest ``keep`` releases."""
        if keep < 1 or self._drafting:
            raise ValueError(
                "keep at least one release, and do not ask while writing another"
            )
        self.refresh()
        releases = folders.find(self.spark, self.root, "releases/*.json")
        release_files = [f"{self.root}/{release}" for release in releases]
        states = [
            json.loads(folders.read_text(self.spark, file))
            for file in release_files[-keep:]
        ]
        used = {
            f"{name}/{p}"
            for s in states
            for name, paths in s["tables"].items()
            for p in paths
        }
        depths = {
            "/".join(folder.split("/")[:2]): folder.count("/") - 1 for folder in used
        }

        segments = folders.find(self.spark, self.root, "*/segment=*")
        unused = [segment for segment in segments if segment not in depths]
        for segment, depth in depths.items():
            if depth:
                unused += (
                    set(folders.find(self.spark, self.root, segment + "/*=*" * depth))
                    - used
                )
        return release_files[:-keep] + [
            f"{self.root}/{folder}" for folder in sorted(unused)
        ]

    def read(self, table: Table, only: Container[Partition] | None = None) -> DataFrame:
        """Read a table, or just the partitions in ``only`` without listing the others."""
        return self._scan(table, self.locations(table, only))

    def append(self, table: Table, df: DataFrame) -> int:
        """Append rows to a table. Like all writes, this returns the number of rows written."""
        return self._write(table, df, lambda old_folders, new_folders: old_folders)

    def append_unseen(self, table: Table, df: DataFrame) -> int:
        """Append only the rows whose key is not in the table, making replays idempotent."""
        if self.has(table):
            # A materialized batch has a known size. If it is small, Spark can broadcast it
            # instead of shuffling the table's keys.
            df = materialize(df)
            join_keys = [*table.key, *table.revised_by]
            df = df.join(
                self.read(table).join(df, join_keys, "left_semi"),
                join_keys,
                "left_anti",
            )
        return self.append(table, df)

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite the entire table with ``df``."""
        return self._write(table, df, lambda old_folders, new_folders: [])

    def replace_partitions(self, table: Table, df: DataFrame) -> int:
        """Overwrite the partitions present in ``df`` and leave the others unchanged."""

        def get_retained_folders(
            old_folders: list[str], new_folders: list[str]
        ) -> list[str]:
            overwritten = set(map(_parse_partition, new_folders))
            return [
                folder
                for folder in old_folders
                if _parse_partition(folder) not in overwritten
            ]

        return self._write(table, df, get_retained_folders)

    def rewrite(
        self,
        table: Table,
        locations: Collection[str],
        layout_fn: Callable[[DataFrame], DataFrame],
    ) -> int:
        """Rewrite the given table folders, applying ``layout_fn`` to their rows."""

        def get_retained_folders(
            old_folders: list[str], new_folders: list[str]
        ) -> list[str]:
            return [
                p
                for p in old_folders
                if f"{self.folder_of(table)}/{p}" not in locations
            ]

        return self._write(
            table, layout_fn(self._scan(table, locations)), get_retained_folders
        )

    def _scan(self, table: Table, locations: Collection[str]) -> DataFrame:
        if not locations:
            return create_small_dataframe(self.spark, table.columns)
        schema = {**table.columns, "segment": "string"}
        df = read_parquet(
            self.spark, schema, *locations, basePath=self.folder_of(table)
        )
        return df.select(*table.columns)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        retain_fn: Callable[[list[str], list[str]], list[str]],
    ) -> int:
        if not self._drafting:
            raise RuntimeError("tables can be written only inside next_release()")
        segment = f"segment=s{self.release + 1}-{uuid.uuid4().hex[:16]}"
        location = f"{self.folder_of(table)}/{segment}"
        metrics = Observation()
        folders.register_owned_path(self.spark, location)
        sorted_df = (
            df.selectExpr(
                [f"CAST({name} AS {dtype})" for name, dtype in table.columns.items()]
            )
            .observe(
                metrics,
                F.count("*").alias("rows"),
                F.count_if(has_null(table.key)).alias("bad"),
            )
            .sortWithinPartitions(*table.order)
        )
        build_parquet_writer(sorted_df).partitionBy(*table.partition_by).parquet(
            location, compression="zstd"
        )
        if metrics.get["bad"]:
            raise ConstraintError(
                f"{metrics.get['bad']} rows for {table.name} have a null key"
            )
        old_folders = self._tables.get(table.name, [])
        new_folders = folders.find(
            self.spark, self.folder_of(table), _build_partition_glob(table, segment)
        )
        retained = retain_fn(old_folders, new_folders)
        # List an empty folder only if no other folder provides the table's schema.
        self._tables[table.name] = (
            retained if retained and not metrics.get["rows"] else retained + new_folders
        )
        return metrics.get["rows"]

    def _newest_release(self) -> int:
        """Find the latest release, starting from the last writer's hint to avoid a listing."""
        latest = 0
        with suppress(Py4JJavaError, ValueError):
            if folders.exists(self.spark, self._note):
                latest = int(folders.read_text(self.spark, self._note))
        if not latest or not folders.exists(self.spark, self._release_file(latest)):
            release_files = folders.find(self.spark, f"{self.root}/releases", "*.json")
            return int(release_files[-1].removesuffix(".json")) if release_files else 0
        while folders.exists(self.spark, self._release_file(latest + 1)):
            latest += 1
        return latest

    def _load(self, release: int) -> None:
        state = {}
        if release:
            state = json.loads(
                folders.read_text(self.spark, self._release_file(release))
            )
        self.release = release
        self.batches: list[str] = state.get("batches", [])
        self.marks: dict[str, int] = state.get("marks", {})
        self._tables: dict[str, list[str]] = state.get("tables", {})
        self._sizes: dict[str, list[int]] = state.get("sizes", {})
        self._published = json.dumps(self._content())

    def _publish(self) -> None:
        release = self.release + 1
        location = self._release_file(self.release + 1)
        active_folders = {folder for paths in self._tables.values() for folder in paths}
        sizes = {
            folder: size
            for folder, size in self._sizes.items()
            if folder in active_folders
        }
        state = {"release": release, **self._content(), "sizes": sizes}
        folders.create_text_atomically(
            self.spark, location, json.dumps(state, indent=1)
        )
        folders.register_owned_path(self.spark, location)
        folders.write_text(self.spark, self._note, str(release))
        log.info("published %s", location)

    def _content(self) -> dict:
        return {"batches": self.batches, "marks": self.marks, "tables": self._tables}

    def _release_file(self, release: int) -> str:
        return f"{self.root}/releases/{release:09d}.json"


def _build_partition_glob(table: Table, segment: str) -> str:
    return "/".join([segment, *(f"{column}=*" for column in table.partition_by)])


def _parse_partition(folder: str) -> Partition:
    return tuple(int(level.partition("=")[2]) for level in folder.split("/")[1:])
