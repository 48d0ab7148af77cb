"""Read archives (gzipped SQLite copies of a store) as DataFrames.

Gzip files are not splittable, so parallelism comes from the number of archives. Each is unpacked
once and streamed in bounded batches to a scratch table, so downstream reads are splittable
regardless of archive size.
"""

import io
import os
import sqlite3
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forecast_lake import schemas
from forecast_lake.functions.names import base_name
from forecast_lake.functions.times import parse_day
from forecast_lake.operators.numbering import add_row_numbers
from forecast_lake.scratch import materialize, get_shared_folder
from forecast_lake.session import is_local, register_module_by_value, task_count
from forecast_lake.sources import folders
from forecast_lake.sources.archive_file import (
    BATCH_ROWS,
    UnreadableArchiveError,
    decode_points,
    open_archive,
)
from forecast_lake.sources.files import list_files, open_folder

register_module_by_value(__name__)

ARCHIVE_EXTENSION = ".db.gz"
UNPACK_DIR_SETTING = "spark.forecast_lake.unpack.dir"

# A task emits all parts of an archive in a single pass, so they share one wide schema.
_ROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "part": pa.string(),
        "status": pa.string(),
        "problem": pa.string(),
        "byte_count": pa.int64(),
        "date_count": pa.int64(),
        "point_count": pa.int64(),
        "fact_count": pa.int64(),
        "row_no": pa.int64(),
        "date_id": pa.int64(),
        "at_date": pa.string(),
        "point_id": pa.int64(),
        "lon": pa.float64(),
        "lat": pa.float64(),
        "min_temp": pa.int64(),
        "max_temp": pa.int64(),
    }
)

# Date IDs are local to each archive, so they are resolved while it is open. SQLite allows text
# and floating-point values in integer columns; such temperatures are read as null.
_PART_QUERIES = {
    "summary": """
        SELECT (SELECT count(*) FROM dates) AS date_count,
               (SELECT count(*) FROM points) AS point_count,
               (SELECT count(*) FROM temperature) AS fact_count""",
    "dates": "SELECT date_id, CAST(valid_date AS TEXT) AS at_date FROM dates",
    "points": "SELECT point_id, geometry FROM points",
    "facts": """
        SELECT CAST(d.valid_date AS TEXT) AS at_date, t.point_id,
               iif(typeof(t.date_id) = 'integer', t.date_id, NULL) AS date_id,
               iif(typeof(t.min_temp) = 'integer', t.min_temp, NULL) AS min_temp,
               iif(typeof(t.max_temp) = 'integer', t.max_temp, NULL) AS max_temp
        FROM temperature AS t LEFT JOIN dates AS d ON d.date_id = t.date_id""",
}


@dataclass(frozen=True)
class Archives:
    """Unpacked archives. ``file_id`` is assigned in path order; the lowest takes precedence."""

    summaries: DataFrame
    rows: DataFrame

    @classmethod
    def from_table(
        cls, files: DataFrame, parts: Sequence[str], unpack_folder: str | None = None
    ) -> Self:
        """Unpack archives from a DataFrame with ``file_path`` and ``content`` columns.

        ``parts`` selects what to load: ``dates``, ``points`` or ``facts``. SQLite reads only
        files, so databases are unpacked into ``unpack_folder``, which must be mounted on
        every node. It defaults to the session's ``UNPACK_DIR_SETTING``, and then to
        the shared scratch folder.
        """
        files_with_size = files.select(
            "file_path", F.length("content").alias("byte_count"), "content"
        )
        return cls._unpack(files_with_size, None, parts, unpack_folder)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        parts: Sequence[str],
        unpack_folder: str | None = None,
        only: Sequence[str] | None = None,
    ) -> Self:
        """Like ``from_table``, but read a folder recursively. ``only`` restricts the paths read."""
        files = list_files(spark, folder).select(
            F.col("path").alias("file_path"), "byte_count"
        )
        if only is not None:
            files = files.where(F.col("file_path").isin(*only))
        repartitioned = files.repartition(task_count(spark), "file_path")
        return cls._unpack(
            repartitioned, folders.to_uri(spark, folder), parts, unpack_folder
        )

    @classmethod
    def _unpack(
        cls,
        files: DataFrame,
        folder_uri: str | None,
        parts: Sequence[str],
        unpack_root: str | None,
    ) -> Self:
        unpack_folder = _create_unpack_folder(files.sparkSession, unpack_root)
        # Older copies have an extra suffix, as in forecast.db.gz.2.
        files = files.withColumn(
            "is_archive", base_name(F.col("file_path")).contains(ARCHIVE_EXTENSION)
        )
        rows = materialize(
            files.mapInArrow(
                lambda batches: _unpack_archives(
                    batches, folder_uri, ["summary", *parts], unpack_folder
                ),
                from_arrow_schema(_ROW_SCHEMA),
            ).withColumns(
                {name: F.col(name).try_cast("int") for name in schemas.MEASURES}
            )
        )
        summaries = rows.where(
            (F.col("part") == "summary") & (F.col("status") != "ignored")
        )
        summary_columns = (
            "file_path",
            "status",
            "problem",
            "date_count",
            "point_count",
            "fact_count",
        )
        return cls(
            add_row_numbers(
                summaries.select(*summary_columns), ["file_path"], "file_id", 0
            ),
            rows,
        )

    def points(self) -> DataFrame:
        """Return the points of all readable archives in the shard schema."""
        return self._numbered("points").select(*schemas.SHARD_POINTS)

    def facts(self) -> DataFrame:
        """Return all readable archives' facts in the shard schema, with per-archive ``row_no``."""
        return self._numbered("facts").select(*schemas.SHARD_TEMPERATURE, "row_no")

    def located_facts(self) -> DataFrame:
        """Return each fact with the ``file_path``, date string and coordinates from its archive."""
        facts = self._part("facts").select("file_path", "at_date", *schemas.TEMPERATURE)
        points = self._part("points").select("file_path", *schemas.POINTS)
        return facts.join(points, ["file_path", "point_id"], "left")

    def store_tables(self, file_path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return one archive's dates, points and temperature tables, or raise if unreadable."""
        matches_path = F.col("file_path") == file_path
        summary = self._part("summary").where(matches_path).first()
        if summary is None or summary.status != "ok":
            raise UnreadableArchiveError(
                f"{file_path}: {summary and summary.problem or 'no archive'}"
            )
        dates = self._part("dates").withColumnRenamed("at_date", "valid_date")
        return (
            dates.where(matches_path).select(*schemas.DATES),
            self._part("points").where(matches_path).select(*schemas.POINTS),
            self._part("facts").where(matches_path).select(*schemas.TEMPERATURE),
        )

    def readable(self) -> DataFrame:
        """Return the ``file_id`` and path of each readable archive, including empty ones."""
        return self.summaries.where("status = 'ok'").select("file_id", "file_path")

    def unreadable(self) -> DataFrame:
        """Return the unreadable archives, with the error message in ``problem``."""
        failed = self.summaries.where(F.col("status") == "unreadable")
        return failed.select("file_id", "file_path", "problem")

    def inventory(self) -> DataFrame:
        """Return each file's ``status`` and size, plus row counts and date range if ``ok``."""
        day = parse_day(F.col("at_date"))
        dates_by_file = self._part("dates").groupBy("file_path")
        date_ranges = dates_by_file.agg(
            F.min(day).alias("first_day"), F.max(day).alias("last_day")
        )
        count_columns = ("byte_count", "date_count", "point_count", "fact_count")
        files = self._part("summary").select("file_path", "status", *count_columns)
        return files.join(date_ranges, "file_path", "left")

    def _part(self, part: str) -> DataFrame:
        return self.rows.where(F.col("part") == part)

    def _numbered(self, part: str) -> DataFrame:
        """Add ``file_id`` to a part, salting the join by batch to avoid skew on large archives."""
        max_row_count = F.greatest("date_count", "point_count", "fact_count", F.lit(0))
        salt = F.explode(
            F.sequence(F.lit(0), F.floor(max_row_count / BATCH_ROWS))
        ).alias("batch")
        salted_rows = self._part(part).withColumn(
            "batch", F.floor(F.col("row_no") / BATCH_ROWS)
        )
        salted_ids = self.summaries.select("file_path", "file_id", salt)
        return salted_rows.join(salted_ids, ["file_path", "batch"])


def _create_unpack_folder(spark: SparkSession, unpack_root: str | None) -> str:
    """Create a folder for unpacking, verify that executors can see it, and return its path."""
    configured_root = unpack_root or spark.conf.get(UNPACK_DIR_SETTING, None)
    parent = (
        f"file:{os.path.abspath(configured_root)}"
        if configured_root
        else get_shared_folder(spark)
    )
    error_message = f"archives need a folder that is mounted on every machine; set {UNPACK_DIR_SETTING}"
    if urlsplit(folders.to_uri(spark, parent)).scheme != "file":
        raise ValueError(error_message)
    location = f"{parent}/unpacked-{uuid.uuid4().hex}"
    folders.create(spark, location, remove_on_exit=True)
    path = unquote(urlsplit(folders.to_uri(spark, location)).path)

    def emit_if_folder_missing(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (batch for batch in batches if not os.path.isdir(path))

    if not is_local(spark):
        cores = spark.sparkContext.defaultParallelism
        if (
            spark.range(cores, numPartitions=cores)
            .mapInArrow(emit_if_folder_missing, "id bigint")
            .count()
        ):
            raise ValueError(f"executors do not see {path}: {error_message}")
    return path


def _unpack_archives(
    batches: Iterator[pa.RecordBatch],
    folder_uri: str | None,
    parts: Sequence[str],
    unpack_folder: str,
) -> Iterator[pa.RecordBatch]:
    file_system = open_folder(folder_uri) if folder_uri else None
    for file in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        metadata = {
            "part": "summary",
            **{name: file[name] for name in ("file_path", "byte_count")},
        }
        if not file["is_archive"]:
            yield _build_record_batch({**metadata, "status": "ignored"})
            continue
        if file_system is None:
            stream = io.BytesIO(file["content"])
        else:
            stream = file_system.open_input_stream(file["file_path"], compression=None)
        try:
            with stream, open_archive(stream, unpack_folder) as connection:
                for part in parts:
                    cursor = connection.execute(_PART_QUERIES[part])
                    yield from _stream_rows(
                        {**metadata, "part": part, "status": "ok"}, cursor
                    )
        except UnreadableArchiveError as exc:
            yield _build_record_batch(
                {**metadata, "status": "unreadable", "problem": str(exc)}
            )


def _stream_rows(constants: dict, cursor: sqlite3.Cursor) -> Iterator[pa.RecordBatch]:
    column_names = [column[0].lower() for column in cursor.description]
    offset = 0
    while rows := cursor.fetchmany(BATCH_ROWS):
        columns = dict(zip(column_names, zip(*rows, strict=True), strict=True))
        if "geometry" in columns:
            columns |= decode_points(columns.pop("geometry"))
        yield _build_record_batch(
            constants, len(rows), row_no=range(offset, offset + len(rows)), **columns
        )
        offset += len(rows)


def _build_record_batch(
    constants: dict, size: int = 1, **columns: Sequence
) -> pa.RecordBatch:
    """Build a batch from ``constants`` and per-row ``columns``, leaving other fields null."""

    def build_array(field: pa.Field) -> pa.Array:
        if field.name in columns:
            return pa.array(columns[field.name], field.type)
        return pa.repeat(pa.scalar(constants.get(field.name), field.type), size)

    return pa.record_batch(list(map(build_array, _ROW_SCHEMA)), schema=_ROW_SCHEMA)
