"""The store: a star schema of date and point dimensions and their current temperature facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_lake import schemas
from forecast_lake.functions.geometry import PLACE
from forecast_lake.functions.times import is_valid_day, to_day
from forecast_lake.operators.revisions import ORIGIN_SCHEMA, ORIGIN_COLUMN_BY_MEASURE
from forecast_lake.sources.releases import ReleasedTables, Table

_ORIGIN_COLUMN_TYPES = dict.fromkeys(
    ORIGIN_COLUMN_BY_MEASURE.values(), f"struct<{schemas.ddl(ORIGIN_SCHEMA)}>"
)

# Identifies a fact outside the store, where surrogate keys have no meaning.
NATURAL_KEY = ("valid_date", *PLACE)

DATES = Table("dates", schemas.DATES, key=("date_id",))
POINTS = Table("points", schemas.POINTS, key=("point_id",))
TEMPERATURE = Table(
    "temperature",
    schemas.TEMPERATURE,
    key=("date_id", "point_id"),
    partition_by=("date_id",),
)
# The same table with an origin column per measure, which is null where no origin was written.
TEMPERATURE_WITH_ORIGINS = Table(
    TEMPERATURE.name,
    {**TEMPERATURE.columns, **_ORIGIN_COLUMN_TYPES},
    TEMPERATURE.key,
    TEMPERATURE.partition_by,
)
STAR_TABLES = (DATES, POINTS, TEMPERATURE)

FILE_LOG = Table(
    "file_log",
    {
        "path": "string",
        "version": "string",
        "download_id": "bigint",
        "file_name": "string",
        "dates_added": "bigint",
        "points_added": "bigint",
        "facts_written": "bigint",
    },
    key=("path",),
    revised_by=("version",),
)
REJECTED_FILES = Table(
    "rejected_files",
    {
        "path": "string",
        "version": "string",
        **schemas.SNAPSHOT_FILES,
        "reason": "string",
    },
    key=("path",),
    revised_by=("version",),
)
REJECTED_ROWS = Table(
    "rejected_rows",
    {**schemas.FEED, "reason": "string", "copies": "bigint"},
    key=("snapshot_id", "pos"),
)
ORPHAN_FACTS = Table(
    "orphan_facts",
    {**schemas.TEMPERATURE, "missing_date": "boolean", "missing_point": "boolean"},
    key=TEMPERATURE.key,
)
UNREADABLE_MANIFESTS = Table(
    "unreadable_manifests", {**schemas.MANIFESTS, "reason": "string"}, key=("run_id",)
)
FAILED_DOWNLOADS = Table(
    "failed_downloads",
    dict.fromkeys(("path", "url", "status", "error"), "string"),
    key=("path",),
)
MERGED_POINTS = Table(
    "merged_points", {**schemas.POINTS, "survivor_id": "bigint"}, POINTS.key
)
MERGED_FACTS = Table(
    "merged_facts",
    dict.fromkeys((*TEMPERATURE.key, "source_facts"), "bigint"),
    TEMPERATURE.key,
)

ALL_TABLES = (
    DATES,
    POINTS,
    TEMPERATURE_WITH_ORIGINS,
    FILE_LOG,
    REJECTED_FILES,
    REJECTED_ROWS,
    ORPHAN_FACTS,
    UNREADABLE_MANIFESTS,
    FAILED_DOWNLOADS,
    MERGED_POINTS,
    MERGED_FACTS,
)


class Store(ReleasedTables):
    """The store at one location. IDs are immutable, and every fact has a matching date and point."""

    def facts(self, *, with_origins: bool = False) -> DataFrame:
        """Return all facts with their ``valid_date`` string and coordinates alongside both IDs."""
        facts_df = self.read(TEMPERATURE_WITH_ORIGINS if with_origins else TEMPERATURE)
        return facts_df.join(self.read(DATES), "date_id").join(
            self.read(POINTS), "point_id"
        )

    def dated_facts(
        self, start_date: str = "", end_date: str = "99991231"
    ) -> DataFrame:
        """Return facts for valid dates in a ``yyyyMMdd`` range, reading only those partitions."""
        dates_df = self.read(DATES).filter(
            F.col("valid_date").between(start_date, end_date)
        )
        # The dimension has one row per day, so it is small enough to collect.
        partitions = {(row.date_id,) for row in get_valid_dates(dates_df).collect()}
        return dated_facts(self.read(TEMPERATURE, partitions), dates_df)

    def handled_files(self) -> DataFrame:
        """Return the ``path`` and ``version`` of every ingested or rejected file."""
        log_dfs = (
            self.read(table).select("path", "version")
            for table in (FILE_LOG, REJECTED_FILES)
        )
        return DataFrame.unionByName(*log_dfs)

    def pending(self, files_df: DataFrame) -> DataFrame:
        """Return the files whose ``path`` has not yet been processed at this ``version``.

        A log entry with a null version matches all versions.
        """
        processed_df = self.handled_files().toDF("handled_path", "handled_version")
        same_version = F.coalesce("handled_version", "version") == F.col("version")
        return files_df.join(
            processed_df, [F.col("path") == F.col("handled_path"), same_version], "anti"
        )


def get_key_constraints(
    dates_df: DataFrame, points_df: DataFrame, temperature_df: DataFrame
) -> list[tuple[DataFrame, tuple[str, ...], str]]:
    """Return ``(DataFrame, key columns, table name)`` for each unique, non-null key constraint."""
    return [
        (dates_df, DATES.key, DATES.name),
        (dates_df, ("valid_date",), DATES.name),
        (points_df, POINTS.key, POINTS.name),
        (points_df, PLACE, POINTS.name),
        (temperature_df, TEMPERATURE.key, TEMPERATURE.name),
    ]


def get_valid_dates(dates_df: DataFrame) -> DataFrame:
    """Return ``date_id`` and ``at_date`` for rows whose ``valid_date`` is a valid calendar date."""
    date_str = F.col("valid_date")
    return dates_df.filter(is_valid_day(date_str)).select(
        "date_id", to_day(date_str).alias("at_date")
    )


def dated_facts(temperature_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Return facts with valid dates in the lake schema, with ``at_date`` replacing ``date_id``."""
    # The dimension has one row per day, so it is small enough to broadcast.
    return temperature_df.join(
        F.broadcast(get_valid_dates(dates_df)), "date_id"
    ).select("at_date", "point_id", *schemas.MEASURES)
