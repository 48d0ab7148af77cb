"""Lake tables: points, and a temperature fact table partitioned by year, month and day."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_lake import schemas
from forecast_lake.functions.times import calendar_parts
from forecast_lake.sources.releases import ReleasedTables, Table

FACT_KEY = ("at_date", "point_id")
FACT_COLUMNS = (*FACT_KEY, *schemas.MEASURES)

_DATE_PARTITION_COLUMNS = {"year": "int", "month": "int", "day": "int"}

POINTS = Table("points", schemas.POINTS, key=("point_id", "lon", "lat"))
TEMPERATURE = Table(
    "temperature",
    {
        "at_date": "date",
        "point_id": "bigint",
        **_DATE_PARTITION_COLUMNS,
        **schemas.MEASURES,
    },
    key=FACT_KEY,
    partition_by=tuple(_DATE_PARTITION_COLUMNS),
)

REJECTED_FACTS = Table(
    "rejected_facts", {**schemas.SHARD_TEMPERATURE, "reason": "string"}, key=("reason",)
)
POINT_CONFLICTS = Table(
    "point_conflicts",
    {
        **schemas.POINTS,
        **dict.fromkeys(
            ("places_of_id", "ids_of_place", "first_file_id", "shard_count"), "bigint"
        ),
    },
    key=POINTS.key,
)
POINT_ID_MAP = Table(
    "point_id_map",
    {"file_id": "bigint", "old_point_id": "bigint", **schemas.POINTS},
    key=("file_id", "old_point_id"),
)
UNREADABLE_ARCHIVES = Table(
    "unreadable_archives",
    {"file_id": "bigint", "file_path": "string", "problem": "string"},
    key=("file_id",),
)


class Lake(ReleasedTables):
    """The lake tables stored under one root path."""

    def days(self) -> set[date]:
        """Return the dates that have facts, using partition metadata only."""
        return {date(*partition) for partition in self.partitions(TEMPERATURE)}

    def read_days(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> DataFrame:
        """Read the facts in an inclusive date range, pruning all other partitions."""
        return self.read_on(
            [day for day in self.days() if start_date <= day <= end_date]
        )

    def read_on(self, days: Iterable[date]) -> DataFrame:
        """Read the facts for the given dates."""
        return self.read(TEMPERATURE, {(day.year, day.month, day.day) for day in days})


def to_partitioned_layout(facts_df: DataFrame) -> DataFrame:
    """Range-partition facts by key and add the temperature table's partition columns."""
    return TEMPERATURE.in_key_ranges(facts_df.select(*FACT_COLUMNS)).withColumns(
        calendar_parts(F.col("at_date"))
    )
