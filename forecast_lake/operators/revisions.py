"""Per-measure upserts of forecast revisions.

A *revision* sets one measure for one date and location. It has the columns ``at_date``, ``lon``,
``lat``, ``element`` and ``value``, plus origin (lineage) columns: the source file's ``basetime``
and ``validtime`` as numeric timestamps, its ``arrival_id`` and the ``clock`` that assigned it, its
``fetched_at``, and the revision's own ``pos``.

Revising the minimum leaves the maximum unchanged, and a null value overwrites like any other.
The latest revisions are therefore wrapped in structs: a null struct means "not revised", while a
null value means "cleared".
"""

from collections.abc import Sequence
from enum import IntEnum
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.functions.measures import MEASURE_OF_ELEMENT

DATE_LOCATION_KEY = ("at_date", "lon", "lat")
CELL_KEY = (*DATE_LOCATION_KEY, "element")

ORIGIN_SCHEMA = {
    "basetime": "bigint",
    "validtime": "bigint",
    "arrival_id": "bigint",
    "pos": "int",
    "fetched_at": "timestamp_ntz",
    "clock": "int",
}
REVISION_COLUMNS = (*CELL_KEY, "value", *ORIGIN_SCHEMA)
ORIGIN_COLUMN_BY_MEASURE = {"min_temp": "min_origin", "max_temp": "max_origin"}

# Sort keys for ranking a cell's revisions. The highest-ranked revision counts as the latest.
ORDER_BY_ISSUE = ("basetime", "validtime", "arrival_id", "pos")
ORDER_BY_ARRIVAL = ("arrival_id", "pos")
ORDER_BY_ARRIVAL_THEN_ISSUE = ("arrival_id", "basetime", "validtime", "pos")


class ArrivalClock(IntEnum):
    """The sequence an ``arrival_id`` comes from. Ids from different clocks are not comparable."""

    LIVE_RUNS = 1
    RECORDED_RUNS = 2
    FILE_TIMES = 3
    DOWNLOAD_LOG = 4
    STAGED_FEED = 5

    @property
    def column(self) -> Column:
        """The clock's value as a literal column."""
        return F.lit(self.value)


def build_latest_revision_aggs(
    order_by: Sequence[str], *, whole_origin: bool = False
) -> list[Column]:
    """Build aggregates that select a group's latest revision of each measure, as a struct.

    The structs hold the ``order_by`` fields and ``value``, plus the remaining origin fields if
    ``whole_origin`` is set. Duplicate rows do not affect the result, and partial aggregation
    reduces a heavily revised cell to one row per task before the shuffle.
    """
    extra_fields = [
        field for field in ORIGIN_SCHEMA if whole_origin and field not in order_by
    ]
    revision_struct = F.struct(*order_by, "value", *extra_fields)
    return [
        F.max(F.when(F.col("element") == element, revision_struct)).alias(measure)
        for element, measure in MEASURE_OF_ELEMENT.items()
    ]


def get_latest_revisions(
    revisions: DataFrame, order_by: Sequence[str], *, whole_origin: bool = False
) -> DataFrame:
    """Return one row per date and location, with the latest revision of each measure."""
    aggs = build_latest_revision_aggs(order_by, whole_origin=whole_origin)
    return revisions.groupBy(*DATE_LOCATION_KEY).agg(*aggs)


def upsert_latest_revisions(
    facts: DataFrame,
    latest_revisions: DataFrame,
    join_keys: Sequence[str],
    unless_outranked: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``facts`` with ``latest_revisions`` upserted, including each measure's origin.

    An incoming revision replaces the stored measure, unless ``unless_outranked`` gives a sort
    order in which the stored origin ranks higher. A measure with an unknown origin never ranks
    higher. Arrivals on different clocks are not comparable, so the incoming one counts as later.
    """
    incoming = latest_revisions.withColumnsRenamed(
        {name: f"_new_{name}" for name in ORIGIN_COLUMN_BY_MEASURE}
    )
    merged_columns = {}
    for measure, origin_column in ORIGIN_COLUMN_BY_MEASURE.items():
        revision = F.col(f"_new_{measure}")
        origin = F.col(origin_column)
        should_update = revision.isNotNull()
        if unless_outranked:
            should_update &= origin.isNull() | _ranks_at_least(
                revision, origin, unless_outranked
            )
        merged_columns[measure] = F.when(should_update, revision.value).otherwise(
            F.col(measure)
        )
        merged_columns[origin_column] = F.when(
            should_update, _select_struct_fields(revision, list(ORIGIN_SCHEMA))
        ).otherwise(origin)
    return (
        facts.join(incoming, list(join_keys), "full")
        .withColumns(merged_columns)
        .select(*facts.columns)
    )


def _ranks_at_least(
    revision: Column, origin: Column, order_by: Sequence[str]
) -> Column:
    def ranks_at_least_by(fields: Sequence[str]) -> Column:
        return (
            _select_struct_fields(revision, fields)
            >= _select_struct_fields(origin, fields)
            if fields
            else F.lit(True)
        )

    clock_independent_fields = list(
        takewhile(lambda field: field != "arrival_id", order_by)
    )
    return F.when(
        revision.clock == origin.clock, ranks_at_least_by(order_by)
    ).otherwise(ranks_at_least_by(clock_independent_fields))


def _select_struct_fields(struct: Column, fields: Sequence[str]) -> Column:
    return F.struct(*[struct[field].alias(field) for field in fields])
