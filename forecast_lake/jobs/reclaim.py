"""Vacuum superseded releases from a store or lake.

Only data written by the running application is deleted, which keeps disk usage stable for streams
and services that commit repeatedly. Unused data from earlier applications is listed in the report
instead, to be cleaned up by the storage system's retention tooling.
"""

import logging
from dataclasses import dataclass

from forecast_lake.sources import folders
from forecast_lake.sources.folders import Size
from forecast_lake.sources.releases import ReleasedTables

log = logging.getLogger(__name__)

RETAINED_RELEASES = 3


@dataclass(frozen=True)
class ReclaimResult:
    """Total disk usage before and after cleanup, and the unused paths removed or skipped."""

    before: Size
    after: Size
    removed: list[str]
    left: list[str]


def reclaim_space(
    tables: ReleasedTables, keep: int = RETAINED_RELEASES
) -> ReclaimResult:
    """Delete data not referenced by the latest ``keep`` releases, including aborted writes.

    Retained releases are never modified, and a release file is deleted before its folders, so an
    interruption causes no data loss. Like any write, this must not overlap with another writer.
    """
    spark = tables.spark
    size_before = folders.get_total_size(spark, tables.root)
    removed, skipped = [], []
    for path in tables.unused_locations(keep):
        (removed if folders.remove_own(spark, path) else skipped).append(path)
    report = ReclaimResult(
        size_before, folders.get_total_size(spark, tables.root), removed, skipped
    )
    log.info(
        "%s: %s before, %s after, %d left",
        tables.root,
        size_before,
        report.after,
        len(skipped),
    )
    return report
