"""Versioned full exports. Each edition is a new subfolder; the latest committed one is current.

::

    {folder}/edition-000002/...
    {folder}/edition-000002/_SEALED
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from forecast_lake.sources import folders

_EDITION_GLOB = "edition-" + "[0-9]" * 6
_COMMIT_MARKER = "_SEALED"


@contextmanager
def next_edition(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield an empty folder and commit it as the current edition if the block succeeds."""
    existing = folders.find(spark, folder, _EDITION_GLOB)
    next_number = int(existing[-1].partition("-")[2]) + 1 if existing else 1
    edition_path = folders.qualify_path(spark, f"{folder}/edition-{next_number:06d}")
    folders.create(spark, edition_path)
    yield edition_path
    folders.create_text_atomically(spark, f"{edition_path}/{_COMMIT_MARKER}", "")


def get_current_edition(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed edition, or ``folder`` if it has no editions."""
    if not folders.find(spark, folder, _EDITION_GLOB):
        return folder
    if commit_markers := folders.find(
        spark, folder, f"{_EDITION_GLOB}/{_COMMIT_MARKER}"
    ):
        return f"{folder}/{commit_markers[-1].partition('/')[0]}"
    raise FileNotFoundError(f"no export to {folder} has finished")
