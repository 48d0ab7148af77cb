"""URLs and file names of forecast files.

A target is one file published by the service, identified by its issue time (``basetime``), valid
time (``validtime``) and ``element``. Only the file name records these, so it must encode all three.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecast_lake.functions.measures import ELEMENTS
from forecast_lake.functions.text import matches_fully
from forecast_lake.functions.times import VALID_TIME_PATTERN

# The service's URL templates for an area, and the file name format in the landing folder.
MANIFEST_URL = "%s/targetTimes.json"
TARGET_URL = "%1$s/%2$s/none/%3$s/surf/%4$s/data.geojson?id=%4$s"
SNAPSHOT_NAME = "%s-%s-%s.geojson"
SNAPSHOT_SUFFIX = ".geojson"

TARGET = ("basetime", "validtime", "element")


def manifest_url(root_url: Column) -> Column:
    """Build the URL of the manifest that lists an area's current targets."""
    return F.format_string(MANIFEST_URL, root_url)


def target_url(
    root_url: Column, basetime: Column, validtime: Column, element: Column
) -> Column:
    """Build the download URL for one of an area's targets."""
    return F.format_string(TARGET_URL, root_url, basetime, validtime, element)


def snapshot_name(basetime: Column, validtime: Column, element: Column) -> Column:
    """Build a target's file name in the landing folder."""
    return F.format_string(SNAPSHOT_NAME, basetime, validtime, element)


def landing_path(run_id: Column, file_name: Column) -> Column:
    """Build a file's relative landing path. Each run has its own folder, so names may repeat."""
    return F.concat(run_id.cast("string"), F.lit("/"), file_name)


def extract_run_id(path: Column) -> Column:
    """Extract the run id from a landing path; null for a file outside any run folder."""
    return F.regexp_extract(path, r"\A(-?[0-9]+)/", 1).try_cast("bigint")


def base_name(path: Column) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path, "/", -1)


def parse_snapshot_name(file_name: Column) -> dict[str, Column]:
    """Split a file name into target fields without validation. Missing fields are empty strings."""
    basetime, validtime, rest = (
        F.split_part(file_name, F.lit("-"), F.lit(n)) for n in (1, 2, 3)
    )
    element = F.substring_index(rest, ".", 1)
    return {"basetime": basetime, "validtime": validtime, "element": element}


def starts_with_valid_times(file_name: Column) -> Column:
    """Check whether a name starts with two valid timestamps, each followed by a hyphen."""
    return file_name.rlike(rf"\A{VALID_TIME_PATTERN}-{VALID_TIME_PATTERN}-")


def is_good_name(file_name: Column) -> Column:
    """Check whether a name is exactly two valid timestamps, a known element and the suffix."""
    return matches_fully(
        file_name,
        f"{VALID_TIME_PATTERN}-{VALID_TIME_PATTERN}-(?:{'|'.join(ELEMENTS)})[.]geojson",
    )


def is_valid_path_segment(name: Column) -> Column:
    """Check whether ``name`` is a legal file system path segment. All valid snapshot names are."""
    return ~name.rlike(r"[/\x00]|\A[.]{0,2}\z") & (F.octet_length(name) <= 255)
