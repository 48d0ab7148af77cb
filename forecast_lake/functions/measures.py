"""Forecast elements and their values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecast_lake.functions.text import matches_fully

# The elements that the forecast service publishes, and the measure that each one maps to. Measures
# are not aggregates: min_temp is the minimum that the service forecast, never a computed one.
MIN_ELEMENT = "min_temp_point"
MAX_ELEMENT = "max_temp_point"
MEASURE_OF_ELEMENT = {MIN_ELEMENT: "min_temp", MAX_ELEMENT: "max_temp"}
ELEMENTS = tuple(MEASURE_OF_ELEMENT)

# Whole degrees, such as 24, -3 or 24.0. Nine digits always fit a 32-bit integer.
INTEGER = "-?[0-9]{1,9}"
WHOLE_NUMBER = f"{INTEGER}(?:[.]0+)?"

# A day counts as hot if its maximum is at or above this value, in degrees Celsius.
HOT_DAY_THRESHOLD = 30


def is_whole_number(text: Column) -> Column:
    """Check whether ``text`` is a whole number of degrees."""
    return matches_fully(text, WHOLE_NUMBER)


def to_degrees(validated_text: Column) -> Column:
    """Cast text already validated as a whole number or blank to an integer; blanks become null."""
    return F.when(
        validated_text != "", F.substring_index(validated_text, ".", 1).try_cast("int")
    )


def measure_name(element: Column) -> Column:
    """Derive an element's measure name by removing the first ``_point``."""
    return F.regexp_replace(element, r"(?s)\A(.*?)_point", "$1")
