"""Column functions for ``yyyyMMdd`` dates and ``yyyyMMddHHmmss`` timestamps.

All timestamps are timezone-naive and share one clock; nothing here depends on the session time
zone. Both formats sort chronologically as strings or integers, so most jobs never need to convert
them to a timestamp type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecast_lake.functions.text import matches_fully

# Regexes for Gregorian dates in the years 1 to 9999. Unlike Spark's date parser, a regex does not
# raise on malformed input, and it can be embedded in file name patterns.
_UP_TO_28TH = "(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])"
_29TH_AND_30TH = "(?:0[13-9]|1[0-2])(?:29|30)"
_31ST = "(?:0[13578]|1[02])31"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY = f"(?:[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)0229"

VALID_DAY_PATTERN = (
    f"(?!0000)(?:[0-9]{{4}}(?:{_UP_TO_28TH}|{_29TH_AND_30TH}|{_31ST})|{_LEAP_DAY})"
)
VALID_TIME_PATTERN = f"{VALID_DAY_PATTERN}(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]"


def is_valid_day(text: Column) -> Column:
    """Check whether ``text`` is a valid calendar date written as eight ASCII digits."""
    return matches_fully(text, VALID_DAY_PATTERN)


def is_valid_time(text: Column) -> Column:
    """Check whether ``text`` is a valid date followed by a time of day up to 23:59:59."""
    return matches_fully(text, VALID_TIME_PATTERN)


def parse_time_number(text: Column) -> Column:
    """Parse exactly 14 ASCII digits as a bigint; return null for any other input."""
    # A cast would accept a sign and surrounding whitespace, so pad both ends with a digit first.
    padded = F.concat(F.lit("1"), text, F.lit("0")).try_cast("bigint")
    return F.when(F.octet_length(text) == 14, _extract_digits(padded, 1, 14))


def is_valid_time_number(number: Column) -> Column:
    """Validate a ``yyyyMMddHHmmss`` integer, much more cheaply than the ``is_valid_time`` regex.

    The expression is kept small because the JVM does not JIT-compile very long generated methods.
    """
    year = _extract_digits(number, 10, 4)
    month = _extract_digits(number, 8, 2)
    day = _extract_digits(number, 6, 2)
    time_in_range = (
        (number % 100 < 60) & (number % 10**4 < 6000) & (number % 10**6 < 240000)
    )
    return (number >= 10**10) & time_in_range & _make_day(year, month, day).isNotNull()


def format_time_number(number: Column) -> Column:
    """Format a ``yyyyMMddHHmmss`` integer as a zero-padded 14-digit string."""
    return F.lpad(number.cast("string"), 14, "0")


def format_day(day: Column) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return F.replace(day.cast("string"), F.lit("-"))


def to_time(validated_time: Column) -> Column:
    """Convert a validated ``yyyyMMddHHmmss`` string or integer to ``TIMESTAMP_NTZ``."""
    return F.try_make_timestamp_ntz(*_time_fields(validated_time.try_cast("bigint")))


def extract_day(validated_time: Column) -> Column:
    """Extract the date from a validated ``yyyyMMddHHmmss`` string or integer."""
    return _make_day(*_time_fields(validated_time.try_cast("bigint"))[:3])


def to_day(validated_day: Column) -> Column:
    """Convert a validated ``yyyyMMdd`` string or integer to a date."""
    number = validated_day.try_cast("int")
    return _make_day(
        _extract_digits(number, 4, 4),
        _extract_digits(number, 2, 2),
        _extract_digits(number, 0, 2),
    )


def parse_day(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` string as a date; return null if it is invalid."""
    return F.when(is_valid_day(text), to_day(text))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed difference in whole seconds between two ``TIMESTAMP_NTZ`` values.

    Avoids ``timestampdiff``, which would apply the session time zone and daylight saving time.
    """
    origin = F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return (end - origin).cast("bigint") - (start - origin).cast("bigint")


def hours_between(start: Column, end: Column) -> Column:
    """Return the hours between two ``TIMESTAMP_NTZ`` values, rounded down."""
    return F.floor(seconds_between(start, end) / 3600)


def calendar_parts(day: Column) -> dict[str, Column]:
    """Return a date's ``year``, ``month`` and ``day`` as a mapping for ``withColumns``."""
    return {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)}


def _make_day(year: Column, month: Column, day: Column) -> Column:
    # Spark may evaluate this before its guard condition, and ``make_date`` raises on invalid input.
    return F.try_make_timestamp_ntz(year, month, day, *[F.lit(0)] * 3).cast("date")


def _time_fields(number: Column) -> list[Column]:
    fields = ((10, 4), (8, 2), (6, 2), (4, 2), (2, 2), (0, 2))
    return [_extract_digits(number, *field).cast("int") for field in fields]


def _extract_digits(number: Column, offset: int, width: int) -> Column:
    """Extract ``width`` decimal digits after dropping the rightmost ``offset`` digits."""
    return F.call_function("div", number, F.lit(10**offset)) % 10**width
