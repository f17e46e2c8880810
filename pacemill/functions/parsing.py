"""Strict parsers for string columns. Malformed values become null instead of raising an error.

A plain cast is too permissive for payloads: it accepts ``"NaN"`` as a number, ``" 12"`` as an
integer and ``"2026"`` as a timestamp in the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, translate, try_make_timestamp_ntz, when

TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)"
)
INTEGER_PATTERN = r"-?\d+"
NUMBER_PATTERN = r"-?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
YEAR_PATTERN = r"0*[1-9]\d{0,3}"


def _read(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def to_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset, truncated to microseconds."""
    return _read(text, TIMESTAMP_PATTERN, "timestamp")


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer written as digits with an optional minus sign."""
    return _read(text, INTEGER_PATTERN, "bigint")


def to_number(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    return when(
        F.abs(text.try_cast("double")) < float("inf"),
        _read(text, NUMBER_PATTERN, "double"),
    )


def to_seconds(text: Column) -> Column:
    """Parse a duration such as ``95.500s`` into seconds."""
    return to_number(replace(text, lit("s")))


def to_calendar_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, or null if it is invalid or outside the years 1 to 9999."""
    parts = (
        _read(year, YEAR_PATTERN, "int"),
        _read(month, INTEGER_PATTERN, "int"),
        _read(day, INTEGER_PATTERN, "int"),
    )
    return try_make_timestamp_ntz(*parts, lit(0), lit(0), lit(0)).cast("date")


def unquoted(name: Column | str) -> Column:
    """Remove double quotes and backticks from a dataset name."""
    return translate(name, '"`', "")
