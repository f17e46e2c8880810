"""Date and time helpers. All results are independent of the session time zone."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_add,
    date_format,
    date_from_unix_date,
    date_sub,
    dayofweek,
    expr,
    floor,
    from_utc_timestamp,
    get,
    lit,
    trunc,
    unix_micros,
    unix_seconds,
)

from pacemill.settings import Settings

WEEKDAYS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def local_date(timestamp: Column | str, time_zone: Column | str) -> Column:
    """Return the local date of ``timestamp`` in ``time_zone``."""
    local_seconds = unix_seconds(from_utc_timestamp(timestamp, time_zone))
    return date_from_unix_date(floor(local_seconds / SECONDS_PER_DAY).cast("int"))


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Return the minutes from ``start`` to ``end``, truncated toward zero."""
    elapsed_micros = unix_micros(end) - unix_micros(start)
    return call_function("div", elapsed_micros, lit(MICROS_PER_MINUTE))


def monday_of(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def sunday_of(day: Column | str) -> Column:
    """Return the Sunday on or before ``day``."""
    return date_sub(day, dayofweek(day) - 1)


def month_of(day: Column | str) -> Column:
    """Return the first day of the month containing ``day``."""
    return trunc(day, "month")


def weekday_label(days_after_sunday: Column) -> Column:
    return get(lit(list(WEEKDAYS)), days_after_sunday)


def week_label(week_start: Column) -> Column:
    """A week as the week picker shows it, such as ``2026-11-01 〜 11-07``."""
    week_end = date_format(date_add(week_start, 6), "MM-dd")
    return concat(week_start.cast("string"), lit(" 〜 "), week_end)


def in_history_range(settings: Settings) -> Column:
    """Check whether ``activity_date`` is in the date range covered by the marts."""
    return col("activity_date").between(settings.history_start, settings.yesterday)


def in_week(week_start: date) -> Column:
    """Check whether ``activity_date`` is in the seven days starting at ``week_start``."""
    return col("activity_date").between(week_start, week_start + timedelta(6))


def in_last_days(
    days: int, settings: Settings, date_col: str = "activity_date"
) -> Column:
    """Check whether ``date_col`` is at most ``days`` days before the run date."""
    return col(date_col) >= settings.days_ago(days)


def in_dates(date_col: str, days: Collection[date | None]) -> Column:
    """Check whether ``date_col`` is in ``days``, using a predicate that allows Parquet pruning."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days if day)
    predicate = (
        expr(f"`{date_col}` IN ({date_literals})") if date_literals else lit(False)
    )
    return predicate | col(date_col).isNull() if None in days else predicate


def collect_distinct_dates(df: DataFrame, date_col: str) -> list[date | None]:
    """Collect the distinct dates in ``date_col``. Cardinality is low regardless of row count."""
    return [day for (day,) in df.select(date_col).distinct().collect()]


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]
