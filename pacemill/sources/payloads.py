"""The three data point types and the typed fields parsed from their JSON payloads."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from pacemill.functions.dates import date_range, local_date
from pacemill.functions.parsing import (
    to_calendar_date,
    to_instant,
    to_integer,
    to_number,
    to_seconds,
)
from pacemill.operators.documents import (
    build_string_schema,
    with_column_no_pushdown,
    with_parsed_json,
)
from pacemill.settings import Settings

# Skip the date or month substring prefilter if it needs more search terms than this.
MAX_PREFILTER_TERMS = 5


class Field:
    """A payload field, computed by applying ``read`` to the strings at one or more JSON paths."""

    def __init__(self, *paths: str, read: Callable[..., Column] = lambda text: text):
        self.paths, self.read = paths, read

    def of(self, struct_column: str) -> Column:
        return self.read(*[col(f"{struct_column}.{path}") for path in self.paths])


@dataclass(frozen=True, eq=False)
class DataType:
    """A data point type, with its API name, raw table and fields."""

    name: str
    table: str
    fields: Mapping[str, Field]

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to this type and drop the ``data_type`` column."""
        return df.filter(col("data_type") == self.name).drop("data_type")

    def tagged(self, df: DataFrame) -> DataFrame:
        """Add a ``data_type`` column containing this type's name."""
        return df.withColumn("data_type", lit(self.name))


def _common_fields(root: str) -> dict[str, Field]:
    date_paths = [
        f"{root}.interval.civilStartTime.date.{part}"
        for part in ("year", "month", "day")
    ]
    return {
        "point_name": Field("name"),
        "platform": Field("dataSource.platform"),
        "start_text": Field(f"{root}.interval.startTime"),
        "start_time": Field(f"{root}.interval.startTime", read=to_instant),
        "end_time": Field(f"{root}.interval.endTime", read=to_instant),
        "civil_date": Field(*date_paths, read=to_calendar_date),
    }


EXERCISE = DataType(
    "exercise",
    "raw_exercise",
    {
        **_common_fields("exercise"),
        "update_time": Field("exercise.updateTime", read=to_instant),
        "exercise_type": Field("exercise.exerciseType"),
        "activity_name": Field("exercise.displayName"),
        "active_duration_sec": Field("exercise.activeDuration", read=to_seconds),
        "calories_kcal": Field("exercise.metricsSummary.caloriesKcal", read=to_number),
        "distance_mm": Field(
            "exercise.metricsSummary.distanceMillimeters", read=to_number
        ),
        "steps": Field("exercise.metricsSummary.steps", read=to_integer),
        "active_zone_minutes": Field(
            "exercise.metricsSummary.activeZoneMinutes", read=to_integer
        ),
        "notes": Field("exercise.notes"),
        "source_app": Field("dataSource.application.packageName"),
    },
)
STEPS = DataType(
    "steps",
    "raw_steps",
    {**_common_fields("steps"), "steps": Field("steps.count", read=to_integer)},
)
ZONE_MINUTES = DataType(
    "active_zone_minutes",
    "raw_zone_minutes",
    {
        **_common_fields("activeZoneMinutes"),
        "heart_rate_zone": Field("activeZoneMinutes.heartRateZone"),
        "value": Field("activeZoneMinutes.activeZoneMinutes", read=to_integer),
    },
)

# Listed in the order that an ingest run fetches them.
DATA_TYPES = (EXERCISE, STEPS, ZONE_MINUTES)


def may_contain(*terms: str) -> Column:
    """Build a prefilter that is false only if ``raw`` cannot contain any term, even escaped.

    A substring search is much cheaper than JSON parsing, and Catalyst evaluates it first.
    """
    return reduce(or_, [col("raw").contains(term) for term in (*terms, "\\")])


def may_start_between(start: date, end: date) -> Column:
    """Build a prefilter that is false only if the local start date in ``raw`` is out of range."""
    # Start times use their own UTC offset, so the date can be up to two days off the local date.
    days = [str(day) for day in date_range(start - timedelta(2), end + timedelta(2))]
    months = sorted({day[:8] for day in days})
    term_groups = [
        terms for terms in (months, days) if len(terms) <= MAX_PREFILTER_TERMS
    ]
    return reduce(and_, [may_contain(*terms) for terms in term_groups], lit(True))


def parse_fields(
    raw_df: DataFrame, data_type: DataType, settings: Settings, *names: str
) -> DataFrame:
    """Add the named fields as columns, parsing only their paths from ``raw`` in a single pass.

    Also supports ``activity_date``, the local date of the start time. Missing or unparseable
    values are null, as are all fields of invalid JSON. Fields that already exist as columns are
    not parsed again, so filters on them can be pushed down to the scan.
    """
    missing = [name for name in dict.fromkeys(names) if name not in raw_df.columns]
    if not missing:
        return raw_df
    source_names = [
        "start_time" if name == "activity_date" else name for name in missing
    ]
    fields = {name: data_type.fields[name] for name in source_names}
    paths = [path for field in fields.values() for path in field.paths]
    parsed = with_parsed_json(raw_df, "raw", build_string_schema(paths), "_point")
    exprs = {name: field.of("_point") for name, field in fields.items()}
    if "start_time" in exprs:
        parsed = with_column_no_pushdown(parsed, "_start", exprs["start_time"])
        exprs["start_time"] = col("_start")
        exprs["activity_date"] = local_date("_start", settings.time_zone)
    return parsed.select(
        *raw_df.columns, *[exprs[name].alias(name) for name in missing]
    )


def parse_common_fields(points: DataFrame, *names: str) -> DataFrame:
    """Parse fields common to all types from mixed ``data_type`` rows; see :func:`parse_fields`."""
    paths = [
        path
        for data_type in DATA_TYPES
        for name in names
        for path in data_type.fields[name].paths
    ]

    def get_field_by_type(name: str) -> Column:
        return coalesce(
            *[
                when(
                    col("data_type") == data_type.name,
                    data_type.fields[name].of("_point"),
                )
                for data_type in DATA_TYPES
            ]
        )

    parsed = with_parsed_json(points, "raw", build_string_schema(paths), "_point")
    return parsed.select(
        *points.columns, *[get_field_by_type(name).alias(name) for name in names]
    )
