"""Freshness checks that prevent missing data from being mistaken for a rest day.

The checks read raw rows as stored, including duplicates, so they can run before any mart is built.
Step rows indicate that a day was synced. Zone minute rows are optional unless the day's sessions
report zone minutes.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, greatest, lit, when

from pacemill.functions.dates import in_history_range, local_date
from pacemill.functions.measures import decimal_sum, zero_if_null
from pacemill.ingest.raw_index import read_rows_covering_days
from pacemill.marts.daily import DAY_KEY
from pacemill.operators.joins import union_all
from pacemill.operators.series import date_spine, join_to_grid, find_runs
from pacemill.session import materialize
from pacemill.settings import Settings
from pacemill.sources.inputs import Tables
from pacemill.sources.payloads import (
    DATA_TYPES,
    EXERCISE,
    STEPS,
    ZONE_MINUTES,
    may_start_between,
    parse_fields,
)

log = logging.getLogger(__name__)

SIGNAL_COLUMNS = ("step_rows", "exercise_azm", "azm_rows")
FAILING_STATUSES = ("steps_missing", "azm_missing")


def extract_freshness_signals(raw: Tables, settings: Settings) -> DataFrame:
    """Return the subject, date and freshness signal of each raw row with a parseable start time."""
    signal_specs = (
        (STEPS, ["platform"], (col("platform") == settings.platform).cast("bigint")),
        (EXERCISE, ["active_zone_minutes"], col("active_zone_minutes")),
        (ZONE_MINUTES, [], lit(1)),
    )
    return union_all(
        parse_fields(
            raw[data_type.table], data_type, settings, "activity_date", *fields
        )
        .filter(col("activity_date").isNotNull())
        .select(*DAY_KEY, signal.alias(name))
        for name, (data_type, fields, signal) in zip(SIGNAL_COLUMNS, signal_specs)
    )


def aggregate_signals(signals_df: DataFrame) -> DataFrame:
    """Sum the signals per subject and day. The results are additive across batches."""
    return signals_df.groupBy(*DAY_KEY).agg(
        *[zero_if_null(decimal_sum(name)).alias(name) for name in SIGNAL_COLUMNS]
    )


def day_status() -> Column:
    """Classify a day as ``steps_missing``, ``azm_missing``, ``zero_load`` (warning only) or ``ok``."""
    no_zone_rows = col("azm_rows") == 0
    return (
        when(col("step_rows") == 0, "steps_missing")
        .when(no_zone_rows & (col("exercise_azm") > 0), "azm_missing")
        .when(no_zone_rows, "zero_load")
        .otherwise("ok")
    )


def judged(sums: DataFrame) -> DataFrame:
    """Add ``status``, then cast the signal sums to bigint, so overflow cannot affect the status."""
    bigint_columns = {name: col(name).try_cast("bigint") for name in SIGNAL_COLUMNS}
    return sums.withColumn("status", day_status()).withColumns(bigint_columns)


def check_freshness(
    subjects_df: DataFrame,
    raw: Tables,
    settings: Settings,
    expected_date: date | None = None,
) -> DataFrame:
    """Check every subject's data freshness for one day (default: yesterday).

    Failures do not raise: the result has a ``passed`` flag, and failure counts are logged.
    """
    day = expected_date or settings.yesterday
    date_prefilter = may_start_between(day, day)
    pruned_tables = {
        data_type.table: read_rows_covering_days(raw, data_type, [day]).filter(
            date_prefilter
        )
        for data_type in DATA_TYPES
    }
    signals_df = aggregate_signals(
        extract_freshness_signals(pruned_tables, settings).filter(
            col("activity_date") == day
        )
    )
    expected_df = subjects_df.select("subject_id", lit(day).alias("expected_date"))
    results_df = materialize(
        join_to_grid(
            expected_df,
            signals_df.drop("activity_date"),
            ["subject_id"],
            SIGNAL_COLUMNS,
        )
        .transform(judged)
        .withColumn("passed", ~col("status").isin(*FAILING_STATUSES))
    )
    for status, count in (
        results_df.filter("status != 'ok'").groupBy("status").count().collect()
    ):
        log.warning("freshness on %s: %s for %d subjects", day, status, count)
    return results_df


def get_day_statuses(days: DataFrame, raw: Tables, settings: Settings) -> DataFrame:
    """Return the freshness ``status`` of the given subject-days in the history range."""
    signals_df = aggregate_signals(
        extract_freshness_signals(raw, settings).filter(in_history_range(settings))
    )
    return join_to_grid(days, signals_df, DAY_KEY, SIGNAL_COLUMNS).select(
        *DAY_KEY, day_status().alias("status")
    )


def find_failing_days(
    subjects_df: DataFrame, raw: Tables, settings: Settings
) -> DataFrame:
    """Return the days since each subject enrolled that fail the check, with their ``status``."""
    start_date = greatest(
        lit(settings.history_start), local_date("enrolled_at", settings.time_zone)
    )
    spine_df = date_spine(subjects_df, start_date, lit(settings.yesterday)).select(
        *DAY_KEY
    )
    return get_day_statuses(spine_df, raw, settings).filter(
        col("status").isin(*FAILING_STATUSES)
    )


def find_backfill_ranges(
    subjects_df: DataFrame, raw: Tables, settings: Settings
) -> DataFrame:
    """Group consecutive failing days since each subject enrolled into date ranges to backfill.

    ``end_date`` is exclusive, as ingest runs expect.
    """
    return find_runs(
        find_failing_days(subjects_df, raw, settings), col("status")
    ).select(
        "subject_id",
        col("first").alias("start_date"),
        date_add("last", 1).alias("end_date"),
        col("state").alias("status"),
        col("length").alias("missing_days"),
    )
