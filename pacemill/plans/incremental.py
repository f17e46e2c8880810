"""Incremental updates for multi-day marts, run after their upstream daily marts are refreshed."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from pacemill.functions.dates import monday_of, month_of
from pacemill.marts.catalog import MARTS
from pacemill.marts.daily import DAY_KEY
from pacemill.marts.workload import CHRONIC_DAYS, observed_days, rolling_ratio
from pacemill.operators.diff import symmetric_difference
from pacemill.operators.joins import BroadcastKeySet, union_all
from pacemill.session import materialize
from pacemill.settings import Settings
from pacemill.sources.warehouse import Warehouse


def update_rollup(
    warehouse: Warehouse,
    name: str,
    touched: DataFrame,
    settings: Settings,
    period_of: Callable[[str], Column],
) -> None:
    """Fully re-aggregate each subject's weeks or months that contain a ``touched`` day."""
    mart = MARTS[name]
    period = period_of("activity_date").alias(mart.date_column)
    period_keys = BroadcastKeySet(
        touched.select("subject_id", period), mart.date_column
    )
    min_date = min(period_keys.days, default=settings.run_date)
    daily_df = warehouse["exercise_daily"].filter(col("activity_date") >= min_date)
    warehouse.replace_keys(
        name, mart.define(period_keys.inside(daily_df.select("*", period))), period_keys
    )


def replace_changed_partitions(
    warehouse: Warehouse,
    name: str,
    date_column: str,
    old_df: DataFrame,
    new_df: DataFrame,
) -> None:
    """Replace a table's ``old_df`` rows with ``new_df``, rewriting only changed date partitions."""
    new_df = materialize(new_df)
    changed_keys = BroadcastKeySet(
        symmetric_difference(old_df, new_df).select("subject_id", date_column),
        date_column,
    )
    warehouse.replace_keys(name, changed_keys.inside(new_df), changed_keys)


def _get_affected_date_ranges(
    touched: DataFrame, stored_df: DataFrame, upstream_dfs: list[DataFrame]
) -> DataFrame:
    """Return the range, ``since`` to ``until``, in which each touched subject's ACWR may change.

    The range starts on the subject's first touched day, or on the day after the old or new end of
    their calendar if it grew or shrank across a gap. It ends 27 days after their last touched day
    or after their old or new first day, because the warm-up period shifts with the first day.
    ``closing`` is the end of the range, capped at the last date of their current calendar.
    """
    day = col("activity_date")
    calendars_df = union_all(
        [
            stored_df.select("subject_id", day.alias("stored")),
            *[df.select("subject_id", day.alias("synced")) for df in upstream_dfs],
        ]
    )
    touched_calendars_df = BroadcastKeySet(touched.select("subject_id")).inside(
        calendars_df
    )
    since = least(F.min(day), F.max("stored") + 1, F.max("synced") + 1)
    until = greatest(F.max(day), F.min("stored"), F.min("synced")) + (CHRONIC_DAYS - 1)
    capped_until = when(until < F.max("synced"), until).otherwise(F.max("synced"))
    bounds = (since.alias("since"), until.alias("until"), capped_until.alias("closing"))
    return union_all([touched, touched_calendars_df]).groupBy("subject_id").agg(*bounds)


def update_acwr(
    warehouse: Warehouse, name: str, touched: DataFrame, settings: Settings
) -> None:
    """Recompute the ACWR over each subject's affected date range and write the changes.

    The 27 stored rows before the range provide the lookback for the rolling averages.
    """
    stored_df = warehouse[name]
    upstream_dfs = [warehouse[mart] for mart in MARTS[name].inputs]
    affected_ranges = BroadcastKeySet(
        _get_affected_date_ranges(touched, stored_df, upstream_dfs), "since"
    )
    if not affected_ranges:
        return
    min_date = min(affected_ranges.days)
    day = col("activity_date")
    since = col("since")
    max_date = affected_ranges.rows.agg(F.max("until")).first()[0]

    def join_to_ranges(df: DataFrame, start: Column) -> DataFrame:
        pruned_df = df.filter(day.between(min_date - timedelta(CHRONIC_DAYS), max_date))
        joined_df = affected_ranges.join(pruned_df, ["subject_id"], "inner")
        return joined_df.filter(day.between(start, col("until")))

    def filter_to_ranges(df: DataFrame) -> DataFrame:
        return join_to_ranges(df, since).select(*df.columns)

    # Scan the stored ACWR once for both the lookback rows and the rows to diff against.
    existing_df = join_to_ranges(stored_df, since - (CHRONIC_DAYS - 1))
    existing_df = materialize(existing_df.select(*stored_df.columns, "since"))
    lookback_df = existing_df.filter(day < since).select(*DAY_KEY, "load")
    old_df = existing_df.filter(day >= since).drop("since")
    # Include trailing rest days when the calendar extends past the end of the range.
    range_ends_df = (
        affected_ranges.rows.filter("closing >= since")
        .select("subject_id", "closing")
        .toDF(*DAY_KEY)
    )
    load_daily_df, *other_dfs = map(filter_to_ranges, upstream_dfs)
    loads_df = lookback_df.unionByName(
        observed_days(union_all([load_daily_df, range_ends_df]), *other_dfs)
    )
    replace_changed_partitions(
        warehouse,
        name,
        "activity_date",
        old_df,
        filter_to_ranges(rolling_ratio(loads_df)),
    )


def update_subjects(
    warehouse: Warehouse, name: str, touched: DataFrame, settings: Settings
) -> None:
    """Recompute touched subjects' full history, for marts where one day can affect every row."""
    mart = MARTS[name]
    subject_keys = BroadcastKeySet(touched.select("subject_id"))
    if subject_keys:
        filtered_inputs = {
            table: subject_keys.inside(warehouse[table]) for table in mart.inputs
        }
        old_df = subject_keys.inside(warehouse[name])
        new_df = mart.build(filtered_inputs, settings)
        replace_changed_partitions(warehouse, name, mart.date_column, old_df, new_df)


# Incremental update function for each mart. These marts depend only on daily marts.
INCREMENTAL_UPDATERS = {
    "exercise_weekly": partial(update_rollup, period_of=monday_of),
    "exercise_monthly": partial(update_rollup, period_of=month_of),
    "strength_weekly": update_subjects,
    "acwr_daily": update_acwr,
}
