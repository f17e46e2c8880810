"""Datasets for the comparison page, which compares two weeks per request in ``week_picks``.

A week is seven consecutive days from any start date. Exploding it into dates turns the range join
into an equi-join on subject and date, even when weeks overlap.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    inline,
    lit,
    struct,
    try_subtract,
    when,
)

from pacemill.functions.dates import weekday_label
from pacemill.functions.measures import last_non_null, round_half_up, total_or_zero
from pacemill.marts.daily import DAY_KEY
from pacemill.operators.joins import union_all
from pacemill.operators.series import join_to_grid, cross_join_values
from pacemill.reports.trends import with_axis_limit
from pacemill.reports.weekly import MINUTE_COLUMNS, category_minutes
from pacemill.settings import Settings
from pacemill.staging.points import CATEGORIES


def get_comparison_days(week_picks: DataFrame, settings: Settings) -> DataFrame:
    """Explode each comparison request into its 14 days.

    Week A defaults to the latest week, and week B to the week before the latest.
    """
    week_structs = [
        struct(
            lit(week_id).alias("week_id"),
            coalesce(start_column, lit(default)).alias("week_start"),
        )
        for week_id, start_column, default in (
            ("A", "base_week", settings.latest_week),
            ("B", "compare_week", settings.latest_week - timedelta(7)),
        )
    ]
    weeks = week_picks.select("pick_id", "subject_id", inline(array(*week_structs)))
    offset = col("day_offset")
    return cross_join_values(weeks, "day_offset", range(7)).withColumns(
        {"activity_date": date_add("week_start", offset), "dow": weekday_label(offset)}
    )


def compare_weeks(
    week_picks: DataFrame, categorized: DataFrame, acwr: DataFrame, settings: Settings
) -> DataFrame:
    """Compare both weeks' minutes by category, load and closing ACWR for each request.

    Deltas are week A minus week B.
    """
    daily_metrics = (
        union_all([categorized, acwr.select(*DAY_KEY, "load", "acwr")])
        .groupBy(*DAY_KEY)
        .agg(
            *category_minutes(),
            F.max("load").alias("load"),
            F.max("acwr").alias("acwr"),
        )
    )
    sum_columns = {
        name.removesuffix("_min"): name for name in (*MINUTE_COLUMNS, "load")
    }

    def build_week_aggs(week_id: str) -> list[Column]:
        def filter_to_week(name: str) -> Column:
            return when(col("week_id") == week_id, col(name))

        metrics = {
            "week": F.max(filter_to_week("week_start")),
            **{
                metric: total_or_zero(filter_to_week(name))
                for metric, name in sum_columns.items()
            },
            "acwr": round_half_up(last_non_null(filter_to_week("acwr")), 2),
        }
        return [
            expr.alias(f"{metric}_{week_id.lower()}")
            for metric, expr in metrics.items()
        ]

    def compare_metric(metric: str) -> list[Column]:
        a, b = col(f"{metric}_a"), col(f"{metric}_b")
        delta = round_half_up(a - b, 2) if metric == "acwr" else try_subtract(a, b)
        return [a, b, delta.alias(f"{metric}_delta")]

    comparison_columns = [
        column for metric in (*sum_columns, "acwr") for column in compare_metric(metric)
    ]
    return (
        join_to_grid(get_comparison_days(week_picks, settings), daily_metrics, DAY_KEY)
        .groupBy("pick_id", "subject_id")
        .agg(*build_week_aggs("A"), *build_week_aggs("B"))
        .select("pick_id", "subject_id", "week_a", "week_b", *comparison_columns)
    )


def exercise_by_weekday(
    week_picks: DataFrame, categorized: DataFrame, settings: Settings
) -> DataFrame:
    """Return exercise minutes by day and category for both weeks of each request."""
    grid = cross_join_values(
        get_comparison_days(week_picks, settings), "category", CATEGORIES
    )
    minutes = categorized.withColumnRenamed("duration_minutes", "minutes")
    return join_to_grid(grid, minutes, [*DAY_KEY, "category"], ["minutes"]).select(
        "pick_id", "week_id", "day_offset", "category", "subject_id", "dow", "minutes"
    )


def load_by_weekday(
    week_picks: DataFrame, acwr: DataFrame, settings: Settings
) -> DataFrame:
    """Return daily load and ACWR for both weeks of each request."""
    days = join_to_grid(
        get_comparison_days(week_picks, settings), acwr, DAY_KEY, ["load"]
    )
    rounded_acwr = round_half_up(col("acwr"), 2).alias("acwr")
    return days.select(
        "pick_id", "week_id", "day_offset", "subject_id", "dow", "load", rounded_acwr
    )


def compute_chart_axis_limits(
    week_picks: DataFrame, acwr: DataFrame, settings: Settings
) -> DataFrame:
    """Compute each request's peak ACWR and y-axis limit for week ``A``, week ``B`` and ``both``."""
    request_keys = ["pick_id", "subject_id"]
    peaks = (
        load_by_weekday(week_picks, acwr, settings)
        .groupingSets(
            [[*request_keys, "week_id"], request_keys], *request_keys, "week_id"
        )
        .agg(F.max("acwr").alias("peak_acwr"))
    )
    return with_axis_limit(peaks.fillna({"week_id": "both"}))
