"""Date spines, gap filling, rolling windows and run detection for per-subject time series.

A series has at most one row per subject and date, so every window here is bounded by the number
of calendar days, regardless of how many raw points a subject has.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from pacemill.functions.measures import zero_if_null


def subject_date_window(date_column: str = "activity_date") -> WindowSpec:
    """Return a window partitioned by subject and ordered by date."""
    return Window.partitionBy("subject_id").orderBy(date_column)


def trailing_window(periods: int, date_column: str = "activity_date") -> WindowSpec:
    """Return a window of up to ``periods`` rows ending at the current row. Fill gaps first."""
    return subject_date_window(date_column).rowsBetween(1 - periods, Window.currentRow)


def date_spine(
    df: DataFrame,
    start_date: Column,
    end_date: Column,
    date_column: str = "activity_date",
    step: int = 1,
) -> DataFrame:
    """Repeat each row for every ``step``-th date from ``start_date`` to ``end_date``, inclusive.

    Null or reversed bounds produce no rows.
    """
    epoch_days = when(
        start_date <= end_date,
        sequence(unix_date(start_date), unix_date(end_date), lit(step)),
    )
    return df.withColumn(date_column, explode(epoch_days)).withColumn(
        date_column, date_from_unix_date(date_column)
    )


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[tuple]
) -> DataFrame:
    """Create a small literal DataFrame without the Python workers ``createDataFrame`` needs."""
    structs = [struct(*map(lit, row)) for row in rows]
    return spark.tvf.inline(array(*structs)).toDF(*columns)


def cross_join_values(df: DataFrame, name: str, values: Sequence) -> DataFrame:
    """Cross join ``df`` with the literals in ``values`` to add a dimension to a report grid."""
    return df.withColumn(name, explode(lit(list(values))))


def join_to_grid(
    grid_df: DataFrame,
    facts_df: DataFrame,
    key: Sequence[str],
    fill_columns: Sequence[str] = (),
) -> DataFrame:
    """Left join ``facts_df`` onto ``grid_df``, replacing nulls with 0 in ``fill_columns`` only."""
    return grid_df.join(facts_df, list(key), "left").withColumns(
        {name: zero_if_null(name) for name in fill_columns}
    )


def join_to_grid_preserving_nulls(
    grid_df: DataFrame,
    facts_df: DataFrame,
    key: Sequence[str],
    fill_columns: Sequence[str],
) -> DataFrame:
    """Join like :func:`join_to_grid`, but keep nulls from ``facts_df``, such as overflowed sums."""
    joined_df = grid_df.join(
        facts_df.withColumn("_present", lit(True)), list(key), "left"
    )
    fill_exprs = {
        name: when(col("_present"), col(name)).otherwise(0) for name in fill_columns
    }
    return joined_df.withColumns(fill_exprs).drop("_present")


def fill_gaps(
    df: DataFrame,
    measures: Sequence[str],
    date_column: str = "activity_date",
    step: int = 1,
) -> DataFrame:
    """Fill date gaps between each subject's first and last date, setting missing measures to 0.

    Each row generates the dates up to the next row, which avoids a join to a calendar table.
    """
    observed_date = col("_known")
    span_end = coalesce(
        date_sub(lead(observed_date).over(subject_date_window("_known")), step),
        observed_date,
    )
    spans_df = df.withColumnRenamed(date_column, "_known").withColumn("_last", span_end)
    is_observed = col(date_column) == observed_date
    return date_spine(spans_df, observed_date, col("_last"), date_column, step).select(
        "subject_id",
        date_column,
        *[zero_if_null(when(is_observed, col(name))).alias(name) for name in measures],
    )


def find_runs(
    df: DataFrame,
    state: Column,
    *measures: Column,
    date_column: str = "activity_date",
    step: int = 1,
) -> DataFrame:
    """Group consecutive periods with the same ``state``, even null, into runs (gaps and islands).

    Returns one row per run with ``subject_id``, ``state``, ``first``, ``last``, ``length``, the
    aggregates in ``measures``, and ``is_latest``, which flags the subject's most recent run.
    """
    window = subject_date_window(date_column)
    continues_run = lag("state").over(window).eqNullSafe(col("state")) & (
        datediff(date_column, lag(date_column).over(window)) == step
    )
    return (
        df.withColumn("state", state)
        .withColumn("_opens", when(continues_run, None).otherwise(col(date_column)))
        .withColumn("first", F.max("_opens").over(window))
        .groupBy("subject_id", "state", "first")
        .agg(F.max(date_column).alias("last"), count("*").alias("length"), *measures)
        .withColumn(
            "is_latest", lead("first").over(subject_date_window("first")).isNull()
        )
    )


def longest_run_length(condition: Column) -> Column:
    """Aggregate :func:`find_runs` output to the length of the longest matching run, or 0."""
    return zero_if_null(F.max(when(condition, col("length"))))


def current_run_length(condition: Column) -> Column:
    """Aggregate :func:`find_runs` output to the latest run's length if it matches, otherwise 0."""
    return longest_run_length(condition & col("is_latest"))


def count_periods_in_state(condition: Column) -> Column:
    """Aggregate :func:`find_runs` output to the total number of periods in matching runs."""
    return zero_if_null(F.sum(when(condition, col("length"))))
