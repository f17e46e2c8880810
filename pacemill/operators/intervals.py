"""Time-based matching of a subject's events without range joins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from pacemill.operators.joins import union_all
from pacemill.operators.ordered import with_range_partitioned_window

# Width of the time bucket that one task searches for neighbours, as a multiple of the tolerance.
TOLERANCES_PER_BUCKET = 64


def sum_points_in_intervals(
    intervals_df: DataFrame, points_df: DataFrame, value_column: str
) -> DataFrame:
    """Count and sum the subject's points that start in each ``[start_time, end_time)``.

    A range join would pair every point with every interval that covers it. Instead, this subtracts
    the running totals at each interval's boundaries, so cost is independent of overlap and length.

    Returns the remaining interval columns, which must form a unique key, plus ``points`` and
    ``total``. An interval is empty unless its end is after its start.
    """
    interval_key = [
        name for name in intervals_df.columns if name not in ("start_time", "end_time")
    ]
    start = col("start_time")
    end = col("end_time")
    boundaries = array(
        struct(start.alias("_at"), lit(-1).alias("_sign")),
        struct(
            when(end > start, end).otherwise(start).alias("_at"), lit(1).alias("_sign")
        ),
    )
    # Cast to decimal so that one outlier cannot overflow the running total for unrelated intervals.
    point_events_df = points_df.filter(start.isNotNull()).select(
        "subject_id",
        start.alias("_at"),
        lit(1).alias("_points"),
        col(value_column).cast("decimal(19,0)").alias("_value"),
    )
    # Boundary rows have null ``_points``, so they sort before points with the same timestamp.
    running_totals_df = with_range_partitioned_window(
        union_all(
            [intervals_df.select(*interval_key, inline(boundaries)), point_events_df]
        ),
        ["subject_id"],
        ["_at", "_points", *[name for name in interval_key if name != "subject_id"]],
        totals={"_points_before": col("_points"), "_value_before": col("_value")},
    )
    sign = col("_sign")
    return (
        running_totals_df.filter(sign.isNotNull())
        .groupBy(*interval_key)
        .agg(
            F.sum(sign * col("_points_before")).alias("points"),
            F.sum(sign * col("_value_before")).try_cast("bigint").alias("total"),
        )
    )


def flag_near_anchor(
    events_df: DataFrame, is_anchor: Column, tolerance_micros: int
) -> DataFrame:
    """Return non-anchor events, with ``is_near`` true if an anchor starts within the tolerance.

    Events are bucketed by time, and anchors near a boundary are replicated to the adjacent bucket.
    Each event is then compared only with the previous and next anchor in its own bucket.
    """
    event_time = col("_at")
    anchor_time = col("_anchor")
    padding = when(anchor_time.isNotNull(), tolerance_micros).otherwise(0)
    bucket_width = lit(TOLERANCES_PER_BUCKET * tolerance_micros)
    buckets = sequence(
        *[
            call_function("div", bound, bucket_width)
            for bound in (event_time - padding, event_time + padding)
        ]
    )
    window = Window.partitionBy("subject_id", "_bucket").orderBy(event_time)
    distance = least(
        event_time - expr("lag(_anchor) IGNORE NULLS").over(window),
        expr("lead(_anchor) IGNORE NULLS").over(window) - event_time,
    )
    return (
        events_df.withColumn("_at", unix_micros("start_time"))
        .withColumn("_anchor", when(is_anchor, event_time))
        .withColumn("_bucket", explode(buckets))
        .withColumn("is_near", coalesce(distance <= tolerance_micros, lit(False)))
        .filter(anchor_time.isNull())
        .drop("_at", "_anchor", "_bucket")
    )
