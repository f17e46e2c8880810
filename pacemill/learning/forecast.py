"""Week-ahead forecast of daily steps, used as a per-subject baseline to detect incomplete syncs."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    lit,
    map_from_entries,
    max_by,
    percentile,
    struct,
    try_element_at,
    weekday,
    when,
)

from pacemill.functions.dates import date_range
from pacemill.learning.evaluation import PredictionResult, evaluated
from pacemill.operators.series import cross_join_values

HORIZON_DAYS = 7
MAX_DAILY_STEPS = 100_000

# A subject's level is the weighted median of their history, which is robust to partially synced days.
# The latest day has full weight, and weights decay exponentially, halving every HALF_LIFE_DAYS.
HALF_LIFE_DAYS = 28
WEIGHT_SCALE = 1_000_000

# Weekdays and weekends have separate levels. Each is shrunk toward the overall level, which acts
# as a prior worth this many days of observations.
PRIOR_DAYS = 2


def forecast_steps(steps_daily: DataFrame, first_day: date) -> PredictionResult:
    """Forecast seven days from ``first_day`` for each subject with at least one valid earlier day.

    The metric is mean absolute error. The naive baseline repeats the subject's last observed value.
    """
    horizon = date_range(first_day, first_day + timedelta(HORIZON_DAYS - 1))
    day = col("activity_date")
    steps = col("steps")
    is_past = day < first_day
    is_weekend = weekday(day) >= 5
    last_day = F.max(when(is_past, day)).over(Window.partitionBy("subject_id"))
    weight = ceil(WEIGHT_SCALE * F.pow(0.5, datediff(last_day, day) / HALF_LIFE_DAYS))

    def weighted_median(condition: Column) -> Column:
        return percentile(when(is_past & condition, steps), 0.5, col("weight"))

    horizon_actuals = collect_list(when(~is_past, struct(day, steps)))
    levels = (
        steps_daily.filter(steps.between(0, MAX_DAILY_STEPS) & (day <= horizon[-1]))
        .withColumn("weight", when(is_past, weight).otherwise(0))
        .groupBy("subject_id")
        .agg(
            max_by(steps, when(is_past, day)).alias("last_steps"),
            weighted_median(lit(True)).alias("overall"),
            *[
                struct(
                    coalesce(weighted_median(is_day_type), lit(0)).alias("level"),
                    count_if(is_past & is_day_type).alias("days"),
                ).alias(name)
                for name, is_day_type in (
                    ("weekend", is_weekend),
                    ("weekday", ~is_weekend),
                )
            ],
            map_from_entries(horizon_actuals).alias("actual"),
        )
        .filter(col("last_steps").isNotNull())
    )
    day_type_stats = when(is_weekend, col("weekend")).otherwise(col("weekday"))
    predicted_steps = (
        day_type_stats["level"] * day_type_stats["days"] + col("overall") * PRIOR_DAYS
    ) / (day_type_stats["days"] + PRIOR_DAYS)
    predictions = cross_join_values(levels, "activity_date", horizon).select(
        "subject_id",
        day,
        try_element_at("actual", day).alias("actual_steps"),
        "last_steps",
        predicted_steps.alias("predicted_steps"),
    )
    return evaluated(
        "daily steps, mean absolute error",
        predictions,
        lambda prediction: avg(F.abs(prediction - col("actual_steps"))),
        model=col("predicted_steps"),
        baseline=col("last_steps"),
    )
