"""Population-level monitoring metrics computed with mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
)

from pacemill.functions.dates import monday_of
from pacemill.operators.series import (
    create_literal_df,
    date_spine,
    join_to_grid,
    cross_join_values,
)
from pacemill.quality.profile import QUANTILE_ACCURACY, SKETCH_BITS
from pacemill.settings import Settings

STEP_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
ACTIVE_WINDOW_DAYS = (1, 7, 28)


def compute_step_quantiles(steps_daily: DataFrame, settings: Settings) -> DataFrame:
    """Compute approximate quantiles of daily steps per week and overall.

    Weeks start on Monday. The overall row has a null ``week_start``.
    """
    quantiles = percentile_approx(
        "steps", list(STEP_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        steps_daily.filter(col("steps").isNotNull())
        .withColumn("week_start", monday_of("activity_date"))
        .rollup("week_start")
        .agg(
            count("*").alias("subject_days"),
            count_if(col("steps") >= settings.step_goal).alias("goal_days"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(STEP_QUANTILES)
            ],
        )
    )


def estimate_active_subjects(observed_days: DataFrame, settings: Settings) -> DataFrame:
    """Estimate the distinct subjects that synced in the trailing 1, 7 and 28 days of each date.

    Builds one HyperLogLog sketch per day. Trailing windows merge sketches instead of rescanning rows.
    """
    sketches = observed_days.groupBy("activity_date").agg(
        hll_sketch_agg("subject_id", SKETCH_BITS).alias("sketch")
    )
    age = col("age")
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(age < days, col("sketch")), True)).alias(
            f"active_{days}d"
        )
        for days in ACTIVE_WINDOW_DAYS
    ]
    counts = (
        cross_join_values(sketches, "age", range(max(ACTIVE_WINDOW_DAYS)))
        .groupBy(date_add("activity_date", age).alias("activity_date"))
        .agg(*estimates)
    )
    bounds = [(settings.history_start, settings.yesterday)]
    bounds_df = create_literal_df(observed_days.sparkSession, ["first", "last"], bounds)
    calendar = date_spine(bounds_df, col("first"), col("last")).select("activity_date")
    return join_to_grid(calendar, counts, ["activity_date"], counts.columns[1:])
