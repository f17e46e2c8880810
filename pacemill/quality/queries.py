"""Named data quality queries. Each takes a SparkSession and the input table directory."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pacemill.functions.measures import TOLERANCE
from pacemill.marts.catalog import Models
from pacemill.marts.daily import DAY_KEY, exercise_daily_categorized
from pacemill.marts.steps import civil_date_parity
from pacemill.operators.diff import diff_by_grain
from pacemill.operators.joins import union_all
from pacemill.quality import audits, freshness, history, population, profile, scan_jobs
from pacemill.quality.audits import CustomAudit
from pacemill.quality.rules import Rule, load_ruleset, scan, build_scorecard
from pacemill.session import materialize
from pacemill.settings import DEFAULT_SETTINGS, Settings
from pacemill.sources.inputs import Inputs
from pacemill.staging.points import classify_sessions

log = logging.getLogger(__name__)

EXERCISE_AUDITS = (
    CustomAudit(
        "plausible_minutes",
        """
        SELECT subject_id, activity_date, activity_name FROM this_model
        WHERE activity_date BETWEEN :start AND :end AND duration_minutes NOT BETWEEN 0 AND 1440
        """,
    ),
    CustomAudit(
        "calories_with_distance",
        """
        SELECT subject_id, activity_date, activity_name FROM this_model
        WHERE activity_date BETWEEN :start AND :end AND distance_km > 0 AND calories_kcal IS NULL
        """,
        blocking=False,
    ),
)

# Each model's unique key within a subject. Staging deduplicates on the start time as a string, so
# two representations of the same timestamp pass through it and are only detected here.
UNIQUE_KEYS = {
    "stage_steps": {"start_time": "key_time"},
    "stage_zone_minutes": {"start_time": "key_time", "heart_rate_zone": "key_label"},
    "stage_exercise": {"start_time": "key_time", "exercise_type": "key_label"},
    "steps_daily": {"activity_date": "key_date"},
}
PROFILED_MARTS = ("steps_daily", "exercise_daily", "acwr_daily")
FREQUENT_VALUE_COLUMNS = {
    "stage_exercise": (
        "exercise_type",
        "activity_name",
        "source_app",
        "active_zone_minutes",
    ),
    "steps_daily": ("activity_date", "steps"),
}
SKETCHED_COLUMNS = {
    "stage_steps": ("start_time", "steps"),
    "stage_zone_minutes": ("start_time", "value"),
    "stage_exercise": (
        "start_time",
        "active_duration_sec",
        "calories_kcal",
        "distance_mm",
    ),
}


def freshness_gate(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    expected_date: date | None = None,
) -> DataFrame:
    """Check whether each subject's data arrived for the expected date (default: yesterday)."""
    inputs = Inputs(spark, data_dir)
    return freshness.check_freshness(
        inputs["subjects"], inputs, settings, expected_date
    )


def freshness_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find historical date ranges that fail the freshness check and need a backfill."""
    inputs = Inputs(spark, data_dir)
    return freshness.find_backfill_ranges(inputs["subjects"], inputs, settings)


def audit_not_null(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find rows with a null in a required column across all ten marts."""
    models = Models.over(spark, data_dir, settings)
    return audits.find_null_violations(
        models.pin("dated_sessions", "steps_daily", "load_daily")
    )


def audit_unique(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find duplicate keys, including those that staging deduplication misses."""
    models = Models.over(spark, data_dir, settings)
    return union_all(
        audits.duplicate_keys(models[name], list(key_aliases))
        .withColumnsRenamed(key_aliases)
        .withColumn("model", lit(name))
        for name, key_aliases in UNIQUE_KEYS.items()
    ).select("model", "subject_id", "key_time", "key_label", "key_date", "occurrences")


def audit_has_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find subjects with no daily step rows for yesterday, the last week or the full history."""
    models = Models.over(spark, data_dir, settings)
    start_dates = dict.fromkeys(
        [settings.yesterday, settings.days_ago(7), settings.history_start]
    )
    date_ranges = [(start, settings.yesterday) for start in start_dates]
    return audits.find_empty_ranges(
        models["subjects"], models["steps_daily"], date_ranges
    )


def custom_audit(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    model: str = "exercise_daily",
    user_audits: Sequence[CustomAudit] = EXERCISE_AUDITS,
) -> DataFrame:
    """Run user-defined audits over one model's full history and return the violations."""
    model_df = Models.over(spark, data_dir, settings).pin(model)[model]
    return audits.run_custom_audits(
        model_df, user_audits, settings.history_start, settings.yesterday
    )


def parity_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Diff daily steps against the legacy civil-date definition. An empty result means parity."""
    mismatches = materialize(
        civil_date_parity(Inputs(spark, data_dir)["raw_steps"], settings)
    )
    count = mismatches.count()
    log.log(
        logging.WARNING if count else logging.INFO, "parity: %d differing rows", count
    )
    return mismatches


def table_diff(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    intensity: float = 0.4,
) -> DataFrame:
    """Preview how a different power-walk ``intensity`` threshold would change minutes by category.

    Values such as 0.4 have no exact floating-point representation, so a walk within the tolerance
    counts as meeting the threshold.
    """
    sessions = Models.over(spark, data_dir, settings)["dated_sessions"]
    reclassified = classify_sessions(
        sessions, replace(settings, power_walk_intensity=intensity - TOLERANCE)
    )
    grain = [*DAY_KEY, "category"]
    return diff_by_grain(
        exercise_daily_categorized(sessions),
        exercise_daily_categorized(reclassified),
        grain,
    ).select(
        *grain,
        "status",
        col("left.duration_minutes").alias("left_minutes"),
        col("right.duration_minutes").alias("right_minutes"),
    )


def _scan(inputs: Inputs, rules: Sequence[Rule], settings: Settings) -> DataFrame:
    """Evaluate rules against lazily computed models.

    Each uniqueness rule needs a separate pass, so its table is materialized.
    """
    models = Models(inputs, settings)
    for table in {rule.table for rule in rules if rule.check == "unique"}:
        models.pin(table)
    return scan(models["subjects"], models, rules, settings)


def quality_scan(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    rules: Sequence[Rule] = (),
    root: str | None = None,
) -> DataFrame:
    """Check each subject's daily steps against the rules, and store the results by date."""
    inputs = Inputs(spark, data_dir)
    results = _scan(inputs, rules or load_ruleset("daily_steps"), settings)
    return history.record(
        inputs.warehouse(root), history.SCAN_HISTORY, results, settings
    )


def quality_scorecard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    rules: Sequence[Rule] = (),
) -> DataFrame:
    """Compute each subject's score per quality dimension and overall."""
    rules = rules or [*load_ruleset("daily_steps"), *load_ruleset("modest_steps")]
    return build_scorecard(_scan(Inputs(spark, data_dir), rules, settings))


def quality_row_rules(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    rules: Sequence[Rule] = (),
) -> DataFrame:
    """Run allowed-value and row-condition rules on each subject's sessions, ratios and streaks."""
    return _scan(
        Inputs(spark, data_dir), rules or load_ruleset("training"), settings
    ).drop("dimension")


def quality_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each external scan passed, failed or produced no result."""
    return scan_jobs.get_job_statuses(Inputs(spark, data_dir)["scan_jobs"])


def quality_failed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed rules of each failed external scan, formatted for alerting."""
    return scan_jobs.failed_rules(Inputs(spark, data_dir)["scan_jobs"])


def scan_error_streaks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute streaks of errored or missing external scans, which raise no alert on their own."""
    inputs = Inputs(spark, data_dir)
    return scan_jobs.compute_error_streaks(
        inputs["subjects"], inputs["scan_jobs"], settings
    )


def profile_scan(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    root: str | None = None,
) -> DataFrame:
    """Compute exact column profiles for the main marts, and store them by date."""
    inputs = Inputs(spark, data_dir)
    models = Models(inputs, settings).pin("steps_daily", "load_daily", "exercise_daily")
    tables = {name: models[name].drop("subject_id") for name in PROFILED_MARTS}
    profile_df = profile.compute_exact_profile(tables)
    stored_df = history.record(
        inputs.warehouse(root), history.PROFILE_HISTORY, profile_df, settings
    )
    return stored_df.withColumnRenamed("table", "mart")


def profile_top_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ten most frequent values of each column in ``FREQUENT_VALUE_COLUMNS``."""
    models = Models.over(spark, data_dir, settings)
    tables = {
        name: models[name].select(*columns)
        for name, columns in FREQUENT_VALUE_COLUMNS.items()
    }
    return profile.get_top_values(tables).withColumnRenamed("table", "model")


def profile_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile the large staging views cheaply, using approximate distinct counts and quantiles."""
    models = Models.over(spark, data_dir, settings)
    return union_all(
        profile.compute_approximate_profile(models[name].select(*columns)).select(
            lit(name).alias("model"), "*"
        )
        for name, columns in SKETCHED_COLUMNS.items()
    )


def step_quantiles_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate daily step quantiles across all subjects, per week and overall."""
    models = Models.over(spark, data_dir, settings)
    return population.compute_step_quantiles(models["steps_daily"], settings)


def active_subjects_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate how many subjects synced on each day and in the trailing 7 and 28 days."""
    models = Models.over(spark, data_dir, settings)
    return population.estimate_active_subjects(models["observed_days"], settings)
