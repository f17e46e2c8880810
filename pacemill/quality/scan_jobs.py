"""Parse responses from an external data quality scan service.

The service omits false and zero values, so a missing ``passed`` field is a failure. Only a missing
result means that no rules were evaluated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    from_json,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from pacemill.functions.dates import date_range, local_date
from pacemill.functions.measures import zero_if_null
from pacemill.functions.parsing import to_integer, to_number
from pacemill.marts.daily import DAY_KEY
from pacemill.operators.documents import build_string_schema, with_parsed_json
from pacemill.operators.series import (
    current_run_length,
    join_to_grid,
    find_runs,
    cross_join_values,
    longest_run_length,
    count_periods_in_state,
)
from pacemill.settings import Settings

MONITORING_WINDOW_DAYS = 14

# Rules are read as strings and parsed individually, so a malformed rule does not affect the others.
RULES_SCHEMA = "rules: array<string>"
RULE_SCHEMA = build_string_schema(
    [
        "rule.dimension",
        "rule.column",
        "rule.description",
        "passed",
        "passRatio",
        "passedCount",
        "evaluatedCount",
    ]
)


def _has_passed(result: Column) -> Column:
    return result["passed"].eqNullSafe("true")


def _with_result(jobs: DataFrame, *fields: str) -> DataFrame:
    """Add ``status`` and a ``result`` struct with ``fields`` (null if the job has no result)."""
    result_fields = ", ".join(["passed: string", *fields])
    response_schema = (
        f"struct<state: string, dataQualityResult: struct<{result_fields}>>"
    )
    result = when(col("answer.state") == "SUCCEEDED", col("answer.dataQualityResult"))
    status = (
        when(result.isNull(), "error")
        .when(_has_passed(result), "pass")
        .otherwise("fail")
    )
    return with_parsed_json(jobs, "response", response_schema, "answer").withColumns(
        {"result": result, "status": status}
    )


def get_job_statuses(jobs: DataFrame) -> DataFrame:
    """Return each job's ``status`` (``pass``, ``fail``, ``error``), score and failed rule count."""
    failed = F.filter(
        "result.rules", lambda rule: ~_has_passed(from_json(rule, "passed string"))
    )
    return (
        _with_result(jobs, "score: string", RULES_SCHEMA)
        .select(
            "job_id",
            "subject_id",
            "status",
            to_number(col("result.score")).alias("score"),
            zero_if_null(array_size(failed)).cast("bigint").alias("failed_rules"),
        )
        .distinct()
    )


def failed_rules(jobs: DataFrame) -> DataFrame:
    """Return the failed rules of each failed job, with defaults for fields the service omitted."""
    entry = col("entry")
    rule_entries = (
        _with_result(jobs, RULES_SCHEMA)
        .filter(col("status") == "fail")
        .select(
            "job_id", "subject_id", posexplode("result.rules").alias("position", "text")
        )
    )
    return (
        with_parsed_json(rule_entries, "text", RULE_SCHEMA, "entry")
        .filter(~_has_passed(entry))
        .select(
            "job_id",
            (col("position") + 1).alias("rule_no"),
            "subject_id",
            coalesce("entry.rule.dimension", lit("?")).alias("dimension"),
            coalesce("entry.rule.column", lit("(table)")).alias("column_name"),
            coalesce("entry.rule.description", lit("")).alias("description"),
            zero_if_null(to_number(entry["passRatio"])).alias("pass_ratio"),
            zero_if_null(to_integer(entry["passedCount"])).alias("passed_count"),
            zero_if_null(to_integer(entry["evaluatedCount"])).alias("evaluated_count"),
        )
        .distinct()
    )


def compute_error_streaks(
    subjects: DataFrame, jobs: DataFrame, settings: Settings
) -> DataFrame:
    """Count each subject's recent days by scan status, with the longest and current error streaks.

    Each day takes the status of its latest job. A day with no job counts as an error.
    """
    dates = date_range(settings.days_ago(MONITORING_WINDOW_DAYS - 1), settings.run_date)
    job_date = local_date("started_at", settings.time_zone)
    latest_jobs = (
        _with_result(jobs.filter(job_date.between(dates[0], dates[-1])))
        .groupBy("subject_id", job_date.alias("activity_date"))
        .agg(max_by("status", struct("started_at", "job_id")).alias("status"))
    )
    grid = cross_join_values(subjects.select("subject_id"), "activity_date", dates)
    runs = find_runs(
        join_to_grid(grid, latest_jobs, DAY_KEY), coalesce("status", lit("error"))
    )
    state = col("state")
    return runs.groupBy("subject_id").agg(
        *[
            count_periods_in_state(state == status).alias(f"{status}_days")
            for status in ("pass", "fail", "error")
        ],
        longest_run_length(state == "error").alias("longest_error_days"),
        current_run_length(state == "error").alias("current_error_days"),
    )
