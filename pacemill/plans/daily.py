"""The daily job: ingest, freshness gate, marts, audits, publishing, quality scan and export."""

from dataclasses import astuple, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by, struct, when

from pacemill.ingest.jobs import ingest
from pacemill.ingest.pull import Pull
from pacemill.plans.build import audit_and_commit
from pacemill.plans.export import export_dashboard
from pacemill.plans.publish import publish_subjects
from pacemill.plans.refresh import sync_marts
from pacemill.quality import history
from pacemill.quality.freshness import check_freshness
from pacemill.quality.rules import load_ruleset, scan, build_scorecard
from pacemill.session import run_in_parallel
from pacemill.settings import Settings
from pacemill.sources.inputs import Inputs, ArrivalWindowView, Tables

BUILD_HISTORY = "build_history"


@dataclass(frozen=True)
class Folders:
    """Paths of the daily job's three warehouses.

    Attributes:
        work: Raw tables, unpublished marts for all subjects, and the results of all checks.
        published: Each subject's marts as of the last day on which they passed the checks.
        report: The dashboard's copy of the published marts, and its page data.
    """

    work: str
    published: str
    report: str

    @classmethod
    def under(cls, root: str) -> "Folders":
        return cls(f"{root}/work", f"{root}/published", f"{root}/report")


def run_daily_pipeline(
    inputs: Inputs,
    folders: Folders,
    settings: Settings,
    pull: Pull | None = None,
    arrived_before: datetime | None = None,
) -> DataFrame:
    """Run the pipeline for ``settings.run_date`` and return each subject's status and metrics.

    A failed ingest, stale data or an audit violation blocks publishing for that subject only.
    Quality rules never block publishing. Each stage is atomic and idempotent, so an interrupted
    job can be rerun. Runs after the first day are incremental: newly arrived raw rows are
    appended, and only the days that changed are recomputed and published.

    Args:
        pull: The data to ingest. Defaults to the runs and responses recorded in ``inputs``.
        arrived_before: Defer raw rows and runs at or after this timestamp to a later day.
    """
    work, published, report = map(inputs.warehouse, astuple(folders))
    subjects_df = inputs["subjects"]
    arrived_inputs = ArrivalWindowView(inputs, before=arrived_before)
    pull = pull or Pull.recorded(arrived_inputs, settings)

    ingest(work, pull, seed=arrived_inputs)
    freshness_df = check_freshness(subjects_df, work, settings)
    sync_marts(work, settings, subjects_df)
    violations_df = audit_and_commit(work)

    statuses_df = history.record(
        work,
        BUILD_HISTORY,
        _get_subject_statuses(freshness_df, pull, violations_df),
        settings,
    )
    approved_df = statuses_df.filter(col("status") == "published").select("subject_id")
    publish_subjects(work, published, approved_df)
    scan_results_df = scan(
        approved_df, published, load_ruleset("daily_steps"), settings
    )
    scan_results_df, _ = run_in_parallel(
        inputs.spark,
        [
            partial(
                history.record, work, history.SCAN_HISTORY, scan_results_df, settings
            ),
            partial(export_dashboard, published, report, settings),
        ],
    )
    return statuses_df.join(
        _get_headline_metrics(approved_df, report, scan_results_df, settings),
        "subject_id",
        "left",
    )


def _get_subject_statuses(
    freshness_df: DataFrame, pull: Pull, violations_df: DataFrame
) -> DataFrame:
    """Return each subject's status from the first failed stage, or ``published`` if none failed."""
    latest_runs_df = (
        pull.run_status()
        .groupBy("subject_id")
        .agg(max_by("status", struct("started_at", "run_id")).alias("last_run"))
    )
    violation_counts_df = violations_df.groupBy("subject_id").agg(
        count("*").alias("violations")
    )
    status = (
        when(col("last_run") == "failed", "ingest_failed")
        .when(~col("passed"), "stale")
        .when(col("violations") > 0, "blocked")
        .otherwise("published")
    )
    return (
        freshness_df.join(latest_runs_df, "subject_id", "left")
        .join(violation_counts_df, "subject_id", "left")
        .select("subject_id", status.alias("status"))
    )


def _get_headline_metrics(
    subjects_df: DataFrame,
    report: Tables,
    scan_results_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return each subject's latest dashboard metrics and overall quality score."""
    is_yesterday = col("activity_date") == settings.yesterday
    overall_scores_df = build_scorecard(scan_results_df).filter(
        col("dimension") == "ALL"
    )
    for metrics_df in (
        report["steps_daily"].filter(is_yesterday).select("subject_id", "steps"),
        report["acwr_daily"].filter(is_yesterday).select("subject_id", "load", "acwr"),
        report["strength_streak"].select("subject_id", "current_streak_weeks"),
        overall_scores_df.select("subject_id", col("score").alias("quality_score")),
    ):
        subjects_df = subjects_df.join(metrics_df, "subject_id", "left")
    return subjects_df
