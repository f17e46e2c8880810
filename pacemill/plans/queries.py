"""Named queries that run end-to-end jobs in scratch warehouses and report on their output.

Each takes a Spark session and the input table directory. The refresh queries build the marts
as of ``settings.week_cutoff`` and then apply the rows that arrived afterwards.
"""

from dataclasses import asdict, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from pacemill.functions.measures import total, total_or_zero
from pacemill.ingest.pull import Pull
from pacemill.ingest.raw_tables import seed_raw_tables
from pacemill.marts.catalog import DAILY_MARTS, MARTS
from pacemill.marts.daily import DAY_KEY
from pacemill.marts.strength import WEEK_KEY
from pacemill.marts.workload import daily_overview
from pacemill.operators.diff import detect_changes
from pacemill.operators.joins import union_all
from pacemill.operators.series import (
    create_literal_df,
    join_to_grid_preserving_nulls,
    join_to_grid,
)
from pacemill.plans import build, publish
from pacemill.plans.build import union_mart_amounts, write_marts
from pacemill.plans.daily import Folders, run_daily_pipeline
from pacemill.plans.export import export_dashboard
from pacemill.plans.refresh import refresh_changed, refresh_range, sync_marts
from pacemill.plans.repair import repair_gaps
from pacemill.reports.pages import PAGES
from pacemill.session import run_in_parallel, scratch_folder
from pacemill.settings import DEFAULT_SETTINGS, Settings
from pacemill.sources.inputs import Inputs, ArrivalWindowView, Tables
from pacemill.sources.retention import find_superseded_folders
from pacemill.sources.warehouse import Warehouse


def _build_warehouse(
    inputs: Inputs, source: Tables, names: tuple[str, ...], settings: Settings
) -> Warehouse:
    """Create a warehouse and build the named marts from ``source``."""
    warehouse = inputs.warehouse()
    write_marts(warehouse, source, settings, names)
    warehouse.commit()
    return warehouse


def _build_warehouse_at_cutoff(
    inputs: Inputs, names: tuple[str, ...], settings: Settings
) -> Warehouse:
    return _build_warehouse(
        inputs, ArrivalWindowView(inputs, before=settings.week_cutoff), names, settings
    )


def _refresh_from_cutoff(
    inputs: Inputs, names: tuple[str, ...], settings: Settings
) -> tuple[Warehouse, Warehouse]:
    """Return warehouse snapshots before and after applying rows that arrived since the cutoff."""
    before = _build_warehouse_at_cutoff(inputs, names, settings)
    after = before.reopen()
    refresh_changed(
        after,
        inputs,
        ArrivalWindowView(inputs, since=settings.week_cutoff),
        settings,
        names,
    )
    after.commit()
    return before, after


def daily_build(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folders: Folders | None = None,
) -> DataFrame:
    """Run the daily pipeline and return each subject's status and published summary metrics."""
    folders = folders or Folders.under(scratch_folder(spark, "daily"))
    return run_daily_pipeline(Inputs(spark, data_dir), folders, settings)


def _run_two_days(
    inputs: Inputs, folders: Folders, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Run yesterday's job on data that arrived by midnight, then today's in the same folders."""
    yesterday_settings = replace(settings, run_date=settings.yesterday)
    first_run_df = run_daily_pipeline(
        inputs, folders, yesterday_settings, arrived_before=settings.run_start
    )
    return first_run_df, run_daily_pipeline(inputs, folders, settings)


def daily_build_second_day(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    root: str | None = None,
) -> DataFrame:
    """Run two consecutive days, the second incrementally, and return both statuses and the export."""
    inputs = Inputs(spark, data_dir)
    folders = Folders.under(root or scratch_folder(spark, "daily"))
    first_run_df, second_run_df = _run_two_days(inputs, folders, settings)
    report = inputs.warehouse(folders.report)
    overview_df = daily_overview(
        report["acwr_daily"], report["steps_daily"], report["exercise_daily"]
    )
    statuses_df = first_run_df.select(
        "subject_id", col("status").alias("first_status")
    ).join(
        second_run_df.select(
            "subject_id", col("status").alias("second_status"), "quality_score"
        ),
        "subject_id",
    )
    metric_columns = (
        *overview_df.columns[len(DAY_KEY) :],
        "current_streak_weeks",
        "quality_score",
    )
    return (
        statuses_df.join(report["strength_streak"], "subject_id", "left")
        .join(overview_df, "subject_id", "left")
        .select(*DAY_KEY, "first_status", "second_status", *metric_columns)
    )


def superseded_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the folders left unreferenced after two daily runs, with their sizes."""
    inputs = Inputs(spark, data_dir)
    folders = Folders.under(scratch_folder(spark, "daily"))
    _run_two_days(inputs, folders, settings)
    return union_all(
        find_superseded_folders(inputs.warehouse(root)).select(
            lit(name).alias("warehouse"), "*"
        )
        for name, root in asdict(folders).items()
    )


def backfill_repair(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill the days missed during an outage since the cutoff and return each day's outcome."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    subjects_df = inputs["subjects"]
    seed_raw_tables(
        warehouse, ArrivalWindowView(inputs, before=settings.week_cutoff), settings
    )
    sync_marts(warehouse, settings, subjects_df)
    warehouse.commit()
    fetch = Pull.recorded(inputs, settings).answering
    return repair_gaps(warehouse, subjects_df, fetch, settings, settings.run_start)


def build_marts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    root: str | None = None,
) -> DataFrame:
    """Build and write all ten marts, and return summary statistics per mart and subject."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(root)
    build.build_marts(warehouse, inputs, settings)
    return (
        union_mart_amounts(warehouse.reopen(), MARTS)
        .groupBy("mart", "subject_id")
        .agg(
            count("*").alias("row_count"),
            F.min("activity_date").alias("first_date"),
            F.max("activity_date").alias("last_date"),
            total("amount").alias("total"),
        )
    )


def refresh_daily_marts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Refresh an inclusive date range (default: the last two weeks) and return the daily marts."""
    inputs = Inputs(spark, data_dir)
    warehouse = _build_warehouse_at_cutoff(inputs, DAILY_MARTS, settings)
    start = start or settings.latest_week - timedelta(7)
    refresh_range(warehouse, inputs, start, end or settings.yesterday, settings)
    return union_mart_amounts(warehouse.reopen(), DAILY_MARTS)


def refresh_late_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply late-arriving and updated rows to the daily marts and return the changed rows."""
    before, after = _refresh_from_cutoff(Inputs(spark, data_dir), DAILY_MARTS, settings)
    return detect_changes(
        union_mart_amounts(before, DAILY_MARTS),
        union_mart_amounts(after, DAILY_MARTS),
        "amount",
    )


def acwr_incremental(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Incrementally update the stored ACWR and return it alongside its previous values."""
    names = (*MARTS["acwr_daily"].inputs, "acwr_daily")
    before, after = _refresh_from_cutoff(Inputs(spark, data_dir), names, settings)
    previous_df = before["acwr_daily"].select(
        *DAY_KEY, lit(False).alias("is_new"), col("acwr").alias("old_acwr")
    )
    return (
        after["acwr_daily"]
        .join(previous_df, list(DAY_KEY), "left")
        .fillna({"is_new": True})
    )


def exercise_rollups_incremental(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Update only the weeks and months affected by new sessions and return the changed rows."""
    rollups = ("exercise_weekly", "exercise_monthly")
    before, after = _refresh_from_cutoff(
        Inputs(spark, data_dir), ("exercise_daily", *rollups), settings
    )

    def read_rollups(warehouse: Warehouse) -> DataFrame:
        return union_mart_amounts(warehouse, rollups).select(
            when(col("mart") == "exercise_weekly", "week")
            .otherwise("month")
            .alias("grain"),
            "subject_id",
            col("activity_date").alias("period_start"),
            col("label").alias("activity_name"),
            col("amount").alias("minutes"),
        )

    return detect_changes(read_rollups(before), read_rollups(after), "minutes")


def audited_publish(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish rebuilt marts for passing subjects and return audit results with published totals."""
    inputs = Inputs(spark, data_dir)
    published, candidate = run_in_parallel(
        spark,
        [
            partial(_build_warehouse_at_cutoff, inputs, tuple(MARTS), settings),
            partial(_build_warehouse, inputs, inputs, tuple(MARTS), settings),
        ],
    )
    audit_results_df = publish.audit_and_publish(
        candidate,
        published,
        inputs["subjects"],
        settings.days_ago(7),
        settings.yesterday,
    )
    totals_df = (
        published.reopen()["steps_daily"]
        .groupBy("subject_id")
        .agg(
            count("*").alias("visible_days"),
            total_or_zero("steps").alias("visible_steps"),
        )
    )
    return join_to_grid_preserving_nulls(
        audit_results_df, totals_df, ["subject_id"], ["visible_days", "visible_steps"]
    )


def deploy_model_change(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    strength_target: int = 2,
) -> DataFrame:
    """Deploy a new weekly strength target and compare each subject's streaks before and after."""
    inputs = Inputs(spark, data_dir)
    before = _build_warehouse(inputs, inputs, tuple(MARTS), settings)
    new_settings = replace(settings, strength_target=strength_target)
    publish.deploy_change(before, "strength_weekly", inputs, new_settings)
    after = before.reopen()

    def read_streaks(warehouse: Warehouse, prefix: str) -> DataFrame:
        return warehouse["strength_streak"].select(
            "subject_id",
            col("current_streak_weeks").alias(f"{prefix}_current_weeks"),
            col("best_streak_weeks").alias(f"{prefix}_best_weeks"),
        )

    old_df, new_df = (
        snapshot["strength_weekly"].select(*WEEK_KEY, "meets_target")
        for snapshot in (before, after)
    )
    changed_weeks_df = (
        detect_changes(old_df, new_df, "meets_target")
        .groupBy("subject_id")
        .agg(count("*").alias("changed_weeks"))
    )
    streaks_df = read_streaks(before, "old").join(
        read_streaks(after, "new"), "subject_id"
    )
    return join_to_grid(
        streaks_df, changed_weeks_df, ["subject_id"], ["changed_weeks"]
    ).select("subject_id", "changed_weeks", *streaks_df.columns[1:])


def dashboard_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    root: str | None = None,
) -> DataFrame:
    """Export marts and page data for reporting, and return row and subject counts per dataset."""
    inputs = Inputs(spark, data_dir)
    report = inputs.warehouse(root)
    export_dashboard(
        _build_warehouse(inputs, inputs, tuple(MARTS), settings), report, settings
    )
    layers = {**dict.fromkeys(MARTS, "mart"), **dict.fromkeys(PAGES, "page")}
    exported_dfs = [
        report[name].select(lit(name).alias("dataset"), "subject_id") for name in layers
    ]
    counts_df = (
        union_all(exported_dfs)
        .groupBy("dataset")
        .agg(
            count("*").alias("row_count"),
            count_distinct("subject_id").alias("subject_count"),
        )
    )
    datasets_df = create_literal_df(spark, ["dataset", "layer"], layers.items())
    return join_to_grid(
        datasets_df, counts_df, ["dataset"], ["row_count", "subject_count"]
    )
