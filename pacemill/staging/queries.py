"""Named staging queries. Each takes a SparkSession and the input table directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from pacemill.functions.dates import collect_distinct_dates, local_date, month_of
from pacemill.ingest.raw_tables import union_raw_tables
from pacemill.operators.joins import union_all
from pacemill.operators.series import subject_date_window
from pacemill.settings import DEFAULT_SETTINGS, Settings
from pacemill.sources.inputs import Inputs
from pacemill.sources.payloads import DATA_TYPES, ZONE_MINUTES
from pacemill.staging import points, reconcile
from pacemill.staging.census import profile_json_fields
from pacemill.staging.sessions import (
    build_edit_history,
    upsert_sessions,
    get_latest_session_versions,
)
from pacemill.staging.validation import validate_payloads


def stage_exercise(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest version of each session, with typed columns."""
    return points.stage_exercise(Inputs(spark, data_dir)["raw_exercise"], settings)


def stage_steps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return typed, deduplicated step intervals from the preferred platform."""
    return points.stage_steps(Inputs(spark, data_dir)["raw_steps"], settings)


def stage_zone_minutes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return typed active-zone intervals, one per subject, start and heart-rate zone."""
    return points.stage_zone_minutes(
        Inputs(spark, data_dir)["raw_zone_minutes"], settings
    )


def classify_exercise(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each session's local date, duration in whole minutes, intensity and category."""
    return points.dated_sessions(
        Inputs(spark, data_dir)["raw_exercise"], settings
    ).select(
        "subject_id",
        "point_name",
        "activity_date",
        "duration_minutes",
        "intensity",
        "category",
    )


def exercise_edit_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every version of each session with its validity interval."""
    return build_edit_history(Inputs(spark, data_dir)["raw_exercise"], settings)


def exercise_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert sessions in batches by load month, and count merge actions per month and subject."""
    inputs = Inputs(spark, data_dir)
    batch_store = inputs.warehouse()
    warehouse = inputs.warehouse()
    load_month = month_of(local_date("loaded_at", settings.time_zone))
    raw = inputs["raw_exercise"].withColumn("batch_month", load_month)
    batch_store.write(
        "offers",
        get_latest_session_versions(raw, settings, "batch_month"),
        "batch_month",
    )
    months = sorted(collect_distinct_dates(batch_store["offers"], "batch_month"))

    batch_results = []
    for month in months or [settings.history_start]:
        source_df = batch_store.read_days("offers", [month]).drop("batch_month")
        actions_df = upsert_sessions(warehouse, source_df)
        warehouse.commit()
        batch_results.append(
            actions_df.select(lit(month).alias("batch_month"), "subject_id", "action")
        )

    action_counts = [
        count_if(col("action") == action).alias(f"{action}_keys")
        for action in ("inserted", "updated", "ignored")
    ]
    return (
        union_all(batch_results)
        .groupBy("batch_month", "subject_id")
        .agg(*action_counts)
        .withColumn(
            "stored_keys",
            F.sum("inserted_keys").over(subject_date_window("batch_month")),
        )
    )


def staging_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile row counts between the raw tables and the daily marts."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        reconcile.reconcile_row_counts(inputs[data_type.table], data_type, settings)
        for data_type in DATA_TYPES
    )


def cross_platform_steps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split other platforms' steps into duplicates of counted steps and unmatched steps."""
    return reconcile.cross_platform_steps(
        Inputs(spark, data_dir)["raw_steps"], settings
    )


def session_zone_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each session's reported zone minutes with the zone points recorded during it."""
    inputs = Inputs(spark, data_dir)
    return reconcile.reconcile_session_zone_minutes(
        points.dated_sessions(inputs["raw_exercise"], settings),
        points.stage_points(
            inputs["raw_zone_minutes"], ZONE_MINUTES, settings, "start_time", "value"
        ),
    )


def civil_date_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the drift between the civil date ingestion overwrites by and the marts' local date."""
    df = union_raw_tables(
        Inputs(spark, data_dir), settings, "civil_date", "activity_date"
    )
    return reconcile.compute_civil_date_drift(df)


def late_arrival_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile arrival delays and the share of rows covered by the lookback window."""
    df = union_raw_tables(Inputs(spark, data_dir), settings, "activity_date")
    return reconcile.compute_arrival_delays(df, settings)


def payload_validation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine invalid payloads and count each subject's rows by validation error."""
    inputs = Inputs(spark, data_dir)
    return validate_payloads(inputs, inputs.warehouse(root))


def payload_field_census(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List every field in the stored payloads with its JSON type and first and last load times."""
    return profile_json_fields(union_raw_tables(Inputs(spark, data_dir), settings))
