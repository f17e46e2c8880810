"""Data quality audits. Each query returns violations, and an empty result means it passed."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count_if,
    get,
    inline,
    lit,
    struct,
    when,
)

from pacemill.marts.catalog import MARTS
from pacemill.marts.user_sql import run_sql
from pacemill.operators.joins import union_all
from pacemill.session import materialize
from pacemill.sources.inputs import Tables

log = logging.getLogger(__name__)


class AuditFailure(Exception):
    """Raised when a blocking audit finds violations. No data is replaced."""


def null_rows(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in a required column, listing those columns in ``null_columns``."""
    null_columns = concat_ws(
        ",", *[when(col(name).isNull(), name) for name in sorted(required_columns)]
    )
    has_null = " OR ".join(f"`{name}` IS NULL" for name in required_columns)
    return df.filter(has_null).withColumn("null_columns", null_columns)


def duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return keys that occur more than once for a subject. Keys containing a null are ignored."""
    return (
        df.dropna(subset=list(key_columns))
        .groupBy("subject_id", *key_columns)
        .agg(F.count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )


def find_empty_ranges(
    subjects_df: DataFrame, daily_df: DataFrame, ranges: Sequence[tuple[date, date]]
) -> DataFrame:
    """Return each subject and inclusive date range with no daily rows. Partial gaps pass."""
    checks = array(
        *[
            struct(
                lit(start).alias("range_start"),
                lit(end).alias("range_end"),
                get("has_rows", index).alias("is_filled"),
            )
            for index, (start, end) in enumerate(ranges)
        ]
    )
    coverage_df = daily_df.groupBy("subject_id").agg(
        F.max("activity_date").alias("last_seen"),
        array(*[bool_or(col("activity_date").between(*r)) for r in ranges]).alias(
            "has_rows"
        ),
    )
    return (
        subjects_df.join(coverage_df, "subject_id", "left")
        .select("subject_id", inline(checks), "last_seen")
        .filter(~col("is_filled").eqNullSafe(True))
        .drop("is_filled")
    )


def find_null_violations(
    marts: Tables, names: Collection[str] = MARTS, fully_dated: Collection[str] = ()
) -> DataFrame:
    """Return the rows of the named marts that have a null in a required column.

    Args:
        fully_dated: Marts known to have no null dates. Omitting this partition column from the
            filter allows predicate pushdown to Parquet, which then skips row groups without nulls.
    """

    def get_columns_to_check(name: str) -> list[str]:
        skipped_column = MARTS[name].date_column if name in fully_dated else None
        return [column for column in MARTS[name].not_null if column != skipped_column]

    return union_all(
        null_rows(marts[name], get_columns_to_check(name)).select(
            lit(name).alias("mart"),
            "subject_id",
            MARTS[name].period().alias("period_start"),
            MARTS[name].label_value().alias("label"),
            "null_columns",
        )
        for name in names
    )


def find_mart_violations(
    marts: Tables, names: Collection[str] = MARTS, fully_dated: Collection[str] = ()
) -> DataFrame:
    """Return the ``not_null`` and ``unique`` audit violations in the named marts.

    Args:
        fully_dated: See :func:`find_null_violations`.
    """
    duplicate_date_dfs = [
        duplicate_keys(marts[name], [MARTS[name].date_column]).select(
            lit(name).alias("mart"),
            "subject_id",
            MARTS[name].period().alias("period_start"),
            lit("unique").alias("audit"),
        )
        for name in names
        if MARTS[name].has_unique_dates
    ]
    nulls_df = find_null_violations(marts, names, fully_dated).withColumn(
        "audit", lit("not_null")
    )
    return union_all([nulls_df, *duplicate_date_dfs])


def audit_results(
    violations_df: DataFrame, names: Collection[str] = MARTS
) -> DataFrame:
    """Return one row per mart and audit, with a ``violations`` count and a ``passed`` flag."""
    audits = [(name, "not_null") for name in names]
    audits += [(name, "unique") for name in names if MARTS[name].has_unique_dates]
    result_structs = [
        struct(
            lit(name).alias("mart"),
            lit(audit).alias("audit"),
            count_if((col("mart") == name) & (col("audit") == audit)).alias(
                "violations"
            ),
        )
        for name, audit in audits
    ]
    return (
        violations_df.agg(array(*result_structs).alias("lines"))
        .select(inline("lines"))
        .withColumn("passed", col("violations") == 0)
    )


@dataclass(frozen=True)
class CustomAudit:
    """A user-defined SQL audit.

    Attributes:
        query: Spark SQL over the view ``this_model``, with the date parameters ``:start`` and
            ``:end``. Every returned row is a violation and must have a ``subject_id``.
        blocking: Whether a violation blocks its subject or only logs a warning.
    """

    name: str
    query: str
    blocking: bool = True


def run_custom_audits(
    model_df: DataFrame, audits: Sequence[CustomAudit], start: date, end: date
) -> DataFrame:
    """Run user-defined audits against a model and log a warning for each one that fails.

    Returns the violations with ``audit_name``, ``blocking`` and ``subject_blocked``, which
    indicates whether the subject has any blocking violation.
    """
    spark = model_df.sparkSession
    tables = {"this_model": model_df}
    violations_df = materialize(
        union_all(
            run_sql(
                spark, audit.query, {"start": start, "end": end}, tables, tables
            ).select(
                lit(audit.name).alias("audit_name"),
                "*",
                lit(audit.blocking).alias("blocking"),
            )
            for audit in audits
        )
    )
    for name, blocking, count in (
        violations_df.groupBy("audit_name", "blocking").count().collect()
    ):
        log.warning(
            "audit %s: %d violations%s", name, count, " (blocking)" if blocking else ""
        )
    blocked_flags_df = violations_df.groupBy("subject_id").agg(
        bool_or("blocking").alias("subject_blocked")
    )
    return violations_df.join(blocked_flags_df, "subject_id").select(
        *violations_df.columns, "subject_blocked"
    )
