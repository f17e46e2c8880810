"""Write-audit-publish: readers only see marts that passed the blocking audits."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit

from pacemill.marts.catalog import DATED_MARTS, MARTS, VIEWS, with_dependants
from pacemill.operators.diff import symmetric_difference
from pacemill.operators.joins import BroadcastKeySet, union_all
from pacemill.operators.series import join_to_grid
from pacemill.plans.build import AUDIT_VIOLATIONS, write_marts
from pacemill.quality.audits import (
    AuditFailure,
    find_empty_ranges,
    find_mart_violations,
)
from pacemill.session import run_in_parallel, materialize
from pacemill.settings import Settings
from pacemill.sources.inputs import Tables
from pacemill.sources.warehouse import Warehouse

# Table tracking the dates in each mart on which blocked subjects have unpublished changes.
WITHHELD_DAYS = "withheld_days"


def audit_candidate(
    candidate: Warehouse, subjects_df: DataFrame, start: date, end: date
) -> DataFrame:
    """Run the blocking audits, commit violations to the candidate and return per-subject results.

    A subject is marked ``published`` unless they have a null or a duplicate date in a mart, or
    have no daily steps rows from ``start`` to ``end``.
    """
    empty_ranges_df = find_empty_ranges(
        subjects_df, candidate["steps_daily"], [(start, end)]
    ).select(
        lit("steps_daily").alias("mart"),
        "subject_id",
        col("range_start").alias("period_start"),
        lit("has_rows").alias("audit"),
    )
    violations_df = union_all([find_mart_violations(candidate), empty_ranges_df])
    candidate.write(AUDIT_VIOLATIONS, violations_df.hint("rebalance"))
    candidate.commit()

    audit = col("audit")
    counts_df = (
        candidate[AUDIT_VIOLATIONS]
        .groupBy("subject_id")
        .agg(
            count_if(audit == "not_null").alias("null_rows"),
            count_if(audit == "unique").alias("duplicate_keys"),
            bool_or(audit == "has_rows").alias("range_empty"),
            lit(False).alias("published"),
        )
    )
    results_df = join_to_grid(
        subjects_df.select("subject_id"),
        counts_df,
        ["subject_id"],
        ["null_rows", "duplicate_keys"],
    )
    return results_df.fillna({"range_empty": False, "published": True})


def _get_unpublished_days(candidate: Warehouse, published: Warehouse) -> DataFrame:
    """Return each ``mart``, subject and ``day`` where candidate and published data may differ.

    If the last publish came from this candidate, return the days it withheld plus the days changed
    since. Otherwise, diff the marts in full.
    """
    last_publish = published.notes.get("published_from", {})
    is_incremental = (last_publish.get("root"), last_publish.get("as")) == (
        candidate.root,
        published.version,
    )
    previous_snapshot = (
        candidate.reopen(at=last_publish["version"]) if is_incremental else None
    )

    def diff_mart(name: str) -> DataFrame:
        if name not in published:
            diff_df = candidate[name]
        elif previous_snapshot:
            days = candidate.changed_days(name, previous_snapshot)
            partition_dfs = (
                warehouse.read_days(name, days) for warehouse in (candidate, published)
            )
            diff_df = symmetric_difference(*partition_dfs)
        else:
            diff_df = symmetric_difference(candidate[name], published[name])
        day = col(DATED_MARTS[name]).alias("day")
        return diff_df.select(lit(name).alias("mart"), "subject_id", day)

    diff_dfs = run_in_parallel(
        published.spark, [partial(diff_mart, name) for name in DATED_MARTS]
    )
    return union_all(
        [*diff_dfs, *([published[WITHHELD_DAYS]] if is_incremental else [])]
    ).distinct()


def publish_subjects(
    candidate: Warehouse, published: Warehouse, subjects_df: DataFrame
) -> None:
    """Publish the given subjects' committed candidate rows to all ten marts in a single commit.

    Other subjects keep their existing rows. Only changed date partitions are written.
    """
    approved_keys = BroadcastKeySet(subjects_df.select("subject_id"))
    unpublished_df = materialize(_get_unpublished_days(candidate, published))
    pending_partitions = (
        approved_keys.inside(unpublished_df).select("mart", "day").distinct().collect()
    )

    def publish_mart(name: str) -> None:
        date_column = MARTS[name].date_column
        days = [day for mart, day in pending_partitions if mart == name]

        def read_mart(warehouse: Warehouse) -> DataFrame:
            return warehouse.read_days(name, days) if date_column else warehouse[name]

        output_df = approved_keys.inside(read_mart(candidate))
        if name in published:
            output_df = output_df.unionByName(
                approved_keys.outside(read_mart(published))
            )
        if not date_column or name not in published:
            published.write(name, output_df, date_column)
        elif days:
            published.replace_dates(name, output_df, date_column, days)

    write_withheld_days = partial(
        published.write, WITHHELD_DAYS, approved_keys.outside(unpublished_df)
    )
    run_in_parallel(
        published.spark,
        [write_withheld_days, *(partial(publish_mart, name) for name in MARTS)],
    )
    lineage = {
        "root": candidate.root,
        "version": candidate.version,
        "as": published.version + 1,
    }
    published.notes["published_from"] = lineage
    published.commit()


def audit_and_publish(
    candidate: Warehouse,
    published: Warehouse,
    subjects_df: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """Publish the candidate for subjects who pass its audits and return all audit results."""
    results_df = audit_candidate(candidate, subjects_df, start, end)
    publish_subjects(candidate, published, results_df.filter("published"))
    return results_df


def deploy_change(
    warehouse: Warehouse, model: str, source: Tables, settings: Settings
) -> list[str]:
    """Rebuild a changed model's mart and its downstream marts, and replace them in one commit.

    Returns the marts whose rows changed. If there are none, nothing is committed. Reopen the
    warehouse to read the new version.

    Raises:
        AuditFailure: If the rebuilt marts have violations that the stored ones do not.
    """
    if model not in MARTS and model not in VIEWS:
        raise ValueError(f"unknown model: {model}")
    names = with_dependants([model])
    stored = warehouse.reopen()
    staged = warehouse.reopen()
    write_marts(staged, source, settings, names)

    new_violations_df = find_mart_violations(staged, names).subtract(
        find_mart_violations(stored, names)
    )
    diff_dfs = [symmetric_difference(stored[name], staged[name]) for name in names]
    checks = [df.isEmpty for df in (new_violations_df, *diff_dfs)]
    audits_passed, *unchanged_flags = run_in_parallel(warehouse.spark, checks)
    if not audits_passed:
        raise AuditFailure(
            f"the change to {model} breaks audits, as in {new_violations_df.first()}"
        )
    changed_marts = [
        name for name, is_unchanged in zip(names, unchanged_flags) if not is_unchanged
    ]
    if changed_marts:
        staged.commit()
    return changed_marts
