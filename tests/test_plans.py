"""Tests that jobs on stored marts match a full rebuild, are idempotent and survive interruption."""

from dataclasses import replace
from itertools import chain

import pytest
from pyspark.sql.functions import col

from pacemill.functions.dates import date_range
from pacemill.ingest.queries import ingest_pull
from pacemill.marts.catalog import DAILY_MARTS, MARTS
from pacemill.plans import queries
from pacemill.plans.build import (
    AUDIT_RESULTS,
    AUDIT_VIOLATIONS,
    build_marts,
    write_marts,
)
from pacemill.plans.daily import Folders, run_daily_pipeline
from pacemill.plans.publish import audit_and_publish, deploy_change
from pacemill.plans.refresh import refresh_changed, refresh_range
from pacemill.quality.audits import AuditFailure
from pacemill.quality.history import SCAN_HISTORY
from pacemill.reports.pages import PAGES
from pacemill.settings import DEFAULT_SETTINGS
from pacemill.sources.inputs import Inputs, ArrivalWindowView
from tests.comparing import assert_rows, assert_same_tables, rows_of
from tests.made_up import (
    LATE_ARRIVAL,
    day,
    tokyo_noon,
    raw,
    make_ingest_run,
    session,
    step,
    subjects,
    zone,
)

STRENGTH_TYPE = "STRENGTH_TRAINING"


def stored(inputs: Inputs, source=None, mart_names=tuple(MARTS)):
    warehouse = inputs.warehouse()
    write_marts(warehouse, source or inputs, DEFAULT_SETTINGS, mart_names)
    warehouse.commit()
    return warehouse


def exclude_late_arrivals(inputs: Inputs) -> ArrivalWindowView:
    return ArrivalWindowView(inputs, before=LATE_ARRIVAL)


def moved(subject: int, old_date: str, new_date: str) -> list[tuple]:
    """Return raw rows for a session and a late-arriving update that changes its date."""
    return [
        raw(session(tokyo_noon(old_date), STRENGTH_TYPE, name="moved"), subject),
        raw(
            session(
                tokyo_noon(new_date),
                STRENGTH_TYPE,
                name="moved",
                edited=tokyo_noon("11-04"),
            ),
            subject,
            LATE_ARRIVAL,
        ),
    ]


@pytest.fixture
def late_changes(given) -> Inputs:
    """Late-arriving rows affect each subject's dates differently. Subject 8 is unaffected."""
    summer_dates = date_range(day("06-01"), day("07-20"))
    baseline_rows = [
        raw(zone(tokyo_noon(date), date.day), subject)
        for subject in range(1, 7)
        for date in summer_dates
    ]
    return given(
        "month",
        subjects=subjects(*range(1, 10)),
        raw_zone_minutes=[
            *baseline_rows,
            raw(zone(tokyo_noon("06-20"), 500, "VIGOROUS"), 1, LATE_ARRIVAL),
            raw(zone(tokyo_noon("04-03")), 8),
        ],
        raw_steps=[
            raw(step(tokyo_noon(date)), subject, LATE_ARRIVAL)
            for subject, date in [(2, "05-10"), (3, "10-30"), (9, "10-30")]
        ],
        raw_exercise=[
            *moved(4, "09-15", "07-01"),
            *moved(5, "05-02", "07-01"),
            *moved(6, "10-26", "10-28"),
            *moved(7, "10-26", "03-01"),
        ],
    )


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(late_changes):
    warehouse = stored(late_changes, exclude_late_arrivals(late_changes))
    rebuilt = stored(late_changes)
    april_paths = {
        path
        for path in chain(*warehouse.paths().values())
        if "date_month=2026-04" in path
    }
    for _ in range(2):
        refresh_changed(
            warehouse,
            late_changes,
            ArrivalWindowView(late_changes, since=LATE_ARRIVAL),
            DEFAULT_SETTINGS,
        )
        assert_same_tables(warehouse, rebuilt, MARTS)
    assert april_paths and april_paths < set(chain(*warehouse.paths().values()))


def test_range_refresh_deletes_stale_rows_and_preserves_other_dates(
    late_changes, stop_at_commit
):
    warehouse = stored(late_changes, exclude_late_arrivals(late_changes), DAILY_MARTS)
    refresh_args = (late_changes, day("10-25"), day("11-30"), DEFAULT_SETTINGS)
    with pytest.raises(stop_at_commit(1)):
        refresh_range(warehouse.reopen(), *refresh_args)
    assert warehouse.reopen().paths() == warehouse.paths()

    for _ in range(2):
        refresh_range(warehouse.reopen(), *refresh_args)
        assert_rows(
            warehouse.reopen()["strength_daily"].select("subject_id", "activity_date"),
            [(4, day("09-15")), (5, day("05-02")), (6, day("10-28"))],
        )


def test_build_records_audit_failures_and_overwrites_marts(given, warehouse):
    build_marts(
        warehouse, given(raw_steps=[raw(step(tokyo_noon("04-09")))]), DEFAULT_SETTINGS
    )
    build_marts(
        warehouse,
        given(raw_steps=[raw(step(tokyo_noon("04-10"), "n/a"))]),
        DEFAULT_SETTINGS,
    )

    reopened = warehouse.reopen()
    assert_rows(reopened["steps_daily"], [(1, day("04-10"), None)])
    assert reopened[AUDIT_RESULTS].count() == 15
    assert_rows(
        reopened[AUDIT_RESULTS].filter("NOT passed"),
        [("steps_daily", "not_null", 1, False)],
    )


def test_publishes_only_subjects_that_pass_audits(given, stop_at_commit):
    inputs = given(
        subjects=subjects(1, 2, 3, 4),
        raw_steps=[
            *[raw(step(tokyo_noon("10-01"), 1), subject) for subject in (1, 2, 3, 4)],
            *[
                raw(step(tokyo_noon("11-02"), 2), subject, LATE_ARRIVAL)
                for subject in (1, 2, 4)
            ],
            raw(step(tokyo_noon("10-02"), 2), 3, LATE_ARRIVAL),
        ],
        raw_zone_minutes=[raw(zone(tokyo_noon("11-02"), None), 2, LATE_ARRIVAL)],
    )
    published = stored(inputs, exclude_late_arrivals(inputs))
    candidate = stored(inputs)
    duplicate_df = candidate["steps_daily"].filter("subject_id = 4 AND steps = 2")
    candidate.append("steps_daily", duplicate_df)
    publish_args = (inputs["subjects"], day("10-31"), day("11-06"))

    with pytest.raises(stop_at_commit(2)):
        audit_and_publish(candidate, published.reopen(), *publish_args)
    assert published.reopen().paths() == published.paths()

    assert_rows(
        audit_and_publish(candidate, published.reopen(), *publish_args),
        [
            (1, 0, 0, False, True),
            (2, 1, 0, False, False),
            (3, 0, 0, True, False),
            (4, 0, 1, False, False),
        ],
    )
    assert_rows(
        candidate.reopen()[AUDIT_VIOLATIONS].select("subject_id", "audit"),
        [(2, "not_null"), (3, "has_rows"), (4, "unique")],
    )
    is_updated = col("subject_id") == 1
    expected = {
        n: candidate[n].filter(is_updated).union(published[n].filter(~is_updated))
        for n in MARTS
    }
    assert_same_tables(published.reopen(), expected, MARTS)


@pytest.fixture
def lifters(given) -> Inputs:
    """Weekly strength sessions: subject 1 has 3, 2 and 2, subject 2 has one, subject 3 has none."""
    dates = ["04-05"] * 3 + ["04-12"] * 2 + ["04-19"] * 2
    rows = [raw(session(tokyo_noon(date), STRENGTH_TYPE)) for date in dates] + [
        raw(session(tokyo_noon("04-05"), STRENGTH_TYPE), 2)
    ]
    return given(subjects=subjects(1, 2, 3), raw_exercise=rows)


def test_lower_strength_target_lengthens_streaks(spark, lifters):
    assert_rows(
        queries.deploy_model_change(spark, lifters.folder),
        [(1, 2, 0, 1, 3, 3), (2, 0, 0, 0, 0, 0), (3, 0, 0, 0, 0, 0)],
    )


def test_deployment_rebuilds_only_affected_marts_and_is_idempotent(
    lifters, stop_at_commit
):
    before = stored(lifters)
    deploy_args = (
        before,
        "strength_weekly",
        lifters,
        replace(DEFAULT_SETTINGS, strength_target=2),
    )
    with pytest.raises(stop_at_commit(1)):
        deploy_change(*deploy_args)
    assert before.reopen().paths() == before.paths()

    rebuilt_marts = deploy_change(*deploy_args)
    after = before.reopen()
    assert rebuilt_marts == ["strength_weekly", "strength_streak"]
    assert [
        name for name in MARTS if after.paths()[name] != before.paths()[name]
    ] == rebuilt_marts
    assert (
        deploy_change(*deploy_args) == [] and before.reopen().version == after.version
    )


def test_deployment_does_not_commit_on_audit_failure(lifters, monkeypatch):
    before = stored(lifters)
    mart = MARTS["strength_weekly"]

    def define_with_duplicates(*args):
        return mart.define(*args).union(mart.define(*args))

    monkeypatch.setitem(
        MARTS, "strength_weekly", replace(mart, define=define_with_duplicates)
    )
    with pytest.raises(AuditFailure, match="unique"):
        deploy_change(before, "strength_weekly", lifters, DEFAULT_SETTINGS)
    assert before.reopen().version == before.version


def test_daily_pipeline_isolates_failures_per_subject(given, tmp_path):
    inputs = given(
        subjects=subjects(1, 2, 3, 4),
        raw_steps=[
            raw(step(tokyo_noon("11-06"), 200_000), subject) for subject in (1, 2, 4)
        ],
        raw_exercise=[raw(session(tokyo_noon("10-01"), None), 4)],
        ingest_runs=[make_ingest_run(1, subject=2)],
    )
    folders = Folders.under(str(tmp_path))
    null_metrics = [None] * 5
    assert_rows(
        run_daily_pipeline(inputs, folders, DEFAULT_SETTINGS),
        [
            (1, "published", 200_000, 0, None, 0, 75.0),
            (2, "ingest_failed", *null_metrics),
            (3, "stale", *null_metrics),
            (4, "blocked", *null_metrics),
        ],
    )
    report = inputs.warehouse(folders.report)
    exported_subjects = {
        row for name in [*MARTS, *PAGES] for row in rows_of(report[name], "subject_id")
    }
    assert exported_subjects == {(1,)}
