"""Tests that incremental jobs scan and rewrite only the partitions affected by a change."""

from pathlib import Path

from pacemill.functions.dates import date_range
from pacemill.ingest.raw_tables import seed_raw_tables
from pacemill.marts.catalog import DAILY_MARTS, MARTS, Models
from pacemill.plans.build import audit_and_commit, write_marts
from pacemill.plans.publish import publish_subjects
from pacemill.plans.refresh import refresh_changed, sync_marts
from pacemill.quality.freshness import check_freshness
from pacemill.settings import DEFAULT_SETTINGS
from pacemill.sources.inputs import RAW_TABLES, ArrivalWindowView
from pacemill.sources.retention import find_superseded_folders
from pacemill.sources.warehouse import Warehouse
from tests.comparing import assert_rows, assert_same_tables
from tests.made_up import (
    LATE_ARRIVAL,
    day,
    make_df,
    tokyo_noon,
    raw,
    session,
    step,
    subjects,
    zone,
)

DAILY_STEPS_SCHEMA = "subject_id bigint, activity_date date, steps bigint"


def test_late_data_does_not_rewrite_intervening_months(given, warehouse):
    initial_rows = [
        raw(zone(tokyo_noon(month_day)))
        for month_day in ("04-02", "05-20", "08-01", "11-01")
    ]
    late_rows = [
        raw(zone(tokyo_noon(month_day), 70), loaded_at=LATE_ARRIVAL)
        for month_day in ("04-20", "11-03")
    ]
    inputs = given(raw_zone_minutes=initial_rows + late_rows)
    mart_names = (*MARTS["acwr_daily"].inputs, "acwr_daily")
    write_marts(
        warehouse,
        ArrivalWindowView(inputs, before=LATE_ARRIVAL),
        DEFAULT_SETTINGS,
        mart_names,
    )
    warehouse.commit()

    refresh_changed(
        warehouse,
        inputs,
        ArrivalWindowView(inputs, since=LATE_ARRIVAL),
        DEFAULT_SETTINGS,
        mart_names,
    )
    rewritten_dates = warehouse.changed_days("acwr_daily", warehouse.reopen())
    assert rewritten_dates == date_range(day("04-20"), day("05-17")) + [
        day("11-02"),
        day("11-03"),
    ]
    assert_same_tables(warehouse, Models(inputs, DEFAULT_SETTINGS), ["acwr_daily"])


def test_freshness_check_and_refresh_prune_raw_partitions(
    given, warehouse, monkeypatch
):
    misdated_point = step(tokyo_noon("11-06"), 7)
    misdated_point["steps"]["interval"]["civilStartTime"]["date"]["month"] = 5
    inputs = given(
        subjects=subjects(1),
        raw_steps=[
            raw(step(tokyo_noon("06-01"))),
            raw(misdated_point),
            raw(misdated_point, loaded_at=LATE_ARRIVAL),
        ],
        raw_exercise=[
            raw(session(tokyo_noon("07-01"))),
            raw(session(tokyo_noon("08-01"), name="moved")),
            raw(
                session(tokyo_noon("11-06"), name="moved", edited=tokyo_noon("11-06")),
                loaded_at=LATE_ARRIVAL,
            ),
        ],
    )
    seed_raw_tables(
        warehouse, ArrivalWindowView(inputs, before=LATE_ARRIVAL), DEFAULT_SETTINGS
    )
    sync_marts(warehouse, DEFAULT_SETTINGS, names=DAILY_MARTS)
    seed_raw_tables(warehouse, inputs, DEFAULT_SETTINGS)

    scanned_partitions = set()
    original_scan = Warehouse._scan
    latest_snapshot = warehouse.reopen()

    def spy_scan(self, name, folders):
        scanned_partitions.update(
            (name, folder[-5:]) for folder in folders if name in RAW_TABLES
        )
        return original_scan(self, name, folders)

    monkeypatch.setattr(Warehouse, "_scan", spy_scan)
    assert (
        check_freshness(inputs["subjects"], latest_snapshot, DEFAULT_SETTINGS)
        .first()
        .step_rows
        == 2
    )
    sync_marts(latest_snapshot, DEFAULT_SETTINGS, names=DAILY_MARTS)
    assert scanned_partitions == {
        ("raw_steps", "05-06"),
        ("raw_exercise", "08-01"),
        ("raw_exercise", "11-06"),
    }
    assert_same_tables(
        latest_snapshot,
        Models(inputs, DEFAULT_SETTINGS),
        ["steps_daily", "exercise_daily"],
    )


def test_audit_and_publish_apply_changes_and_backfill_new_subjects(
    spark, given, warehouse
):
    step_counts = [
        ("04-01", 1, 5),
        ("05-01", 2, 6),
        ("06-01", 3, None),
        ("07-01", 3, None),
    ]
    rows = [
        raw(step(tokyo_noon(month_day), count), subject)
        for month_day, subject, count in step_counts
    ]
    inputs = given(subjects=subjects(1, 2, 3), raw_steps=rows)
    published = inputs.warehouse()
    write_marts(warehouse, inputs, DEFAULT_SETTINGS)
    audit_and_commit(warehouse)
    publish_subjects(warehouse, published, inputs["subjects"].filter("subject_id = 1"))

    corrected_df = make_df(
        spark, DAILY_STEPS_SCHEMA, [(3, day("07-01"), 8), (1, day("11-06"), 9)]
    )
    warehouse.replace_dates(
        "steps_daily", corrected_df, "activity_date", [day("07-01"), day("11-06")]
    )
    assert_rows(audit_and_commit(warehouse).select("period_start"), [(day("06-01"),)])
    previous_snapshot = published.reopen()
    publish_subjects(warehouse, published, inputs["subjects"].filter("subject_id < 3"))
    assert published.changed_days("steps_daily", previous_snapshot) == [
        day("05-01"),
        day("11-06"),
    ]
    assert_rows(published["steps_daily"].select("steps"), [(5,), (6,), (9,)])


def test_superseded_and_uncommitted_folders_are_listed_but_not_deleted(
    spark, warehouse
):
    df = make_df(
        spark,
        DAILY_STEPS_SCHEMA,
        [(1, day("04-01"), 1), (1, day("04-02"), 2), (1, None, 3)],
    )
    warehouse.write("dated", df, "activity_date")
    superseded_paths = [
        path for path in warehouse.paths()["dated"] if path.endswith("04-02")
    ]
    warehouse.replace_dates("dated", df, "activity_date", [day("04-02")])
    warehouse.commit()
    warehouse.write("abandoned", df)

    expected = []
    for folder in map(Path, superseded_paths + warehouse.paths()["abandoned"]):
        file_sizes = [path.stat().st_size for path in folder.glob("*.parquet")]
        relative_path = folder.relative_to(warehouse.root)
        expected.append(
            (
                relative_path.parts[0],
                str(relative_path),
                len(file_sizes),
                sum(file_sizes),
            )
        )
    assert_rows(
        find_superseded_folders(warehouse.reopen()).drop("written_at"), expected
    )
