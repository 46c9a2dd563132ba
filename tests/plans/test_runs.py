import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from focuslake.operators.validation import validate
from focuslake.plans import models, runs
from focuslake.plans.exports import MART_SORT_KEYS, Export
from focuslake.plans.load import import_raw_events, load_deliveries
from focuslake.sources.tables import read_table
from focuslake.sources.warehouse import Snapshot, WarehouseError
from tests.brute_force import group_by
from tests.builders import at, day, event, to_jsonl, uuid
from tests.support import (
    Stopped,
    assert_same_rows,
    get_current_version_dir,
    read_json_lines,
    to_records,
    count_written_rows,
    stop,
    values,
)


def make_workday_events(offset: int) -> list[dict]:
    """Build one day of consistent synthetic events: a new task and a finished session on it."""
    number, hour = offset + 1, 24 * offset + 9
    return [
        event("task_created", at(hour), number),
        event("pomodoro_started", at(hour + 1), number, session=number),
        event("pomodoro_finished", at(hour + 2), number, session=number),
    ]


def failed_checks(report):
    return {
        check.name: check.status
        for check in report.lines
        if check.status in ("warn", "error")
    }


def test_daily_runs_end_to_end_across_week_boundary(
    warehouse, landing, deliver, output, monkeypatch
):
    def run(offset):
        return runs.run_day(warehouse, landing, day(offset), str(output))

    def count_exported_days():
        manifest = json.loads(
            (get_current_version_dir(output / "marts") / "manifest.json").read_text()
        )
        assert list(manifest["exports"]) == list(MART_SORT_KEYS)
        return manifest["exports"]["daily_focus_metrics"]["row_count"]

    # Saturday's session end event arrives late, which only triggers a warning.
    *saturday_events, late_end_event = make_workday_events(5)
    deliver(day(5), to_jsonl(saturday_events))
    result = run(5)
    assert failed_checks(result.report) == {"sessions_have_start_and_end": "warn"}
    assert result.published and count_exported_days() == 0
    assert not (output / "reviews").exists()
    saturday_partition = warehouse.snapshot().day_folders("validate_events")[day(5)]

    # Sunday's run is interrupted after its commit and then retried.
    deliver(
        day(6), to_jsonl([*make_workday_events(6), late_end_event, saturday_events[0]])
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(runs, "export_marts", stop)
        run(6)
    assert failed_checks(run(6).report) == {}
    tables = warehouse.snapshot()
    assert tables["stage_events"].count() == 6
    assert tables.day_folders("validate_events")[day(5)] == saturday_partition
    assert count_exported_days() == 2
    assert values(
        read_json_lines(get_current_version_dir(output / "marts") / "dashboard"),
        "sessions",
    ) == [2]
    (review,) = read_json_lines(get_current_version_dir(output / "reviews/2026-W02"))
    assert "| Do first | 0.3 h | 100% | 100% |" in review["markdown"]

    # Monday's data violates a business rule, so the tables are updated but the export is not.
    backward_carry = event("task_carried_over", at(24 * 7), 6, to_date=str(day(0)))
    deliver(day(7), to_jsonl([*make_workday_events(7), backward_carry]))
    result = run(7)
    assert failed_checks(result.report) == {"carries_move_forward": "error"}
    assert not result.published and count_exported_days() == 2
    assert values(warehouse.table("failed_business_rules"), "subject_id") == [
        backward_carry["event_id"]
    ]
    assert warehouse.snapshot().marks["last run"] == "failed"
    exported_users = Export.latest(warehouse.spark, str(output)).users()
    assert values(exported_users, "user_id", "data_through") == [(0, day(6))]

    deliver(day(8), "{")
    assert run(8).refusal.line_in_file == 1


def test_daily_runs_write_incrementally_and_match_full_rebuild(
    spark, warehouse, messy_dir, landing, deliver, output
):
    raw = read_table(spark, messy_dir, "raw_events")
    days = sorted(set(values(raw, "arrived_on")))
    is_incremental = F.col("arrived_on") >= days[len(days) // 2]
    import_raw_events(warehouse, raw.filter(~is_incremental))
    runs.rebuild(warehouse)
    before = warehouse.snapshot()
    batches = group_by(to_records(raw.filter(is_incremental)), "arrived_on", "user_id")
    for (arrived_on, user_id), rows in batches.items():
        events = [
            json.loads(row["body"]) for row in rows if row["body"].startswith('{"')
        ]
        deliver(arrived_on, to_jsonl(events), f"user_id={user_id}/events.jsonl")
    retried_event = event("task_created", at())
    deliver(
        days[-1], to_jsonl([retried_event | {"source": "?"}]), "user_id=99/events.jsonl"
    )
    runs.backfill(warehouse, landing, last_day=days[-2])
    runs.run_day(warehouse, landing, days[-1], str(output))

    rows_written = count_written_rows(output.parent / "warehouse")
    next_day = days[-1] + timedelta(1)
    deliver(next_day, to_jsonl([retried_event]), "user_id=99/events.jsonl")
    report = runs.run_day(warehouse, landing, next_day, str(output)).report
    assert count_written_rows(output.parent / "warehouse") - rows_written < 60
    after = warehouse.snapshot()
    rewritten = [
        name
        for name in before
        if not set(before.folders(name)) <= set(after.folders(name))
    ]
    assert rewritten == ["data_quality_summary"]

    assert runs.rebuild(warehouse) == report
    for name in before:
        versions = (after[name], warehouse.table(name))
        assert_same_rows(*(df.drop("added_by_run") for df in versions))


def test_rerun_recomputes_day_only_if_input_changed(
    warehouse, landing, deliver, output
):
    def run():
        return runs.run_day(warehouse, landing, day(0), str(output)).report

    backward_carry = event("task_carried_over", at(12), 1, to_date=str(day(-1)))
    events = make_workday_events(0)
    deliver(day(0), to_jsonl([*events, backward_carry]))
    report, before = run(), warehouse.snapshot()
    rows_written = count_written_rows(output.parent / "warehouse")

    assert run() == report
    assert warehouse.snapshot().folders("raw_events") == before.folders("raw_events")
    summary_rows = before["data_quality_summary"].count()
    assert (
        count_written_rows(output.parent / "warehouse") - rows_written == summary_rows
    )

    deliver(day(0), to_jsonl([*events, backward_carry | {"source": "?"}]))
    run()
    assert values(warehouse.table("quarantine_events"), "event_id") == [
        backward_carry["event_id"]
    ]


def test_daily_run_validates_only_new_rows(
    warehouse, landing, deliver, output, monkeypatch
):
    deliver(day(0), to_jsonl(make_workday_events(0)))
    runs.rebuild(warehouse, landing)
    validated_days = []

    def validate_spy(raw):
        validated_days.extend(values(raw, "arrived_on"))
        return validate(raw)

    for module in (runs, models):
        monkeypatch.setattr(module, "validate", validate_spy)
    deliver(day(1), to_jsonl(make_workday_events(1)))
    assert runs.run_day(warehouse, landing, day(1), str(output)).published
    assert (
        validated_days == [day(1)] * 3 and warehouse.table("stage_events").count() == 6
    )


def test_failed_check_blocks_publishing_only_for_affected_user(
    spark, warehouse, landing, deliver, output
):
    def run(offset, *failing_users):
        for user_id in (1, 2, 3):
            backward_carry = event(
                "task_carried_over", at(24 * offset), 6, to_date=str(day(0))
            )
            events = make_workday_events(offset) + [backward_carry] * (
                user_id in failing_users
            )
            deliver(day(offset), to_jsonl(events), f"user_id={user_id}/events.jsonl")
        runs.run_day(warehouse, landing, day(offset), str(output), per_user=True)

    run(5, 3)
    run(6, 2)
    export = Export.latest(spark, str(output))
    published = values(export.users(), "user_id", "data_through")
    assert published == [(1, day(6)), (2, day(5))]
    assert values(export.dashboard(), "user_id", "sessions") == [(1, 2), (2, 1)]
    assert values(export.read("dim_tasks"), "user_id") == [1, 1, 2]
    assert values(
        read_json_lines(get_current_version_dir(output / "reviews/2026-W02")), "user_id"
    ) == [1]


def test_concurrent_daily_run_is_rejected(warehouse, landing, output):
    with warehouse.exclusive_run(), pytest.raises(WarehouseError, match="holds"):
        runs.run_day(warehouse, landing, day(0), str(output))


def test_backfill_resumes_and_defers_old_days_to_rebuild(
    warehouse, landing, deliver, monkeypatch
):
    def make_created_event(task):
        return event("task_created", at(), task, event_id=uuid(task))

    deliver(day(10), to_jsonl([make_created_event(1)]))
    runs.backfill(warehouse, landing)
    for offset, tasks in {6: [2], 7: [3], 11: [1, 4], 20: [4, 5], 30: [6]}.items():
        deliver(day(offset), to_jsonl(list(map(make_created_event, tasks))))

    windows = []
    original_read_days = Snapshot.read_days

    def read_days_or_fail(tables, name, days):
        windows.append(sorted(days))
        return stop() if day(20) in days else original_read_days(tables, name, days)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Snapshot, "read_days", read_days_or_fail)
        runs.backfill(warehouse, landing, day(0), day(20), days_per_commit=1)
    assert windows[-1] == [day(10), day(11), day(20)]

    result = runs.backfill(warehouse, landing, day(0), day(20))
    assert result == runs.BackfillResult(
        rows_by_day={day(6): 1, day(7): 1, day(10): 1, day(11): 2, day(20): 2},
        too_old={day(6): 1},
    )
    assert values(warehouse.table("too_old_rows"), "arrived_on", "event_id") == [
        (day(6), uuid(2))
    ]
    assert values(warehouse.table("stage_events"), "event_id", "added_by_run") == [
        (uuid(1), day(10)),
        (uuid(3), day(7)),
        (uuid(4), day(11)),
        (uuid(5), day(20)),
    ]

    report = runs.rebuild(warehouse, with_reconciliation=False)
    assert values(warehouse.table("stage_events"), "event_id") == list(
        map(uuid, range(1, 6))
    )
    assert warehouse.table("too_old_rows").isEmpty()
    assert report.passed and not any(
        check.name.startswith("reconcile") for check in report.lines
    )


def test_repairs_drift_after_old_day_is_redelivered(warehouse, landing, deliver):
    removed, added, newer = (event("task_created", at(), task) for task in (1, 2, 3))
    deliver(day(0), to_jsonl([removed]))
    deliver(day(9), to_jsonl([newer]))
    runs.backfill(warehouse, landing)
    deliver(day(0), to_jsonl([added]))
    load_deliveries(warehouse, landing, day(0))

    drift = values(runs.find_drift(warehouse, repair=True), "drift", "event_id")
    assert drift == [("missed", added["event_id"]), ("stale", removed["event_id"])]
    assert runs.find_drift(warehouse).isEmpty()


def test_backfill_fails_if_the_staging_schema_changed(warehouse, landing, deliver):
    deliver(day(0), to_jsonl(make_workday_events(0)))
    load_deliveries(warehouse, landing)
    with warehouse.transaction() as tables:
        tables.replace(
            "stage_events", tables["raw_events"].withColumnRenamed("body", "event_id")
        )
    with pytest.raises(WarehouseError, match="schema of stage_events"):
        runs.backfill(warehouse, landing)
