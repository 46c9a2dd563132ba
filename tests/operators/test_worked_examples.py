"""Tests on small synthetic event logs with hand-calculated expected results."""

import pytest

from focuslake.operators import (
    answer_key,
    checks,
    fates,
    focus,
    sessions,
    staging,
    strict,
    urgency,
)
from focuslake.operators.tasks import rebuild_tasks, task_days
from focuslake.operators.validation import validate
from focuslake.sources.scratch import materialize
from tests.builders import at, make_raw_rows, event, move_event, table, uuid
from tests.support import get_single_row, values


def stage_events(spark, events):
    return materialize(
        staging.stage(validate(table(spark, "raw_events", make_raw_rows(events))))
    )


def compute_answer_key_rates(spark, events):
    checked_df = strict.check_schema(table(spark, "raw_events", make_raw_rows(events)))
    metrics_df = answer_key.headline_metrics(
        materialize(strict.stage_strict(checked_df))
    )
    return get_single_row(answer_key.with_metric_rates(metrics_df))


def test_focus_share_relative_to_task_list_share(spark):
    events = [
        event("task_created", at(8), 1, "do"),
        *(event("task_created", at(8), task, "schedule") for task in (2, 3, 4)),
        event("pomodoro_finished", at(9), 1, "do", session=1, focused_secs=1500),
        event("pomodoro_finished", at(10), 1, "do", session=2, focused_secs=1200),
        event("pomodoro_abandoned", at(35), 2, "schedule", session=3, focused_secs=900),
        event("pomodoro_finished", at(36), None, None, session=4, focused_secs=77),
        event("pomodoro_started", at(37), 2, "schedule", session=5),
    ]
    staged_df = stage_events(spark, events)
    daily_df = focus.aggregate_daily_focus(sessions.summarize_sessions(staged_df))
    mart_df = focus.focus_by_quadrant(
        focus.active_users(staged_df), daily_df, task_days(staged_df)
    )
    assert values(
        mart_df, "sort_order", "focused_secs", "focus_share", "focus_vs_list"
    ) == [
        (1, 2700, 0.75, 3.0),
        (2, 900, 0.25, 0.333),
        (3, 0, 0.0, None),
        (4, 0, 0.0, None),
    ]
    metrics = compute_answer_key_rates(spark, events)
    assert (metrics["h1_total_focused_secs"], metrics["do_vs_schedule"]) == (3600, 3.0)
    assert (metrics["abandon_rate"], metrics["downgrade_rate"]) == (0.3333, 0.0)


def test_downgrade_summary_matches_answer_key(spark):
    events = [
        *(event("task_created", at(8), task, "do") for task in (1, 2, 3, 4, 5)),
        move_event(at(9), "do", "eliminate", task=1),
        move_event(at(80), "do", "schedule", task=2),
        move_event(at(80, microseconds=1), "do", "schedule", task=3),
        move_event(at(30), "do", "delegate", task=4),
        move_event(at(32), "delegate", "schedule", task=4),
        event("task_completed", at(9), 5),
        event("task_created", at(8), 6, "schedule"),
        move_event(at(50), "do", "schedule", task=7),
    ]
    staged_df = stage_events(spark, events)
    urgent_df = materialize(urgency.urgent_tasks(rebuild_tasks(staged_df)))
    summary = get_single_row(
        urgency.downgrade_summary(focus.active_users(staged_df), urgent_df)
    )
    expected = {
        "urgent_tasks": 5,
        "downgraded": 4,
        "downgraded_within_72h": 3,
        "urgent_tasks_open_next_morning": 3,
        "median_days_to_downgrade": 2.0,
    }
    assert expected.items() <= summary.items()
    assert summary["downgrade_rate_among_open_next_morning"] == 1.3333
    metrics = compute_answer_key_rates(spark, events)
    assert {name: metrics[f"h2_{name}"] for name in expected} == expected


def test_pauses_pair_with_resumes_in_order_despite_missing_events(spark):
    minutes_by_action = {"paused": (5, 10, 20), "resumed": (2, 11)}
    events = [
        event(f"pomodoro_{action}", at(minutes=minute))
        for action, minutes in minutes_by_action.items()
        for minute in minutes
    ]
    session = get_single_row(sessions.rebuild_sessions(stage_events(spark, events)))
    assert (session["pauses"], session["paused_secs"]) == (3, -120.0)
    assert (session["outcome"], session["is_complete"]) == ("unfinished", False)


def test_outcome_probabilities_with_transient_and_closed_cycles(spark):
    events = [
        event("task_completed", at(), quadrant="do"),
        move_event(at(), "do", "schedule"),
        move_event(at(), "schedule", "do"),
        move_event(at(), "schedule", "delegate"),
        move_event(at(), "delegate", "eliminate"),
        move_event(at(), "eliminate", "delegate"),
    ]
    result_df = fates.compute_outcome_probabilities(stage_events(spark, events))
    assert values(result_df, "quadrant", "p_done", "p_deleted") == [
        ("delegate", 0, 0),
        ("do", pytest.approx(2 / 3), 0),
        ("eliminate", 0, 0),
        ("schedule", pytest.approx(1 / 3), 0),
    ]


def test_each_column_check_type_reports_failures(spark):
    rows = [(1, uuid(1), "do"), (1, uuid(1), "Do"), (2, uuid(1), None), (2, None, "do")]
    writes = [dict(zip(("user_id", "id", "quadrant"), row)) for row in rows]
    tables = {
        "writes": table(spark, "task_writes", writes),
        "tasks": table(spark, "cloud_tasks", [{"user_id": 1, "id": uuid(1)}]),
    }
    column_checks = [
        *checks.primary_key_checks("writes", "id"),
        checks.accepted_values("writes", "quadrant", ["do"]),
        checks.relationship("writes", "id", "tasks", "id", per_user=True),
        checks.not_null("tasks", "id"),
    ]
    failures_df = checks.find_column_failures(tables, column_checks)
    assert values(
        checks.count_failing_values(failures_df), "check_name", "value", "row_count"
    ) == [
        ("accepted_values", "Do", 1),
        ("not_null", None, 1),
        ("relationships", uuid(1), 1),
        ("unique", uuid(1), 2),
    ]
    results = values(
        checks.summarize_column_checks(failures_df, column_checks), "status", "failures"
    )
    assert results == [("error", 1)] * 4 + [("pass", 0)]
