"""Test queries end to end on small synthetic tables against hand-computed results."""

import pytest

from focuslake.queries import (
    app,
    assurance,
    audits,
    deliveries,
    device_data,
    entities,
    inputs,
    metrics,
    publications,
    streams,
)
from tests.builders import at, day, make_raw_rows, event, move_event, uuid, write_tables
from tests.support import values


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query over the given tables."""
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


@pytest.fixture
def warehouses(monkeypatch):
    """Capture the scratch warehouses that queries create."""
    created_warehouses = []
    create_warehouse = inputs.scratch_warehouse

    def capture_warehouse(*args):
        created_warehouses.append(create_warehouse(*args))
        return created_warehouses[-1]

    monkeypatch.setattr(inputs, "scratch_warehouse", capture_warehouse)
    return created_warehouses


def make_device_event(
    device_id, seq, event_type, occurred_at, quadrant, focused_secs=None
):
    return {
        "device_id": device_id,
        "seq": seq,
        "event_type": event_type,
        "quadrant": quadrant,
        "occurred_at": occurred_at,
        "local_date": occurred_at.date(),
        "payload": {"focused_secs": focused_secs},
    }


def make_device_task(device_id, quadrant, done=False, on=day(0)):
    return {"device_id": device_id, "quadrant": quadrant, "done": done, "plan_date": on}


def test_each_invalid_log_triggers_its_audit_code(answer, warehouses):
    def make_session(start=10, end=10.5, number=1, **end_fields):
        return [
            event("pomodoro_started", at(start), session=number),
            event("pomodoro_finished", at(end), session=number, **end_fields),
        ]

    edit_event = event("task_edited", at(9))
    first_session = make_session(10, 11)
    second_session = make_session(10.5, 12, number=2)
    events_by_code = {
        "schema": [edit_event | {"extra": 1}],
        "duplicate_event_id": [edit_event, edit_event],
        "out_of_order": [event("task_edited", at(10)), edit_event],
        "local_date_mismatch": [edit_event | {"local_date": str(day(1))}],
        "event_before_create": [event("task_edited", at(9), task=2)],
        "duplicate_create": [event("task_created", at(9))],
        "event_after_delete": [event("task_deleted", at(8.5)), edit_event],
        "event_after_complete": [event("task_completed", at(8.5)), edit_event],
        "quadrant_mismatch": [edit_event | {"quadrant": "schedule"}],
        "bad_move": [move_event(at(9), "delegate", "schedule")],
        "bad_carry": [event("task_carried_over", at(48))],
        "pomodoro_sequence": [event("pomodoro_paused", at(9))],
        "pomodoro_unfinished": make_session()[:1],
        "pomodoro_overlap": [
            first_session[0],
            second_session[0],
            first_session[1],
            second_session[1],
        ],
        "focus_on_closed_task": [event("task_completed", at(9)), *make_session()],
        "focus_wrong_day": make_session(34, 35),
        "focus_over_planned": make_session(focused_secs=1501),
        "focus_over_wall_clock": make_session(10, 10.25, focused_secs=902),
        None: make_session(10, 10.25, focused_secs=901),
    }
    raw_rows = [
        row
        for user_id, events in enumerate(events_by_code.values())
        for row in make_raw_rows(
            [event("task_created", at(8)), *events], day(user_id), user_id
        )
    ]
    expected = [(user_id, code) for user_id, code in enumerate(events_by_code) if code]
    counts_df = answer(audits.audit_event_log, raw_events=raw_rows)
    assert len(expected) == 18
    assert values(counts_df, "user_id", "code", "violations") == [
        (*row, 1) for row in expected
    ]

    violations_df = warehouses[0].table("audit_violations")
    assert values(violations_df, "user_id", "code") == expected
    assert values(
        violations_df.filter("code = 'event_after_delete'"), "event_id", "message"
    ) == [(edit_event["event_id"], f"the task was deleted before; task {uuid(1)}")]


def test_column_checks_store_failing_rows(answer, warehouses):
    raw_rows = make_raw_rows(
        [event("pomodoro_finished", at(9), task=None, quadrant=None)], user_id=7
    )
    answer(assurance.column_checks, raw_events=raw_rows)
    failures_df = warehouses[0].table("failed_column_checks")
    assert values(
        failures_df, "table_name", "column_name", "check_name", "user_id"
    ) == [("daily_focus_metrics", "day_quadrant_key", "not_null", 7)]
    assert '"focused_secs":600' in values(failures_df, "failing_row")[0]


def test_arrival_backlog(answer):
    late_event = event("pomodoro_finished", at(10))
    raw_rows = [
        *make_raw_rows([event("task_created", at(9))], day(0)),
        *make_raw_rows(["null"], day(1)),
        *make_raw_rows(
            [late_event, late_event, event("task_edited", at(30))], day(2), user_id=2
        ),
    ]
    result = answer(deliveries.arrival_horizon, raw_events=raw_rows)
    assert values(result, *result.columns) == [
        (day(0), 2, 1, 1, 600, 1),
        (day(1), 3, 1, 2, 600, 1),
        (day(2), 3, 3, 0, 0, 0),
    ]


def test_urgency_survival(answer):
    events = [
        *(event("task_created", at(0), task) for task in (1, 2, 3, 4)),
        move_event(at(23), "do", "schedule", task=1),
        event("task_completed", at(24), 2),
        move_event(at(50), "do", "eliminate", task=3),
    ]
    result = answer(metrics.urgency_survival, raw_events=make_raw_rows(events))
    assert values(
        result, "age_days", "at_risk", "downgraded", "censored", "survival"
    ) == [
        (0, 4, 1, 0, pytest.approx(0.75)),
        (1, 3, 0, 1, pytest.approx(0.75)),
        (2, 2, 1, 1, pytest.approx(0.375)),
    ]


def test_task_quadrant_history(answer):
    events = [
        event("task_created", at(8)),
        event("pomodoro_finished", at(9), focused_secs=100),
        event("pomodoro_finished", at(10), session=2, focused_secs=20),
        move_event(at(10), "do", "schedule"),
        event("task_edited", at(11), quadrant="schedule"),
        move_event(at(12), "schedule", "delegate"),
    ]
    result = answer(entities.task_quadrant_history, raw_events=make_raw_rows(events))
    assert values(result, *result.columns[2:]) == [
        (1, "do", at(8), at(10), None, 1, 100),
        (2, "schedule", at(10), at(12), "down", 1, 20),
        (3, "delegate", at(12), None, "up", 0, 0),
    ]


def test_legacy_copy_lineage(answer):
    copies = [
        ("call", make_device_task(1, "do")),
        ("call", make_device_task(1, "do", on=day(1))),
        ("call", make_device_task(1, "schedule", done=True, on=day(3))),
        ("call", make_device_task(1, "schedule", on=day(4))),
        ("Call", make_device_task(1, "schedule", on=day(5))),
    ]
    rows = [
        row | {"text": text, "list_pos": position}
        for position, (text, row) in enumerate(copies)
    ]
    result = answer(device_data.legacy_copy_lineage, legacy_tasks=rows)
    assert values(result, *result.columns[1:]) == [
        (0, None, 0, 0, 4, False),
        (1, 0, 0, 1, 4, False),
        (2, 1, 0, 2, 4, True),
        (3, 1, 0, 2, 4, True),
        (4, None, 4, 0, 1, False),
    ]


def test_schedule_nudge(answer):
    time_fields = {"timezone": "Asia/Tokyo", "captured_at": at(60)}
    result = answer(
        app.schedule_nudge,
        devices=[time_fields | {"device_id": n} for n in range(4)],
        device_tasks=[
            make_device_task(n, "schedule", done=n == 3, on=day(2)) for n in range(4)
        ],
        device_events=[
            make_device_event(0, 1, "pomodoro_finished", at(59), "do"),
            make_device_event(1, 1, "pomodoro_finished", at(24), "schedule"),
            make_device_event(2, 1, "task_completed", at(24, seconds=-1), "schedule"),
        ],
    )
    assert values(result, "device_id", "nudge", "last_weekday", "last_time") == [
        (0, "never", None, None),
        (1, "none", "Tuesday", "9:00am"),
        (2, "stale", "Tuesday", "8:59am"),
    ]


def test_day_headlines_and_focus_shares(answer):
    tables = {
        "device_tasks": [
            make_device_task(1, "do", done=True),
            make_device_task(1, "do"),
            make_device_task(1, "do", on=day(1)),
        ],
        "device_events": [
            make_device_event(1, 1, "pomodoro_finished", at(9), "do", 3600),
            make_device_event(1, 2, "pomodoro_abandoned", at(10), "delegate", 900),
        ],
    }
    assert values(answer(app.day_headlines, **tables), "day_label", "headline") == [
        ("Mon · Jan 05", "1 of 2 done; 1h 15m focused, 80% on Do first"),
        ("Tue · Jan 06", "0 of 1 done; no focus time"),
    ]
    shares_df = answer(app.patterns_focus_share, **tables)
    assert values(shares_df, "quadrant", "subtitle", "focus_label", "focus_share") == [
        ("delegate", "Urgent", "15m", 0.2),
        ("do", "Urgent · Important", "1h", 0.8),
        ("eliminate", "Neither", "0m", 0),
        ("schedule", "Important", "0m", 0),
    ]


def test_downgrade_alerts_are_independent_of_arrival_order(answer):
    in_window = move_event(at(72), "do", "schedule")
    past_window = move_event(at(72, seconds=1), "do", "eliminate")
    out_of_order = move_event(at(3), "delegate", "eliminate", task=2)
    raw_rows = [
        *make_raw_rows([event("task_created", at(0)), out_of_order], day(0)),
        *make_raw_rows([event("task_created", at(1.5), 2, "delegate")], day(1)),
        *make_raw_rows([in_window, past_window, out_of_order], day(3)),
    ]
    alerts_df = answer(streams.stream_downgrade_alerts, raw_events=raw_rows)
    assert values(alerts_df, "lag_hours", "moved_event_id", "to_quadrant") == [
        (1.5, out_of_order["event_id"], "eliminate"),
        (72, in_window["event_id"], "schedule"),
    ]


def test_dashboard_metrics_are_traced_to_source_lines(answer):
    create_event = event("task_created", at(8))
    events = [
        create_event,
        create_event,
        event("pomodoro_abandoned", at(9), focused_secs=100),
        event("pomodoro_finished", at(9.5), focused_secs=700),
        event("task_edited", at(30)),
        move_event(at(90), "do", "schedule"),
    ]
    lineage_df = answer(
        publications.trace_dashboard_numbers, raw_events=make_raw_rows(events)
    )
    assert values(lineage_df, "metric", "line_no", "amount") == [
        ("downgraded", 6, 1),
        ("focused_secs", 4, 700),
        ("task_days", 1, 1),
        ("urgent_tasks", 1, 1),
        ("urgent_tasks_open_next_morning", 5, 1),
    ]


def test_restored_text_fields_accept_only_scalars(answer):
    # Synthetic backup with values of the wrong JSON types.
    task_json = '{"id": 7, "text": "[x]", "quadrant": ["do"], "subtasks": [{"id": {}, "text": true}]}'
    content = f'{{"app": "task-planner", "events": [], "tasks": [{task_json}]}}'
    upload = {"backup_id": 1, "device_id": 1, "uploaded_at": at(), "content": content}
    restored_df = answer(device_data.restore_backups, backup_files=[upload])
    assert values(restored_df, "task_id", "text", "quadrant", "subtasks") == [
        ("7", "[x]", None, [{"id": None, "text": "true", "done": None}])
    ]
