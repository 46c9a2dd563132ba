"""Compare queries with sequential logic against row-by-row reference implementations."""

import re
from itertools import pairwise
from operator import itemgetter

import pytest

from focuslake.contract import FOCUS_EVENTS, SESSION_END_EVENTS, UUID_PATTERN
from focuslake.operators.timers import TIMER_KEY
from focuslake.queries import app, audits, device_data, entities, streams, syncing
from tests.brute_force import (
    ReferenceAuditor,
    CloudModel,
    DeviceModel,
    group_by,
    pick,
    replay_task,
    replay_timer,
    event_sort_key,
    get_local_date,
)
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    read_input_rows,
    to_records,
    values,
)


def group_events_by_task(dataset):
    events = sorted(
        to_records(run_sql_definition("stage_events", dataset)), key=event_sort_key
    )
    return group_by(events, "user_id", "task_id").items()


def test_current_task_state(spark, dataset):
    expected = [
        {"user_id": user_id, "task_id": task_id, **state}
        for (user_id, task_id), events in group_events_by_task(dataset)
        if (state := replay_task(events))
    ]
    assert_same_rows(entities.replay_task_state(spark, dataset), expected)


def test_task_list_as_of(spark, dataset):
    expected = []
    for (user_id, task_id), events in group_events_by_task(dataset):
        days = {
            event[name]
            for event in events
            for name in ("local_date", "task_date", "to_date")
        }
        for day in days - {None}:
            state = replay_task(event for event in events if event["local_date"] <= day)
            if state and state["plan_date"] == day:
                fields = pick(state, "text", "quadrant", "done", "completed_at")
                expected.append(
                    {"user_id": user_id, "task_id": task_id, "list_date": day, **fields}
                )
    assert_same_rows(entities.task_list_as_of(spark, dataset), expected)


def test_device_state_drift(spark, dataset):
    events = sorted(
        read_input_rows(dataset, "device_events"), key=itemgetter("occurred_at", "seq")
    )
    for event in events:
        payload = event["payload"]
        event |= payload | {"task_text": payload["text"]}
        event["task_date"] = payload["date"] or event["local_date"]
    events_by_key = group_by(
        (event for event in events if event["task_id"]), "device_id", "task_id"
    )
    tasks_by_key = group_by(
        read_input_rows(dataset, "device_tasks"), "device_id", "task_id"
    )
    expected = []
    for key in events_by_key.keys() | tasks_by_key.keys():
        replayed, stored = (
            replay_task(events_by_key[key]),
            tasks_by_key[key] and tasks_by_key[key][0],
        )
        row = {"device_id": key[0], "task_id": key[1], "fields": None}
        if replayed and stored:
            columns = ("text", "quadrant", "done", "plan_date")
            if mismatched := [
                name for name in columns if replayed[name] != stored[name]
            ]:
                expected.append(
                    row | {"drift": "differs", "fields": ",".join(mismatched)}
                )
        elif replayed or stored:
            expected.append(
                row | {"drift": "only_in_log" if replayed else "only_in_list"}
            )
    assert_same_rows(app.device_state_drift(spark, dataset), expected)


def group_events_by_session(dataset):
    events = sorted(read_input_rows(dataset, "device_events"), key=itemgetter("seq"))
    return group_by(
        (event for event in events if event["pomodoro_id"]), "device_id", "pomodoro_id"
    )


@pytest.mark.datasets("messy", "hot")
def test_timer_replay(spark, dataset):
    expected = [
        {"device_id": device_id, "pomodoro_id": pomodoro_id, **replay_timer(events)}
        for (device_id, pomodoro_id), events in group_events_by_session(dataset).items()
    ]
    assert_same_rows(app.timer_replay(spark, dataset), expected)


@pytest.mark.datasets("messy", "hot")
def test_restart_chains(spark, dataset):
    sessions = []
    for events in group_events_by_session(dataset).values():
        starts = [
            event for event in events if event["event_type"] == "pomodoro_started"
        ]
        ends = [event for event in events if event["event_type"] in SESSION_END_EVENTS]
        outcome = (
            ends[0]["event_type"].removeprefix("pomodoro_") if ends else "unfinished"
        )
        if starts:
            end_payload = (
                ends[0]["payload"] if ends else {"reason": None, "focused_secs": None}
            )
            sessions.append(starts[0] | end_payload | {"outcome": outcome})

    chains = []
    for device_sessions in group_by(
        sorted(sessions, key=itemgetter("seq")), "device_id"
    ).values():
        for previous, session in pairwise([None, *device_sessions]):
            restart_key = ("abandoned", "restarted", session["task_id"])
            if (
                not previous
                or itemgetter("outcome", "reason", "task_id")(previous) != restart_key
            ):
                chain = pick(session, "device_id", "task_id") | {
                    "sessions": 0,
                    "focused_secs": 0,
                }
                chain["first_pomodoro_id"] = session["pomodoro_id"]
                chains.append(chain | {"started_at": session["occurred_at"]})
            chains[-1]["sessions"] += 1
            chains[-1]["focused_secs"] += session["focused_secs"] or 0
            chains[-1]["outcome"] = session["outcome"]
    assert_same_rows(app.restart_chains(spark, dataset), chains)


@pytest.mark.datasets("messy", "sample")
def test_live_timers_have_one_row_per_session_and_count_every_event(spark, dataset):
    timers = group_by(
        to_records(streams.stream_live_timers(spark, dataset)), *TIMER_KEY
    )
    for key, events in group_events_by_session(dataset).items():
        events = [event for event in events if event["event_type"] in FOCUS_EVENTS]
        assert len(timers[key]) == bool(events)
        for timer in timers.pop(key):
            replayed = replay_timer(events)
            assert timer["messages"] == len(events)
            assert timer["ignored_messages"] == replayed["ignored_events"]
            if timer["state"] in ("ran_out", "forgotten"):
                assert replayed["state"] in ("running", "paused")
            else:
                assert timer["state"] == replayed["state"]
            if timer["state"] == "ran_out":
                assert timer["focused_secs"] == timer["planned_secs"]
            elif timer["state"] != "running":
                assert timer["focused_secs"] == max(replayed["computed_secs"], 0)
    assert not timers


def audit_findings(dataset):
    rows = to_records(run_sql_definition("schema_facts", dataset))
    valid_mask = [row["well_formed"] and row["has_offset"] for row in rows]
    events_by_user = group_by(
        (row for row, is_valid in zip(rows, valid_mask) if is_valid), "user_id"
    )
    findings = {
        "schema": [
            row | {"code": "schema"}
            for row, is_valid in zip(rows, valid_mask)
            if not is_valid
        ]
    }
    for events in events_by_user.values():
        for audit, violations in ReferenceAuditor(events).found.items():
            findings.setdefault(audit, []).extend(violations)
    return findings


@pytest.mark.parametrize(
    "audit", ["task_story", "session_sequence", "session_overlap", "focus_targets"]
)
@pytest.mark.datasets("messy", "hot")
def test_audit(spark, dataset, audit):
    result = getattr(audits, f"audit_{audit}")(spark, dataset)
    assert_same_rows(result, audit_findings(dataset).get(audit, []))


def test_full_audit_counts_all_violations(spark, dataset):
    findings = sum(
        audit_findings(dataset).values(),
        to_records(run_sql_definition("audit_deliveries", dataset)),
    )
    expected = []
    for (user_id, code), rows in group_by(findings, "user_id", "code").items():
        days = values(rows, "arrived_on")
        date_range = {"first_arrival": days[0], "last_arrival": days[-1]}
        expected.append(
            {"user_id": user_id, "code": code, "violations": len(rows), **date_range}
        )
    assert_same_rows(audits.audit_event_log(spark, dataset), expected)


def simulate_cloud_writes(dataset):
    cloud = CloudModel(read_input_rows(dataset, "cloud_tasks"))
    outcomes = []
    writes = {
        write["write_id"]: write for write in read_input_rows(dataset, "task_writes")
    }
    for write in sorted(writes.values(), key=itemgetter("received_at", "write_id")):
        result = dict(zip(("outcome", "broken_column"), cloud.write(write)))
        outcomes.append(pick(write, "write_id", "id", "user_id") | result)
    return cloud.rows.values(), outcomes


def test_write_outcomes(spark, dataset):
    assert_same_rows(
        syncing.task_write_outcomes(spark, dataset), simulate_cloud_writes(dataset)[1]
    )


def test_applied_writes(spark, dataset):
    assert_same_rows(
        syncing.apply_task_writes(spark, dataset), simulate_cloud_writes(dataset)[0]
    )


def test_streamed_writes(spark, dataset):
    assert_same_rows(
        streams.stream_task_writes(spark, dataset), simulate_cloud_writes(dataset)[0]
    )


def build_sync_models(dataset):
    """Return models of the signed-in devices, in push order, and the cloud model."""
    tasks = group_by(read_input_rows(dataset, "device_tasks"), "device_id")
    snapshots = group_by(read_input_rows(dataset, "sync_snapshots"), "device_id")
    rows = sorted(
        read_input_rows(dataset, "devices"), key=itemgetter("captured_at", "device_id")
    )
    devices = [
        DeviceModel(row, tasks[row["device_id"]], snapshots[row["device_id"]])
        for row in rows
        if row["user_id"] is not None
    ]
    return devices, CloudModel(read_input_rows(dataset, "cloud_tasks"))


def test_pending_changes(spark, dataset):
    expected = [
        {
            "device_id": device.id,
            "task_id": task_id,
            "user_id": device.user,
            "change": change,
        }
        for device in build_sync_models(dataset)[0]
        for task_id, change in device.pending().items()
    ]
    assert_same_rows(syncing.sync_pending_changes(spark, dataset), expected)


@pytest.mark.datasets("messy", "hot")
def test_pull(spark, dataset):
    devices, cloud = build_sync_models(dataset)
    expected = [task for device in devices for task in device.pull(cloud)]
    assert_same_rows(syncing.sync_pull_merge(spark, dataset), expected)


def test_push(spark, dataset):
    devices, cloud = build_sync_models(dataset)
    for device in devices:
        device.push(cloud)
    assert_same_rows(syncing.sync_push_changes(spark, dataset), cloud.rows.values())


def test_rejected_writes(spark, dataset):
    devices, cloud = build_sync_models(dataset)
    results = [result for device in devices for result in device.push(cloud)]
    rejected = [
        row
        for row in results
        if row["outcome"] not in ("inserted", "updated", "deleted")
    ]
    assert_same_rows(syncing.sync_refusals(spark, dataset), rejected)


def test_pull_then_push(spark, dataset):
    devices, cloud = build_sync_models(dataset)
    for device in devices:
        device.pull(cloud)
    for device in devices:
        device.push(cloud)
    assert_same_rows(syncing.sync_devices(spark, dataset), cloud.rows.values())


@pytest.mark.datasets("messy", "hot")
def test_carry_over(spark, dataset):
    tasks = sorted(
        read_input_rows(dataset, "device_tasks"), key=itemgetter("list_pos", "task_id")
    )
    tasks_by_device = group_by(tasks, "device_id")
    events_by_device = group_by(read_input_rows(dataset, "device_events"), "device_id")
    expected = []
    for device in read_input_rows(dataset, "devices"):
        today = get_local_date(device)
        seq = max(values(events_by_device[device["device_id"]], "seq"), default=0)
        for task in tasks_by_device[device["device_id"]]:
            if not task["done"] and task["plan_date"] < today:
                seq += 1
                carry_over = {
                    "seq": seq,
                    "from_date": task["plan_date"],
                    "to_date": today,
                }
                carry_over["days_carried"] = (today - task["plan_date"]).days
                carry_over["occurred_at"] = device["captured_at"]
                expected.append(
                    pick(task, "device_id", "task_id", "quadrant") | carry_over
                )
    result = device_data.carry_over_open_tasks(spark, dataset)
    assert_same_rows(result.drop("event_id"), expected)
    ids = set(values(result, "event_id"))
    assert len(ids) == len(expected) and all(
        re.fullmatch(UUID_PATTERN, event_id) for event_id in ids
    )
