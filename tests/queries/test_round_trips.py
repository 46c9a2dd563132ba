"""Check that JSON and CSV output round-trips to its source rows."""

import json
from collections import Counter
from datetime import UTC, datetime
from math import sqrt
from operator import itemgetter
from zoneinfo import ZoneInfo

import pytest

from focuslake.contract import EVENT_KEYS
from focuslake.queries import assurance, device_data
from tests.brute_force import group_by, pick
from tests.builders import arrow_table
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    read_input_rows,
    to_records,
    values,
)

FAULT_RATES = {
    "duplicates": 0.01,
    "late_arrivals": 0.03,
    "dropped": 0.002,
    "naive_timestamps": 0.002,
    "malformed": 0.002,
}


def json_round_trip(value):
    """Serialize the value to JSON and parse it back."""
    return json.loads(json.dumps(value, default=str))


def instant(text):
    return text and datetime.fromisoformat(text)


def drop_null_fields(payload):
    return json_round_trip(
        {key: value for key, value in payload.items() if value is not None}
    )


def logged_event(row):
    event = json_round_trip(pick(row, *EVENT_KEYS))
    return event | {
        "payload": drop_null_fields(row["payload"]),
        "occurred_at": row["occurred_at"],
    }


def written_event(event):
    return event | {"occurred_at": instant(event["occurred_at"])}


def test_csv_export_matches_source_events(spark, dataset):
    def format_csv_field(value):
        text = "" if value is None else str(value)
        return (
            '"{}"'.format(text.replace('"', '""')) if set(text) & set('",\n') else text
        )

    expected = []
    for row in read_input_rows(dataset, "device_events"):
        fields = pick(row, *(key for key in EVENT_KEYS if key != "payload"))
        utc_time = row["occurred_at"].astimezone(UTC).replace(tzinfo=None)
        fields["occurred_at"] = utc_time.isoformat(timespec="milliseconds") + "Z"
        payload = json.dumps(
            drop_null_fields(row["payload"]), separators=(",", ":"), ensure_ascii=False
        )
        line = ",".join(map(format_csv_field, [*fields.values(), payload]))
        expected.append(pick(row, "device_id", "seq") | {"line": line})
    assert_same_rows(device_data.export_event_csv(spark, dataset), expected)


@pytest.mark.datasets("messy", "hot")
def test_backup_export_matches_source_tasks_and_events(spark, dataset):
    tasks = sorted(
        read_input_rows(dataset, "device_tasks"), key=itemgetter("list_pos", "task_id")
    )
    events = sorted(read_input_rows(dataset, "device_events"), key=itemgetter("seq"))
    tasks_by_device = group_by(tasks, "device_id")
    events_by_device = group_by(events, "device_id")
    backups = to_records(device_data.export_backups(spark, dataset))
    capture_times = values(
        read_input_rows(dataset, "devices"), "device_id", "captured_at"
    )
    assert values(backups, "device_id", "exported_at") == capture_times

    timestamp_fields = ("created_at", "completed_at")
    for backup in backups:
        device_tasks, device_events = (
            tasks_by_device[backup["device_id"]],
            events_by_device[backup["device_id"]],
        )
        document = json.loads(backup["document"])
        assert (document["app"], document["schema_version"]) == ("task-planner", 1)
        assert instant(document["exported_at"]) == backup["exported_at"]
        assert list(map(written_event, document["events"])) == list(
            map(logged_event, device_events)
        )
        assert [
            t | {name: instant(t[name]) for name in timestamp_fields}
            for t in document["tasks"]
        ] == [
            pick(task, "text", "quadrant", "done", "subtasks", *timestamp_fields)
            | {"id": task["task_id"], "date": str(task["plan_date"])}
            for task in device_tasks
        ]
        assert (backup["task_count"], backup["event_count"]) == (
            len(device_tasks),
            len(device_events),
        )
        assert backup["first_task_id"] == (
            device_tasks[0]["task_id"] if device_tasks else None
        )
        assert backup["last_event_id"] == (
            device_events[-1]["event_id"] if device_events else None
        )


def test_fault_injection_applies_only_reported_faults(spark, dataset):
    events = sorted(
        read_input_rows(dataset, "device_events"), key=itemgetter("device_id", "seq")
    )
    originals_by_id = {
        event_id: rows[0] for event_id, rows in group_by(events, "event_id").items()
    }
    deliveries = to_records(assurance.inject_delivery_faults(spark, dataset))
    assert values(deliveries, "event_id") == sorted(originals_by_id)

    fault_counts = Counter(values(deliveries, "problem"))
    for fault, rate in FAULT_RATES.items():
        assert (
            abs(fault_counts[fault] - rate * len(deliveries))
            <= 5 * sqrt(rate * len(deliveries)) + 3
        )
    manifest = values(assurance.fault_manifest(spark, dataset), "problem", "count")
    assert manifest == [(fault, fault_counts[fault]) for fault in sorted(FAULT_RATES)]
    for delivery in deliveries:
        assert_delivery_outcome(delivery, originals_by_id[delivery["event_id"]])


def assert_delivery_outcome(delivery, original):
    fault = delivery["problem"]
    event = logged_event(original)
    assert delivery["copies"] == {"dropped": 0, "duplicates": 2}.get(fault, 1)
    assert (delivery["how"] is not None) == (fault == "malformed")
    if fault == "dropped":
        assert delivery["arrived_on"] is delivery["body"] is None
        return
    delay_days = (delivery["arrived_on"] - original["local_date"]).days
    assert delay_days in ((1, 2, 3) if fault == "late_arrivals" else (0,))
    if fault == "naive_timestamps":
        local_time = (
            event["occurred_at"]
            .astimezone(ZoneInfo(event["timezone"]))
            .replace(tzinfo=None)
        )
        event["occurred_at"] = instant(local_time.isoformat(timespec="milliseconds"))
    if delivery["how"] == "missing_timezone":
        del event["timezone"]
    event |= {
        "legacy_event_type": {"event_type": "task_done"},
        "legacy_quadrant": {"quadrant": "Q1"},
        "string_schema_version": {"schema_version": "1"},
    }.get(delivery["how"], {})
    assert written_event(json.loads(delivery["body"])) == event


def test_injected_malformed_events_are_quarantined(spark, dataset):
    deliveries = [
        d
        for d in to_records(assurance.inject_delivery_faults(spark, dataset))
        if d["copies"]
    ]
    raw_events = arrow_table(
        "raw_events",
        [delivery | {"line_no": n} for n, delivery in enumerate(deliveries)],
    )
    expected = []
    for row in to_records(
        run_sql_definition("validate_events", dataset, raw_events=raw_events)
    ):
        corruption_type = deliveries[row["line_no"]]["how"]
        assert row["invalid_reason"] or not corruption_type
        if row["invalid_reason"]:
            reconciliation = {
                "how": corruption_type,
                "verdict": "matched" if corruption_type else "unexpected",
            }
            expected.append(pick(row, "event_id", "invalid_reason") | reconciliation)
    assert_same_rows(assurance.reconcile_quarantine(spark, dataset), expected)


def test_simulated_ingestion_matches_sql_staging_of_delivered_events(spark, dataset):
    deliveries = to_records(assurance.inject_delivery_faults(spark, dataset))
    raw_rows = [
        delivery | {"line_no": n}
        for n, delivery in enumerate(deliveries)
        if delivery["copies"]
    ]
    staged = run_sql_definition(
        "stage_events", dataset, raw_events=arrow_table("raw_events", raw_rows)
    )
    staged = {row["event_id"]: row for row in to_records(staged)}
    staged_columns = "event_type task_text focused_secs occurred_at timestamp_repaired arrived_on".split()
    totals = {
        "clean_events": len(deliveries),
        "delivered_rows": sum(values(deliveries, "copies")),
    }
    expected = []
    for delivery in deliveries:
        row = staged.get(delivery["event_id"], {})
        outcome = "staged" if row else "quarantined" if delivery["copies"] else "lost"
        expected.append(
            pick(delivery, "event_id", "local_date", "problem")
            | {"rows_loaded": delivery["copies"], "outcome": outcome, **totals}
            | {name: row.get(name) for name in staged_columns}
        )
    assert_same_rows(assurance.rehearse_ingestion(spark, dataset), expected)
