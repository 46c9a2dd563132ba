"""Check end-to-end pipeline runs against the SQL definitions applied to the final raw table."""

import json
from collections import Counter
from datetime import date, timedelta
from operator import itemgetter

import pyarrow as pa
import pytest

from focuslake.operators.staging import STAGED_COLUMNS
from focuslake.plans.exports import MART_SORT_KEYS
from focuslake.plans.models import MODEL_TABLES
from focuslake.queries import assurance, device_data, ingestion, publications
from tests.brute_force import group_by, pick
from tests.builders import arrow_table
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    read_input_rows,
    to_records,
    values,
)

RULE_SEVERITIES = {
    "carries_move_forward": "error",
    "local_date_matches_timezone": "error",
    "focus_not_over_planned": "error",
    "focus_not_over_wall_clock": "error",
    "sessions_have_start_and_end": "warn",
    "task_events_have_create": "warn",
}


def expected_failures(dataset, raw_events) -> dict[str, int]:
    def query_rows(name):
        return to_records(run_sql_definition(name, dataset, raw_events=raw_events))

    violated_rules = values(query_rows("invariant_checks"), "check_name")
    return {
        # Focus time without a quadrant is the only input that can make a column check fail.
        "column_checks": values(
            query_rows("daily_focus_metrics"), "day_quadrant_key"
        ).count(None),
        **{rule: violated_rules.count(rule) for rule in RULE_SEVERITIES},
        "reconcile_daily_focus": len(query_rows("reconcile_daily_focus")),
        "reconcile_metrics": values(query_rows("reconcile_metrics"), "matches").count(
            False
        ),
    }


def test_full_rebuild_reports_every_table_and_check(spark, dataset):
    raw_events = run_sql_definition("load_raw_events", dataset)
    expected = [("raw_events", "table", "built", raw_events.num_rows)]
    for name in MODEL_TABLES[1:]:
        expected.append(
            (
                name,
                "table",
                "built",
                run_sql_definition(name, dataset, raw_events=raw_events).num_rows,
            )
        )
    for name, failure_count in expected_failures(dataset, raw_events).items():
        status = RULE_SEVERITIES.get(name, "error") if failure_count else "pass"
        expected.append((name, "check", status, failure_count))
    report_df = ingestion.full_rebuild(spark, dataset)
    assert values(report_df, "name", "kind", "status", "row_count") == sorted(expected)


def raw_after_next_day(dataset) -> pa.Table:
    existing_rows = read_input_rows(dataset, "raw_events")
    high_watermark = max(values(existing_rows, "arrived_on"), default=date.max)
    inbox_dates = values(read_input_rows(dataset, "inbox_files"), "arrived_on")
    run_date = min((day for day in inbox_dates if day > high_watermark), default=None)
    new_rows = group_by(
        to_records(run_sql_definition("load_raw_events", dataset)), "arrived_on"
    )[run_date]
    return arrow_table("raw_events", existing_rows + new_rows)


def test_daily_run_updates_mart_with_next_day(spark, dataset):
    raw_events = raw_after_next_day(dataset)
    failure_counts = expected_failures(dataset, raw_events)
    checks_passed = not any(
        n for name, n in failure_counts.items() if RULE_SEVERITIES.get(name) != "warn"
    )
    get_key = itemgetter("user_id", "focus_date", "quadrant")
    previous_by_key = {
        get_key(row): row
        for row in to_records(run_sql_definition("daily_focus_metrics", dataset))
    }
    updated_mart = run_sql_definition(
        "daily_focus_metrics", dataset, raw_events=raw_events
    )
    expected = to_records(
        updated_mart.drop_columns(["day_quadrant_key", "focused_minutes"])
    )
    for row in expected:
        row.update(
            previous_secs=previous_by_key.get(get_key(row), {}).get("focused_secs"),
            checks_passed=checks_passed,
        )
    assert_same_rows(ingestion.daily_run(spark, dataset), expected)


@pytest.mark.datasets("sample")
def test_users_keep_last_dashboard_that_passed_checks(spark, dataset):
    published = {}
    initial_raw_events = arrow_table(
        "raw_events", read_input_rows(dataset, "raw_events")
    )
    for raw_events in (initial_raw_events, raw_after_next_day(dataset)):

        def query_rows(name):
            return to_records(run_sql_definition(name, dataset, raw_events=raw_events))

        errors = [
            *(
                row
                for row in query_rows("daily_focus_metrics")
                if row["day_quadrant_key"] is None
            ),
            *(
                row
                for row in query_rows("invariant_checks")
                if row["severity"] == "error"
            ),
            *query_rows("reconcile_daily_focus"),
            *(row for row in query_rows("reconcile_metrics") if not row["matches"]),
        ]
        failure_counts, kpi_rows = Counter(values(errors, "user_id")), query_rows(
            "dashboard_kpis"
        )
        freshness = {
            "data_through": max(raw_events["arrived_on"].to_pylist(), default=None)
        }
        published |= {
            row["user_id"]: row | freshness
            for row in kpi_rows
            if not failure_counts[row["user_id"]]
        }

    expected = []
    for row in kpi_rows:
        user_id = row["user_id"]
        status = (
            "current"
            if not failure_counts[user_id]
            else "stale" if user_id in published else "withheld"
        )
        empty_row = dict.fromkeys([*row, "data_through"]) | {"user_id": user_id}
        expected.append(
            published.get(user_id, empty_row)
            | {"status": status, "failures": failure_counts[user_id]}
        )
    assert_same_rows(ingestion.publish_user_dashboards(spark, dataset), expected)


def simulate_daily_staging(dataset) -> dict[str, dict]:
    """Return staged events by ID after one incremental run per arrival date in the inbox."""
    staged = {
        row["event_id"]: row | {"added_by_run": None}
        for row in to_records(run_sql_definition("stage_events", dataset))
    }
    accepted_by_date = group_by(
        to_records(run_sql_definition("accepted_deliveries", dataset)), "arrived_on"
    )
    loaded = run_sql_definition(
        "accepted_deliveries",
        dataset,
        raw_events=run_sql_definition("load_raw_events", dataset),
    )
    loaded = group_by(to_records(loaded), "arrived_on")
    for run_date in sorted(
        set(values(read_input_rows(dataset, "inbox_files"), "arrived_on"))
    ):
        accepted_by_date[run_date] = loaded[run_date]
        high_watermark = max(values(staged.values(), "arrived_on"), default=None)
        for day in sorted(accepted_by_date):
            if high_watermark is None or day >= high_watermark - timedelta(3):
                for row in sorted(accepted_by_date[day], key=itemgetter("line_no")):
                    staged.setdefault(row["event_id"], row | {"added_by_run": run_date})
    return staged


def test_backfill_matches_sequential_daily_runs(spark, dataset):
    result = ingestion.backfill_arrival_days(spark, dataset)
    assert_same_rows(result, simulate_daily_staging(dataset).values())


def test_incremental_drift_reports_differences_from_full_refresh(spark, dataset):
    refreshed = run_sql_definition(
        "stage_events",
        dataset,
        raw_events=run_sql_definition("load_raw_events", dataset),
    )
    staged_by_mode = {
        "incremental": simulate_daily_staging(dataset),
        "full": {row["event_id"]: row for row in to_records(refreshed)},
    }
    expected = []
    for event_id in (
        staged_by_mode["incremental"].keys() | staged_by_mode["full"].keys()
    ):
        incremental_row, full_row = (
            events.get(event_id, {}) for events in staged_by_mode.values()
        )
        if any(
            incremental_row.get(name) != full_row.get(name)
            for name in STAGED_COLUMNS
            if name != "line_no"
        ):
            drift = (
                "missed"
                if not incremental_row
                else "stale" if not full_row else "changed"
            )
            comparison_fields = {
                f"{mode}_{name}": row.get(name)
                for mode, row in zip(staged_by_mode, (incremental_row, full_row))
                for name in ("arrived_on", "occurred_at")
            }
            expected.append({"event_id": event_id, "drift": drift, **comparison_fields})
    assert_same_rows(ingestion.incremental_drift(spark, dataset), expected)


def test_column_checks_fail_only_on_focus_without_a_quadrant(spark, dataset):
    rows = to_records(assurance.column_checks(spark, dataset))
    null_key_count = run_sql_definition("daily_focus_metrics", dataset)[
        "day_quadrant_key"
    ].null_count
    assert len(rows) == 27
    for row in rows:
        can_fail = (row["column_name"], row["check_name"]) == (
            "day_quadrant_key",
            "not_null",
        )
        assert row["failures"] == (null_key_count if can_fail else 0)
        assert row["status"] == ("error" if row["failures"] else "pass")


def test_mart_exports_preserve_headers_row_counts_and_empty_cell_counts(spark, dataset):
    expected = []
    for name in MART_SORT_KEYS:
        mart = run_sql_definition(name, dataset)
        empty_cell_count = sum(
            cell in (None, "") for row in to_records(mart) for cell in row.values()
        )
        expected.append(
            (name, ",".join(mart.column_names), mart.num_rows, empty_cell_count)
        )
    result = publications.export_marts(spark, dataset)
    assert values(result, "mart", "header", "row_count", "empty_cells") == sorted(
        expected
    )


def test_data_loss_impact_compares_full_and_recoverable_metrics(spark, dataset):
    staged = run_sql_definition("stage_events_strict", dataset)
    events = sorted(read_input_rows(dataset, "device_events"), key=itemgetter("seq"))
    deduplicated_events = [
        first
        | {"user_id": first["device_id"], "line_no": first["seq"]}
        | pick(first["payload"], "focused_secs")
        for first, *_ in group_by(events, "device_id", "event_id").values()
    ]

    def compute_metrics(rows):
        staged_table = pa.Table.from_pylist(rows, staged.schema)
        summary = run_sql_definition(
            "answer_key_summary", dataset, stage_events_strict=staged_table
        )
        return {
            (row["user_id"], row["metric"]): row["value"] for row in to_records(summary)
        }

    staged_ids = set(values(staged, "event_id"))
    recoverable_metrics = compute_metrics(
        [event for event in deduplicated_events if event["event_id"] in staged_ids]
    )
    expected = []
    for (device_id, metric), full_value in compute_metrics(deduplicated_events).items():
        recoverable_value = recoverable_metrics.get(
            (device_id, metric), None if "median" in metric else 0.0
        )
        difference = (
            None
            if None in (full_value, recoverable_value)
            else round(full_value - recoverable_value, 3)
        )
        metric_values = {
            "full_value": full_value,
            "recoverable_value": recoverable_value,
            "difference": difference,
        }
        expected.append({"device_id": device_id, "metric": metric, **metric_values})
    assert_same_rows(assurance.lost_data_cost(spark, dataset), expected)


def test_recovery_returns_valid_backup_events_missing_from_staging(spark, dataset):
    status_by_backup = dict(
        values(
            run_sql_definition("check_backup_files", dataset), "backup_id", "verdict"
        )
    )
    entries = [
        pick(file, "backup_id", "device_id")
        | {"entry_no": entry_no, "body": json.dumps(entry)}
        for file in sorted(
            read_input_rows(dataset, "backup_files"), key=itemgetter("backup_id")
        )
        if status_by_backup[file["backup_id"]] == "ok"
        for entry_no, entry in enumerate(json.loads(file["content"])["events"])
    ]
    raw_events = arrow_table(
        "raw_events", [row | {"line_no": n} for n, row in enumerate(entries)]
    )
    staged_ids = set(values(run_sql_definition("stage_events", dataset), "event_id"))
    quarantined_ids = set(
        values(run_sql_definition("quarantine_events", dataset), "event_id")
    )
    fields = (
        "event_id",
        "event_type",
        "task_id",
        "pomodoro_id",
        "occurred_at",
        "local_date",
    )
    expected = [
        pick(row, *fields, "focused_secs")
        | pick(entries[row["line_no"]], "backup_id", "device_id", "entry_no")
        | {
            "cause": (
                "quarantined" if row["event_id"] in quarantined_ids else "not_delivered"
            )
        }
        for row in to_records(
            run_sql_definition("stage_events", dataset, raw_events=raw_events)
        )
        if row["event_id"] not in staged_ids
    ]
    assert_same_rows(device_data.recover_events_from_backups(spark, dataset), expected)
