from collections import Counter
from datetime import date

import pytest

from focuslake.operators import faults, focus, sessions, staging, tasks, urgency
from focuslake.operators.validation import validate
from focuslake.plans import exports, key_files, rehearsal, reviews
from focuslake.plans.load import load_deliveries
from focuslake.sources.scratch import materialize, store
from focuslake.sources.tables import read_table
from focuslake.sources.warehouse import WarehouseError
from tests.builders import at, day, make_raw_rows, event, move_event, table
from tests.support import (
    assert_same_rows,
    get_current_version_dir,
    read_json_lines,
    count_shuffled_rows,
    read_part_files,
    values,
)


def test_dashboard_error_names_the_missing_export(spark, output):
    with pytest.raises(FileNotFoundError, match="no published marts"):
        exports.Export.latest(spark, str(output))
    marts = {"data_quality_summary": spark.range(0)}
    exports.export_marts(marts, str(output), "first", list(marts), with_dashboard=False)
    assert (
        read_part_files(
            get_current_version_dir(output / "marts") / "data_quality_summary"
        )
        == "id\n"
    )
    with pytest.raises(FileNotFoundError, match="daily_focus_metrics"):
        exports.export_marts(marts, str(output), "second", list(marts))
    assert exports.Export.latest(spark, str(output)).manifest()["source"] == "first"


def test_unpublished_rows_are_not_shuffled(spark, output, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffled_row_counts = []

    def store_spy(df):
        shuffled_row_counts.append(
            count_shuffled_rows(df.hint("rebalance")) - df.count()
        )
        return store(df)

    monkeypatch.setattr(exports, "store", store_spy)
    monkeypatch.setattr(exports, "USER_MARTS", ["downgrade_summary"])
    monkeypatch.setattr(exports.Export, "write_dashboard", lambda _: None)
    for offset, passing_user_count in enumerate([3, 2]):
        mart = spark.range(10_000).selectExpr(
            "id % 10 as user_id", f"{offset} as version"
        )
        users = spark.range(passing_user_count).toDF("user_id")
        export = exports.export_users(
            {"downgrade_summary": mart}, users, day(offset), str(output), "test"
        )
    published_counts = Counter(
        values(export.read("downgrade_summary"), "user_id", "version")
    )
    assert published_counts == {(0, 1): 1000, (1, 1): 1000, (2, 0): 1000}
    assert max(shuffled_row_counts) < 3100


def test_review_shows_weekly_summary_and_most_carried_over_tasks(spark, output):
    log = [
        event("task_created", at(8), 1, "schedule", text="tidy\nthe *shed*"),
        *(event("task_carried_over", at(24 * n), 1, "schedule") for n in (1, 2, 3)),
        event("task_created", at(8), 2),
        move_event(at(30), "do", "eliminate", task=2),
        *(event("pomodoro_finished", at(9 + n), 2, session=n) for n in range(3)),
    ]
    events = materialize(
        staging.stage(validate(table(spark, "raw_events", make_raw_rows(log))))
    )
    tables = {
        "daily_focus_metrics": focus.aggregate_daily_focus(
            sessions.summarize_sessions(events)
        ),
        "task_days": tasks.task_days(events),
        "dim_tasks": tasks.rebuild_tasks(events),
        "urgent_tasks": urgency.urgent_tasks(tasks.rebuild_tasks(events)),
    }
    for last_day in (day(2), day(6)):
        reviews.publish_reviews(tables, str(output), last_day)
    (review,) = read_json_lines(get_current_version_dir(output / "reviews/2026-W02"))
    assert review["markdown"].split("\n\n") == [
        "# Your week 2026-W02",
        "2026-01-05 to 2026-01-11",
        "| Quadrant | Focus | Share of focus | Share of list |\n"
        "| --- | ---: | ---: | ---: |\n"
        "| Do first | 0.5 h | 100% | 20% |\n"
        "| Schedule | 0.0 h | 0% | 80% |\n"
        "| Delegate | 0.0 h | 0% | 0% |\n"
        "| Eliminate | 0.0 h | 0% | 0% |",
        "- Sessions: 3 finished, 0 abandoned\n"
        "- Urgent tasks: 1 created, 1 downgraded, 1 of those within 72 hours, "
        "1 still open the next morning",
        "## Carried over most often",
        "1. tidy the \\*shed\\* (carried 3 times)",
        "## Commentary",
        "You focused for 0.5 hours over 3 sessions. Do first got 100% of that time and made up "
        "20% of your list. You marked 1 task as urgent and later downgraded 1, 1 within three "
        "days. Next week, give the first session of each day to a Schedule task.\n",
    ]


def test_answer_key_respects_last_day_and_is_overwritten_on_rerun(spark, output):
    rows = make_raw_rows([event("pomodoro_finished", at(9)), "null"])
    rows += make_raw_rows([event("pomodoro_abandoned", at(10), session=2)], day(1))
    raw = table(spark, "raw_events", rows)
    key_files.publish_answer_key(raw, str(output))
    summary = key_files.publish_answer_key(raw, str(output), last_day=day(0))

    assert dict(values(summary, "metric", "value"))["h1_total_focused_secs"] == 600
    assert read_part_files(
        get_current_version_dir(output / "answer_key/daily_focus")
    ).splitlines() == [
        "user_id,local_date,quadrant,focused_secs,sessions",
        "1,2026-01-05,do,600,1",
    ]
    (user,) = read_json_lines(get_current_version_dir(output / "answer_key/users"))
    assert user["event_counts"] == {"pomodoro_finished": 1}
    assert (user["quarantined_rows"], user["do_share"], user["abandon_rate"]) == (
        1,
        1.0,
        0.0,
    )


def test_staging_recovers_from_all_lossless_faults(spark, messy_dir, warehouse, output):
    # Exclude the day DST ends, when timestamps without a UTC offset are ambiguous.
    logs = read_table(spark, messy_dir, "device_events").filter(
        "occurred_at not between '2025-11-02T00:00:00Z' and '2025-11-03T00:00:00Z'"
    )
    rates = {"naive_timestamps": 0.2, "duplicates": 0.2, "late_arrivals": 0.2}
    injected_faults = rehearsal.write_faulty_deliveries(logs, str(output), rates=rates)
    load_deliveries(warehouse, str(output / "deliveries"))

    def stage_and_normalize(raw):
        events = staging.stage(validate(raw))
        return events.selectExpr("*", "unix_millis(occurred_at) as millis").drop(
            "occurred_at", "timestamp_repaired", "arrived_on", "line_no"
        )

    clean = faults.inject_faults(logs, rates={})
    clean = clean.selectExpr("arrived_on", "0 as line_no", "0 as user_id", "body")
    assert_same_rows(
        stage_and_normalize(warehouse.table("raw_events")), stage_and_normalize(clean)
    )

    fault_by_event = dict(values(injected_faults, "event_id", "problem"))
    manifest_counts = values(
        read_json_lines(get_current_version_dir(output / "manifest") / "problems"),
        "problem",
        "count",
    )
    fault_counts = Counter(fault_by_event.values())
    assert manifest_counts == [
        (name, fault_counts[name]) for name in sorted(faults.DEFAULT_RATES)
    ]
    manifest_events = values(
        read_json_lines(get_current_version_dir(output / "manifest") / "events"),
        "event_id",
        "problem",
    )
    assert manifest_events == [
        entry for entry in fault_by_event.items() if entry[1] != "none"
    ]

    partition_dir = output / "deliveries/arrived_on=2025-10-31"
    lines = read_json_lines(partition_dir)
    late_flags = [fault_by_event[line["event_id"]] == "late_arrivals" for line in lines]
    assert late_flags == sorted(late_flags) and any(late_flags)
    rehearsal.write_faulty_deliveries(
        logs, str(output), date(2025, 10, 31), rates=rates
    )
    assert read_json_lines(partition_dir) == lines


def test_malformed_events_are_quarantined_with_expected_reason(
    spark, small_data_dir, output
):
    logs = read_table(spark, small_data_dir, "device_events")
    results = rehearsal.simulate_quarantine(logs, str(output), rates={"malformed": 1.0})
    assert set(values(results, "how", "invalid_reason", "verdict")) == {
        ("legacy_event_type", "unknown event_type", "matched"),
        ("legacy_quadrant", "unknown quadrant", "matched"),
        ("missing_timezone", "missing timezone", "matched"),
        ("string_schema_version", "unsupported schema_version", "matched"),
    }


def test_ingestion_simulation_starts_empty_and_fails_on_missing_day(
    spark, messy_dir, output, monkeypatch
):
    logs = read_table(spark, messy_dir, "device_events")
    with monkeypatch.context() as patch, pytest.raises(
        WarehouseError, match="manifest says"
    ):
        patch.setattr(rehearsal, "days_to_load", lambda *_: [date(2025, 10, 31)])
        rehearsal.simulate_ingestion(logs, str(output))
    outcomes = rehearsal.simulate_ingestion(logs, str(output), rates={"dropped": 1.0})
    assert set(values(outcomes, "outcome", "delivered_rows")) == {("lost", 0)}
