import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from focuslake.sources.files import Location
from focuslake.streaming import events, runner
from focuslake.streaming.task_writes import TASK_WRITES
from focuslake.streaming.timers import LIVE_TIMERS, TIMER_FEED
from tests.builders import at, day, make_raw_rows, event, move_event, table
from tests.support import get_single_row, stop, values


@pytest.fixture
def send(spark, warehouse, tmp_path):
    """Return a function that writes one day's events to Parquet and runs a job to completion."""
    source_dir = str(tmp_path / "arrivals")

    def write_and_run(job, day_offset=None, input_events=()):
        if input_events:
            raw_df = table(
                spark, "raw_events", make_raw_rows(input_events, day(day_offset))
            )
            raw_df.write.mode("append").parquet(source_dir)
        runner.start(job, warehouse, source_dir).awaitTermination()

    return write_and_run


START_EVENT = {
    "device_id": 1,
    "seq": 1,
    "pomodoro_id": "a",
    "event_type": "pomodoro_started",
}
BATCHES = {
    "raw_events": make_raw_rows(
        [
            event("task_created", at(8)),
            event("pomodoro_finished", at(9)),
            move_event(at(10), "do", "schedule"),
            "null",
        ]
    ),
    "task_writes": [
        {"write_id": 1, "user_id": 1, "received_at": at(), "op": "delete", "id": "a"}
    ],
    "device_events": [START_EVENT | {"occurred_at": at()}],
    "timer_feed": [
        START_EVENT | {"message_id": 1, "occurred_at": at(), "received_at": at()}
    ],
}


@pytest.mark.parametrize(
    "job, name, column, expected",
    [
        (events.INGEST, "accepted_lines", "line_no", [1, 2, 3]),
        (events.STAGE, "live_quarantine", "raw_body", ["null"]),
        (events.SESSIONS, "live_sessions", "outcome", ["finished"]),
        (events.DAILY_FOCUS, "live_daily_focus", "focused_secs", [600]),
        (events.DOWNGRADE_ALERTS, "downgrade_alerts", "lag_hours", [2]),
        (events.DELIVERY_COUNTS, "live_delivery_counts", "rows_received", [4]),
        (TASK_WRITES, "write_outcomes", "outcome", ["deleted"]),
        (LIVE_TIMERS, "timers", "messages", [1]),
        (TIMER_FEED, "timers", "messages", [1]),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_batch_is_applied_exactly_once_despite_crashes_before_and_after_commit(
    spark, warehouse, tmp_path, monkeypatch, job, name, column, expected
):
    source_dir = str(tmp_path / "arrivals")
    original_move_to = Location.move_to
    table(spark, job.source_table, BATCHES[job.source_table]).write.parquet(source_dir)
    with warehouse.transaction() as txn:
        txn.replace(
            "cloud_tasks", table(spark, "cloud_tasks", [{"id": "a", "user_id": 1}])
        )
    for failing_commit in (
        stop,
        lambda source, target: stop(original_move_to(source, target)),
    ):
        monkeypatch.setattr(Location, "move_to", failing_commit)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            runner.start(job, warehouse, source_dir).awaitTermination()
    monkeypatch.undo()
    runner.start(job, warehouse, source_dir).awaitTermination()
    assert values(warehouse.table(name), column) == expected


def test_delivery_counts_include_late_arriving_days(warehouse, send):
    for day_offset in (10, 11, 2):
        send(events.DELIVERY_COUNTS, day_offset, [event("task_created", at())])
    counts = values(warehouse.table("live_delivery_counts"), "arrived_on", "late_rows")
    assert counts == [(day(2), 1), (day(10), 1), (day(11), 1)]


def test_staging_bounds_folder_count_and_deduplicates_across_batches(warehouse, send):
    duplicate_event = event("task_created", at())
    for week in range(11):
        send(
            events.STAGE,
            7 * week,
            [duplicate_event, event("task_edited", at()), "null"],
        )
    snapshot = warehouse.snapshot()
    assert (snapshot["live_events"].count(), snapshot["live_quarantine"].count()) == (
        12,
        11,
    )
    assert all(len(snapshot.folders(name)) <= 8 for name in snapshot)


def test_session_is_updated_after_each_batch(warehouse, send):
    def get_session_state():
        row = get_single_row(warehouse.table("live_sessions"))
        return row["outcome"], row["focus_date"], row["pauses"]

    pause = event("pomodoro_paused", at(23.9))
    send(events.SESSIONS, 0, [pause])
    assert get_session_state() == ("unfinished", None, 1)
    send(events.SESSIONS, 1, [event("pomodoro_started", at(23.8)), pause])
    assert get_session_state() == ("unfinished", day(0), 1)
    late_pause = event("pomodoro_paused", at(23.95))
    send(events.SESSIONS, 4, [event("pomodoro_finished", at(24.3)), late_pause])
    assert get_session_state() == ("finished", day(1), 1)
    assert values(warehouse.table("too_late_events"), "event_id") == [
        late_pause["event_id"]
    ]


@pytest.mark.parametrize("batches", [1, 4])
def test_late_retry_is_deduplicated_regardless_of_batch_count(
    spark, warehouse, batches
):
    end_event = event("pomodoro_finished", at(9))
    rows = [
        *make_raw_rows([end_event], day(0)),
        *make_raw_rows([event("pomodoro_abandoned", at(10), focused_secs=5)], day(3)),
        *make_raw_rows([event("pomodoro_finished", at(11), session=2)], day(4)),
        *make_raw_rows([end_event | {"local_date": str(day(30))}], day(30)),
    ]
    raw_df = table(spark, "raw_events", rows)
    runner.replay(
        events.DAILY_FOCUS, warehouse, raw_df, F.unix_date("arrived_on"), batches
    )
    totals_df = warehouse.table("live_daily_focus")
    assert values(totals_df, "local_date", "focused_secs", "sessions_finished") == [
        (day(0), 605, 1)
    ]
    assert values(warehouse.table("too_late_session_ends"), "arrived_on", "ends") == [
        (day(4), 1)
    ]
