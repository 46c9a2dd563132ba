import pytest
from pyspark.sql import functions as F

from focuslake.operators.timers import get_timers_as_of
from focuslake.streaming import runner
from focuslake.streaming.timers import TIMER_FEED, get_current_timers
from tests.builders import at, table
from tests.support import values

# Synthetic sessions with a planned duration of 25 minutes, one per device. Each message is
# (sequence number, event type, minute on the device clock, minute received).
SESSIONS = {
    "finished": [
        (1, "started", 0, 0),
        (2, "paused", 5, 5),
        (3, "resumed", 9, 9),
        (4, "finished", 19, 19),
    ],
    "silent": [(1, "started", 0, 0), (2, "paused", 10, 10), (3, "resumed", 12, 12)],
    "late pause": [(1, "started", 0, 0), (2, "paused", 5, 28)],
    "late start": [
        (2, "paused", 10, 10),
        (1, "started", 8, 29),
        (3, "resumed", 30, 30),
    ],
    "repeated start": [
        (1, "started", 0, 0),
        (2, "abandoned", 2, 2),
        (1, "started", 1, 27),
        (3, "started", 28, 28),
    ],
    "fast clock": [(1, "started", 20_000_020, 20)],
    "never started": [(2, "paused", 3, 3), (3, "finished", 4, 4)],
    None: [(1, "started", 1, 1)],
}


@pytest.mark.parametrize("batches", [1, 4])
def test_no_data_loss_with_late_messages_duplicates_or_clock_skew(
    spark, warehouse, batches
):
    rows = [
        {
            "message_id": 10 * device_id + index,
            "device_id": device_id,
            "seq": seq,
            "pomodoro_id": pomodoro_id,
            "event_type": f"pomodoro_{event_type}",
            "occurred_at": at(minutes=occurred_minute),
            "received_at": at(minutes=received_minute),
        }
        for device_id, (pomodoro_id, messages) in enumerate(SESSIONS.items())
        for index, (seq, event_type, occurred_minute, received_minute) in enumerate(
            messages
        )
    ]
    feed_df = table(spark, "timer_feed", rows)
    runner.replay(
        TIMER_FEED, warehouse, feed_df, F.unix_seconds("received_at"), batches
    )

    snapshot = warehouse.snapshot()
    timers_df = get_current_timers(snapshot)
    assert values(
        timers_df, "pomodoro_id", "state", "focused_secs", "changed_at", "runs_out_at"
    ) == [
        ("fast clock", "running", 600, at(minutes=20), at(minutes=45)),
        ("finished", "finished", 900, at(minutes=19), None),
        ("late pause", "paused", 300, at(minutes=5), None),
        ("late start", "running", 120, at(minutes=30), at(minutes=53)),
        ("never started", "ready", 0, None, None),
        ("repeated start", "abandoned", 120, at(minutes=2), None),
        ("silent", "ran_out", 1500, at(minutes=27), None),
    ]
    assert values(snapshot["odd_timer_messages"], "problem", "pomodoro_id") == [
        ("no_session", None),
        ("suspect_clock", "fast clock"),
    ]
    assert sum(values(timers_df, "messages")) == len(rows) - 1

    next_day = dict(
        values(
            get_timers_as_of(snapshot["timers"], F.lit(at(25))), "pomodoro_id", "state"
        )
    )
    assert (next_day["late pause"], next_day["late start"]) == ("forgotten", "ran_out")
