"""Track running and paused focus timers from a stream of focus events.

Every message is stored and each batch recomputes the affected sessions, so late messages are never
dropped and one device's clock cannot affect another's timers. ``timers`` holds the state reported
by the devices; ``operators.timers.get_timers_as_of`` closes timers that expired by a given time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslake.functions.events import is_focus_event
from focuslake.operators.relational import semi_join_keys
from focuslake.operators.timers import (
    TIMER_KEY,
    has_clock_skew,
    compute_timer_states,
    get_timers_as_of,
)
from focuslake.plans.parallel import run_concurrently
from focuslake.sources.scratch import materialize
from focuslake.sources.warehouse import Snapshot, Transaction, rebalance_for_write
from focuslake.streaming.runner import StreamJob

_LAST_RECEIVED_AT_KEY = "timer messages received until"


def _update_timers(tables: Transaction, batch: DataFrame) -> None:
    new_messages = tables.append("timer_messages", batch)
    affected_keys = new_messages.select(*TIMER_KEY).dropna()

    def recompute_timers() -> None:
        session_messages = materialize(
            semi_join_keys(tables["timer_messages"], affected_keys)
        )
        tables.patch("timers", affected_keys, compute_timer_states(session_messages))

    def update_last_received_at() -> None:
        previous_max = F.lit(tables.marks.get(_LAST_RECEIVED_AT_KEY))
        last_received_at = F.greatest(F.unix_micros(F.max("received_at")), previous_max)
        tables.marks[_LAST_RECEIVED_AT_KEY] = new_messages.agg(
            last_received_at
        ).first()[0]

    anomaly_reason = F.when(
        F.expr("device_id is null or pomodoro_id is null"), "no_session"
    ).when(has_clock_skew(), "suspect_clock")
    anomalies = new_messages.withColumn("problem", anomaly_reason).filter(
        "problem is not null"
    )
    run_concurrently(
        tables.spark,
        recompute_timers,
        update_last_received_at,
        lambda: tables.append("odd_timer_messages", rebalance_for_write(anomalies)),
    )


def get_current_timers(tables: Snapshot) -> DataFrame:
    """Return the timer states as of the feed's latest ``received_at``."""
    as_of = F.timestamp_micros(
        F.lit(tables.marks.get(_LAST_RECEIVED_AT_KEY)).cast("bigint")
    )
    return get_timers_as_of(tables["timers"], as_of)


def _to_timer_messages(device_events: DataFrame) -> DataFrame:
    """Convert focus events to timer messages. Device logs lack a receive time, so use event time."""
    return device_events.filter(is_focus_event()).selectExpr(
        "seq as message_id",
        "occurred_at as received_at",
        *TIMER_KEY,
        "seq",
        "event_type",
        "task_id",
        "quadrant",
        "occurred_at",
        "payload.planned_secs",
    )


# Both jobs keep one row per session in timers. Messages with no session or with clock skew are
# also written to odd_timer_messages.
TIMER_FEED = StreamJob("timer-feed", "timer_feed", _update_timers)
LIVE_TIMERS = StreamJob(
    "live-timers", "device_events", _update_timers, _to_timer_messages
)
