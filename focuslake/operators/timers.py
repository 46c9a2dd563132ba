"""The focus timer state machine, evaluated over device logs and live messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from focuslake.contract import DEFAULT_PLANNED_SECS
from focuslake.functions.clock import MICROS_PER_DAY, MICROS_PER_SECOND, micros_between
from focuslake.functions.columns import (
    first_matching_label,
    is_true,
    map_lookup,
    max_if,
    min_if,
    zero_if_null,
)
from focuslake.functions.events import is_session_end, is_type
from focuslake.functions.rounding import to_decimal, integer_ratio
from focuslake.operators.ordered import count_before, last_before, scan
from focuslake.sources.scratch import materialize

TIMER_KEY = ("device_id", "pomodoro_id")

# The timer's state after each event type, provided the transition is valid.
STATE_BY_EVENT_TYPE = {
    "pomodoro_started": "running",
    "pomodoro_paused": "paused",
    "pomodoro_resumed": "running",
    "pomodoro_finished": "finished",
    "pomodoro_abandoned": "abandoned",
}
# A timer that stays paused for this long is closed as forgotten.
PAUSE_TIMEOUT_MICROS = MICROS_PER_DAY
# A delivery delay outside this range suggests clock skew on the device.
VALID_DELAY_RANGE_MICROS = (-60 * MICROS_PER_SECOND, MICROS_PER_DAY)


def _aggregate_timer_events(
    events: DataFrame, order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute each session's ``state``, ``changed_at`` and running time until then (``ran``).

    Between a session's first start and the first end after it, the timer is paused exactly when
    the last pause or resume was a pause. The running time is the sum of the stop timestamps minus
    the sum of the start and resume timestamps. ``extra_aggs`` may reference the ``opens`` and
    ``closes`` columns, which flag the events that open and close the session.
    """
    is_start = is_type("pomodoro_started")
    is_end = is_session_end()
    is_pause = is_type("pomodoro_paused")
    is_resume = is_type("pomodoro_resumed")
    has_started = F.col("starts") > 0
    states = scan(
        events,
        TIMER_KEY,
        order_by,
        {"starts": count_before(is_start)},
        {
            "ends": count_before(has_started & is_end),
            "paused": last_before(
                F.when(has_started & (is_pause | is_resume), is_pause)
            ),
        },
    )

    is_active = has_started & (F.col("ends") == 0)
    was_paused = is_true("paused")
    opens_session = is_start & ~has_started
    closes_session = is_active & is_end
    starts_running = opens_session | (is_active & was_paused & is_resume)
    stops_running = is_active & ~was_paused & (is_pause | is_end)
    is_transition = starts_running | stops_running | closes_session
    event_micros = to_decimal(F.unix_micros("occurred_at"))
    sessions = (
        states.withColumns({"opens": opens_session, "closes": closes_session})
        .groupBy(*TIMER_KEY)
        .agg(
            max_if(
                is_transition, F.struct(*order_by, "event_type", "occurred_at")
            ).alias("last"),
            F.count_if(~is_transition).alias("ignored_events"),
            zero_if_null(
                F.sum(
                    F.when(stops_running, event_micros).when(
                        starts_running, -event_micros
                    )
                )
            ).alias("balance"),
            F.coalesce(
                max_if(opens_session, "planned_secs"), F.lit(DEFAULT_PLANNED_SECS)
            ).alias("planned"),
            *extra_aggs,
        )
    )

    state = F.coalesce(
        map_lookup(STATE_BY_EVENT_TYPE, "last.event_type"), F.lit("ready")
    )
    # An interval that is still running does not count, so cancel its start out of the sum.
    open_interval_start = F.when(
        state == "running", F.unix_micros("last.occurred_at")
    ).otherwise(0)
    running_micros = F.col("balance") + open_interval_start
    changed_at = F.col("last.occurred_at")
    return sessions.withColumns(
        {"state": state, "changed_at": changed_at, "ran": running_micros}
    )


def replay_timers(device_events: DataFrame) -> DataFrame:
    """Compute each session's final state and compare its focus time with the device's report."""
    duration_columns = ("payload.planned_secs", "payload.focused_secs")
    timer_events = device_events.filter("pomodoro_id is not null").select(
        *TIMER_KEY, "seq", "event_type", "occurred_at", *duration_columns
    )
    reported_secs = (
        max_if(F.col("closes"), "focused_secs").cast("bigint").alias("reported_secs")
    )
    computed_secs = F.least(integer_ratio("ran", MICROS_PER_SECOND), "planned")
    return _aggregate_timer_events(timer_events, ["seq"], reported_secs).select(
        *TIMER_KEY,
        "state",
        "ignored_events",
        computed_secs.alias("computed_secs"),
        "reported_secs",
        (F.col("reported_secs") - computed_secs).alias("difference"),
    )


def has_clock_skew() -> Column:
    """Check whether a message's event time is too far from the time it was received."""
    return ~micros_between("occurred_at", "received_at").between(
        *VALID_DELAY_RANGE_MICROS
    )


def compute_timer_states(messages: DataFrame) -> DataFrame:
    """Aggregate all messages so far into one row per session. ``messages`` must be materialized.

    Messages are applied in device log order, however late they arrive. A retry sorts after its
    original and is ignored, as is any message after the session's end.

    The device clock is only used for durations between its own events. Timestamps are converted to
    service time by adding the minimum delay among the session's messages.
    """
    sessions = _aggregate_timer_events(
        messages,
        ["seq", "received_at", "message_id"],
        max_if(F.col("opens"), F.struct("task_id", "quadrant", "occurred_at")).alias(
            "start"
        ),
        F.min(micros_between("occurred_at", "received_at")).alias("delay"),
        F.count("*").alias("messages"),
    )

    def to_service_time(timestamp_column: str) -> Column:
        return F.timestamp_micros(F.unix_micros(timestamp_column) + F.col("delay"))

    planned_secs = F.greatest("planned", F.lit(0)).cast("bigint")
    focused_micros = F.least(
        F.greatest("ran", F.lit(0)), planned_secs * MICROS_PER_SECOND
    )
    return sessions.select(
        *TIMER_KEY,
        "start.task_id",
        "start.quadrant",
        "state",
        to_service_time("start.occurred_at").alias("started_at"),
        to_service_time("changed_at").alias("changed_at"),
        planned_secs.alias("planned_secs"),
        focused_micros.cast("bigint").alias("focused_micros"),
        "messages",
        F.col("ignored_events").alias("ignored_messages"),
    )


def get_timers_as_of(states: DataFrame, now: Column) -> DataFrame:
    """Advance :func:`compute_timer_states` rows to ``now``, setting ``runs_out_at`` if running.

    An open timer becomes ``ran_out`` once its planned time elapses, or ``forgotten`` once paused
    for a day. Neither state is persisted, so a late-arriving message can still correct it.
    """
    state = F.col("state")
    changed_at_micros = F.unix_micros("changed_at")
    remaining = F.col("planned_secs") * MICROS_PER_SECOND - F.col("focused_micros")
    elapsed = F.greatest(F.unix_micros(now) - changed_at_micros, F.lit(0))
    added_focus = F.when(state == "running", F.least(elapsed, remaining)).otherwise(0)
    is_expired = state.isin("running", "paused") & (added_focus == remaining)
    pause_timed_out = (state == "paused") & (elapsed >= PAUSE_TIMEOUT_MICROS)
    close_offset = (
        F.when(is_expired, remaining)
        .when(pause_timed_out, PAUSE_TIMEOUT_MICROS)
        .otherwise(0)
    )
    expires_at_micros = F.when(
        (state == "running") & ~is_expired, changed_at_micros + remaining
    )
    return states.withColumns(
        {
            "state": first_matching_label(
                {"ran_out": is_expired, "forgotten": pause_timed_out}
            ).otherwise(state),
            "changed_at": F.timestamp_micros(changed_at_micros + close_offset),
            "focused_secs": integer_ratio(
                F.col("focused_micros") + added_focus, MICROS_PER_SECOND
            ),
            "runs_out_at": F.timestamp_micros(expires_at_micros),
        }
    ).drop("focused_micros")


def build_restart_chains(device_events: DataFrame) -> DataFrame:
    """Group sessions linked by restarts into one row per attempt.

    A restart logs an abandonment and a new session, which would otherwise count as an abandoned
    attempt.
    """
    start_event = F.struct("seq", "task_id", "occurred_at")
    end_event = F.struct("seq", "event_type", "payload.reason", "payload.focused_secs")
    sessions = (
        device_events.filter("pomodoro_id is not null")
        .groupBy(*TIMER_KEY)
        .agg(
            min_if(is_type("pomodoro_started"), start_event).alias("opening"),
            min_if(is_session_end(), end_event).alias("closing"),
        )
        .filter("opening is not null")
        .selectExpr(
            *TIMER_KEY,
            "opening.*",
            "closing.event_type as end_type",
            "closing.focused_secs",
            "end_type = 'pomodoro_abandoned' and closing.reason = 'restarted' as restarted",
        )
    )
    continues_chain = is_true(
        F.expr("previous.restarted and previous.task_id <=> task_id")
    )
    chained = scan(
        materialize(sessions),
        ["device_id"],
        ["seq"],
        {"previous": last_before(F.struct("restarted", "task_id"))},
        {"head_seq": F.when(~continues_chain, F.col("seq"))},
        {"last_head_seq": last_before("head_seq")},
    )
    outcome = F.coalesce(
        map_lookup(STATE_BY_EVENT_TYPE, F.max_by("end_type", "seq")),
        F.lit("unfinished"),
    )
    return (
        chained.groupBy(
            "device_id", F.coalesce("head_seq", "last_head_seq").alias("chain")
        )
        .agg(
            F.min_by("pomodoro_id", "seq").alias("first_pomodoro_id"),
            F.min_by("task_id", "seq").alias("task_id"),
            F.min_by("occurred_at", "seq").alias("started_at"),
            F.count("*").alias("sessions"),
            zero_if_null(F.sum("focused_secs")).alias("focused_secs"),
            outcome.alias("outcome"),
        )
        .drop("chain")
    )
