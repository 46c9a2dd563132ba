"""Rebuild focus sessions from staged events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from focuslake.contract import SESSION_KEY, EVENT_TIME_ORDER, TASK_KEY
from focuslake.functions.clock import MICROS_PER_SECOND, micros_between
from focuslake.functions.columns import (
    first_matching_label,
    max_if,
    min_if,
    alias_columns,
    zero_if_null,
)
from focuslake.functions.events import is_session_end, is_type
from focuslake.functions.rounding import to_decimal, ratio
from focuslake.operators.ordered import count_before, count_overall, scan
from focuslake.operators.relational import skew_join, union_all

# Event columns required to build sessions.
SESSION_INPUT_COLUMNS = (
    *SESSION_KEY,
    *EVENT_TIME_ORDER,
    "event_type",
    "task_id",
    "quadrant",
    "local_date",
    "planned_secs",
    "focused_secs",
    "early",
    "reason",
)


def select_session_events(events: DataFrame) -> DataFrame:
    return events.filter("pomodoro_id is not null").select(*SESSION_INPUT_COLUMNS)


def _session_aggregates() -> dict[str, Column]:
    """Build the per-session aggregate expressions. Conflicting values resolve to the maximum."""
    is_start = is_type("pomodoro_started")
    is_end = is_session_end()
    is_finished = is_type("pomodoro_finished")
    is_abandoned = is_type("pomodoro_abandoned")
    outcomes = {
        "finished": F.bool_or(is_finished),
        "abandoned": F.bool_or(is_abandoned),
    }
    return {
        "task_id": F.max("task_id"),
        "quadrant": F.coalesce(
            max_if(is_end, "quadrant"), max_if(is_start, "quadrant")
        ),
        "focus_date": F.coalesce(
            max_if(is_end, "local_date"), max_if(is_start, "local_date")
        ),
        "started_at": min_if(is_start, "occurred_at"),
        "ended_at": max_if(is_end, "occurred_at"),
        "outcome": first_matching_label(outcomes).otherwise("unfinished"),
        "focused_secs": max_if(is_end, "focused_secs"),
        "planned_secs": F.max(zero_if_null("planned_secs")),
        "finished_early": max_if(is_finished, "early"),
        "abandon_reason": max_if(is_abandoned, "reason"),
        "pauses": F.count_if(is_type("pomodoro_paused")),
    }


def _aggregate_sessions(
    session_events: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    elapsed = micros_between("started_at", "ended_at")
    return (
        session_events.groupBy(*SESSION_KEY)
        .agg(*alias_columns(_session_aggregates()), *extra_aggregates)
        .withColumns(
            {
                "wall_clock_secs": elapsed / MICROS_PER_SECOND,
                "is_complete": elapsed.isNotNull(),
            }
        )
    )


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Build sessions without ``paused_secs``, using one aggregation and no event ordering."""
    return _aggregate_sessions(select_session_events(events))


def rebuild_sessions(events: DataFrame) -> DataFrame:
    """Build one row per session, including incomplete sessions.

    The nth pause is paired with the nth resume. Total paused time is the sum of the paired resume
    timestamps minus the sum of the paired pause timestamps, so the pairs never need to be joined.
    Only pause and resume events are sorted. ``events`` must be stored or materialized.
    """
    is_pause = is_type("pomodoro_paused")
    is_resume = is_type("pomodoro_resumed")
    session_events = select_session_events(events)
    with_counts = scan(
        session_events.filter(is_pause | is_resume),
        SESSION_KEY,
        EVENT_TIME_ORDER,
        {
            "pauses_before": count_before(is_pause),
            "resumes_before": count_before(is_resume),
            "all_pauses": count_overall(is_pause),
            "all_resumes": count_overall(is_resume),
        },
    )
    micros = to_decimal(F.unix_micros("occurred_at"))
    paired_resume = is_resume & F.expr("resumes_before < all_pauses")
    paired_pause = is_pause & F.expr("pauses_before < all_resumes")
    paused_micros = zero_if_null(
        F.sum(F.when(paired_resume, micros).when(paired_pause, -micros))
    )
    paused_secs = paused_micros.cast("double") / MICROS_PER_SECOND
    other_events = session_events.filter(~(is_pause | is_resume))
    return _aggregate_sessions(
        union_all([with_counts, other_events]), paused_secs.alias("paused_secs")
    )


def with_task_details(sessions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Build the session fact table by joining in each task's text and original quadrant."""
    details = tasks.selectExpr(
        *TASK_KEY, "task_text", "created_quadrant as task_created_quadrant"
    )
    return skew_join(sessions, details, TASK_KEY, "left").select(
        *sessions.columns,
        "task_text",
        "task_created_quadrant",
        ratio("focused_secs", 60, 1).alias("focused_minutes"),
    )
