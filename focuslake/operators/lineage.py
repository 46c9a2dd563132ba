"""Row-level lineage from dashboard metrics to their source events and raw lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslake.contract import DELIVERY_ORDER, SESSION_KEY, TASK_KEY
from focuslake.functions.events import (
    is_downgrade,
    is_session_end,
    is_task_event,
    is_type,
)
from focuslake.operators import sessions, tasks, urgency
from focuslake.operators.relational import (
    first_row_per_key,
    flag_rows,
    skew_join,
    union_all,
)


def trace_metrics(events: DataFrame) -> DataFrame:
    """Return one row per ``metric`` and source event, with the ``amount`` the event contributes.

    Mart rows are recomputed with the marts' own operators and joined to their events, so amounts
    reconcile with the dashboard. ``events`` must be materialized and include ``source_file``.
    """
    output_cols = (
        "metric",
        "event_id",
        "user_id",
        "subject_id",
        "quadrant",
        "amount",
        *DELIVERY_ORDER,
    )
    task_lineage = union_all(
        [_trace_task_days(events), _trace_urgency(events)]
    ).withColumns({"subject_id": F.col("task_id"), "amount": F.lit(1).cast("bigint")})
    return union_all([_trace_focus(events), task_lineage]).select(
        *output_cols, "source_file"
    )


def _trace_focus(events: DataFrame) -> DataFrame:
    """Attribute each session's focus time to its end event with the highest ``focused_secs``."""
    session_quadrants = (
        sessions.summarize_sessions(events).select(*SESSION_KEY, "quadrant").dropna()
    )
    session_ends = events.filter(is_session_end()).drop("quadrant")
    longest_ends = first_row_per_key(
        session_ends, SESSION_KEY, [F.desc("focused_secs"), "event_id"]
    )
    return longest_ends.join(session_quadrants, list(SESSION_KEY)).selectExpr(
        "*",
        "'focused_secs' as metric",
        "pomodoro_id as subject_id",
        "bigint(focused_secs) as amount",
    )


def _trace_task_days(events: DataFrame) -> DataFrame:
    """Attribute each task-day to the task's latest event that day, which sets its quadrant."""
    keys = [*TASK_KEY, "local_date"]
    task_days = tasks.task_days(events).withColumnRenamed("plan_date", "local_date")
    latest = first_row_per_key(
        events.filter(is_task_event()), keys, [F.desc("occurred_at"), "event_id"]
    )
    return latest.join(task_days.select(*keys), keys).withColumn(
        "metric", F.lit("task_days")
    )


def _trace_urgency(events: DataFrame) -> DataFrame:
    """Attribute each of an urgent task's metrics to the earliest qualifying event."""
    urgent_tasks = urgency.urgent_tasks(tasks.rebuild_tasks(events)).select(
        *TASK_KEY, "created_date", "created_quadrant", "downgraded_within_72h"
    )
    metric_rules = {
        "urgent_tasks": is_type("task_created"),
        "downgraded": is_downgrade(),
        "downgraded_within_72h": is_downgrade() & F.col("downgraded_within_72h"),
        "urgent_tasks_open_next_morning": F.col("local_date") > F.col("created_date"),
    }
    flagged = flag_rows(
        skew_join(events, urgent_tasks, TASK_KEY), "metric", metric_rules
    )
    earliest = first_row_per_key(
        flagged, [*TASK_KEY, "metric"], ["occurred_at", "event_id"]
    )
    return earliest.withColumn("quadrant", F.col("created_quadrant"))
