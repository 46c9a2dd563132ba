"""Answer key for reconciliation: headline metrics recomputed directly from events.

This module must not use the task, session or mart operators. It has to stay independent of them
to detect their bugs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslake.contract import QUADRANTS, EVENT_TIME_ORDER
from focuslake.functions.clock import MICROS_PER_DAY, micros_between
from focuslake.functions.columns import (
    sum_columns,
    is_true,
    max_if,
    alias_columns,
    sum_if,
)
from focuslake.functions.events import (
    is_downgrade,
    is_quick_downgrade,
    is_session_end,
    is_type,
    is_urgent_creation,
)
from focuslake.functions.rounding import ratio_half_even
from focuslake.operators.ordered import first_before, mark_median_rows, scan
from focuslake.operators.relational import first_row_per_key, skew_join
from focuslake.sources.scratch import materialize

# Answer key metrics: h1 measures how focus time is allocated, h2 whether tasks stay urgent.
METRICS = (
    "h1_total_focused_secs",
    *(f"h1_focused_secs_{quadrant}" for quadrant in QUADRANTS),
    "h1_sessions_finished",
    "h1_sessions_abandoned",
    "h2_urgent_tasks",
    "h2_downgraded",
    "h2_downgraded_within_72h",
    "h2_urgent_tasks_open_next_morning",
    "h2_median_days_to_downgrade",
)


def expected_daily_focus(events: DataFrame) -> DataFrame:
    """Sum focus time and count session end events per user, day and quadrant."""
    return (
        events.filter(is_session_end())
        .groupBy("user_id", "local_date", "quadrant")
        .agg(
            F.sum("focused_secs").alias("focused_secs"), F.count("*").alias("sessions")
        )
    )


def headline_metrics(
    events: DataFrame,
    group_keys: Sequence[str] = ("user_id",),
    order_by: Sequence[str] = EVENT_TIME_ORDER,
) -> DataFrame:
    """Compute one row of metric columns per group. ``events`` must be stored or materialized."""
    creates_urgent_task = is_urgent_creation() & F.isnotnull("task_id")
    creation = F.when(creates_urgent_task, F.struct("occurred_at", "local_date"))
    task_history = scan(
        events, [*group_keys, "task_id"], order_by, {"creation": first_before(creation)}
    )

    is_end = is_session_end()
    has_quadrant = F.col("quadrant").isin(*QUADRANTS)
    secs_by_quadrant = {
        f"h1_focused_secs_{name}": sum_if(
            is_end & (F.col("quadrant") == name), "focused_secs"
        )
        for name in QUADRANTS
    }
    focus_aggs = {
        **secs_by_quadrant,
        "h1_sessions_finished": F.count_if(has_quadrant & is_type("pomodoro_finished")),
        "h1_sessions_abandoned": F.count_if(
            has_quadrant & is_type("pomodoro_abandoned")
        ),
    }
    age_micros = micros_between("creation.occurred_at", "occurred_at")
    task_metrics = task_history.groupBy(*group_keys, "task_id").agg(
        *alias_columns(focus_aggs),
        F.bool_or(creates_urgent_task).alias("urgent"),
        F.bool_or(F.expr("local_date > creation.local_date")).alias("seen_later"),
        F.min_by(
            age_micros,
            F.when(is_downgrade() & age_micros.isNotNull(), F.struct(*order_by)),
        ).alias("lag"),
    )

    middle_lag_sum = F.max("lower_middle") + F.max("upper_middle")
    metric_aggs = {
        "h1_total_focused_secs": F.sum(sum_columns(secs_by_quadrant)),
        **{name: F.sum(name) for name in focus_aggs},
        "h2_urgent_tasks": F.count_if("urgent"),
        "h2_downgraded": F.count("lag"),
        "h2_downgraded_within_72h": F.count_if(is_quick_downgrade("lag")),
        "h2_urgent_tasks_open_next_morning": F.count_if("seen_later"),
        "h2_median_days_to_downgrade": ratio_half_even(
            middle_lag_sum, 2 * MICROS_PER_DAY, 3
        ),
    }
    ranked = mark_median_rows(materialize(task_metrics), group_keys, "lag", "task_id")
    return ranked.groupBy(*group_keys).agg(*alias_columns(metric_aggs))


def unpivot_metrics(metrics: DataFrame) -> DataFrame:
    """Unpivot the metric columns into ``(metric, value)`` rows."""
    keys = [name for name in metrics.columns if name not in METRICS]
    double_metrics = metrics.selectExpr(
        *keys, *(f"double({name}) as {name}" for name in METRICS)
    )
    return double_metrics.unpivot(keys, list(METRICS), "metric", "value")


def event_type_counts(events: DataFrame) -> DataFrame:
    """Count events and active days per user and event type, including totals.

    Totals across users have a null ``user_id``; totals across types have the event type ``all``.
    """
    daily_counts = events.groupBy("user_id", "event_type", "local_date").count()
    return (
        daily_counts.cube("user_id", "event_type")
        .agg(
            F.sum("count").alias("events"),
            F.min("local_date").alias("first_day"),
            F.max("local_date").alias("last_day"),
            F.count_distinct("local_date").alias("active_days"),
        )
        .fillna({"event_type": "all"})
    )


def with_metric_rates(metrics: DataFrame) -> DataFrame:
    """Add the shares and rates derived from the headline metrics."""
    total_sessions = F.expr("h1_sessions_finished + h1_sessions_abandoned")
    shares = {
        f"{name}_share": ratio_half_even(
            f"h1_focused_secs_{name}", "h1_total_focused_secs", 4
        )
        for name in QUADRANTS
    }
    rates = {
        "do_vs_schedule": ratio_half_even(
            "h1_focused_secs_do", "h1_focused_secs_schedule", 3
        ),
        "abandon_rate": ratio_half_even("h1_sessions_abandoned", total_sessions, 4),
        "downgrade_rate": ratio_half_even("h2_downgraded", "h2_urgent_tasks", 4),
        "downgrade_rate_within_72h": ratio_half_even(
            "h2_downgraded_within_72h", "h2_urgent_tasks", 4
        ),
        "downgrade_rate_among_open_next_morning": ratio_half_even(
            "h2_downgraded", "h2_urgent_tasks_open_next_morning", 4
        ),
    }
    return metrics.withColumns(shares | rates).fillna(0.0, list(shares))


def build_answer_key(
    metrics: DataFrame, events: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Combine each user's metrics, shares, rates, event counts and quarantined row count."""
    type_stats = events.groupBy("user_id", "event_type").agg(
        F.count("*").alias("events"),
        F.min("local_date").alias("first_day"),
        F.max("local_date").alias("last_day"),
    )
    # The collected list is bounded: one entry per event type, so at most twelve.
    count_entries = F.sort_array(F.collect_list(F.struct("event_type", "events")))
    user_stats = type_stats.groupBy("user_id").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("events").alias("events"),
        F.map_from_entries(count_entries).alias("event_counts"),
    )
    quarantine_counts = quarantined.groupBy("user_id").agg(
        F.count("*").alias("quarantined_rows")
    )
    return (
        user_stats.join(with_metric_rates(metrics), "user_id")
        .join(quarantine_counts, "user_id", "full")
        .fillna(0, ["events", "quarantined_rows"])
    )


def data_loss_impact(device_events: DataFrame, staged: DataFrame) -> DataFrame:
    """Compare each device's metrics over its full log with those over its staged events."""
    columns = (
        "device_id",
        "seq",
        "task_id",
        "quadrant",
        "from_quadrant",
        "occurred_at",
    )
    deduplicated = first_row_per_key(
        device_events.select(
            *columns, "event_id", "event_type", "local_date", "payload.focused_secs"
        ),
        ["device_id", "event_id"],
        ["seq"],
    )
    # Use a sort-merge join: Spark underestimates IDs parsed on the fly and would broadcast them.
    staged_ids = staged.selectExpr("event_id", "true as arrived").hint("merge")
    flagged = skew_join(deduplicated, staged_ids, ["event_id"], "left")
    # Keep lost events in the recoverable log with a null type and task. They contribute to no
    # metric, but a device that lost all its events still appears with zero counts.
    is_full_log = F.col("whole_log")
    is_included = is_full_log | is_true("arrived")
    both_logs = (
        materialize(flagged.drop("event_id"))
        .withColumn("whole_log", F.explode(F.lit([True, False])))
        .withColumns(
            {
                name: F.when(is_included, F.col(name))
                for name in ("event_type", "task_id")
            }
        )
    )
    metrics = headline_metrics(
        both_logs, ["device_id", "whole_log"], ["occurred_at", "seq"]
    )
    return (
        unpivot_metrics(metrics)
        .groupBy("device_id", "metric")
        .agg(
            max_if(is_full_log, "value").alias("full_value"),
            max_if(~is_full_log, "value").alias("recoverable_value"),
        )
        .withColumn("difference", F.expr("round(full_value - recoverable_value, 3)"))
    )
