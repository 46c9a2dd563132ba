"""Rebuild task state and history from staged events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from focuslake.contract import DELIVERY_ORDER, TASK_KEY
from focuslake.functions.columns import (
    first_matching_label,
    max_if,
    min_if,
    make_struct,
    sum_if,
)
from focuslake.functions.events import (
    is_downgrade,
    is_session_end,
    is_task_event,
    is_type,
    is_urgent,
    move_direction,
)
from focuslake.operators.ordered import count_before, last_before, scan
from focuslake.sources.scratch import materialize


def _latest_first_key(*fields: str) -> Column:
    """Wrap the fields in a struct that sorts the latest event first, then by smallest event id."""
    return F.struct((-F.unix_micros("occurred_at")).alias("age"), "event_id", *fields)


def rebuild_tasks(events: DataFrame) -> DataFrame:
    """Build one row per task in a single aggregation, including tasks with no creation event."""
    creation = F.struct(
        "occurred_at", "event_id", "local_date", "quadrant", "task_text", "task_date"
    )
    is_carryover = is_type("task_carried_over")
    is_completion_change = is_type("task_completed", "task_reopened")
    aggregated = (
        events.filter("task_id is not null")
        .groupBy(*TASK_KEY)
        .agg(
            min_if(is_type("task_created"), creation).alias("creation"),
            min_if(is_type("task_edited"), _latest_first_key("new_text")).alias("edit"),
            min_if(is_task_event(), _latest_first_key("quadrant")).alias("change"),
            min_if(
                is_completion_change, _latest_first_key("event_type", "occurred_at")
            ).alias("tick"),
            max_if(is_carryover, "to_date").alias("carried_to"),
            F.count_if(is_carryover).alias("carry_count"),
            F.count_if(is_type("task_moved")).alias("move_count"),
            min_if(is_downgrade(), "occurred_at").alias("first_downgrade_at"),
            max_if(is_type("task_deleted"), "occurred_at").alias("deleted_at"),
            F.max("local_date").alias("last_active_on"),
        )
    )
    is_done = F.col("tick.event_type") == "task_completed"
    status = first_matching_label(
        {"deleted": F.isnotnull("deleted_at"), "done": is_done}
    ).otherwise("open")
    return aggregated.select(
        *TASK_KEY,
        F.isnotnull("creation").alias("has_create_event"),
        F.col("creation.occurred_at").alias("created_at"),
        F.col("creation.local_date").alias("created_date"),
        F.col("creation.quadrant").alias("created_quadrant"),
        is_urgent("creation.quadrant").alias("created_urgent"),
        F.coalesce("edit.new_text", "creation.task_text").alias("task_text"),
        F.col("change.quadrant").alias("current_quadrant"),
        F.coalesce("carried_to", "creation.task_date").alias("planned_date"),
        "carry_count",
        "move_count",
        "first_downgrade_at",
        F.when(is_done, F.col("tick.occurred_at")).alias("completed_at"),
        "deleted_at",
        status.alias("status"),
        F.expr("last_active_on > creation.local_date as open_next_morning"),
    )


def planned_day() -> Column:
    """Return the planned date set by a creation or carryover event, or null for other events."""
    return F.when(is_type("task_created"), F.col("task_date")).when(
        is_type("task_carried_over"), F.col("to_date")
    )


def task_days(events: DataFrame) -> DataFrame:
    """Return each task's end-of-day quadrant for every planned date on which it changed."""
    activity_entry = make_struct(
        plan_date=F.col("local_date"), change=_latest_first_key("quadrant")
    )
    plan_entry = make_struct(plan_date=planned_day(), change=None)
    return (
        events.filter(is_task_event())
        .select(*TASK_KEY, F.inline(F.array(activity_entry, plan_entry)))
        .filter("plan_date is not null")
        .groupBy(*TASK_KEY, "plan_date")
        .agg(
            F.min("change").alias("last_change"),
            F.bool_or(F.isnull("change")).alias("planned"),
        )
        .filter("planned and last_change is not null")
        .select(*TASK_KEY, "plan_date", "last_change.quadrant")
    )


def build_quadrant_history(events: DataFrame) -> DataFrame:
    """Build each task's quadrant intervals (SCD Type 2), with totals for sessions ending in each.

    Session ends are merged into the task's timeline, after task events with the same timestamp,
    so they are assigned to an interval without a range join.
    """
    timeline = (
        events.filter("task_id is not null")
        .filter(is_task_event() | is_session_end())
        .withColumn("is_end", is_session_end())
        .select(
            *TASK_KEY,
            "occurred_at",
            "is_end",
            *DELIVERY_ORDER,
            "quadrant",
            "focused_secs",
        )
    )
    is_end = F.col("is_end")
    opens_interval = F.col("opens_stay")
    prior_intervals = F.col("stays_before")
    numbered = scan(
        materialize(timeline),
        TASK_KEY,
        ["occurred_at", "is_end", *DELIVERY_ORDER],
        {"previous": last_before(F.when(~is_end, F.col("quadrant")))},
        {"opens_stay": F.expr("not is_end and quadrant is distinct from previous")},
        {"stays_before": count_before(opens_interval)},
    )

    # The event that opens an interval also closes the previous one, so it belongs to both.
    interval_no = F.explode(
        F.sequence(prior_intervals, prior_intervals + opens_interval.cast("bigint"))
    )
    is_opening = F.col("stay_no") > prior_intervals
    is_closing = opens_interval & (F.col("stay_no") == prior_intervals)
    return (
        numbered.filter(opens_interval | is_end)
        .withColumn("stay_no", interval_no)
        .filter("stay_no > 0")
        .groupBy(*TASK_KEY, F.col("stay_no").cast("int").alias("stay_no"))
        .agg(
            max_if(is_opening, "quadrant").alias("quadrant"),
            max_if(is_opening, "occurred_at").alias("valid_from"),
            max_if(is_closing, "occurred_at").alias("valid_to"),
            max_if(is_opening, move_direction("previous", "quadrant")).alias(
                "direction"
            ),
            F.count_if(is_end).alias("sessions"),
            sum_if(is_end, "focused_secs").alias("focused_secs"),
        )
    )
