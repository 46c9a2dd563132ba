"""Reconstruct the app's task list by replaying the event log.

Every event overwrites part of a task, and a creation overwrites all of it. The final state
therefore depends only on the latest event of each change type, which a plain aggregation finds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from focuslake.contract import EVENT_TIME_ORDER, TASK_KEY
from focuslake.functions.columns import (
    first_matching_label,
    is_true,
    alias_columns,
    make_struct,
)
from focuslake.functions.events import is_task_event, is_type
from focuslake.operators.tasks import planned_day

# Maps each change type to its event types and required fields.
_CHANGE_TYPES = {
    "creation": (("task_created",), ("task_text", "quadrant", "task_date")),
    "edit": (("task_edited",), ("new_text",)),
    "move": (("task_moved",), ("quadrant",)),
    "carry": (("task_carried_over",), ("to_date",)),
    "tick": (("task_completed", "task_reopened"), ("event_type",)),
    "deletion": (("task_deleted",), ()),
}
_COMPARED_FIELDS = ("text", "quadrant", "done", "plan_date")


def _change_structs(order_by: Sequence[str]) -> dict[str, Column]:
    """Build a struct per change type that sorts in event order and is null for other types."""
    position = F.struct(*order_by).alias("position")
    return {
        change_type: F.when(is_type(*event_types), F.struct(position, *fields))
        for change_type, (event_types, fields) in _CHANGE_TYPES.items()
    }


def _resolve_task_states(latest_changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Derive task states from the latest change of each type, ignoring any before creation."""

    def is_after_creation(change_type: str) -> Column:
        return is_true(F.expr(f"{change_type}.position > creation.position"))

    def resolve_field(change_type: str, field: str, creation_field: str) -> Column:
        updated_value = F.when(
            is_after_creation(change_type), F.col(f"{change_type}.{field}")
        )
        return updated_value.otherwise(F.col(f"creation.{creation_field}"))

    is_done = is_after_creation("tick") & (F.col("tick.event_type") == "task_completed")
    return latest_changes.filter(
        F.isnotnull("creation") & ~is_after_creation("deletion")
    ).select(
        *keys,
        resolve_field("edit", "new_text", "task_text").alias("text"),
        resolve_field("move", "quadrant", "quadrant").alias("quadrant"),
        is_done.alias("done"),
        resolve_field("carry", "to_date", "task_date").alias("plan_date"),
        F.col("creation.position.occurred_at").alias("created_at"),
        F.when(is_done, F.col("tick.position.occurred_at")).alias("completed_at"),
    )


def get_current_tasks(
    events: DataFrame,
    keys: Sequence[str] = TASK_KEY,
    order_by: Sequence[str] = EVENT_TIME_ORDER,
) -> DataFrame:
    """Return the tasks that exist after replay. ``order_by`` must include ``occurred_at``."""
    latest = {name: F.max(change) for name, change in _change_structs(order_by).items()}
    return _resolve_task_states(
        events.filter(is_task_event()).groupBy(*keys).agg(*alias_columns(latest)), keys
    )


def build_daily_task_lists(events: DataFrame) -> DataFrame:
    """Build an end-of-day snapshot of each day's task list.

    A task can only be listed on a date it was planned for at some point, so placeholder rows are
    added only for those dates. The window runs over one row per task and day.
    """
    change_row = make_struct(
        list_date=F.col("local_date"),
        change=make_struct(**_change_structs(EVENT_TIME_ORDER)),
    )
    placeholder_row = make_struct(list_date=planned_day(), change=None)
    daily_changes = (
        events.filter(is_task_event())
        .select(*TASK_KEY, F.inline(F.array(change_row, placeholder_row)))
        .filter("list_date is not null")
        .groupBy(*TASK_KEY, "list_date")
        .agg(*(F.max(f"change.{name}").alias(name) for name in _CHANGE_TYPES))
    )
    window = Window.partitionBy(*TASK_KEY).orderBy("list_date")
    latest = daily_changes.withColumns(
        {name: F.max(name).over(window) for name in _CHANGE_TYPES}
    )
    states = _resolve_task_states(latest, [*TASK_KEY, "list_date"])
    return states.filter("plan_date = list_date").drop("plan_date", "created_at")


def find_state_drift(device_events: DataFrame, device_tasks: DataFrame) -> DataFrame:
    """Find tasks whose state on a device differs from a replay of that device's event log."""
    keys = ["device_id", "task_id"]
    events = device_events.filter("task_id is not null").selectExpr(
        *keys,
        "occurred_at",
        "seq",
        "event_type",
        "quadrant",
        "payload.text as task_text",
        "coalesce(payload.date, local_date) as task_date",
        "payload.new_text",
        "payload.to_date",
    )
    state = F.struct(*_COMPARED_FIELDS)
    replayed = get_current_tasks(events, keys, ["occurred_at", "seq"]).select(
        *keys, state.alias("logged")
    )
    joined = replayed.join(
        device_tasks.select(*keys, state.alias("listed")), keys, "full"
    )

    differs = F.col("logged") != F.col("listed")
    drift_conditions = {
        "only_in_list": F.isnull("logged"),
        "only_in_log": F.isnull("listed"),
        "differs": differs,
    }
    mismatched_fields = [
        F.when(~F.equal_null(f"logged.{name}", f"listed.{name}"), name)
        for name in _COMPARED_FIELDS
    ]
    return joined.select(
        *keys,
        first_matching_label(drift_conditions).alias("drift"),
        F.when(differs, F.concat_ws(",", *mismatched_fields)).alias("fields"),
    ).filter("drift is not null")
