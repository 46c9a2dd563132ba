"""Predicates over event rows and quadrants."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from focuslake.contract import (
    FOCUS_EVENTS,
    IMPORTANT_QUADRANTS,
    QUADRANT_LABELS,
    QUADRANTS,
    QUICK_DOWNGRADE_HOURS,
    SESSION_END_EVENTS,
    TASK_EVENTS,
    URGENT_QUADRANTS,
)
from focuslake.functions.clock import MICROS_PER_HOUR
from focuslake.functions.columns import (
    ColumnOrName,
    as_column,
    first_matching_label,
    is_true,
    map_lookup,
)
from focuslake.functions.text import is_one_of


def is_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


def is_task_event() -> Column:
    return is_type(*TASK_EVENTS)


def is_focus_event() -> Column:
    return is_type(*FOCUS_EVENTS)


def is_session_end() -> Column:
    return is_type(*SESSION_END_EVENTS)


def delay_days() -> Column:
    """Return the number of calendar days from an event's local date to its arrival date."""
    return F.datediff("arrived_on", "local_date")


def is_urgent(quadrant: ColumnOrName) -> Column:
    return is_one_of(quadrant, URGENT_QUADRANTS)


def is_important(quadrant: ColumnOrName) -> Column:
    return is_one_of(quadrant, IMPORTANT_QUADRANTS)


def quadrant_for(urgent: Column, important: Column) -> Column:
    """Derive a task's quadrant from its urgent and important flags."""
    conditions = {"do": urgent & important, "schedule": important, "delegate": urgent}
    return first_matching_label(conditions).otherwise("eliminate")


def quadrant_label(quadrant: ColumnOrName) -> Column:
    """The name that people see; an unknown quadrant is shown as it is."""
    return F.coalesce(map_lookup(QUADRANT_LABELS, quadrant), quadrant)


def quadrant_subtitle(quadrant: ColumnOrName) -> Column:
    """What a quadrant stands for: ``Urgent · Important``, one of the two, or ``Neither``."""
    flags = (
        F.when(is_urgent(quadrant), "Urgent"),
        F.when(is_important(quadrant), "Important"),
    )
    return F.coalesce(F.nullif(F.concat_ws(" · ", *flags), F.lit("")), F.lit("Neither"))


def loses_urgency(from_quadrant: ColumnOrName, to_quadrant: ColumnOrName) -> Column:
    """Check whether a move goes from an urgent quadrant to a valid non-urgent one."""
    return (
        is_urgent(from_quadrant)
        & is_one_of(to_quadrant, QUADRANTS)
        & ~is_urgent(to_quadrant)
    )


def is_urgent_creation() -> Column:
    return is_type("task_created") & is_urgent("quadrant")


def is_downgrade() -> Column:
    return is_type("task_moved") & loses_urgency("from_quadrant", "quadrant")


def is_quick_downgrade(lag_micros: ColumnOrName) -> Column:
    """Check whether a downgrade occurred at most 72 hours after creation; false for null."""
    return is_true(as_column(lag_micros) <= QUICK_DOWNGRADE_HOURS * MICROS_PER_HOUR)


def move_direction(from_quadrant: ColumnOrName, to_quadrant: ColumnOrName) -> Column:
    """Classify a move as ``down`` (urgency lost), ``up`` (urgency gained) or ``right``.

    Returns null if ``from_quadrant`` is null.
    """
    was_urgent = is_urgent(from_quadrant)
    now_urgent = is_urgent(to_quadrant)
    direction = first_matching_label(
        {"down": was_urgent & ~now_urgent, "up": now_urgent & ~was_urgent}
    ).otherwise("right")
    return F.when(F.isnotnull(from_quadrant), direction)
