"""Validation against the full published event schema, and a separate staging path built on it.

This module shares no rules with :mod:`focuslake.operators.validation`. The answer key and the log
audit depend on it, so a bug in the warehouse's own validation shows up as a mismatch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from focuslake import contract
from focuslake.contract import DELIVERY_ORDER
from focuslake.functions.clock import (
    has_offset,
    is_known_zone,
    parse_date,
    parse_timestamp,
)
from focuslake.functions.columns import (
    built_once,
    first_matching_label,
    is_true,
    alias_columns,
)
from focuslake.functions.events import (
    is_focus_event,
    is_session_end,
    is_task_event,
    is_type,
)
from focuslake.functions.json_text import json_fields, json_string, json_whole_number
from focuslake.functions.text import matches_pattern, is_one_of
from focuslake.operators.relational import (
    evaluate_once,
    deduplicate_against_history,
    deduplicate,
)

_IDENTITY_COLUMNS = (
    "event_type",
    "task_id",
    "quadrant",
    "from_quadrant",
    "pomodoro_id",
)
_FIELDS = """
    event_id string, schema_version variant, event_type string, task_id string, quadrant string,
    from_quadrant string, pomodoro_id string, occurred_at string, local_date string,
    timezone variant, source string,
    payload struct<
        text variant, date string, old_text variant, new_text variant, from_date variant,
        to_date variant, planned_secs variant, focused_secs variant>
"""
_MISSING_OFFSET_ERROR = "occurred_at has no offset"
_MAX_INT = 2**31 - 1


def check_schema(lines: DataFrame) -> DataFrame:
    """Parse each ``body`` and add its fields and ``problem``: the first failed rule, or null.

    The schema is more permissive than staging for some values, so dates remain strings and
    seconds are doubles.
    """
    fields, typed, error, output_columns = _build_expressions()
    validated = evaluate_once(
        lines.select("*", fields).withColumns(typed), "problem", error
    )
    return validated.select(*lines.columns, *output_columns, "problem")


def filter_conforming(validated: DataFrame) -> DataFrame:
    return validated.filter("problem is null")


def stage_strict(validated: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Return one typed row per event, excluding events already in ``staged``.

    Each row comes from the first delivery that conforms to the schema or only lacks a UTC offset.
    """
    return deduplicate_against_history(
        _select_stageable(validated), staged, "event_id", DELIVERY_ORDER
    )


def stage_materialized_strict(validated: DataFrame) -> DataFrame:
    """Stage materialized input like :func:`stage_strict`, shuffling only possible duplicates."""
    return deduplicate(_select_stageable(validated), ["event_id"], DELIVERY_ORDER)


def _select_stageable(validated: DataFrame) -> DataFrame:
    return validated.filter(_is_stageable()).select(
        "event_id",
        "user_id",
        *_IDENTITY_COLUMNS,
        "occurred_at",
        F.col("local_date").try_cast("date").alias("local_date"),
        F.when(is_session_end(), F.col("focused_secs").try_cast("int")).alias(
            "focused_secs"
        ),
        *DELIVERY_ORDER,
    )


def filter_unstageable(validated: DataFrame) -> DataFrame:
    """Return the raw deliveries that :func:`stage_strict` rejects."""
    return validated.filter(~_is_stageable()).select(*DELIVERY_ORDER, "user_id", "body")


def without_stageable_bodies(validated: DataFrame) -> DataFrame:
    """Keep ``body`` only on rejected rows to save storage."""
    return validated.withColumn("body", F.when(~_is_stageable(), F.col("body")))


@built_once
def _is_stageable() -> Column:
    return is_true(
        (F.isnull("problem") | (F.col("problem") == _MISSING_OFFSET_ERROR))
        & is_known_zone("timezone")
        & parse_date("local_date").isNotNull()
        & (~is_session_end() | (F.col("focused_secs") <= _MAX_INT))
    )


@built_once
def _build_expressions() -> tuple[Column, dict[str, Column], Column, list[Column]]:
    """Return the parsed fields, typed columns, validation error and output columns, in order."""
    typed_columns = {
        "zone": json_string("timezone"),
        "instant": parse_timestamp("occurred_at", json_string("timezone")),
        "planned_secs": json_whole_number("payload.planned_secs"),
        "focused_secs": json_whole_number("payload.focused_secs"),
    }
    output_columns = {
        **{name: F.col(name) for name in ("event_id", *_IDENTITY_COLUMNS)},
        "occurred_at": F.col("instant"),
        "local_date": F.col("local_date"),
        "timezone": F.col("zone"),
        "task_date": F.col("payload.date"),
        "from_date": F.try_variant_get("payload.from_date", "$", "string"),
        "to_date": F.try_variant_get("payload.to_date", "$", "string"),
        "planned_secs": F.col("planned_secs"),
        "focused_secs": F.col("focused_secs"),
    }
    return (
        json_fields("body", _FIELDS),
        typed_columns,
        first_matching_label(_rules()),
        alias_columns(output_columns),
    )


def _rules() -> dict[str, Column]:
    """Map each error message to its failure condition. The only recoverable error comes last."""

    def is_invalid_uuid(name: str) -> Column:
        return F.isnotnull(name) & ~matches_pattern(name, contract.UUID_PATTERN)

    def is_nonempty(text: Column) -> Column:
        return is_true(text != "")

    def is_nonnegative_int(name: str) -> Column:
        return is_true((F.col(name) >= 0) & (F.col(name) % 1 == 0))

    def is_missing_either_key(first_key: str, second_key: str) -> Column:
        return F.isnull(f"payload.{first_key}") | F.isnull(f"payload.{second_key}")

    keys = F.sort_array(F.array_distinct(F.json_object_keys("body")))
    timestamp_pattern = f"{contract.LOCAL_TIMESTAMP_PATTERN}{contract.OFFSET_PATTERN}?"
    has_text = is_nonempty(json_string("payload.text"))
    return {
        "not an object with exactly the twelve event keys": ~is_true(
            keys == F.lit(sorted(contract.EVENT_KEYS))
        ),
        "schema_version is not the number 1": ~is_true(
            json_whole_number("schema_version") == contract.SCHEMA_VERSION
        ),
        "event_id is not a uuid": ~matches_pattern("event_id", contract.UUID_PATTERN),
        "event_type is unknown": ~is_one_of("event_type", contract.EVENT_TYPES),
        "source is unknown": ~is_one_of("source", contract.SOURCES),
        "task_id is not a uuid": is_invalid_uuid("task_id"),
        "pomodoro_id is not a uuid": is_invalid_uuid("pomodoro_id"),
        "quadrant is unknown": ~F.col("quadrant").isin(*contract.QUADRANTS),
        "from_quadrant is unknown": ~F.col("from_quadrant").isin(*contract.QUADRANTS),
        "payload is not an object": F.isnull("payload"),
        "timezone is not a nonempty string": ~is_nonempty(F.col("zone")),
        "occurred_at is not a real time": ~matches_pattern(
            "occurred_at", timestamp_pattern
        )
        | F.isnull("instant"),
        "local_date is not shaped like a date": ~matches_pattern(
            "local_date", contract.DATE_PATTERN
        ),
        "from_quadrant belongs on moves, and only there": is_type("task_moved")
        != F.isnotnull("from_quadrant"),
        "pomodoro_id belongs on focus events, and only there": is_focus_event()
        != F.isnotnull("pomodoro_id"),
        "a task event needs task_id and quadrant": is_task_event()
        & (F.isnull("task_id") | F.isnull("quadrant")),
        "a creation needs text and a date": is_type("task_created")
        & ~(has_text & matches_pattern("payload.date", contract.DATE_PATTERN)),
        "an edit needs old_text and new_text": is_type("task_edited")
        & is_missing_either_key("old_text", "new_text"),
        "a carry needs from_date and to_date": is_type("task_carried_over")
        & is_missing_either_key("from_date", "to_date"),
        "planned_secs is not a whole, nonnegative number": (
            is_type("pomodoro_started", *contract.SESSION_END_EVENTS)
            & ~is_nonnegative_int("planned_secs")
        ),
        "focused_secs is not a whole, nonnegative number": (
            is_session_end() & ~is_nonnegative_int("focused_secs")
        ),
        _MISSING_OFFSET_ERROR: ~has_offset("occurred_at"),
    }
