"""Parse, cast and validate the raw event lines delivered to the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from focuslake import contract
from focuslake.functions.clock import (
    has_offset,
    is_known_zone,
    parse_date,
    parse_timestamp,
)
from focuslake.functions.columns import built_once, first_matching_label, alias_columns
from focuslake.functions.events import (
    is_focus_event,
    is_session_end,
    is_task_event,
    is_type,
)
from focuslake.functions.json_text import json_fields
from focuslake.functions.text import (
    matches_pattern,
    is_one_of,
    parse_boolean,
    parse_int,
)
from focuslake.operators.relational import evaluate_once

EVENT_COLUMNS = (
    "event_id",
    "event_type",
    "task_id",
    "quadrant",
    "from_quadrant",
    "pomodoro_id",
    "occurred_at",
    "local_date",
    "timezone",
    "source",
    "timestamp_repaired",
    "task_text",
    "task_date",
    "old_text",
    "new_text",
    "from_date",
    "to_date",
    "planned_secs",
    "focused_secs",
    "early",
    "reason",
)

# All fields are read as strings except schema_version, which is null unless it is a JSON integer.
_FIELDS = """
    event_id string, schema_version bigint, event_type string, task_id string, quadrant string,
    from_quadrant string, pomodoro_id string, occurred_at string, local_date string,
    timezone string, source string,
    payload struct<
        text string, date string, old_text string, new_text string, from_date string,
        to_date string, planned_secs string, focused_secs string, early string, reason string>
"""

# The JSON path and parser for each non-string field, in order of error precedence.
_TYPED_FIELDS = {
    "occurred_at": ("occurred_at", lambda text: parse_timestamp(text, "timezone")),
    "local_date": ("local_date", parse_date),
    "task_date": ("payload.date", parse_date),
    "from_date": ("payload.from_date", parse_date),
    "to_date": ("payload.to_date", parse_date),
    "planned_secs": ("payload.planned_secs", parse_int),
    "focused_secs": ("payload.focused_secs", parse_int),
    "early": ("payload.early", parse_boolean),
}


def validate(lines: DataFrame) -> DataFrame:
    """Parse each row's ``body`` into the typed :data:`EVENT_COLUMNS` and add ``invalid_reason``.

    The reason is the first rule the body violates, or null. No row is dropped and malformed input
    cannot fail the job. This is a projection without a shuffle, so it also runs on streams.
    """
    raw_fields, typed_columns, reason, output_columns = _build_expressions()
    validated = evaluate_once(
        lines.select("*", raw_fields).withColumns(typed_columns),
        "invalid_reason",
        reason,
    )
    return validated.select(*lines.columns, *output_columns, "invalid_reason")


def filter_valid(validated: DataFrame) -> DataFrame:
    return validated.filter("invalid_reason is null")


def filter_invalid(validated: DataFrame) -> DataFrame:
    return validated.filter("invalid_reason is not null")


@built_once
def _build_expressions() -> tuple[Column, dict[str, Column], Column, list[Column]]:
    """Build expressions for the raw fields, typed columns, invalid reason and output columns."""
    typed_columns = {
        f"typed_{name}": parse(path) for name, (path, parse) in _TYPED_FIELDS.items()
    }
    output_columns = {
        **{name: F.col(name) for name in EVENT_COLUMNS},
        **{name: F.col(f"typed_{name}") for name in _TYPED_FIELDS},
        **{
            name: F.col(f"payload.{name}")
            for name in ("old_text", "new_text", "reason")
        },
        "task_text": F.col("payload.text"),
        "timestamp_repaired": ~has_offset("occurred_at"),
    }
    return (
        json_fields("body", _FIELDS),
        typed_columns,
        first_matching_label(_rules()),
        alias_columns(output_columns),
    )


def _rules() -> dict[str, Column]:
    """Map each quarantine reason to its failure condition, in order of precedence."""

    def is_either_null(first: str, second: str) -> Column:
        return F.isnull(first) | F.isnull(second)

    def is_unknown_quadrant(name: str) -> Column:
        return ~F.col(name).isin(*contract.QUADRANTS)

    is_move = is_type("task_moved")
    is_supported = F.col("schema_version").eqNullSafe(contract.SCHEMA_VERSION)
    timestamp_pattern = f"{contract.LOCAL_TIMESTAMP_PATTERN}{contract.OFFSET_PATTERN}?"
    rules = {
        "invalid event_id": ~matches_pattern("event_id", contract.UUID_PATTERN),
        "unsupported schema_version": ~is_supported,
        "unknown event_type": ~is_one_of("event_type", contract.EVENT_TYPES),
        "unknown quadrant": is_unknown_quadrant("quadrant"),
        "unknown from_quadrant": is_unknown_quadrant("from_quadrant"),
        "missing timezone": F.isnull("timezone") | (F.col("timezone") == ""),
        "unparseable occurred_at": ~matches_pattern("occurred_at", timestamp_pattern),
        "invalid local_date": ~matches_pattern("local_date", contract.DATE_PATTERN),
        "unknown source": ~is_one_of("source", contract.SOURCES),
        "task event without task or quadrant": is_task_event()
        & is_either_null("task_id", "quadrant"),
        "move without a real from_quadrant": is_move
        & (F.isnull("from_quadrant") | (F.col("from_quadrant") == F.col("quadrant"))),
        "from_quadrant on a non-move": ~is_move & F.isnotnull("from_quadrant"),
        "focus event without pomodoro_id": is_focus_event() & F.isnull("pomodoro_id"),
        "created without text or date": is_type("task_created")
        & is_either_null("payload.text", "payload.date"),
        "carry without dates": is_type("task_carried_over")
        & is_either_null("payload.from_date", "payload.to_date"),
        "session end without durations": is_session_end()
        & is_either_null("payload.focused_secs", "payload.planned_secs"),
        "unknown timezone": ~is_known_zone("timezone"),
    }
    for name, (path, _) in _TYPED_FIELDS.items():
        field = path.removeprefix("payload.")
        rules[f"uncastable {field}"] = F.isnotnull(path) & F.isnull(f"typed_{name}")
    return rules
