"""Test warehouse and strict schema validation on synthetic events, one defect at a time."""

import json
from datetime import UTC, datetime

from focuslake.contract import EVENT_TYPES
from focuslake.operators import staging, strict
from focuslake.operators.validation import validate
from tests.builders import at, day, make_raw_rows, event, move_event, table, uuid
from tests.support import get_single_row, values


def created(**fields):
    return event("task_created", at(9), **fields)


def finished(**fields):
    return event("pomodoro_finished", at(9), **fields)


def carry_over_event(**fields):
    return event("task_carried_over", at(9), **fields)


def make_body_with_number(event_factory, field, number_literal):
    """Return a JSON body with `field` set to `number_literal`, written verbatim as a number."""
    return json.dumps(event_factory(**{field: "?"})).replace('"?"', number_literal)


# Each case is (body, warehouse rejection reason, whether the body conforms to the schema).
CASES = [
    *((event(kind, at(9)), None, True) for kind in EVENT_TYPES if kind != "task_moved"),
    (move_event(at(9), "do", "schedule"), None, True),
    (finished(task=None, quadrant=None), None, True),
    ("[]", "invalid event_id", False),
    ("{not json", "invalid event_id", False),
    (json.dumps(created()) + " trailing", "invalid event_id", False),
    (json.dumps([created()]), "invalid event_id", False),
    (created(event_id=uuid(1) + "\n"), "invalid event_id", False),
    (created(event_id=uuid(1).upper(), source="App"), "invalid event_id", False),
    (created(schema_version="1"), "unsupported schema_version", False),
    (created(schema_version=1.0), "unsupported schema_version", True),
    (created(event_type="task_done"), "unknown event_type", False),
    (created(quadrant="Do "), "unknown quadrant", False),
    (move_event(at(9), "later", "do"), "unknown from_quadrant", False),
    (created(timezone=""), "missing timezone", False),
    (created(occurred_at="2026-01-05 09:00:00Z"), "unparseable occurred_at", False),
    (created(local_date="2026/01/05"), "invalid local_date", False),
    (created(source="import"), "unknown source", False),
    (created(task=None), "task event without task or quadrant", False),
    (move_event(at(9), "do", "do"), "move without a real from_quadrant", True),
    (created(from_quadrant="do"), "from_quadrant on a non-move", False),
    (finished(pomodoro_id=None), "focus event without pomodoro_id", False),
    (created(payload=["text", "date"]), "created without text or date", False),
    (carry_over_event(to_date=None), "carry without dates", True),
    (finished(planned_secs=None), "session end without durations", False),
    (created(timezone="Atlantis/Harbour"), "unknown timezone", True),
    (created(timezone=7), "unknown timezone", False),
    (created(occurred_at="2026-02-30T09:00:00Z"), "uncastable occurred_at", False),
    (created(local_date="2026-13-40"), "uncastable local_date", True),
    (created(date="tomorrow"), "uncastable date", False),
    (carry_over_event(from_date="x", to_date="y"), "uncastable from_date", True),
    (carry_over_event(to_date="2026-1-6"), "uncastable to_date", True),
    (
        make_body_with_number(created, "schema_version", "1.00000000000000001"),
        "unsupported schema_version",
        False,
    ),
    (
        make_body_with_number(finished, "focused_secs", "600.00000000000001"),
        "uncastable focused_secs",
        False,
    ),
    (
        make_body_with_number(finished, "focused_secs", "6e2"),
        "uncastable focused_secs",
        True,
    ),
    (
        make_body_with_number(finished, "focused_secs", "1.25e12"),
        "uncastable focused_secs",
        True,
    ),
    (finished(planned_secs=1500.0), "uncastable planned_secs", True),
    (finished(focused_secs=2**31), "uncastable focused_secs", True),
    (finished(early="maybe"), "uncastable early", True),
    (created(occurred_at="2026-01-05T09:00:00"), None, False),
    (created() | {"retry": True}, None, False),
    (created(task_id="7"), None, False),
    (created(pomodoro_id=uuid(2)), None, False),
    (created(text=""), None, False),
    (created(text=42), None, False),
    (event("task_edited", at(9), payload={"new_text": "x"}), None, False),
    (event("task_edited", at(9), old_text=None), None, True),
    (event("task_completed", at(9), payload=None), None, False),
    (event("pomodoro_started", at(9), payload={}), None, False),
    (finished(focused_secs="600"), None, False),
    (finished(focused_secs=-1), None, False),
]


def make_raw_cases(spark):
    return table(spark, "raw_events", make_raw_rows([body for body, _, _ in CASES]))


def test_invalid_reason_is_first_failed_rule(spark):
    actual = values(validate(make_raw_cases(spark)), "line_no", "invalid_reason")
    assert actual == [
        (line, reason) for line, (_, reason, _) in enumerate(CASES, start=1)
    ]


def test_strict_schema_check_is_independent_of_warehouse_validation(spark):
    checked_df = strict.check_schema(make_raw_cases(spark)).selectExpr(
        "line_no", "problem is null as ok"
    )
    actual = values(checked_df, "line_no", "ok")
    assert actual == [
        (line, conforms) for line, (_, _, conforms) in enumerate(CASES, start=1)
    ]


def test_staging_keeps_first_valid_delivery_and_repairs_timestamp(spark):
    original = created(
        occurred_at="2025-11-02T01:30:00.25", timezone="America/New_York"
    )
    rows = make_raw_rows([original | {"source": "?"}, original]) + make_raw_rows(
        [original | {"quadrant": "schedule"}], day(1), user_id=2
    )
    validated_df = validate(table(spark, "raw_events", rows))

    staged = get_single_row(staging.stage(validated_df))
    assert (staged["user_id"], staged["line_no"], staged["quadrant"]) == (1, 2, "do")
    assert staged["timestamp_repaired"]
    assert staged["occurred_at"] == datetime(2025, 11, 2, 5, 30, 0, 250_000, tzinfo=UTC)
    rejected = get_single_row(staging.build_quarantine(validated_df))
    assert (rejected["raw_body"], rejected["recovered"]) == (rows[0]["body"], True)


def test_staged_and_unstageable_rows_cover_all_input(spark):
    raw_df = make_raw_cases(spark)
    checked_df = strict.without_stageable_bodies(strict.check_schema(raw_df))
    staged_line_nos = values(strict.stage_strict(checked_df), "line_no")
    expected = [
        row
        for row in values(raw_df, "line_no", "body")
        if row[0] not in staged_line_nos
    ]
    assert values(strict.filter_unstageable(checked_df), "line_no", "body") == expected


def test_resolves_legacy_taipei_timezone_alias(spark):
    body = created(timezone="ROC", occurred_at="2026-01-05T09:00:00")
    staged_df = staging.stage(
        validate(table(spark, "raw_events", make_raw_rows([body])))
    )
    assert values(staged_df, "timezone", "occurred_at") == [("ROC", at(1))]


def test_number_in_text_field_preserves_value_but_not_formatting(spark):
    bodies = [
        make_body_with_number(created, "text", literal)
        for literal in ("12", "1.50", "1e2")
    ]
    staged_df = staging.stage(
        validate(table(spark, "raw_events", make_raw_rows(bodies)))
    )
    assert values(staged_df, "line_no", "task_text") == [
        (1, "12"),
        (2, "1.5"),
        (3, "100.0"),
    ]
