"""Does each user's delivered log tell a consistent story?

The audits take the result of :func:`audited_log`: all conforming deliveries, repeats included.
The state that a replay would hold at each row is expressed as running values, so no log, task or
session is ever walked in Python or has to fit into one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from focuslake.contract import DELIVERY_ORDER, SESSION_KEY, EVENT_TIME_ORDER, TASK_KEY
from focuslake.functions.clock import (
    MICROS_PER_SECOND,
    is_known_zone,
    to_local_date,
    micros_between,
)
from focuslake.functions.columns import is_true, map_lookup, max_if, make_struct
from focuslake.functions.events import (
    is_focus_event,
    is_session_end,
    is_task_event,
    is_type,
)
from focuslake.operators.ordered import (
    count_before,
    count_overall,
    first_before,
    last_before,
    scan,
)
from focuslake.operators.relational import first_row_per_key, flag_rows, union_all
from focuslake.operators.strict import filter_conforming
from focuslake.operators.tasks import planned_day
from focuslake.sources.scratch import materialize

# What each rule means. A rule is reported under its own name as the code ...
MESSAGES = {
    "schema": "the row does not conform to the event schema",
    "duplicate_event_id": "this event was delivered before",
    "out_of_order": "it happened before the row delivered just ahead of it",
    "local_date_mismatch": "local_date is not the day of occurred_at in the event's time zone",
    "duplicate_create": "the task was created before",
    "event_before_create": "the task has not been created",
    "event_after_delete": "the task was deleted before",
    "event_after_complete": "the task is done and was not reopened",
    "bad_move": "the move does not lead from the task's quadrant to another one",
    "quadrant_mismatch": "the task is in another quadrant",
    "bad_carry": "the carry does not lead from the planned day to a later one",
    "focus_on_closed_task": "the session starts on a task that is done or deleted",
    "focus_wrong_day": "the session starts on a task planned for another day",
    "pomodoro_overlap": "the user's previous session is still running",
    "pomodoro_unfinished": "the session never ends",
    "focus_over_planned": "more focus is reported than was planned",
    "focus_over_wall_clock": "more focus is reported than time has passed since the start",
}
# ... except these, which share the code pomodoro_sequence.
SEQUENCE_MESSAGES = {
    "started_twice": "the session was started before",
    "not_started": "the session has not been started",
    "after_end": "the session has ended",
    "other_task": "the session was started on another task",
    "wrong_order": "pauses and resumes do not alternate",
}

_VIOLATION_COLUMNS = (*DELIVERY_ORDER, "code", "user_id", "event_id")


def prepare_log_for_audit(checked: DataFrame) -> DataFrame:
    """The conforming rows of a schema check, materialized for the audits to read."""
    return materialize(filter_conforming(checked).drop("body", "problem"))


def delivery_violations(log: DataFrame) -> DataFrame:
    """Deliveries that repeat an event, run backward in time or carry the wrong local date."""
    copies = scan(
        log, ["user_id", "event_id"], DELIVERY_ORDER, {"earlier": count_before()}
    )
    repeats = copies.filter("earlier > 0").withColumn(
        "code", F.lit("duplicate_event_id")
    )

    true_day = F.when(
        is_known_zone("timezone"), to_local_date("occurred_at", "timezone")
    )
    dated = log.withColumn(
        "misdated", ~F.equal_null(true_day.cast("string"), "local_date")
    )
    ordered = scan(
        dated, ["user_id"], DELIVERY_ORDER, {"previous_at": last_before("occurred_at")}
    )
    codes = {
        "out_of_order": F.expr("occurred_at < previous_at"),
        "local_date_mismatch": F.col("misdated"),
    }
    misplaced = flag_rows(ordered, "code", codes)
    return repeats.select(*_VIOLATION_COLUMNS).unionByName(
        misplaced.select(*_VIOLATION_COLUMNS)
    )


def task_lifecycle_violations(log: DataFrame) -> DataFrame:
    """Task events that contradict the task's state at that moment."""
    return _check_task_state(log.filter(is_task_event())).drop("pomodoro_id")


def focus_target_violations(log: DataFrame) -> DataFrame:
    """Sessions started on a task that did not exist, was closed or was planned for another day."""
    return _check_task_state(_task_events_and_starts(log)).filter(
        "pomodoro_id is not null"
    )


def _task_events_and_starts(log: DataFrame) -> DataFrame:
    """Each session's first start joins its task's timeline, where it can read the task's state."""
    starts = first_row_per_key(
        log.filter(is_type("pomodoro_started")), SESSION_KEY, EVENT_TIME_ORDER
    )
    return log.filter(is_task_event()).unionByName(
        materialize(starts.filter("task_id is not null"))
    )


def _check_task_state(rows: DataFrame) -> DataFrame:
    is_create = is_type("task_created")
    is_start = is_type("pomodoro_started")
    is_move = is_type("task_moved")
    is_carry = is_type("task_carried_over")
    is_tick = is_type("task_completed", "task_reopened")
    created = F.col("creations") > 0
    deleted = F.col("deletions") > 0
    creates = is_create & ~created
    applies = created & ~deleted & ~is_create & ~is_start
    story = scan(
        rows,
        TASK_KEY,
        EVENT_TIME_ORDER,
        {"creations": count_before(is_create)},
        {"deletions": count_before(created & is_type("task_deleted"))},
        {
            "current": last_before(
                F.when(creates | (applies & is_move), F.col("quadrant"))
            ),
            # Wrapped in a struct, because a carry can set the planned day to null.
            "plan": last_before(
                F.when(creates | (applies & is_carry), make_struct(day=planned_day()))
            ),
            "done": last_before(F.when(applies & is_tick, is_type("task_completed"))),
        },
    )
    is_done = F.col("done")
    good_carry = is_true(F.expr("from_date = plan.day and to_date > from_date"))
    codes = {
        "duplicate_create": is_create & created,
        "event_before_create": ~is_create & ~created,
        "event_after_delete": deleted & ~is_create & ~is_start,
        "event_after_complete": applies
        & is_done
        & ~is_type("task_reopened", "task_deleted"),
        "bad_move": applies
        & F.expr("from_quadrant != current or from_quadrant = quadrant"),
        "quadrant_mismatch": applies & ~is_move & F.expr("quadrant != current"),
        "bad_carry": applies & is_carry & ~good_carry,
        "focus_on_closed_task": is_start & (is_done | deleted),
        "focus_wrong_day": is_start & created & ~F.equal_null("local_date", "plan.day"),
    }
    return flag_rows(story, "code", codes).select(
        *_VIOLATION_COLUMNS, "pomodoro_id", "task_id"
    )


def _with_session_state(log: DataFrame) -> DataFrame:
    """Focus events with their session's start, and whether they open it or happen inside it."""
    is_start = is_type("pomodoro_started")
    started = F.isnotnull("start")
    is_closing = started & is_session_end()
    return scan(
        log.filter(is_focus_event()),
        SESSION_KEY,
        EVENT_TIME_ORDER,
        {"start": first_before(F.when(is_start, F.struct("occurred_at", "task_id")))},
        {
            "ends_before": count_before(is_closing),
            "ends_overall": count_overall(is_closing),
            "paused": last_before(
                F.when(started & ~is_start, is_type("pomodoro_paused"))
            ),
        },
        {
            "opens": is_start & ~started,
            "inside": started & ~is_start & F.expr("ends_before = 0"),
        },
    )


def session_sequence_violations(log: DataFrame) -> DataFrame:
    """Impossible orders of events within a session, missing ends and inflated focus times."""
    is_start = is_type("pomodoro_started")
    inside = F.col("inside")
    closes = inside & is_session_end()
    elapsed = micros_between("start.occurred_at", "occurred_at")
    repeats_state = F.when(is_true("paused"), is_type("pomodoro_paused")).otherwise(
        is_type("pomodoro_resumed")
    )
    rules = {
        "started_twice": is_start & ~F.col("opens"),
        "not_started": ~is_start & F.isnull("start"),
        "after_end": ~is_start & F.expr("ends_before > 0"),
        "other_task": inside & ~F.equal_null("task_id", "start.task_id"),
        "wrong_order": inside & repeats_state,
        "focus_over_planned": closes & F.expr("focused_secs > planned_secs"),
        # Reported seconds are rounded, so one second of slack is allowed.
        "focus_over_wall_clock": closes
        & ((F.col("focused_secs") - 1) * MICROS_PER_SECOND > elapsed),
        "pomodoro_unfinished": F.expr("opens and ends_overall = 0"),
    }
    rule = F.col("rule")
    broken = flag_rows(_with_session_state(log), "rule", rules)
    return broken.select(
        *DELIVERY_ORDER,
        "rule",
        F.when(rule.isin(*SEQUENCE_MESSAGES), "pomodoro_sequence")
        .otherwise(rule)
        .alias("code"),
        "user_id",
        F.when(rule != "pomodoro_unfinished", F.col("event_id")).alias("event_id"),
        "pomodoro_id",
    )


def session_overlap_violations(log: DataFrame) -> DataFrame:
    """Sessions started while the user's previous session had not ended."""
    opens = F.col("opens")
    closes = F.col("inside") & is_session_end()
    position = F.struct(*EVENT_TIME_ORDER)
    spans = (
        _with_session_state(log)
        .filter(opens | closes)
        .groupBy(*SESSION_KEY)
        .agg(
            max_if(opens, F.struct(*EVENT_TIME_ORDER, "event_id")).alias("opening"),
            max_if(closes, position).alias("closed"),
        )
        .select(*SESSION_KEY, "opening.*", "closed")
    )
    previous = {"previous": last_before(F.struct("pomodoro_id", "closed"))}
    return (
        scan(materialize(spans), ["user_id"], EVENT_TIME_ORDER, previous)
        .filter(F.isnotnull("previous") & ~is_true(F.col("previous.closed") < position))
        .withColumn("code", F.lit("pomodoro_overlap"))
        .selectExpr(
            *_VIOLATION_COLUMNS,
            "pomodoro_id",
            "previous.pomodoro_id as running_pomodoro_id",
        )
    )


def all_violations(checked: DataFrame) -> DataFrame:
    """Every violation of every audit with a readable message. ``checked`` must be stored."""
    log = filter_conforming(checked)
    malformed = checked.filter("problem is not null").withColumn(
        "code", F.lit("schema")
    )
    violations = union_all(
        [
            malformed.select(*_VIOLATION_COLUMNS, "problem"),
            delivery_violations(log),
            _check_task_state(_task_events_and_starts(log)),
            session_sequence_violations(log),
            session_overlap_violations(log),
        ]
    )
    return violations.select(*_VIOLATION_COLUMNS, _violation_message().alias("message"))


def _violation_message() -> Column:
    subjects = {
        "task_id": "task",
        "pomodoro_id": "session",
        "running_pomodoro_id": "running",
    }
    return F.concat_ws(
        "; ",
        map_lookup(MESSAGES | SEQUENCE_MESSAGES, F.coalesce("rule", "code")),
        "problem",
        *(F.concat(F.lit(f"{label} "), column) for column, label in subjects.items()),
    )


def violation_counts(violations: DataFrame) -> DataFrame:
    """Per user and code: the number of violations and the arrival days that they span."""
    return violations.groupBy("user_id", "code").agg(
        F.count("*").alias("violations"),
        F.min("arrived_on").alias("first_arrival"),
        F.max("arrived_on").alias("last_arrival"),
    )
