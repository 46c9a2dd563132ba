"""Examples for learning, described only by what was known when each one began.

Every example has ``label``, ``occurred_at`` (when it began), ``settled_at`` (from when its label
was known), the categorical ``traits``, and ``habit``: the log-odds of the label in the user's own
past. Looking up that past shares the user's timeline, so it works for hot accounts too.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from focuslake.contract import QUICK_DOWNGRADE_HOURS, SESSION_KEY, TASK_KEY
from focuslake.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    to_local_timestamp,
)
from focuslake.functions.columns import ColumnOrName, as_column
from focuslake.functions.events import (
    is_downgrade,
    is_session_end,
    is_type,
    is_urgent_creation,
)
from focuslake.operators.ordered import ScanStep, count_before, last_before, scan
from focuslake.operators.relational import first_row_per_key, skew_join, union_all
from focuslake.operators.sessions import summarize_sessions
from focuslake.operators.tasks import rebuild_tasks
from focuslake.operators.urgency import urgent_tasks
from focuslake.sources.scratch import materialize

# A user's past starts with this many made-up examples, so that a short one is not taken too far.
_PRIOR_TRUE, _PRIOR_FALSE = 3, 7


def _categorical_feature(name: str, value: ColumnOrName) -> Column:
    return F.concat_ws("=", F.lit(name), as_column(value).cast("string"))


def _smoothed_log_odds(true_count: Column, false_count: Column) -> Column:
    return F.log((true_count + _PRIOR_TRUE) / (false_count + _PRIOR_FALSE)).alias(
        "habit"
    )


def _add_micros(instant: str, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(instant) + micros)


def _add_history_features(
    examples: DataFrame, past: DataFrame, measures: ScanStep
) -> DataFrame:
    """Add measures over the user's ``past`` rows that lie strictly before each example."""
    timeline = union_all(
        [
            examples.withColumn("is_past", F.lit(False)),
            past.withColumn("is_past", F.lit(True)),
        ]
    )
    order = ["occurred_at", "is_past", "event_id"]
    return scan(materialize(timeline), ["user_id"], order, measures).filter(
        "not is_past"
    )


def downgrade_examples(events: DataFrame) -> DataFrame:
    """Urgent tasks at their creation: will they be downgraded within 72 hours?"""
    creations = first_row_per_key(
        events.filter(is_type("task_created")), TASK_KEY, ["occurred_at", "event_id"]
    )
    words = F.regexp_extract_all(F.lower("task_text"), F.lit(r"\p{L}+"), 0)
    days_ahead = F.expr("greatest(0, least(3, datediff(task_date, local_date)))")
    facts = F.array(
        _categorical_feature("quadrant", "quadrant"),
        _categorical_feature("days ahead", days_ahead),
    )
    urgent = urgent_tasks(rebuild_tasks(events))
    examples = creations.select(
        *TASK_KEY,
        "event_id",
        "occurred_at",
        F.array_union(facts, words).alias("traits"),
    ).join(
        urgent.selectExpr(*TASK_KEY, "downgraded_within_72h as label"), list(TASK_KEY)
    )

    past = events.filter(is_urgent_creation() | is_downgrade()).select(
        "user_id", "event_id", "occurred_at", "event_type"
    )
    measures = {
        "creations": count_before(is_type("task_created")),
        "downgrades": count_before(is_type("task_moved")),
    }
    return _add_history_features(examples, past, measures).select(
        *TASK_KEY,
        "label",
        "occurred_at",
        _add_micros("occurred_at", QUICK_DOWNGRADE_HOURS * MICROS_PER_HOUR).alias(
            "settled_at"
        ),
        "traits",
        _smoothed_log_odds(
            F.col("downgrades"), F.expr("greatest(creations - downgrades, 0)")
        ),
    )


def abandonment_examples(events: DataFrame) -> DataFrame:
    """Sessions at their start: will they be abandoned? Unfinished ones have no label yet."""
    starts = first_row_per_key(
        events.filter(is_type("pomodoro_started")),
        SESSION_KEY,
        ["occurred_at", "event_id"],
    )
    complete = summarize_sessions(events).filter("is_complete")
    outcomes = complete.selectExpr(
        *SESSION_KEY, "outcome = 'abandoned' as label", "ended_at"
    )
    hour = F.hour(to_local_timestamp("occurred_at", "timezone")).alias("hour")
    examples = starts.select(*SESSION_KEY, "event_id", "occurred_at", "quadrant", hour)
    examples = materialize(examples.join(outcomes, list(SESSION_KEY), "left"))

    # A wrong clock can put an end before its own start, where it would give the label away.
    start_times = examples.selectExpr(*SESSION_KEY, "occurred_at as started_at")
    past = (
        skew_join(events.filter(is_session_end()), start_times, SESSION_KEY)
        .filter("started_at <= occurred_at")
        .select("user_id", "event_id", "occurred_at", "event_type", "reason")
    )
    measures = {
        "finished": count_before(is_type("pomodoro_finished")),
        "abandoned": count_before(is_type("pomodoro_abandoned")),
        "last_end": last_before(
            F.when(F.col("is_past"), F.struct("occurred_at", "event_type", "reason"))
        ),
    }
    last_ending = F.concat_ws(" ", "last_end.event_type", "last_end.reason")
    just_now = (
        micros_between("last_end.occurred_at", "occurred_at") < 60 * MICROS_PER_SECOND
    )
    traits = F.array(
        _categorical_feature("quadrant", "quadrant"),
        _categorical_feature("hour", "hour"),
        _categorical_feature("part of day", F.expr("hour div 6")),
        _categorical_feature("last ending", last_ending),
        _categorical_feature("just ended", F.when(just_now, last_ending)),
    )
    return _add_history_features(examples, past, measures).select(
        *SESSION_KEY,
        "label",
        "occurred_at",
        F.greatest(_add_micros("occurred_at", 1), _add_micros("ended_at", 1)).alias(
            "settled_at"
        ),
        traits.alias("traits"),
        _smoothed_log_odds(F.col("abandoned"), F.col("finished")),
    )
