"""Urgency metrics: how often and how soon urgent tasks are downgraded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from focuslake.contract import QUICK_DOWNGRADE_HOURS, TASK_KEY
from focuslake.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    micros_between,
    week_start,
)
from focuslake.functions.columns import make_struct
from focuslake.functions.events import (
    is_downgrade,
    is_quick_downgrade,
    is_urgent_creation,
)
from focuslake.functions.rounding import ratio
from focuslake.operators.ordered import mark_median_rows
from focuslake.operators.relational import skew_join, union_all

# Dashboard bins for time to downgrade: (name, inclusive start hour, exclusive end hour).
_LAG_BINS = (
    ("Within a day", 0, 24),
    ("Day 2", 24, 48),
    ("Day 3", 48, 72),
    ("Later", 72, float("inf")),
)
_PERCENTILES = (50, 90, 99)


def _lag_micros() -> Column:
    return micros_between("created_at", "first_downgrade_at")


def urgent_tasks(tasks: DataFrame) -> DataFrame:
    """Return tasks created as urgent, with downgrade flags and time to downgrade."""
    return tasks.filter("created_urgent").select(
        *TASK_KEY,
        "task_text",
        "created_at",
        "created_date",
        "created_quadrant",
        "first_downgrade_at",
        F.isnotnull("first_downgrade_at").alias("downgraded"),
        ratio(_lag_micros(), MICROS_PER_HOUR, 2).alias("hours_to_downgrade"),
        is_quick_downgrade(_lag_micros()).alias("downgraded_within_72h"),
        "open_next_morning",
        "status",
    )


def downgrade_summary(users: DataFrame, urgent_tasks: DataFrame) -> DataFrame:
    """Compute downgrade counts, rates and the exact median lag per user.

    ``urgent_tasks`` must be materialized. A task finished on its first day had no chance to be
    downgraded, so one rate uses only tasks still active on a later day as its denominator.
    """
    flags = ("downgraded", "downgraded_within_72h", "open_next_morning")
    lags = urgent_tasks.select(*TASK_KEY, *flags, _lag_micros().alias("lag"))
    counts = (
        union_all([users, mark_median_rows(lags, ["user_id"], "lag", "task_id")])
        .groupBy("user_id")
        .agg(
            F.count("task_id").alias("urgent_tasks"),
            *(F.count_if(flag).alias(flag) for flag in flags),
            (F.max("lower_middle") + F.max("upper_middle")).alias("middle_lags"),
        )
    )
    return counts.select(
        "user_id",
        "urgent_tasks",
        "downgraded",
        "downgraded_within_72h",
        F.col("open_next_morning").alias("urgent_tasks_open_next_morning"),
        ratio("downgraded", "urgent_tasks", 4).alias("downgrade_rate"),
        ratio("downgraded_within_72h", "urgent_tasks", 4).alias(
            "downgrade_rate_within_72h"
        ),
        ratio("downgraded", "open_next_morning", 4).alias(
            "downgrade_rate_among_open_next_morning"
        ),
        ratio("middle_lags", 2 * MICROS_PER_DAY, 3).alias("median_days_to_downgrade"),
    )


def find_quick_downgrades(creations: DataFrame, moves: DataFrame) -> DataFrame:
    """Join each urgent creation in ``creations`` to the task's downgrades in ``moves``.

    Only downgrades within 72 hours count. The range join uses time buckets of that length, so a
    creation only matches moves in its own bucket and the next, however long the task's history is.
    """
    bucket_micros = QUICK_DOWNGRADE_HOURS * MICROS_PER_HOUR
    bucket_expr = f"unix_micros(occurred_at) div {bucket_micros}"
    created = creations.filter(is_urgent_creation()).selectExpr(
        *TASK_KEY,
        "event_id as created_event_id",
        "occurred_at as created_at",
        f"explode(array({bucket_expr}, {bucket_expr} + 1)) as span",
    )
    moved = moves.filter(is_downgrade()).selectExpr(
        *TASK_KEY,
        "event_id as moved_event_id",
        "occurred_at as moved_at",
        "quadrant as to_quadrant",
        f"{bucket_expr} as span",
    )
    lag = micros_between("created_at", "moved_at")
    return (
        created.join(moved, [*TASK_KEY, "span"])
        .filter(lag.between(0, bucket_micros))
        .select(
            "created_event_id",
            "moved_event_id",
            *TASK_KEY,
            "created_at",
            "moved_at",
            "to_quadrant",
            (lag / MICROS_PER_HOUR).alias("lag_hours"),
        )
    )


def compute_lag_histogram(urgent_tasks: DataFrame) -> DataFrame:
    """Bin downgraded tasks by time to downgrade. Negative lags count only toward the total."""
    hours = F.col("hours_to_downgrade")
    bins = [
        make_struct(
            bin_no=number,
            bin_name=name,
            tasks=F.count_if((hours >= low) & (hours < high)),
        )
        for number, (name, low, high) in enumerate(_LAG_BINS, start=1)
    ]
    return (
        urgent_tasks.agg(F.array(*bins).alias("bins"), F.count(hours).alias("total"))
        .select(F.inline("bins"), "total")
        .select(
            "bin_no", "bin_name", "tasks", F.try_divide("tasks", "total").alias("share")
        )
    )


def compute_lag_percentiles(
    urgent_tasks: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of hours to downgrade per quadrant, by creation week and overall.

    The estimates come from mergeable sketches whose rank error is at most ``1 / accuracy``.
    """
    fractions = [percent / 100 for percent in _PERCENTILES]
    estimates = F.percentile_approx("hours_to_downgrade", fractions, accuracy)
    keys = ["created_quadrant", "week_start"]
    return (
        urgent_tasks.filter("downgraded")
        .withColumn("week_start", week_start("created_date"))
        .groupingSets([keys, keys[:1]], *keys)
        .agg(
            F.count("*").alias("tasks"),
            *(
                estimates[i].alias(f"p{percent}_hours")
                for i, percent in enumerate(_PERCENTILES)
            ),
        )
    )


def estimate_survival_curve(events: DataFrame, tasks: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of how long tasks stay urgent, per quadrant and age in days.

    A task that is completed, deleted or still urgent when its user's log ends is right-censored:
    it is at risk until then, and is not assumed to stay urgent indefinitely.
    """
    last_seen = events.groupBy("user_id").agg(
        F.max("occurred_at").alias("last_seen_at")
    )
    exit_at = F.least(
        "first_downgrade_at", "completed_at", "deleted_at", "last_seen_at"
    )
    is_downgrade_exit = F.equal_null(exit_at, "first_downgrade_at")
    exits = (
        skew_join(tasks.filter("created_urgent"), last_seen, ["user_id"])
        .withColumn("age", F.greatest(micros_between("created_at", exit_at), F.lit(0)))
        .groupBy(
            "created_quadrant", F.expr(f"int(age div {MICROS_PER_DAY}) as age_days")
        )
        .agg(
            F.count("*").alias("exits"),
            F.count_if(is_downgrade_exit).alias("downgraded"),
        )
    )
    # Window partitions stay small: each has one row per day of age.
    quadrant_window = Window.partitionBy("created_quadrant")
    at_risk = F.sum("exits").over(quadrant_window.orderBy(F.desc("age_days")))
    survival = F.product(F.expr("1 - downgraded / at_risk")).over(
        quadrant_window.orderBy("age_days")
    )
    return exits.withColumn("at_risk", at_risk).select(
        "created_quadrant",
        "age_days",
        "at_risk",
        "downgraded",
        F.expr("exits - downgraded as censored"),
        survival.alias("survival"),
    )
