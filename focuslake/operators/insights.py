"""In-app metrics, computed in batch for all devices from their event logs and task lists.

To match the app, log rows are not deduplicated and are ordered by ``seq``.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from focuslake.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    day_label,
    device_today,
    micros_between,
    time_label,
    to_local_timestamp,
    weekday_name,
    zone_or_utc,
)
from focuslake.functions.columns import (
    first_matching_label,
    is_true,
    max_if,
    min_if,
    zero_if_null,
    make_struct,
    sum_if,
)
from focuslake.functions.events import (
    is_important,
    is_quick_downgrade,
    is_session_end,
    is_type,
    is_urgent,
    is_urgent_creation,
    move_direction,
    quadrant_for,
    quadrant_label,
    quadrant_subtitle,
)
from focuslake.functions.rounding import integer_ratio
from focuslake.functions.text import duration_label
from focuslake.operators.focus import aggregate_by_quadrant
from focuslake.operators.ordered import count_before, mark_median_rows, scan
from focuslake.operators.relational import skew_join
from focuslake.sources.scratch import materialize

# Thresholds from the app: the minimum share of a day's focus time for a dominant quadrant, the
# minimum do-to-schedule ratio for unbalanced focus, and the idle hours before schedule is stale.
DOMINANT_SHARE = 0.5
UNBALANCED_RATIO = 1.5
NEGLECT_HOURS = 36


def _focus_secs() -> Column:
    """Return the focused seconds for session-end events and 0 for all other rows."""
    return zero_if_null(F.when(is_session_end(), F.col("payload.focused_secs"))).cast(
        "bigint"
    )


def build_task_chips(device_tasks: DataFrame, device_events: DataFrame) -> DataFrame:
    """Return the focus time, carry-over count and last move shown on each task card."""
    keys = ["device_id", "task_id"]
    activity = device_events.groupBy(*keys).agg(
        F.count_if(is_session_end()).alias("sessions"),
        F.sum(_focus_secs()).alias("focus_secs"),
        F.count_if(is_type("task_carried_over")).alias("carried"),
        F.max_by("from_quadrant", F.when(is_type("task_moved"), F.col("seq"))).alias(
            "moved_from"
        ),
    )
    cards = device_tasks.join(activity, keys, "left")
    return cards.fillna(0, ["sessions", "focus_secs", "carried"]).select(
        *keys,
        "sessions",
        "focus_secs",
        duration_label(integer_ratio("focus_secs", 60)).alias("focus_label"),
        "carried",
        F.col("moved_from").alias("last_move_from"),
        move_direction("moved_from", "quadrant").alias("move_direction"),
    )


def summarize_days(device_tasks: DataFrame, device_events: DataFrame) -> DataFrame:
    """Summarize completed tasks, focus time and any dominant quadrant per device and day."""
    keys = ["device_id", "summary_date"]
    daily_tasks = (
        device_tasks.withColumnRenamed("plan_date", "summary_date")
        .groupBy(*keys)
        .agg(F.count("*").alias("tasks_total"), F.count_if("done").alias("tasks_done"))
    )
    rank_key = F.struct("secs", (-F.col("first_end")).alias("earliness"), "quadrant")
    daily_focus = (
        device_events.withColumnRenamed("local_date", "summary_date")
        .groupBy(*keys, "quadrant")
        .agg(
            F.count_if(is_type("pomodoro_started")).alias("starts"),
            F.sum(_focus_secs()).alias("secs"),
            min_if(is_session_end(), "seq").alias("first_end"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("starts").alias("sessions_started"),
            F.sum("secs").alias("focus_secs"),
            max_if(F.isnotnull("first_end"), rank_key).alias("leader"),
        )
    )
    count_cols = ["tasks_total", "tasks_done", "sessions_started"]
    minutes = integer_ratio("focus_secs", 60)
    top_share = F.when(minutes > 0, F.try_divide("leader.secs", "focus_secs"))
    days = daily_tasks.join(daily_focus, keys, "full").fillna(
        0, [*count_cols, "focus_secs"]
    )
    return days.select(
        *keys,
        day_label("summary_date").alias("day_label"),
        *count_cols,
        minutes.alias("focus_mins"),
        F.when(top_share >= DOMINANT_SHARE, F.col("leader.quadrant")).alias(
            "top_quadrant"
        ),
        top_share.alias("top_share"),
    )


def format_day_headlines(days: DataFrame) -> DataFrame:
    """Format each :func:`summarize_days` row as the headline above that day's task list."""
    progress_text = F.when(
        F.col("tasks_total") > 0,
        F.format_string("%d of %d done", "tasks_done", "tasks_total"),
    )
    top_quadrant_text = F.concat(
        F.floor(F.col("top_share") * 100 + 0.5),
        F.lit("% on "),
        quadrant_label("top_quadrant"),
    )
    focus_text = F.concat(
        duration_label("focus_mins"),
        F.lit(" focused, "),
        F.coalesce(top_quadrant_text, F.lit("no quadrant leading")),
    )
    headline = F.concat_ws(
        "; ",
        progress_text.otherwise("No tasks planned"),
        F.coalesce(focus_text, F.lit("no focus time")),
    )
    return days.select(
        "device_id", "summary_date", "day_label", headline.alias("headline")
    )


def _open_tasks_with_today(devices: DataFrame, device_tasks: DataFrame) -> DataFrame:
    device_dates = devices.select("device_id", device_today().alias("today"))
    return skew_join(device_tasks.filter("not done"), device_dates, ["device_id"])


def build_schedule_nudges(
    devices: DataFrame, device_tasks: DataFrame, device_events: DataFrame
) -> DataFrame:
    """Return the inactivity nudge for each device with important, non-urgent tasks open today."""
    open_counts = (
        _open_tasks_with_today(devices, device_tasks)
        .filter("quadrant = 'schedule' and plan_date = today")
        .groupBy("device_id")
        .agg(F.count("*").alias("open_tasks"))
    )
    last_activity = (
        device_events.filter("quadrant = 'schedule'")
        .filter(is_session_end() | is_type("task_completed"))
        .groupBy("device_id")
        .agg(F.max_by("occurred_at", "seq").alias("last_at"))
    )
    nudge_rules = {
        "never": F.isnull("last_at"),
        "stale": micros_between("last_at", "captured_at")
        > NEGLECT_HOURS * MICROS_PER_HOUR,
    }
    last_local_ts = to_local_timestamp("last_at", zone_or_utc("timezone"))
    return (
        open_counts.join(devices, "device_id")
        .join(last_activity, "device_id", "left")
        .select(
            "device_id",
            "open_tasks",
            "last_at",
            first_matching_label(nudge_rules).otherwise("none").alias("nudge"),
            weekday_name(last_local_ts.cast("date")).alias("last_weekday"),
            time_label(last_local_ts).alias("last_time"),
        )
    )


def compute_focus_shares(device_events: DataFrame) -> DataFrame:
    """Return each quadrant's focus time and share of the total, as four rows per device.

    Sessions without a known quadrant count only towards the total, so shares may not add up to 1.
    """
    quadrant_aggs = []
    for urgent, important in product((True, False), repeat=2):
        quadrant = quadrant_for(F.lit(urgent), F.lit(important))
        secs = sum_if(F.col("quadrant") == quadrant, _focus_secs())
        quadrant_aggs.append(
            make_struct(
                quadrant=quadrant, urgent=urgent, important=important, secs=secs
            )
        )
    minutes = F.col("focus_mins")
    return (
        device_events.groupBy("device_id")
        .agg(
            F.array(*quadrant_aggs).alias("cells"), F.sum(_focus_secs()).alias("total")
        )
        .select("*", F.inline("cells"))
        .withColumn("focus_mins", integer_ratio("secs", 60))
        .select(
            "device_id",
            "quadrant",
            "urgent",
            "important",
            quadrant_label("quadrant").alias("label"),
            quadrant_subtitle("quadrant").alias("subtitle"),
            F.col("secs").alias("focused_secs"),
            minutes,
            F.coalesce(duration_label(minutes), F.concat(minutes, F.lit("m"))).alias(
                "focus_label"
            ),
            zero_if_null(F.try_divide("secs", "total")).alias("focus_share"),
        )
    )


def aggregate_focus_by_hour(devices: DataFrame, device_events: DataFrame) -> DataFrame:
    """Sum focus time by local session start hour, as 24 rows per device with an ended session."""
    timezones = devices.select("device_id", zone_or_utc("timezone").alias("zone"))
    session_ends = device_events.filter(is_session_end()).select(
        "device_id", "occurred_at", _focus_secs().alias("secs")
    )
    started_at = F.timestamp_micros(
        F.unix_micros("occurred_at") - F.col("secs") * MICROS_PER_SECOND
    )
    hourly_sums = [F.expr(f"sum(if(hour = {hour}, secs, 0))") for hour in range(24)]
    return (
        skew_join(session_ends, timezones, ["device_id"])
        .withColumn("hour", F.hour(to_local_timestamp(started_at, "zone")))
        .groupBy("device_id")
        .agg(F.array(*hourly_sums).alias("hours"))
        .select("device_id", F.posexplode("hours").alias("hour_of_day", "focused_secs"))
        .withColumn("focus_mins", integer_ratio("focused_secs", 60))
    )


def compute_quadrant_completion(device_tasks: DataFrame) -> DataFrame:
    """Count done and total tasks per quadrant and plan date; a null date is the all-time rollup."""
    task_counts = device_tasks.selectExpr(
        "device_id",
        "explode(array(plan_date, null)) as plan_date",
        "quadrant",
        "int(done) as done",
        "1 as total",
    )
    return aggregate_by_quadrant(
        task_counts, ["device_id", "plan_date"], ["done", "total"]
    ).select(
        "device_id",
        "plan_date",
        "quadrant",
        quadrant_label("quadrant").alias("label"),
        is_urgent("quadrant").alias("urgent"),
        is_important("quadrant").alias("important"),
        "done",
        "total",
        F.try_divide("done", "total").alias("finish_rate"),
    )


def select_next_focus_task(
    devices: DataFrame, device_tasks: DataFrame, device_events: DataFrame
) -> DataFrame:
    """Return each device's next focus task, today's session count and overdue task count."""
    device_dates = devices.select("device_id", device_today().alias("today"))
    is_lower_priority = F.expr("quadrant != 'do' as can_wait")
    candidate = F.struct(is_lower_priority, "list_pos", "task_id", "text", "quadrant")
    task_summary = (
        _open_tasks_with_today(devices, device_tasks)
        .groupBy("device_id")
        .agg(
            min_if(F.expr("plan_date = today"), candidate).alias("pick"),
            F.expr("count_if(plan_date < today) as overdue_tasks"),
        )
    )
    session_counts = (
        device_events.filter(is_type("pomodoro_started"))
        .groupBy("device_id", F.col("local_date").alias("today"))
        .agg(F.count("*").alias("sessions_today"))
    )
    count_cols = ["sessions_today", "overdue_tasks"]
    return (
        device_dates.join(session_counts, ["device_id", "today"], "left")
        .join(task_summary, "device_id", "left")
        .select(
            "device_id",
            "today",
            "pick.task_id",
            "pick.text",
            "pick.quadrant",
            *count_cols,
        )
        .fillna(0, count_cols)
    )


def compute_subtask_progress(
    device_tasks: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return each task's subtask progress and whether the task should be completed or reopened."""
    keys = ["device_id", "task_id"]
    subtasks = F.coalesce("subtasks", F.array())
    remaining = F.filter(subtasks, lambda subtask: ~is_true(subtask["done"]))
    all_done = (F.size(subtasks) > 0) & (F.size(remaining) == 0)
    previously_all_done = snapshots.filter(all_done).selectExpr(
        *keys, "true as was_all_done"
    )
    action_rules = {
        "complete": all_done & ~F.col("done"),
        "reopen": ~all_done & F.col("done") & F.col("was_all_done"),
    }
    return device_tasks.join(previously_all_done, keys, "left").select(
        *keys,
        F.size(subtasks).alias("subtasks_total"),
        (F.size(subtasks) - F.size(remaining)).alias("subtasks_done"),
        all_done.alias("all_done"),
        F.get(remaining, 0)["text"].alias("next_subtask"),
        first_matching_label(action_rules).otherwise("none").alias("action"),
    )


def patterns_overview(device_events: DataFrame) -> DataFrame:
    """Compute per-device focus distribution and downgrade metrics for the app's patterns page."""
    focus_totals = (
        device_events.withColumn("secs", _focus_secs())
        .groupBy("device_id")
        .agg(
            F.sum("secs").alias("all_secs"),
            sum_if(F.expr("quadrant = 'do'"), "secs").alias("do_secs"),
            sum_if(F.expr("quadrant = 'schedule'"), "secs").alias("schedule_secs"),
            F.count_if(is_type("pomodoro_finished")).alias("sessions_finished"),
            F.count_if(is_type("pomodoro_abandoned")).alias("sessions_abandoned"),
            F.count_distinct("local_date").alias("active_days"),
        )
    )
    schedule_share = zero_if_null(F.try_divide("schedule_secs", "all_secs"))
    do_vs_schedule = F.when(
        schedule_share > 0, F.try_divide("do_secs", "schedule_secs")
    )
    return focus_totals.join(
        _compute_urgency_pattern(device_events), "device_id", "left"
    ).select(
        "device_id",
        integer_ratio("all_secs", 60).alias("total_focus_mins"),
        "sessions_finished",
        "sessions_abandoned",
        zero_if_null(F.try_divide("do_secs", "all_secs")).alias("do_share"),
        schedule_share.alias("schedule_share"),
        do_vs_schedule.alias("do_vs_schedule"),
        is_true(do_vs_schedule >= UNBALANCED_RATIO).alias("unbalanced"),
        *(
            zero_if_null(name).alias(name)
            for name in ("urgent_created", "downgraded", "within_3_days")
        ),
        "median_days",
        "active_days",
    )


def _compute_urgency_pattern(device_events: DataFrame) -> DataFrame:
    """Compute the app's downgrade metrics. Skip migrated tasks, whose first quadrant is inferred."""
    keys = ["device_id", "task_id"]
    is_creation = is_urgent_creation() & ~is_true("payload.quadrant_inferred")
    is_downgrade = (
        is_type("task_moved") & is_urgent("from_quadrant") & ~is_urgent("quadrant")
    )
    events = device_events.filter(
        F.isnotnull("task_id") & (is_creation | is_downgrade)
    ).select(*keys, "seq", "occurred_at", is_creation.alias("creates"))
    last_created_at = F.expr("max_by(occurred_at, if(creates, seq, null))")
    first_downgraded_at = F.expr("min_by(occurred_at, if(creates, null, seq))")
    task_lags = (
        scan(events, keys, ["seq"], {"creations": count_before(F.col("creates"))})
        .filter("creates or creations > 0")
        .groupBy(*keys)
        .agg(micros_between(last_created_at, first_downgraded_at).alias("lag"))
    )
    return (
        mark_median_rows(materialize(task_lags), ["device_id"], "lag", "task_id")
        .groupBy("device_id")
        .agg(
            F.count("*").alias("urgent_created"),
            F.count("lag").alias("downgraded"),
            F.count_if(is_quick_downgrade("lag")).alias("within_3_days"),
            (F.max("upper_middle") / MICROS_PER_DAY).alias("median_days"),
        )
    )
