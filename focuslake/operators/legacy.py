"""Migrate data from v1 of the app, which had no stable ids and no event log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from focuslake.contract import DEFAULT_PLANNED_SECS, QUADRANTS
from focuslake.functions.clock import to_local_date, zone_or_utc
from focuslake.functions.columns import is_true, max_if, make_struct
from focuslake.functions.events import is_type, loses_urgency
from focuslake.functions.text import deterministic_uuid, is_one_of
from focuslake.operators.device_log import build_log_row, build_payload
from focuslake.operators.ordered import count_before, scan
from focuslake.operators.relational import skew_join, union_all
from focuslake.sources.scratch import materialize

# Sample tasks that shipped with v1.
SAMPLE_TEXTS = ("Sample task 1", "Sample task 2", "Sample task 3", "Sample task 4")
# The reason logged for a v1 session that was not completed.
ABANDON_REASON = "v1_paused_or_reset"


def find_devices_to_convert(
    devices: DataFrame,
    legacy_tasks: DataFrame,
    legacy_sessions: DataFrame,
    sample_texts: tuple[str, ...] = SAMPLE_TEXTS,
) -> DataFrame:
    """Return devices with at least one legacy session or non-sample task."""
    user_tasks = legacy_tasks.filter(~is_one_of("text", sample_texts))
    active_ids = (
        user_tasks.select("device_id")
        .union(legacy_sessions.select("device_id"))
        .distinct()
    )
    return devices.join(active_ids, "device_id", "left_semi").select(
        "device_id", "captured_at", zone_or_utc("timezone").alias("timezone")
    )


def convert_tasks(converted_devices: DataFrame, legacy_tasks: DataFrame) -> DataFrame:
    """Convert the devices' legacy tasks to the current schema, generating ids and filling nulls."""
    created_at = F.coalesce("created_at", "captured_at")
    known_quadrant = F.when(is_one_of("quadrant", QUADRANTS), F.col("quadrant"))
    subtasks = F.transform(
        F.coalesce("subtasks", F.array()),
        lambda subtask, index: make_struct(
            id=deterministic_uuid("legacy subtask", "device_id", "list_pos", index),
            text=subtask["text"],
            done=is_true(subtask["done"]),
        ),
    )
    tasks = skew_join(legacy_tasks, converted_devices, ["device_id"]).select(
        "device_id",
        "list_pos",
        deterministic_uuid("legacy task", "device_id", "list_pos").alias("task_id"),
        "text",
        known_quadrant.otherwise("eliminate").alias("quadrant"),
        is_true("done").alias("done"),
        F.coalesce("plan_date", to_local_date(created_at, "timezone")).alias(
            "plan_date"
        ),
        created_at.alias("created_at"),
        F.expr("if(done, completed_at, null) as completed_at"),
        subtasks.alias("subtasks"),
    )
    return tasks.selectExpr(
        "*",
        "size(subtasks) as subtasks_total",
        "size(filter(subtasks, item -> item.done)) as subtasks_done",
    )


def convert_history(
    converted_devices: DataFrame, tasks: DataFrame, legacy_sessions: DataFrame
) -> DataFrame:
    """Backfill events from converted tasks and legacy sessions, numbered by time per device."""
    created = make_struct(
        step=0, event_type="task_created", occurred_at=F.col("created_at")
    )
    completed = make_struct(
        step=1, event_type="task_completed", occurred_at=F.col("completed_at")
    )
    task_events = tasks.select(
        "device_id",
        F.col("list_pos").alias("task_pos"),
        "task_id",
        "quadrant",
        "text",
        "plan_date",
        F.inline(F.array(created, completed)),
    ).filter("occurred_at is not null")

    minutes = F.col("duration_mins")
    secs = F.when(F.abs(minutes) < float("inf"), F.floor(minutes * 60 + 0.5)).otherwise(
        0
    )
    end_type = F.expr("if(completed, 'pomodoro_finished', 'pomodoro_abandoned')")
    started = make_struct(
        step=0,
        event_type="pomodoro_started",
        occurred_at=F.col("started_at"),
        focused_secs=None,
    )
    ended = make_struct(
        step=1, event_type=end_type, occurred_at=F.col("ended_at"), focused_secs=secs
    )
    valid_sessions = legacy_sessions.dropna(subset=["started_at", "ended_at"])
    session_events = _with_matching_task(valid_sessions, tasks).select(
        "device_id",
        "session_id",
        F.col("task.list_pos").alias("task_pos"),
        "task.task_id",
        F.coalesce("quadrant", "task.quadrant").alias("quadrant"),
        F.inline(F.array(started, ended)),
    )

    timezones = converted_devices.select("device_id", "timezone")
    events = skew_join(
        union_all([task_events, session_events]), timezones, ["device_id"]
    )
    # Task events have a null session_id, so they sort first among events with the same timestamp.
    return scan(
        materialize(events),
        ["device_id"],
        ["occurred_at", "session_id", "task_pos", "step"],
        {"earlier": count_before()},
        {
            "seq": F.col("earlier") + 1,
            "local_date": to_local_date("occurred_at", "timezone"),
        },
    ).drop("earlier", "step")


def _with_matching_task(sessions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Add ``task``: the first task matching on text and quadrant, falling back to text alone.

    Tasks are pre-aggregated to one row per device and text, so duplicates cannot fan out the join.
    """
    task = F.struct("list_pos", "task_id", "quadrant")
    first_per_quadrant = [
        F.min(F.when(F.col("quadrant") == quadrant, task)) for quadrant in QUADRANTS
    ]
    task_lookup = tasks.groupBy("device_id", F.col("text").alias("task_text")).agg(
        F.array_compact(F.array(*first_per_quadrant)).alias("candidates")
    )
    same_quadrant = F.filter(
        "candidates", lambda item: item["quadrant"] == F.col("quadrant")
    )
    return skew_join(
        sessions, task_lookup, ["device_id", "task_text"], "left"
    ).withColumn(
        "task", F.coalesce(F.array_min(same_quadrant), F.array_min("candidates"))
    )


def history_to_device_log(history: DataFrame) -> DataFrame:
    """Map the output of :func:`convert_history` to the full device log schema."""
    is_creation = is_type("task_created")
    in_session = F.isnotnull("session_id")
    payload = build_payload(
        text=F.when(is_creation, F.col("text")),
        date=F.when(is_creation, F.col("plan_date")),
        # v1 did not record moves, so only the last quadrant is known.
        quadrant_inferred=F.when(is_creation, True),
        planned_secs=F.when(in_session, DEFAULT_PLANNED_SECS),
        focused_secs=F.col("focused_secs").try_cast("int"),
        early=F.when(is_type("pomodoro_finished"), False),
        reason=F.when(is_type("pomodoro_abandoned"), ABANDON_REASON),
    )
    session_uuid = deterministic_uuid("legacy session", "device_id", "session_id")
    base_cols = (
        "device_id",
        "seq",
        "event_type",
        "task_id",
        "quadrant",
        "occurred_at",
        "local_date",
    )
    return history.select(
        *build_log_row(
            **{name: F.col(name) for name in (*base_cols, "timezone")},
            event_id=deterministic_uuid("legacy event", "device_id", "seq"),
            pomodoro_id=F.when(in_session, session_uuid),
            payload=payload,
            source="backfill",
        )
    )


def link_task_copies(legacy_tasks: DataFrame) -> DataFrame:
    """Link the copies that v1 created on carry-over into one parent-child hierarchy per task.

    Among rows with the same text, only each day's last open row (``carrier``) can be a parent.
    These rows form a single chain, so a window over one row per day gives the root and depth
    without recursive traversal.
    """
    text_keys = ["device_id", "text"]
    daily_copies = (
        legacy_tasks.dropna(subset=["text", "plan_date"])
        .groupBy(*text_keys, "plan_date")
        .agg(
            F.count("*").alias("copies"),
            max_if(~is_true("done"), F.struct("list_pos", "quadrant")).alias("carrier"),
        )
    )
    date_window = Window.partitionBy(*text_keys).orderBy("plan_date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    links = daily_copies.withColumns(
        {
            "parent_pos": F.last("carrier.list_pos", ignorenulls=True).over(
                preceding_window
            ),
            "depth": F.count("carrier").over(preceding_window),
            "root": F.first("carrier", ignorenulls=True).over(full_window),
        }
    ).withColumn(
        "descendants", F.sum(F.expr("if(depth > 0, copies, 0)")).over(full_window)
    )

    is_linked = is_true(F.expr("depth > 0 or list_pos = root.list_pos"))
    return skew_join(legacy_tasks, links, [*text_keys, "plan_date"], "left").select(
        "device_id",
        "list_pos",
        "parent_pos",
        F.when(is_linked, F.col("root.list_pos"))
        .otherwise(F.col("list_pos"))
        .alias("root_pos"),
        F.expr("int(coalesce(depth, 0)) as depth"),
        (F.when(is_linked, F.col("descendants")).otherwise(0) + 1).alias("family_size"),
        (is_linked & loses_urgency("root.quadrant", "quadrant")).alias("lost_urgency"),
    )
