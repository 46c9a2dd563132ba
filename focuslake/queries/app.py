"""The app's on-device calculations, run in batch across all devices."""

from pyspark.sql import DataFrame, SparkSession

from focuslake.operators import insights, replay, timers
from focuslake.plans.devices import DEVICE_TABLES
from focuslake.sources.tables import read_table, read_tables


def patterns_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus distribution and urgency metrics for each device's patterns page."""
    return insights.patterns_overview(read_table(spark, data_dir, "device_events"))


def patterns_focus_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's focus time and share in all four quadrants, for the patterns chart."""
    return insights.compute_focus_shares(read_table(spark, data_dir, "device_events"))


def task_chips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus time, carry-over count and latest move shown on each listed task's card."""
    return insights.build_task_chips(
        *read_tables(spark, data_dir, "device_tasks", "device_events")
    )


def day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize completed tasks, focus time and the dominant quadrant per device and day."""
    return insights.summarize_days(
        *read_tables(spark, data_dir, "device_tasks", "device_events")
    )


def day_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a one-line summary per device and day."""
    return insights.format_day_headlines(day_summary(spark, data_dir))


def schedule_nudge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each device's important, non-urgent work has been neglected for too long."""
    return insights.build_schedule_nudges(*read_tables(spark, data_dir, *DEVICE_TABLES))


def focus_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each device's focus time by local start hour."""
    return insights.aggregate_focus_by_hour(
        *read_tables(spark, data_dir, "devices", "device_events")
    )


def quadrant_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed and total tasks in each quadrant, per day and overall."""
    return insights.compute_quadrant_completion(
        read_table(spark, data_dir, "device_tasks")
    )


def next_focus_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each device's next focus task, with today's sessions and the backlog."""
    return insights.select_next_focus_task(
        *read_tables(spark, data_dir, *DEVICE_TABLES)
    )


def subtask_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's subtask progress and whether it should complete or reopen the task."""
    tasks, snapshots = read_tables(spark, data_dir, "device_tasks", "sync_snapshots")
    return insights.compute_subtask_progress(tasks, snapshots)


def timer_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each session's focus time using the timer rules, alongside the reported value."""
    return timers.replay_timers(read_table(spark, data_dir, "device_events"))


def restart_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sessions linked by timer restarts into single attempts."""
    return timers.build_restart_chains(read_table(spark, data_dir, "device_events"))


def device_state_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks whose on-device state is inconsistent with that device's event log."""
    return replay.find_state_drift(
        *read_tables(spark, data_dir, "device_events", "device_tasks")
    )
