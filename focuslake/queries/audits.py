"""Consistency audits of each user's delivered event log."""

from pyspark.sql import Column, DataFrame, SparkSession

from focuslake.functions.events import is_focus_event, is_task_event, is_type
from focuslake.operators import audit
from focuslake.plans.checking import store_violations
from focuslake.queries import inputs
from focuslake.sources.scratch import materialize


def _read_audited_log(spark: SparkSession, data_dir: str, needed: Column) -> DataFrame:
    return audit.prepare_log_for_audit(
        inputs.read_schema_checked(spark, data_dir).filter(needed)
    )


def audit_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all audits, write each violation with a message, and return counts by user and code."""
    checked = materialize(inputs.read_schema_checked(spark, data_dir).drop("body"))
    with inputs.scratch_warehouse(spark, data_dir).transaction() as tables:
        return store_violations(tables, checked)


def audit_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate, out-of-order and incorrectly dated deliveries."""
    return audit.delivery_violations(
        audit.prepare_log_for_audit(inputs.read_schema_checked(spark, data_dir))
    )


def audit_task_story(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find task events that are inconsistent with the task's state at event time."""
    return audit.task_lifecycle_violations(
        _read_audited_log(spark, data_dir, is_task_event())
    )


def audit_session_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid event sequences, missing end events and inflated focus times in sessions."""
    return audit.session_sequence_violations(
        _read_audited_log(spark, data_dir, is_focus_event())
    )


def audit_session_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions started while the user's previous session was still running."""
    return audit.session_overlap_violations(
        _read_audited_log(spark, data_dir, is_focus_event())
    )


def audit_focus_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions started on a task that was nonexistent, closed or planned for another day."""
    event_filter = is_task_event() | is_type("pomodoro_started")
    return audit.focus_target_violations(
        _read_audited_log(spark, data_dir, event_filter)
    )
