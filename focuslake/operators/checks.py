"""Data quality checks: declarative column checks and warehouse business rules."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from focuslake.contract import EVENT_TYPES, QUADRANTS
from focuslake.functions.clock import to_local_date
from focuslake.functions.columns import map_lookup, make_struct
from focuslake.operators.relational import (
    constant_rows,
    flag_rows,
    skew_join,
    split_duplicate_candidates,
    union_all,
)

CHECK_KEY = ("table_name", "column_name", "check_name")


@dataclass(frozen=True)
class ColumnCheck:
    """A data quality check on one column. Nulls fail only ``not_null``."""

    table_name: str
    column_name: str
    check_name: str
    per_user: bool = False
    """Whether ``unique`` and ``relationships`` checks are scoped to each user's rows."""
    values: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None


def not_null(table: str, column: str) -> ColumnCheck:
    return ColumnCheck(table, column, "not_null")


def unique(table: str, column: str, per_user: bool = False) -> ColumnCheck:
    return ColumnCheck(table, column, "unique", per_user)


def accepted_values(table: str, column: str, values: Sequence[str]) -> ColumnCheck:
    return ColumnCheck(table, column, "accepted_values", values=tuple(values))


def relationship(
    table: str,
    column: str,
    parent_table: str,
    parent_column: str,
    per_user: bool = False,
) -> ColumnCheck:
    parent = (parent_table, parent_column)
    return ColumnCheck(table, column, "relationships", per_user, parent=parent)


def primary_key_checks(
    table: str, column: str, per_user: bool = True
) -> tuple[ColumnCheck, ColumnCheck]:
    return unique(table, column, per_user), not_null(table, column)


WAREHOUSE_CHECKS = (
    not_null("raw_events", "arrived_on"),
    not_null("raw_events", "line_no"),
    not_null("raw_events", "body"),
    *primary_key_checks("stage_events", "event_id", per_user=False),
    not_null("stage_events", "event_type"),
    not_null("stage_events", "occurred_at"),
    not_null("stage_events", "local_date"),
    accepted_values("stage_events", "event_type", EVENT_TYPES),
    accepted_values("stage_events", "quadrant", QUADRANTS),
    not_null("quarantine_events", "invalid_reason"),
    *primary_key_checks("dim_tasks", "task_id"),
    accepted_values("dim_tasks", "status", ("open", "done", "deleted")),
    *primary_key_checks("focus_sessions", "pomodoro_id"),
    accepted_values(
        "focus_sessions", "outcome", ("finished", "abandoned", "unfinished")
    ),
    *primary_key_checks("fct_focus_sessions", "pomodoro_id"),
    relationship(
        "fct_focus_sessions", "task_id", "dim_tasks", "task_id", per_user=True
    ),
    *primary_key_checks("daily_focus_metrics", "day_quadrant_key"),
    not_null("daily_focus_metrics", "focused_secs"),
    *primary_key_checks("focus_by_quadrant", "quadrant"),
    *primary_key_checks("urgent_tasks", "task_id"),
)

SOURCE_CHECKS = (
    unique("device_events", "event_id"),
    not_null("device_events", "quadrant"),
    unique("device_tasks", "task_id"),
    not_null("device_tasks", "text"),
    accepted_values("device_tasks", "quadrant", QUADRANTS),
    relationship("device_tasks", "task_id", "cloud_tasks", "id"),
    not_null("legacy_tasks", "text"),
    accepted_values("legacy_tasks", "quadrant", QUADRANTS),
    accepted_values("task_writes", "quadrant", QUADRANTS),
    relationship("task_writes", "id", "cloud_tasks", "id"),
)

# Severity of each business rule. Events can be lost in transit, so the last two only warn.
RULE_SEVERITIES = {
    "carries_move_forward": "error",
    "local_date_matches_timezone": "error",
    "focus_not_over_planned": "error",
    "focus_not_over_wall_clock": "error",
    "sessions_have_start_and_end": "warn",
    "task_events_have_create": "warn",
}


def find_column_failures(
    tables: Mapping[str, DataFrame], checks: Sequence[ColumnCheck]
) -> DataFrame:
    """Return one row per failure: a failing row or, for ``unique``, a duplicated value.

    ``failing_row`` holds the failure as JSON and ``row_count`` is the number of affected rows.
    ``user_id`` is null unless the failure belongs to a single user. All row-level checks on a
    table run in one scan.
    """
    failure_dfs, row_checks = [], {}
    for check in checks:
        if check.check_name == "unique":
            failure_dfs.append(_find_duplicate_values(tables[check.table_name], check))
        elif check.check_name == "relationships":
            failure_dfs.append(
                _find_orphan_rows(
                    tables[check.table_name], tables[check.parent[0]], check
                )
            )
        else:
            row_checks.setdefault(check.table_name, []).append(check)
    failure_dfs += [
        _find_failing_rows(tables[name], table_checks)
        for name, table_checks in row_checks.items()
    ]
    return union_all(failure_dfs)


def _failure_struct(check: ColumnCheck, row_count: Column | int = 1) -> Column:
    key_fields = {name: getattr(check, name) for name in CHECK_KEY}
    value = F.col(check.column_name).cast("string")
    return make_struct(
        **key_fields, value=value, row_count=F.lit(row_count).cast("bigint")
    )


def _format_failures(df: DataFrame, failures: Column) -> DataFrame:
    user_id = (
        F.col("user_id") if "user_id" in df.columns else F.lit(None).cast("bigint")
    )
    failing_row = F.to_json(F.struct(*df.columns)).alias("failing_row")
    return df.select(F.inline(failures), user_id.alias("user_id"), failing_row)


def _scope_columns(check: ColumnCheck) -> list[str]:
    return ["user_id"] if check.per_user else []


def _find_failing_rows(df: DataFrame, checks: Sequence[ColumnCheck]) -> DataFrame:
    def failure_condition(check: ColumnCheck) -> Column:
        column = F.col(check.column_name)
        return (
            column.isNull()
            if check.check_name == "not_null"
            else ~column.isin(*check.values)
        )

    conditions = [failure_condition(check) for check in checks]
    failures = [
        F.when(failed, _failure_struct(check))
        for failed, check in zip(conditions, checks)
    ]
    return _format_failures(
        df.filter(reduce(or_, conditions)), F.array_compact(F.array(*failures))
    )


def _find_duplicate_values(df: DataFrame, check: ColumnCheck) -> DataFrame:
    candidates = df.filter(F.isnotnull(check.column_name))
    if not check.per_user:
        _, candidates = split_duplicate_candidates(candidates, [check.column_name])
    duplicates = (
        candidates.groupBy(*_scope_columns(check), check.column_name)
        .count()
        .filter("count > 1")
    )
    return _format_failures(duplicates, F.array(_failure_struct(check, F.col("count"))))


def _find_orphan_rows(
    df: DataFrame, parent_df: DataFrame, check: ColumnCheck
) -> DataFrame:
    parent_keys = parent_df.select(
        *_scope_columns(check), F.col(check.parent[1]).alias(check.column_name)
    )
    non_null = df.filter(F.isnotnull(check.column_name))
    return _format_failures(
        skew_join(non_null, parent_keys, parent_keys.columns, "left_anti"),
        F.array(_failure_struct(check)),
    )


def summarize_column_checks(
    failures: DataFrame, checks: Sequence[ColumnCheck]
) -> DataFrame:
    """Return the failure count and status of each check, including passing checks."""
    declared_checks = constant_rows(
        failures.sparkSession,
        ({name: getattr(check, name) for name in CHECK_KEY} for check in checks),
        "table_name string, column_name string, check_name string",
    )
    return (
        union_all([declared_checks, failures.select(*CHECK_KEY, "row_count")])
        .groupBy(*CHECK_KEY)
        .agg(F.count("row_count").alias("failures"))
        .withColumn("status", F.expr("if(failures = 0, 'pass', 'error')"))
    )


def count_failing_values(failures: DataFrame) -> DataFrame:
    """Count the affected rows for each check and failing value."""
    return failures.groupBy(*CHECK_KEY, "value").agg(
        F.sum("row_count").alias("row_count")
    )


def find_rule_failures(
    events: DataFrame, sessions: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Return business rule violations in events, sessions and tasks, with their severity."""

    def find_violations(df: DataFrame, id_col: str, **rules: Column) -> DataFrame:
        flagged = flag_rows(df, "check_name", rules)
        return flagged.select(
            "check_name", "user_id", F.col(id_col).alias("subject_id")
        )

    event_violations = find_violations(
        events,
        "event_id",
        carries_move_forward=F.expr(
            "event_type = 'task_carried_over' and to_date <= from_date"
        ),
        local_date_matches_timezone=F.col("local_date")
        != to_local_date("occurred_at", "timezone"),
    )
    session_violations = find_violations(
        sessions,
        "pomodoro_id",
        focus_not_over_planned=F.expr("focused_secs > planned_secs"),
        focus_not_over_wall_clock=F.expr("focused_secs > wall_clock_secs + 1"),
        sessions_have_start_and_end=~F.col("is_complete"),
    )
    task_violations = find_violations(
        tasks, "task_id", task_events_have_create=~F.col("has_create_event")
    )
    return union_all(
        [event_violations, session_violations, task_violations]
    ).withColumn("severity", map_lookup(RULE_SEVERITIES, "check_name"))
