"""Warehouse data quality: column checks, business rules, reconciliation and the log audit."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslake.operators import audit, checks, reconcile
from focuslake.operators.relational import count_rows, union_all
from focuslake.plans.models import MODEL_TABLES, RecomputedUsers, refresh_schema_checks
from focuslake.plans.parallel import persist_all
from focuslake.sources.warehouse import (
    Snapshot,
    Transaction,
    Warehouse,
    rebalance_for_write,
)


@dataclass(frozen=True)
class ReportLine:
    """The row count of a built table, or the failure count of a check."""

    name: str
    kind: str
    status: str
    row_count: int


@dataclass(frozen=True)
class RunReport:
    lines: tuple[ReportLine, ...]

    @property
    def passed(self) -> bool:
        """Whether the run had no errors. Warnings are reported but do not fail the run."""
        return all(line.status != "error" for line in self.lines)


def run_checks(
    tables: Transaction,
    with_reconciliation: bool = True,
    only: RecomputedUsers | None = None,
) -> RunReport:
    """Run every check, write failing rows to the ``failed_*`` tables, and record the run status.

    If ``only`` is given, check just those users' rows and keep other users' existing failures.
    """
    input_tables = only.tables if only else tables

    def write_failures(name: str, df: DataFrame) -> DataFrame:
        if only is None:
            return tables.replace(name, rebalance_for_write(df))
        tables.patch(name, only.users, rebalance_for_write(df))
        return tables[name]

    failure_queries = {
        "failed_column_checks": lambda: checks.find_column_failures(
            input_tables, checks.WAREHOUSE_CHECKS
        ),
        "failed_business_rules": lambda: checks.find_rule_failures(
            input_tables["stage_events"],
            input_tables["focus_sessions"],
            input_tables["dim_tasks"],
        ),
    }
    severities = {"column_checks": "error", **checks.RULE_SEVERITIES}
    if with_reconciliation:
        failure_queries["failed_reconcile_daily_focus"] = (
            lambda: reconcile.find_daily_focus_mismatches(
                input_tables["daily_focus_metrics"],
                input_tables["answer_key_daily_focus"],
            )
        )
        failure_queries["failed_reconcile_metrics"] = lambda: reconcile.compare_metrics(
            input_tables["focus_by_quadrant"],
            input_tables["downgrade_summary"],
            input_tables["answer_key_summary"],
        ).filter("not matches")
        severities |= {"reconcile_daily_focus": "error", "reconcile_metrics": "error"}
    failures = persist_all(tables.spark, write_failures, failure_queries)

    failures_by_check = {
        table.removeprefix("failed_"): df for table, df in failures.items()
    }
    rule_failures = failures_by_check.pop("business_rules")
    for rule in checks.RULE_SEVERITIES:
        failures_by_check[rule] = rule_failures.filter(F.col("check_name") == rule)
    counts = count_rows(
        {name: tables[name] for name in MODEL_TABLES} | failures_by_check
    )

    lines = [ReportLine(name, "table", "built", counts[name]) for name in MODEL_TABLES]
    for name, severity in severities.items():
        lines.append(
            ReportLine(
                name, "check", severity if counts[name] else "pass", counts[name]
            )
        )
    report = RunReport(tuple(lines))
    tables.marks["last run"] = "passed" if report.passed else "failed"
    return report


def count_failures_by_user(tables: Snapshot) -> DataFrame:
    """Count the stored error-severity ``failures`` for each user with staged events."""
    errors = [
        tables["failed_column_checks"],
        tables["failed_business_rules"].filter("severity = 'error'"),
        tables["failed_reconcile_daily_focus"],
        tables["failed_reconcile_metrics"],
    ]
    failures = union_all(df.select("user_id") for df in errors)
    counts = failures.groupBy("user_id").agg(F.count("*").alias("failures"))
    users = tables["downgrade_summary"].select("user_id")
    return users.join(counts, "user_id", "left").fillna({"failures": 0})


def audit_event_log(warehouse: Warehouse) -> DataFrame:
    """Store every violation in ``audit_violations`` and return their counts by user and code."""
    with warehouse.transaction() as tables:
        return store_violations(tables, refresh_schema_checks(tables))


def store_violations(tables: Transaction, schema_results: DataFrame) -> DataFrame:
    """Run the same audit as :func:`audit_event_log` on persisted schema check results."""
    violations = tables.replace(
        "audit_violations", rebalance_for_write(audit.all_violations(schema_results))
    )
    return audit.violation_counts(violations)
