"""Queries over delivered events: validation, staging, late arrivals and data quality."""

from pyspark.sql import DataFrame, SparkSession

from focuslake.contract import DELIVERY_ORDER
from focuslake.operators import arrivals, quality, sessions, staging, strict, tasks
from focuslake.plans.parallel import persist_all
from focuslake.queries import inputs
from focuslake.sources.scratch import materialize
from focuslake.sources.tables import read_table
from focuslake.sources.warehouse import rebalance_for_write


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivered line with the first validation rule it fails, if any."""
    return inputs.read_validated(spark, data_dir).select(
        *staging.VALIDATION_RESULT_COLUMNS
    )


def quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected lines with their reason, body and whether a valid copy also arrived."""
    validated = staging.without_accepted_bodies(inputs.read_validated(spark, data_dir))
    validation_results = materialize(
        validated.select(*staging.VALIDATION_RESULT_COLUMNS, "body")
    )
    with inputs.scratch_warehouse(spark, data_dir).transaction() as tables:
        return tables.replace(
            "quarantine_events",
            rebalance_for_write(staging.build_quarantine(validation_results)),
        )


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage typed, deduplicated events with repaired timestamps, and quarantine invalid lines."""
    validated = inputs.materialize_validated(spark, data_dir)
    builders = {
        "stage_events": lambda: staging.stage(validated),
        "quarantine_events": lambda: rebalance_for_write(
            staging.build_quarantine(validated)
        ),
    }
    with inputs.scratch_warehouse(spark, data_dir).transaction() as tables:
        return persist_all(spark, tables.replace, builders)["stage_events"]


def strict_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each delivered line conforms to the full published event schema."""
    return inputs.read_schema_checked(spark, data_dir).selectExpr(
        *DELIVERY_ORDER, "user_id", "problem is null as conforms", "problem"
    )


def stage_events_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage events accepted by the full schema and write the excluded rows to a separate table."""
    checked = materialize(
        strict.without_stageable_bodies(inputs.read_schema_checked(spark, data_dir))
    )
    builders = {
        "stage_events_strict": lambda: strict.stage_strict(checked),
        "set_aside_events": lambda: rebalance_for_write(
            strict.filter_unstageable(checked)
        ),
    }
    with inputs.scratch_warehouse(spark, data_dir).transaction() as tables:
        return persist_all(spark, tables.replace, builders)["stage_events_strict"]


def arrival_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the backlog of events that had occurred but not yet arrived, per arrival day."""
    raw = read_table(spark, data_dir, "raw_events")
    return arrivals.arrival_backlog(raw, inputs.staged(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event arrival delay in days, per source."""
    return arrivals.late_arrival_profile(inputs.staged(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events delivered more than once, flagging conflicting or very late duplicates."""
    return arrivals.duplicate_deliveries(inputs.read_validated(spark, data_dir))


def data_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, quarantined, duplicate, late and repaired rows per arrival day."""
    return quality.compute_daily_quality(inputs.read_validated(spark, data_dir))


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight warehouse-wide data quality metrics."""
    validated = materialize(
        inputs.without_task_text(inputs.read_validated(spark, data_dir)).drop("body")
    )
    events = materialize(staging.stage(validated))
    return quality.summarize_quality(
        validated,
        events,
        sessions.summarize_sessions(events),
        tasks.rebuild_tasks(events),
    )
