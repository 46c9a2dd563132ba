"""Shared helpers for reading and preparing query inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from focuslake.operators import focus, sessions, staging, strict, tasks, urgency
from focuslake.operators.validation import validate
from focuslake.plans.load import attach_tables
from focuslake.plans.models import build_quality_tables, build_user_models
from focuslake.sources.scratch import materialize, create_scratch_dir, store
from focuslake.sources.tables import read_table, ensure_min_parallelism
from focuslake.sources.warehouse import Warehouse


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(
        read_table(spark, data_dir, "raw_events").drop("source_file", "loaded_at")
    )


def read_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate(read_raw_lines(spark, data_dir))


def materialize_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the validated lines so they are parsed only once."""
    return store(staging.without_accepted_bodies(read_validated(spark, data_dir)))


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged events without materializing them, for plans that read them once."""
    return staging.stage(read_validated(spark, data_dir))


def materialize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the staged event columns needed for tasks and sessions, to avoid reparsing."""
    unused_columns = (
        "timezone",
        "source",
        "timestamp_repaired",
        "old_text",
        "from_date",
    )
    return store(staged(spark, data_dir).drop(*unused_columns))


def without_task_text(events: DataFrame) -> DataFrame:
    """Null out task text, which makes up most of the event data, for queries that don't use it."""
    null_string = F.lit(None).cast("string")
    return events.withColumns(
        {name: null_string for name in ("task_text", "old_text", "new_text")}
    )


def read_schema_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    return strict.check_schema(read_raw_lines(spark, data_dir))


def read_strict_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return strict.stage_strict(read_schema_checked(spark, data_dir))


def build_daily_mart(events: DataFrame) -> DataFrame:
    return focus.aggregate_daily_focus(sessions.summarize_sessions(events))


def build_quadrant_mart(events: DataFrame, daily_focus: DataFrame) -> DataFrame:
    return focus.focus_by_quadrant(
        focus.active_users(events), daily_focus, tasks.task_days(events)
    )


def build_downgrade_mart(events: DataFrame) -> DataFrame:
    urgent_tasks = urgency.urgent_tasks(tasks.rebuild_tasks(events)).drop(
        "task_text", "status"
    )
    return urgency.downgrade_summary(
        focus.active_users(events), materialize(urgent_tasks)
    )


def materialize_all_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Materialize all models and return the warehouse tables keyed by name."""

    def materialize_table(_: str, df: DataFrame) -> DataFrame:
        return materialize(df)

    validated = materialize_validated(spark, data_dir)
    events = store(staging.stage(validated))
    tables = {
        "raw_events": read_table(spark, data_dir, "raw_events"),
        "validate_events": validated,
        "stage_events": events,
        **build_user_models(events, materialize_table),
    }
    return tables | build_quality_tables(tables, materialize_table)


def scratch_warehouse(spark: SparkSession, data_dir: str, *attached: str) -> Warehouse:
    """Create a scratch warehouse for one query and attach the given input tables."""
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse"))
    attach_tables(warehouse, data_dir, *attached)
    return warehouse
