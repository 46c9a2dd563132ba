"""Data quality checks, reconciliation against the answer key, and fault injection."""

from pyspark.sql import DataFrame, SparkSession

from focuslake.operators import answer_key, checks, faults, reconcile, sessions, tasks
from focuslake.plans import rehearsal
from focuslake.plans.key_files import publish_answer_key, publish_key_file
from focuslake.plans.parallel import run_concurrently
from focuslake.queries import inputs
from focuslake.queries.metrics import daily_focus_metrics
from focuslake.sources.scratch import materialize, create_scratch_dir
from focuslake.sources.tables import read_table


def column_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables, run their column checks, write the failing rows and return a summary."""
    failures = checks.find_column_failures(
        inputs.materialize_all_models(spark, data_dir), checks.WAREHOUSE_CHECKS
    )
    with inputs.scratch_warehouse(spark, data_dir).transaction() as tables:
        stored_failures = tables.replace("failed_column_checks", failures)
    return checks.summarize_column_checks(stored_failures, checks.WAREHOUSE_CHECKS)


def source_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that fail a column check in the device, legacy and sync tables."""
    table_names = {"cloud_tasks", *(check.table_name for check in checks.SOURCE_CHECKS)}
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return checks.count_failing_values(
        checks.find_column_failures(tables, checks.SOURCE_CHECKS)
    )


def invariant_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events, sessions and tasks that violate any of the six business rules."""
    events = materialize(inputs.without_task_text(inputs.staged(spark, data_dir)))
    all_sessions = sessions.summarize_sessions(events)
    all_tasks = tasks.rebuild_tasks(events)
    return checks.find_rule_failures(events, all_sessions, all_tasks)


def answer_key_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the answer key and return twelve headline metrics per user, computed from events."""
    return publish_answer_key(
        inputs.read_raw_lines(spark, data_dir), create_scratch_dir(spark, "key")
    )


def answer_key_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's focus shares and abandonment and downgrade rates directly from events."""
    return answer_key.with_metric_rates(
        _compute_headline_metrics(spark, data_dir)
    ).drop(*answer_key.METRICS)


def answer_key_daily_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected daily focus directly from session end events."""
    return answer_key.expected_daily_focus(inputs.read_strict_staging(spark, data_dir))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type, per user and overall."""
    return answer_key.event_type_counts(inputs.read_strict_staging(spark, data_dir))


def lost_data_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how events missing from the warehouse affect each device's metrics."""
    device_events = read_table(spark, data_dir, "device_events")
    return answer_key.data_loss_impact(
        device_events, inputs.read_strict_staging(spark, data_dir)
    )


def reconcile_daily_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the daily mart and the answer key CSV, by day and quadrant."""
    output = create_scratch_dir(spark, "key")
    expected = publish_key_file(
        answer_key_daily_focus(spark, data_dir), output, "daily_focus"
    )
    return reconcile.find_daily_focus_mismatches(
        daily_focus_metrics(spark, data_dir), expected
    )


def reconcile_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's headline metrics in the marts with the answer key CSV."""

    def build_marts() -> tuple[DataFrame, DataFrame]:
        events = inputs.materialize_events(spark, data_dir)
        quadrant_mart = inputs.build_quadrant_mart(
            events, inputs.build_daily_mart(events)
        )
        return quadrant_mart, inputs.build_downgrade_mart(events)

    def publish_expected_metrics() -> DataFrame:
        summary = answer_key.unpivot_metrics(_compute_headline_metrics(spark, data_dir))
        return publish_key_file(summary, create_scratch_dir(spark, "key"), "summary")

    marts, expected = run_concurrently(spark, build_marts, publish_expected_metrics)
    return reconcile.compare_metrics(*marts, expected)


def _compute_headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return answer_key.headline_metrics(
        materialize(inputs.read_strict_staging(spark, data_dir))
    )


def inject_delivery_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the device logs as faulty deliveries with a manifest; return each event's outcome."""
    device_events = read_table(spark, data_dir, "device_events")
    output = create_scratch_dir(spark, "rehearsal")
    return rehearsal.write_faulty_deliveries(device_events, output).drop("occurred_at")


def rehearse_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and stage faulty JSONL deliveries, then reconcile every event in the manifest."""
    device_events = read_table(spark, data_dir, "device_events")
    return rehearsal.simulate_ingestion(
        device_events, create_scratch_dir(spark, "rehearsal")
    )


def fault_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each injected delivery fault: its cause, symptom, fix and affected events."""
    device_events = read_table(spark, data_dir, "device_events")
    return faults.summarize_faults(faults.inject_faults(device_events))


def reconcile_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare deliberately corrupted events with those rejected by validation."""
    device_events = read_table(spark, data_dir, "device_events")
    return rehearsal.simulate_quarantine(
        device_events, create_scratch_dir(spark, "rehearsal")
    )
