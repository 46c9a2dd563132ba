"""Device data jobs: task carry-over, exports, backups and migration."""

from pyspark.sql import DataFrame, SparkSession

from focuslake.operators import backups, legacy
from focuslake.operators.relational import skew_join
from focuslake.operators.sync import TASK_FIELDS
from focuslake.plans import devices
from focuslake.plans.devices import DEVICE_TABLES, LEGACY_TABLES
from focuslake.queries import inputs
from focuslake.sources.backup_files import write_backup_files
from focuslake.sources.scratch import create_scratch_dir
from focuslake.sources.tables import read_table, read_tables, ensure_min_parallelism


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, data_dir, "backup_files"))


def carry_over_open_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move each device's open tasks from earlier days to today; return one row per new event."""
    warehouse = inputs.scratch_warehouse(spark, data_dir, *DEVICE_TABLES)
    return devices.carry_over_open_tasks(warehouse).drop("timezone")


def export_event_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all device logs as flat CSV; return one row per record."""
    device_events = read_table(spark, data_dir, "device_events")
    return devices.export_event_csv(device_events, create_scratch_dir(spark, "exports"))


def export_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a restorable JSON backup of every device; return one row per document."""
    output = create_scratch_dir(spark, "exports")
    fragments = devices.export_backups(
        *read_tables(spark, data_dir, *DEVICE_TABLES), output
    )
    return backups.build_backup_documents(fragments)


def check_backup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each uploaded backup can be imported, with its task and event counts."""
    validated = backups.validate_backups(_read_uploads(spark, data_dir))
    return validated.select(
        "backup_id", "device_id", "verdict", "task_count", "event_count"
    )


def restore_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore each device's latest backup; return the task table with per-device event counts."""
    warehouse = inputs.scratch_warehouse(
        spark, data_dir, "device_tasks", "device_events"
    )
    backup_dir = f"{create_scratch_dir(spark, 'uploads')}/backups"
    write_backup_files(_read_uploads(spark, data_dir), backup_dir)
    devices.restore_backups(warehouse, backup_dir)

    tables = warehouse.snapshot()
    event_counts = tables["device_events"].groupBy("device_id").count()
    device_summary = event_counts.join(tables["restored_backups"], "device_id", "full")
    return skew_join(
        tables["device_tasks"], device_summary, ["device_id"], "left"
    ).selectExpr(
        "device_id",
        "backup_id",
        "list_pos",
        "task_id",
        *(name for name in TASK_FIELDS if name != "list_pos"),
        "coalesce(count, 0) as log_events",
    )


def recover_events_from_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid events in uploaded backups that are missing from staging."""
    validated_backups = backups.validate_backups(_read_uploads(spark, data_dir))
    return backups.recoverable_events(
        validated_backups, inputs.read_validated(spark, data_dir)
    )


def migrate_legacy_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert legacy task lists to the current format, skipping those with only sample tasks."""
    all_devices, legacy_tasks, legacy_sessions = read_tables(
        spark, data_dir, *LEGACY_TABLES
    )
    devices_to_convert = legacy.find_devices_to_convert(
        all_devices, legacy_tasks, legacy_sessions
    )
    return legacy.convert_tasks(devices_to_convert, legacy_tasks)


def migrate_legacy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert legacy tasks and sessions into an event log; return one row per event."""
    warehouse = inputs.scratch_warehouse(spark, data_dir, *LEGACY_TABLES)
    return devices.migrate_legacy_data(warehouse).select(
        "device_id",
        "seq",
        "event_type",
        "task_pos",
        "session_id",
        "quadrant",
        "occurred_at",
        "local_date",
        "focused_secs",
    )


def legacy_copy_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the copies that the legacy app created on carry-over into one lineage per task."""
    return legacy.link_task_copies(read_table(spark, data_dir, "legacy_tasks"))
