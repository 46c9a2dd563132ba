"""Queries for cloud task writes and device sync."""

from pyspark.sql import DataFrame, SparkSession

from focuslake.operators import sync, task_writes
from focuslake.plans import cloud
from focuslake.queries import inputs
from focuslake.sources.scratch import materialize
from focuslake.sources.tables import read_table, read_tables


def task_write_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each write request against the table's constraints and ownership rules."""
    cloud_tasks, writes = read_tables(spark, data_dir, "cloud_tasks", "task_writes")
    validated = task_writes.validate_writes(
        cloud_tasks, task_writes.deduplicate_writes(writes)
    )
    return validated.select(*task_writes.OUTCOME_COLUMNS)


def apply_task_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cloud task table after merging the requested upserts and soft deletes."""
    warehouse = inputs.scratch_warehouse(spark, data_dir, "cloud_tasks")
    cloud.apply_writes(warehouse, read_table(spark, data_dir, "task_writes"))
    return warehouse.table("cloud_tasks")


def sync_pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's tasks that differ from its last cloud-confirmed snapshot."""
    device_tables = read_tables(
        spark, data_dir, "devices", "device_tasks", "sync_snapshots"
    )
    return sync.find_pending_changes(*device_tables).select(
        *sync.DEVICE_TASK_KEY, "account.user_id", "change"
    )


def sync_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending changes that cannot sync because the cloud would reject them, with reasons."""
    *device_tables, cloud_tasks = read_tables(spark, data_dir, *cloud.SYNC_TABLES)
    writes = materialize(
        sync.to_cloud_writes(sync.find_pending_changes(*device_tables)).drop("local")
    )
    return sync.refused_changes(task_writes.validate_writes(cloud_tasks, writes))


def sync_pull_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each device's tasks with its owner's cloud tasks, preserving unsynced local edits."""
    merged = sync.pull_and_merge(*read_tables(spark, data_dir, *cloud.SYNC_TABLES))
    return merged.select(*sync.DEVICE_TASK_KEY, "origin", "local.*")


def sync_push_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cloud task table after every device has pushed its pending changes."""
    warehouse = inputs.scratch_warehouse(spark, data_dir, *cloud.SYNC_TABLES)
    cloud.push_changes(warehouse)
    return warehouse.table("cloud_tasks")


def sync_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cloud task table after every signed-in device has pulled, merged and pushed."""
    warehouse = inputs.scratch_warehouse(spark, data_dir, *cloud.SYNC_TABLES)
    cloud.sync_devices(warehouse)
    return warehouse.table("cloud_tasks")
