"""Jobs that update the cloud task table. Each commits atomically and can be rerun if interrupted."""

from pyspark.sql import DataFrame

from focuslake.operators import sync, task_writes
from focuslake.operators.relational import replace_rows, semi_join_keys, skew_join
from focuslake.plans.parallel import persist_all, run_concurrently
from focuslake.sources.scratch import materialize
from focuslake.sources.warehouse import Transaction, Warehouse

SYNC_TABLES = ("devices", "device_tasks", "sync_snapshots", "cloud_tasks")


def apply_writes(warehouse: Warehouse, writes: DataFrame) -> None:
    """Merge a batch of write requests into ``cloud_tasks``."""
    with warehouse.transaction() as tables:
        merge_batch(tables, writes)


def merge_batch(tables: Transaction, writes: DataFrame) -> None:
    """Validate and merge the writes that have not been processed yet.

    ``write_outcomes`` records each write once, which makes retries idempotent.
    ``refused_writes`` stores rejected writes in full, with the rejection reason. Only the tasks
    referenced by the batch are shuffled and written.
    """
    new_writes = materialize(
        task_writes.deduplicate_writes(writes, tables.get("write_outcomes"))
    )
    task_ids = new_writes.select("id").dropna()
    target_tasks = materialize(semi_join_keys(tables["cloud_tasks"], task_ids))
    validated = materialize(task_writes.validate_writes(target_tasks, new_writes))
    outcomes = validated.select(*task_writes.OUTCOME_COLUMNS)
    run_concurrently(
        tables.spark,
        lambda: tables.patch(
            "cloud_tasks", task_ids, task_writes.merge_writes(target_tasks, validated)
        ),
        lambda: tables.append("write_outcomes", outcomes, by_id="write_id"),
        lambda: tables.append(
            "refused_writes", validated.filter(~task_writes.is_applied())
        ),
    )


def push_changes(warehouse: Warehouse) -> None:
    """Push every device's pending changes to the cloud without pulling.

    A device that switched accounts is skipped and left unchanged until it has pulled.
    """
    with warehouse.transaction() as tables:
        devices, tasks, snapshots, _ = (tables[name] for name in SYNC_TABLES)
        accounts = sync.get_device_accounts(devices).filter("not switched")
        first_sync_devices = accounts.filter("not resumes").select("device_id")
        valid_snapshots = skew_join(
            snapshots, first_sync_devices, ["device_id"], "left_anti"
        )
        run_concurrently(
            tables.spark,
            lambda: _back_up_task_lists(tables, tasks, accounts),
            lambda: _push_to_cloud(
                tables,
                sync.find_pending_changes(devices, tasks, snapshots),
                valid_snapshots,
                accounts,
            ),
        )


def sync_devices(warehouse: Warehouse) -> None:
    """Pull and merge cloud tasks for every signed-in device, then push the remaining changes.

    As with a push, only changes confirmed by the cloud are applied to ``sync_snapshots``. Rejected
    changes go to ``refused_changes``, and ``sync_report`` counts both per device.
    """
    with warehouse.transaction() as tables:
        devices, tasks, snapshots, cloud_tasks = (tables[name] for name in SYNC_TABLES)
        accounts = sync.get_device_accounts(devices)
        device_ids = accounts.select("device_id")
        merged = materialize(
            sync.pull_and_merge(devices, tasks, snapshots, cloud_tasks)
        )
        updated_tasks = replace_rows(
            tasks, device_ids, sync.to_task_list(merged, "local")
        )
        pulled_snapshots = replace_rows(
            snapshots, device_ids, sync.to_task_list(merged, "remote")
        )
        run_concurrently(
            tables.spark,
            lambda: _back_up_task_lists(tables, tasks, accounts),
            lambda: tables.replace("device_tasks", updated_tasks),
            lambda: _push_to_cloud(
                tables, sync.filter_unsynced(merged), pulled_snapshots, accounts
            ),
        )


def _back_up_task_lists(
    tables: Transaction, tasks: DataFrame, accounts: DataFrame
) -> None:
    """Back up each device's task list before its first sync with its account."""
    first_sync_devices = accounts.filter("not resumes").selectExpr(
        "device_id", "captured_at as frozen_at"
    )
    tables.append(
        "tasks_before_first_sync", skew_join(tasks, first_sync_devices, ["device_id"])
    )


def _push_to_cloud(
    tables: Transaction, changes: DataFrame, snapshots: DataFrame, accounts: DataFrame
) -> None:
    cloud_tasks = tables["cloud_tasks"]
    devices = tables["devices"]
    validated = materialize(
        task_writes.validate_writes(
            cloud_tasks, materialize(sync.to_cloud_writes(changes))
        )
    )
    builders = {
        "cloud_tasks": lambda: task_writes.merge_writes(cloud_tasks, validated),
        "sync_snapshots": lambda: sync.confirm(snapshots, validated),
        "devices": lambda: sync.mark_synced(devices, accounts),
        "refused_changes": lambda: sync.refused_changes(validated),
        "sync_report": lambda: sync.sync_report(validated),
    }
    persist_all(tables.spark, tables.replace, builders)
