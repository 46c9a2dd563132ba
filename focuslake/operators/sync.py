"""Device-to-cloud task sync, implemented as joins across all devices.

A task has up to three versions: ``local`` in the device's list, ``saved`` in its snapshot of what
the cloud last confirmed, and ``remote`` in the current cloud table. Each is a struct of
:data:`TASK_FIELDS`, or null where the task is missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from focuslake.functions.clock import device_today
from focuslake.functions.columns import first_matching_label, is_true, make_struct
from focuslake.operators.ordered import count_before, scan
from focuslake.operators.relational import replace_rows, skew_join
from focuslake.operators.task_writes import is_applied, filter_visible_tasks
from focuslake.sources.scratch import materialize

DEVICE_TASK_KEY = ["device_id", "task_id"]
TASK_FIELDS = (
    "list_pos",
    "text",
    "quadrant",
    "done",
    "plan_date",
    "subtasks",
    "created_at",
    "completed_at",
)

# A first sync uploads only tasks planned within this many days; older ones stay on the device.
FIRST_SYNC_DAYS = 7


def get_device_accounts(devices: DataFrame) -> DataFrame:
    """Return the signed-in devices with their account and sync state.

    ``resumes``: the device last synced with this account, so its snapshot is valid. ``switched``:
    it last synced with a different account, whose tasks must not leak into this one.
    """
    is_same_account = F.equal_null("snapshot_user_id", "user_id")
    first_sync_cutoff = F.date_sub(device_today(), FIRST_SYNC_DAYS)
    return devices.filter("user_id is not null").select(
        "device_id",
        "user_id",
        "captured_at",
        F.when(is_same_account, F.col("sync_since"))
        .otherwise(first_sync_cutoff)
        .alias("cutoff"),
        is_same_account.alias("resumes"),
        is_true(F.expr("snapshot_user_id != user_id")).alias("switched"),
    )


def _account_struct() -> Column:
    return F.struct("user_id", "captured_at", "cutoff").alias("account")


def _normalize_subtasks(version: str) -> Column:
    """Return the version's subtasks, defaulting a null list to empty and a null flag to false."""
    return F.transform(
        F.coalesce(f"{version}.subtasks", F.array()),
        lambda item: make_struct(
            id=item["id"], text=item["text"], done=is_true(item["done"])
        ),
    )


def _completed_at(version: str) -> Column:
    return F.expr(f"if({version}.done, {version}.completed_at, null)")


def _versions_differ(left: str, right: str) -> Column:
    """Check whether both versions exist and differ after normalization."""

    def normalize(version: str) -> Column:
        normalized = F.col(version).withField("subtasks", _normalize_subtasks(version))
        return normalized.withField("completed_at", _completed_at(version))

    return is_true(normalize(left) != normalize(right))


def _is_recent() -> Column:
    return ~is_true(F.expr("local.plan_date < account.cutoff"))


def _join_local_versions(
    devices: DataFrame, tasks: DataFrame, snapshots: DataFrame
) -> DataFrame:
    version = F.struct(*TASK_FIELDS)
    joined = tasks.select(*DEVICE_TASK_KEY, version.alias("local")).join(
        snapshots.select(*DEVICE_TASK_KEY, version.alias("saved")),
        DEVICE_TASK_KEY,
        "full",
    )
    return skew_join(joined, get_device_accounts(devices), ["device_id"]).select(
        *DEVICE_TASK_KEY,
        _account_struct(),
        F.when(~F.col("switched"), F.col("local")).alias("local"),
        F.when(F.col("resumes"), F.col("saved")).alias("saved"),
    )


def find_pending_changes(
    devices: DataFrame, tasks: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return tasks that differ from the last confirmed snapshot, with the ``change`` to send."""
    change_conditions = {
        "update": _versions_differ("local", "saved"),
        "insert": F.expr("local is not null and saved is null") & _is_recent(),
        "delete": F.expr("local is null and saved is not null"),
    }
    return (
        _join_local_versions(devices, tasks, snapshots)
        .select(
            *DEVICE_TASK_KEY,
            "account",
            "local",
            first_matching_label(change_conditions).alias("change"),
        )
        .filter("change is not null")
    )


def pull_and_merge(
    devices: DataFrame, tasks: DataFrame, snapshots: DataFrame, cloud: DataFrame
) -> DataFrame:
    """Three-way merge each device's list into ``local``. Unsynced local edits take precedence.

    A previously synced task that is unedited and missing from the cloud was deleted elsewhere, so
    it is dropped.
    """
    remote = (
        filter_visible_tasks(cloud, get_device_accounts(devices))
        .withColumnsRenamed(
            {"id": "task_id", "title": "text", "task_date": "plan_date"}
        )
        .withColumn("done", F.col("status") == "done")
        .select(
            *DEVICE_TASK_KEY, _account_struct(), F.struct(*TASK_FIELDS).alias("remote")
        )
        .withColumnRenamed("account", "remote_account")
    )
    origin_conditions = {
        "local_edit": _versions_differ("local", "saved"),
        "cloud": F.isnotnull("remote"),
        "local_new": F.expr("local is not null and saved is null"),
    }
    merged = (
        _join_local_versions(devices, tasks, snapshots)
        .join(remote, DEVICE_TASK_KEY, "full")
        .withColumn("origin", first_matching_label(origin_conditions))
        .filter("origin is not null")
        .selectExpr(
            *DEVICE_TASK_KEY,
            "origin",
            "coalesce(account, remote_account) as account",
            "if(origin = 'cloud', remote, local) as local",
            "remote",
        )
    )
    order_by = [
        "local.list_pos",
        F.isnull("remote"),
        F.struct("remote.list_pos", "remote.created_at"),
        "task_id",
    ]
    ranked = scan(
        materialize(merged), ["device_id"], order_by, {"place": count_before()}
    )
    renumbered = F.col("local").withField("list_pos", F.col("place").cast("int"))
    return ranked.withColumn("local", renumbered).drop("place")


def filter_unsynced(merged: DataFrame) -> DataFrame:
    """Return merged tasks that differ from the cloud, or are recent and missing from it."""
    return merged.filter(
        _versions_differ("local", "remote") | (F.isnull("remote") & _is_recent())
    )


def to_cloud_writes(changes: DataFrame) -> DataFrame:
    """Convert changed tasks to cloud upserts, or to deletes where there is no local version.

    A device sends at most one write per task, so its id serves as the ``write_id`` that breaks
    ties between writes with the same timestamp.
    """
    return changes.select(
        "device_id",
        "local",
        F.col("device_id").alias("write_id"),
        "account.user_id",
        F.col("account.captured_at").alias("received_at"),
        F.expr("if(local is null, 'delete', 'upsert') as op"),
        F.col("task_id").alias("id"),
        F.col("local.text").alias("title"),
        "local.quadrant",
        F.expr("if(local.done, 'done', 'open') as status"),
        F.col("local.plan_date").alias("task_date"),
        _normalize_subtasks("local").alias("subtasks"),
        "local.list_pos",
        F.coalesce("local.created_at", "account.captured_at").alias("created_at"),
        _completed_at("local").alias("completed_at"),
    )


def to_task_list(df: DataFrame, version: str) -> DataFrame:
    """Flatten the given task version into the schema of a device's task list."""
    return df.filter(F.isnotnull(version)).select(*DEVICE_TASK_KEY, f"{version}.*")


def confirm(snapshots: DataFrame, validated_writes: DataFrame) -> DataFrame:
    """Update the snapshots with the writes the cloud applied. Rejected writes stay pending."""
    applied = validated_writes.filter(is_applied()).withColumnRenamed("id", "task_id")
    return replace_rows(
        snapshots, applied.select(*DEVICE_TASK_KEY), to_task_list(applied, "local")
    )


def mark_synced(devices: DataFrame, synced_accounts: DataFrame) -> DataFrame:
    """Update each synced device with its snapshot's account and sync cutoff."""
    sync_state = synced_accounts.selectExpr("device_id", "cutoff", "true as synced")
    return (
        devices.join(sync_state, "device_id", "left")
        .withColumns(
            {
                "snapshot_user_id": F.expr("if(synced, user_id, snapshot_user_id)"),
                "sync_since": F.expr("if(synced, cutoff, sync_since)"),
            }
        )
        .select(*devices.columns)
    )


def refused_changes(validated_writes: DataFrame) -> DataFrame:
    return validated_writes.filter(~is_applied()).selectExpr(
        "device_id", "id as task_id", "user_id", "op", "outcome", "broken_column"
    )


def sync_report(validated_writes: DataFrame) -> DataFrame:
    """Count the applied and rejected changes for each device that sent writes."""
    return validated_writes.groupBy("device_id", "user_id").agg(
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in ("inserted", "updated", "deleted")
        ),
        F.count_if(~is_applied()).alias("refused"),
    )
