import pytest

from focuslake.operators import sync
from focuslake.plans import cloud
from focuslake.plans.load import attach_tables
from focuslake.sources.tables import read_table
from tests.builders import at, table
from tests.support import (
    Stopped,
    assert_same_rows,
    read_input_rows,
    count_written_rows,
    stop,
    values,
)


@pytest.fixture
def fleet(warehouse, messy_dir):
    attach_tables(warehouse, messy_dir, *cloud.SYNC_TABLES)
    return warehouse


def pending(tables):
    changes_df = sync.find_pending_changes(
        *(tables[name] for name in cloud.SYNC_TABLES[:3])
    )
    return values(changes_df, *sync.DEVICE_TASK_KEY)


def test_replayed_writes_are_idempotent(spark, fleet, messy_dir):
    writes_df = read_table(spark, messy_dir, "task_writes")
    cloud.apply_writes(fleet, writes_df)
    before_replay = fleet.snapshot()
    cloud.apply_writes(fleet, writes_df.filter("op = 'delete'"))
    after_replay = fleet.snapshot()

    assert_same_rows(after_replay["cloud_tasks"], before_replay["cloud_tasks"])
    outcomes = values(after_replay["write_outcomes"], "write_id", "outcome")
    assert [write_id for write_id, _ in outcomes] == sorted(
        set(values(writes_df, "write_id"))
    )
    rejected = [
        row for row in outcomes if row[1] not in ("inserted", "updated", "deleted")
    ]
    assert values(after_replay["refused_writes"], "write_id", "outcome") == rejected


def test_single_write_rewrites_only_affected_task(spark, warehouse, data_dir, tmp_path):
    attach_tables(warehouse, data_dir, "cloud_tasks")
    task, *other_tasks = read_input_rows(data_dir, "cloud_tasks")
    write = task | {"write_id": 1, "received_at": at(), "op": "delete"}
    cloud.apply_writes(warehouse, table(spark, "task_writes", [write]))
    deleted_task = task | {"updated_at": at(), "deleted_at": at()}
    assert_same_rows(warehouse.table("cloud_tasks"), [deleted_task, *other_tasks])
    assert (
        count_written_rows(tmp_path / "warehouse/cloud_tasks") <= 2 < len(other_tasks)
    )


def test_only_rejected_changes_remain_pending_after_push(fleet):
    cloud.push_changes(fleet)
    after_push = fleet.snapshot()
    assert (
        pending(after_push)
        == values(after_push["refused_changes"], *sync.DEVICE_TASK_KEY)
        != []
    )
    assert sum(values(after_push["sync_report"], "refused")) == len(pending(after_push))
    # Device 4 switched accounts and must pull before its task list belongs to the new account.
    assert (4, 1) in values(after_push["devices"], "device_id", "snapshot_user_id")

    cloud.push_changes(fleet)
    retry_counts_df = fleet.table("sync_report").selectExpr(
        "device_id", "inserted + updated + deleted + refused as sent"
    )
    rejected_counts = values(
        after_push["sync_report"].filter("refused > 0"), "device_id", "refused"
    )
    assert values(retry_counts_df, "device_id", "sent") == rejected_counts


def test_interrupted_sync_preserves_pending_changes_and_can_be_retried(
    fleet, messy_dir, monkeypatch
):
    pending_before = pending(fleet.snapshot())
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(sync, "confirm", stop)
        cloud.sync_devices(fleet)
    assert pending(fleet.snapshot()) == pending_before

    cloud.sync_devices(fleet)
    tables = fleet.snapshot()
    assert pending(tables) == values(tables["refused_changes"], *sync.DEVICE_TASK_KEY)
    assert (
        values(
            sync.get_device_accounts(tables["devices"]).filter("not resumes"),
            "device_id",
        )
        == []
    )
    first_sync_tasks = [
        t
        for t in read_input_rows(messy_dir, "device_tasks")
        if t["device_id"] in (3, 4)
    ]
    assert_same_rows(
        tables["tasks_before_first_sync"].drop("frozen_at"), first_sync_tasks
    )
