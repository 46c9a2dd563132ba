import pytest
from pyspark.sql import functions as F

from focuslake.operators import backups, strict
from focuslake.operators.device_log import event_to_json
from focuslake.plans import devices
from focuslake.plans.load import attach_tables
from focuslake.sources.backup_files import write_backup_files
from focuslake.sources.tables import read_table, read_tables
from tests.builders import at, day, table, uuid
from tests.support import (
    assert_same_rows,
    get_current_version_dir,
    to_records,
    count_written_rows,
    read_part_files,
    values,
)


def get_schema_violations(events):
    filtered = events.filter("quadrant in ('do', 'schedule', 'delegate', 'eliminate')")
    return set(
        values(
            strict.check_schema(filtered.select(event_to_json().alias("body"))),
            "problem",
        )
    )


def test_carry_over_is_idempotent(warehouse, messy_dir):
    attach_tables(warehouse, messy_dir, *devices.DEVICE_TABLES)
    before = warehouse.snapshot()
    carry_overs = values(
        devices.carry_over_open_tasks(warehouse), "device_id", "task_id", "to_date"
    )
    assert devices.carry_over_open_tasks(warehouse).isEmpty()

    after = warehouse.snapshot()
    updated_tasks = after["device_tasks"].exceptAll(before["device_tasks"])
    new_events = after["device_events"].exceptAll(before["device_events"])
    assert values(updated_tasks, "device_id", "task_id", "plan_date") == carry_overs
    assert values(new_events, "device_id", "task_id", "local_date") == carry_overs
    assert after["device_tasks"].count() == before["device_tasks"].count()
    assert get_schema_violations(new_events) == {None}


def test_carry_over_handles_duplicate_and_null_ids(spark, warehouse):
    task = {"device_id": 1, "quadrant": "do", "done": False, "plan_date": day(0)}
    rows_by_table = {
        "devices": [{"device_id": 1, "timezone": "UTC", "captured_at": at(50)}],
        "device_tasks": [
            task | {"task_id": task_id, "list_pos": position}
            for position, task_id in enumerate([uuid(1), uuid(1), None])
        ],
        "device_events": [],
    }
    with warehouse.transaction() as tables:
        for name, rows in rows_by_table.items():
            tables.replace(name, table(spark, name, rows))
    assert values(devices.carry_over_open_tasks(warehouse), "seq") == [1, 2, 3]
    assert values(warehouse.table("device_tasks"), "plan_date") == [day(2)] * 3


def test_migration_writes_valid_events_and_is_idempotent(warehouse, small_data_dir):
    attach_tables(warehouse, small_data_dir, *devices.LEGACY_TABLES)
    migrated_count = devices.migrate_legacy_data(warehouse).count()
    assert devices.migrate_legacy_data(warehouse).isEmpty()

    events = warehouse.table("migrated_events")
    assert len(set(values(events, "event_id"))) == events.count() == migrated_count > 0
    creations = events.filter(
        "event_type = 'task_created' and payload.quadrant_inferred"
    )
    assert values(
        creations.select("task_id", "payload.*"), "task_id", "text", "date"
    ) == values(warehouse.table("migrated_tasks"), "task_id", "text", "plan_date")
    with_text = events.filter("event_type != 'task_created' or payload.text != ''")
    assert get_schema_violations(with_text) == {None}
    assert set(values(events, "source")) == {"backfill"}


def test_backup_export_and_restore_round_trip(spark, warehouse, messy_dir, output):
    devices_df, tasks, events = read_tables(spark, messy_dir, *devices.DEVICE_TABLES)
    documents = backups.build_backup_documents(
        backups.build_backup_chunks(devices_df, tasks, events, 7)
    )
    uploads = documents.selectExpr(
        "device_id as backup_id",
        "device_id",
        "exported_at as uploaded_at",
        "document as content",
    )
    # Synthetic data: a later upload with truncated content.
    truncated = uploads.filter("device_id = 1").withColumns(
        {"backup_id": F.lit(99), "content": F.substring("content", 1, 50)}
    )
    write_backup_files(uploads.unionByName(truncated), str(output))
    with warehouse.transaction() as tables:
        stale_tasks = tables.replace("device_tasks", tasks.filter("list_pos = 0"))
        tables.replace("device_events", events.limit(0))

    for _ in range(2):
        devices.restore_backups(warehouse, str(output))
    tables = warehouse.snapshot()
    # Device 8 is not in the devices table, so it has no backup and its rows are unchanged.
    expected_tasks = tasks.filter("device_id != 8 or list_pos = 0")
    assert_same_rows(
        tables["device_tasks"].drop("list_pos"), expected_tasks.drop("list_pos")
    )
    expected_events = events.filter("device_id != 8")
    assert_same_rows(tables["device_events"].drop("seq"), expected_events.drop("seq"))
    pre_restore_tasks = tables["device_tasks_before_restore"].drop("backup_id")
    assert_same_rows(pre_restore_tasks, stale_tasks.filter("device_id != 8"))
    assert values(tables["refused_backups"], "backup_id", "verdict") == [
        (99, "not_json")
    ]


def test_restore_writes_only_target_device_and_reports_unlisted_files(
    spark, warehouse, data_dir, output
):
    with pytest.raises(FileNotFoundError, match="no uploads.parquet"):
        devices.restore_backups(warehouse, str(output))
    attach_tables(warehouse, data_dir, *devices.DEVICE_TABLES)
    before = warehouse.table("device_events")
    device_id = before.first().device_id
    content = '{"app": "task-planner", "tasks": [], "events": [{"event_id": "only"}]}'
    upload = {
        "backup_id": 1,
        "device_id": device_id,
        "uploaded_at": at(),
        "content": content,
    }
    duplicate_uploads = table(
        spark, "backup_files", [upload, upload | {"backup_id": 2}]
    )
    write_backup_files(duplicate_uploads, str(output))
    (output / "documents/stray.json").write_text("{}")
    devices.restore_backups(warehouse, str(output))

    after = warehouse.table("device_events")
    is_restored = F.col("device_id") == device_id
    assert values(after.filter(is_restored), "event_id") == ["only"]
    assert_same_rows(after.filter(~is_restored), before.filter(~is_restored))
    assert count_written_rows(output.parent / "warehouse/device_events") <= 2
    assert values(warehouse.table("refused_backups"), "verdict") == ["not_listed"]


def test_saves_single_backup_to_file(spark, messy_dir, output, tmp_path):
    input_tables = read_tables(spark, messy_dir, *devices.DEVICE_TABLES)
    chunks = devices.export_backups(*input_tables, str(output))
    devices.save_backup(spark, str(output), 3, tmp_path / "backup.json")
    documents = dict(
        values(backups.build_backup_documents(chunks), "device_id", "document")
    )
    assert (tmp_path / "backup.json").read_text("utf-8") == documents[3]
    with pytest.raises(FileNotFoundError, match="device 8"):
        devices.save_backup(spark, str(output), 8, tmp_path / "missing.json")


def test_event_csv_preserves_log_order(spark, messy_dir, output):
    lines = devices.export_event_csv(
        read_table(spark, messy_dir, "device_events"), str(output)
    )
    header, *written, _ = read_part_files(
        get_current_version_dir(output / "events")
    ).split("\n")
    assert header == (
        "event_id,schema_version,event_type,task_id,quadrant,from_quadrant,pomodoro_id,"
        "occurred_at,local_date,timezone,source,payload"
    )
    expected_lines = [
        row["line"] for row in to_records(lines.orderBy("device_id", "seq"))
    ]
    assert [line for line in written if line != header] == expected_lines


def test_event_csv_leaves_bare_cr_unquoted_and_writes_header_when_empty(spark, output):
    row = {"device_id": 1, "seq": 1, "event_id": "a\rb", "source": 'c"d', "payload": {}}
    lines = devices.export_event_csv(table(spark, "device_events", [row]), str(output))
    header, record, _ = read_part_files(
        get_current_version_dir(output / "events")
    ).split("\n")
    assert values(lines, "line") == [record] == ['a\rb,,,,,,,,,,"c""d",{}']
    devices.export_event_csv(table(spark, "device_events", [row]).limit(0), str(output))
    assert read_part_files(get_current_version_dir(output / "events")) == f"{header}\n"
