"""Jobs for device task lists and logs. A device's tasks and events are committed atomically."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from focuslake.operators import backups, carry_over, device_log, legacy
from focuslake.operators.relational import semi_join_keys, skew_join
from focuslake.plans.parallel import run_concurrently
from focuslake.sources.backup_files import read_backup_files, read_upload_manifest
from focuslake.sources.csv_files import write_csv_lines
from focuslake.sources.files import published, publishing
from focuslake.sources.scratch import materialize
from focuslake.sources.warehouse import Transaction, Warehouse

DEVICE_TABLES = ("devices", "device_tasks", "device_events")
LEGACY_TABLES = ("devices", "legacy_tasks", "legacy_sessions")


def carry_over_open_tasks(warehouse: Warehouse) -> DataFrame:
    """Move unfinished tasks from earlier days to today, then log and return the carry-overs."""
    with warehouse.transaction() as tables:
        tasks = tables["device_tasks"]
        carry_overs = materialize(
            carry_over.plan_carry_overs(
                tables["devices"], tasks, tables["device_events"]
            )
        )
        run_concurrently(
            tables.spark,
            lambda: tables.replace(
                "device_tasks", carry_over.apply_carry_overs(tasks, carry_overs)
            ),
            lambda: tables.append(
                "device_events", carry_over.build_carry_over_events(carry_overs)
            ),
        )
    return carry_overs


def migrate_legacy_data(warehouse: Warehouse) -> DataFrame:
    """Migrate the devices that are not in ``migrated_devices`` yet and return their history.

    Results are appended to ``migrated_tasks`` and ``migrated_events``; legacy tables are unchanged.
    """
    with warehouse.transaction() as tables:
        legacy_tasks = tables["legacy_tasks"]
        legacy_sessions = tables["legacy_sessions"]
        devices = legacy.find_devices_to_convert(
            tables["devices"], legacy_tasks, legacy_sessions
        )
        if "migrated_devices" in tables:
            devices = devices.join(tables["migrated_devices"], "device_id", "left_anti")
        devices = tables.append("migrated_devices", devices)
        tasks = tables.append(
            "migrated_tasks", legacy.convert_tasks(devices, legacy_tasks)
        )
        history = materialize(legacy.convert_history(devices, tasks, legacy_sessions))
        tables.append("migrated_events", legacy.history_to_device_log(history))
    return history


def restore_backups(warehouse: Warehouse, uploads_dir: str) -> None:
    """Replace each device's tasks and event log with its latest valid backup.

    Replaced rows are archived in ``device_tasks_before_restore`` and
    ``device_events_before_restore``, and rejected files are listed in ``refused_backups``.
    ``restored_backups`` tracks completed restores, so a rerun neither repeats one nor overwrites
    later changes. Backups are selected from the validation results alone, so only the selected
    documents are shuffled and only their devices are written.
    """
    spark = warehouse.spark
    uploads = read_upload_manifest(spark, uploads_dir)
    files = read_backup_files(spark, uploads_dir)
    first_path = F.min("path").alias("path")
    file_statuses = (
        backups.validate_backups(files).groupBy("sha256", "verdict").agg(first_path)
    )
    status = F.expr("if(backup_id is null, 'not_listed', coalesce(verdict, 'no_file'))")
    validated = materialize(
        uploads.join(file_statuses, "sha256", "full").withColumn("verdict", status)
    )
    rejected = validated.filter("verdict != 'ok'").select(
        "backup_id", "device_id", "verdict", "path"
    )
    with warehouse.transaction() as tables:
        selected = backups.latest_backups(validated).drop("verdict")
        if "restored_backups" in tables:
            selected = selected.join(
                tables["restored_backups"], "backup_id", "left_anti"
            )
        selected = materialize(selected)
        restored = selected.select("device_id", "backup_id")
        selected_files = semi_join_keys(files, selected.select("sha256")).join(
            selected, ["sha256", "path"]
        )
        documents = backups.validate_backups(
            materialize(selected_files.select(*restored.columns, "content"))
        )
        tasks = backups.extract_backup_tasks(documents)
        events = backups.extract_backup_events(documents)
        run_concurrently(
            spark,
            lambda: _restore_table(tables, "device_tasks", restored, tasks),
            lambda: _restore_table(tables, "device_events", restored, events),
            lambda: tables.append("restored_backups", restored),
            lambda: tables.replace("refused_backups", rejected),
        )


def _restore_table(
    tables: Transaction, name: str, restored: DataFrame, df: DataFrame
) -> None:
    device_ids = restored.select("device_id")
    previous = skew_join(
        semi_join_keys(tables[name], device_ids), restored, ["device_id"]
    )
    tables.append(f"{name}_before_restore", previous)
    tables.patch(name, device_ids, df)


def export_backups(
    devices: DataFrame, device_tasks: DataFrame, device_events: DataFrame, output: str
) -> DataFrame:
    """Write every device's backup to ``<output>/backups`` and return the stored chunks.

    One file per device would create too many small files. Documents are stored in Parquet sorted
    by device, so :func:`save_backup` can use min/max statistics to skip other devices' data.
    """
    spark = devices.sparkSession
    chunks = materialize(
        backups.build_backup_chunks(devices, device_tasks, device_events)
    )
    with publishing(spark, output, "backups") as folder:
        chunks.orderBy("device_id", "piece_no").write.parquet(folder.path)
    return spark.read.schema(chunks.schema).parquet(folder.path)


def save_backup(spark: SparkSession, output: str, device_id: int, file: Path) -> None:
    """Stream one device's exported backup to a new local JSON file, one chunk at a time."""
    folder = published(spark, output, "backups")
    chunks = spark.read.parquet(folder.path).filter(F.col("device_id") == device_id)
    if chunks.isEmpty():
        raise FileNotFoundError(f"{output} holds no backup of device {device_id}")
    with file.open("x", encoding="utf-8") as document:
        for chunk in chunks.orderBy("piece_no").select("text").toLocalIterator():
            document.write(chunk.text)


def export_event_csv(device_events: DataFrame, output: str) -> DataFrame:
    """Write all logs to ``<output>/events`` sorted by device and ``seq``; return the CSV lines."""
    flattened = device_log.flatten_events(device_events)
    sorted_events = device_log.flatten_events(device_events.orderBy("device_id", "seq"))
    with publishing(device_events.sparkSession, output, "events") as folder:
        write_csv_lines(
            device_log.to_csv_lines(sorted_events), flattened.columns[2:], folder.path
        )
    return device_log.to_csv_lines(flattened)
