"""Schemas and readers for the input tables, stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUBTASKS_TYPE = "array<struct<id string, text string, done boolean>>"
PAYLOAD_TYPE = (
    "struct<text string, date date, quadrant_inferred boolean, was_done boolean, "
    "old_text string, new_text string, via string, from_date date, to_date date, "
    "focused_secs int, planned_secs int, early boolean, reason string>"
)
_TASK_LIST_SCHEMA = (
    "device_id bigint, task_id string, list_pos int, text string, quadrant string, done boolean, "
    f"plan_date date, subtasks {SUBTASKS_TYPE}, created_at timestamp, completed_at timestamp"
)
_CLOUD_FIELDS = (
    f"title string, quadrant string, status string, task_date date, subtasks {SUBTASKS_TYPE}, "
    "list_pos int, created_at timestamp, completed_at timestamp"
)

SCHEMAS = {
    "raw_events": (
        "arrived_on date, line_no bigint, user_id bigint, body string, source_file string, "
        "loaded_at timestamp"
    ),
    "inbox_files": "file_id bigint, user_id bigint, arrived_on date, content string",
    "devices": (
        "device_id bigint, user_id bigint, timezone string, captured_at timestamp, "
        "snapshot_user_id bigint, sync_since date"
    ),
    "device_events": (
        "device_id bigint, seq bigint, event_id string, schema_version int, event_type string, "
        "task_id string, quadrant string, from_quadrant string, pomodoro_id string, "
        f"payload {PAYLOAD_TYPE}, occurred_at timestamp, local_date date, timezone string, source string"
    ),
    "device_tasks": _TASK_LIST_SCHEMA,
    "sync_snapshots": _TASK_LIST_SCHEMA,
    "cloud_tasks": (
        f"id string, user_id bigint, {_CLOUD_FIELDS}, updated_at timestamp, deleted_at timestamp"
    ),
    "task_writes": (
        "write_id bigint, user_id bigint, received_at timestamp, op string, id string, "
        + _CLOUD_FIELDS
    ),
    "legacy_tasks": (
        "device_id bigint, list_pos bigint, text string, quadrant string, done boolean, "
        "plan_date date, created_at timestamp, completed_at timestamp, "
        "subtasks array<struct<text string, done boolean>>"
    ),
    "legacy_sessions": (
        "session_id bigint, device_id bigint, started_at timestamp, ended_at timestamp, "
        "task_text string, quadrant string, duration_mins double, completed boolean"
    ),
    "backup_files": "backup_id bigint, device_id bigint, uploaded_at timestamp, content string",
    "timer_feed": (
        "message_id bigint, received_at timestamp, device_id bigint, seq bigint, "
        "event_type string, pomodoro_id string, task_id string, quadrant string, "
        "occurred_at timestamp, planned_secs int"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan that has fewer splits than cores so that parsing uses every core.

    Inputs with enough splits are returned unchanged. Rows are hash-partitioned on their first two
    columns, which identify them; round-robin partitioning would make Spark sort them first.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, F.xxhash64(*df.columns[:2]))
