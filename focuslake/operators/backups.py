"""Build backup documents, validate uploaded backups, and extract their tasks and events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from focuslake.contract import (
    EVENT_KEYS,
    OFFSET_PATTERN,
    SCHEMA_VERSION,
    LOCAL_TIMESTAMP_PATTERN,
)
from focuslake.functions.clock import (
    format_utc_timestamp_lossless,
    parse_date,
    parse_timestamp,
)
from focuslake.functions.columns import first_matching_label, make_struct
from focuslake.functions.json_text import (
    is_valid_json,
    json_fields,
    json_scalar,
    json_string,
    json_with_nulls,
)
from focuslake.functions.text import matches_pattern, is_one_of
from focuslake.operators.device_log import event_to_json, build_log_row
from focuslake.operators.ordered import count_before, last_before, scan
from focuslake.operators.relational import (
    evaluate_once,
    first_row_per_key,
    skew_join,
    union_all,
)
from focuslake.operators.validation import filter_valid, validate
from focuslake.sources.tables import PAYLOAD_TYPE, SUBTASKS_TYPE

# Identifier the app uses to recognize its own backups.
APP_NAME = "task-planner"
ENTRIES_PER_CHUNK = 1000

_DOCUMENT_SCHEMA = "app string, tasks array<string>, events array<string>"
_TASK_ENTRY_SCHEMA = (
    f"id string, text string, quadrant string, done boolean, date string, subtasks {SUBTASKS_TYPE}, "
    "created_at string, completed_at string"
)
_EVENT_ENTRY_SCHEMA = (
    "event_id string, schema_version int, event_type string, task_id string, quadrant string, "
    f"from_quadrant string, pomodoro_id string, payload {PAYLOAD_TYPE}, occurred_at string, "
    "local_date string, timezone string, source string"
)


def _concat_in_order(order_col: str, text: Column) -> Column:
    """Return an aggregate expression that concatenates ``text`` sorted by ``order_col``."""
    parts = F.sort_array(F.collect_list(F.struct(order_col, text.alias("text"))))
    return F.array_join(parts["text"], "")


def build_backup_chunks(
    devices: DataFrame,
    device_tasks: DataFrame,
    device_events: DataFrame,
    entries_per_chunk: int = ENTRIES_PER_CHUNK,
) -> DataFrame:
    """Build each device's backup document as chunks to concatenate in ``piece_no`` order.

    A chunk holds at most ``entries_per_chunk`` tasks and events, so writing a very large device
    log is spread across many Spark tasks. Most devices need a single chunk.
    """
    task_struct = make_struct(
        id=F.col("task_id"),
        **{name: F.col(name) for name in ("text", "quadrant", "done")},
        date=F.col("plan_date"),
        subtasks=F.col("subtasks"),
        created_at=format_utc_timestamp_lossless("created_at"),
        completed_at=format_utc_timestamp_lossless("completed_at"),
    )
    tasks = device_tasks.withColumn(
        "fragment", json_with_nulls(task_struct)
    ).selectExpr(
        "device_id", "1 as section", "list_pos as place", "task_id", "fragment"
    )
    events = device_events.withColumn("fragment", event_to_json()).selectExpr(
        "device_id", "3 as section", "seq as place", "event_id", "fragment"
    )
    entries = skew_join(
        union_all([tasks, events]),
        devices.select("device_id"),
        ["device_id"],
        "left_semi",
    )

    header = F.concat(
        F.lit(
            f'{{"app":"{APP_NAME}","schema_version":{SCHEMA_VERSION},"exported_at":"'
        ),
        format_utc_timestamp_lossless("captured_at"),
        F.lit('","tasks":['),
    )
    envelope = F.array(
        make_struct(section=0, fragment=header),
        make_struct(section=2, fragment='],"events":['),
        make_struct(section=4, fragment="]}"),
    )
    envelope_rows = devices.select("device_id", "captured_at", F.inline(envelope))

    fragments = scan(
        union_all([envelope_rows, entries]),
        ["device_id"],
        ["section", "place", "task_id"],
        {"position": count_before(), "previous_section": last_before("section")},
    )
    delimited = F.expr(
        "if(section = previous_section, concat(',', fragment), fragment)"
    )
    chunk_index = F.expr(f"position div {entries_per_chunk} as piece_no")
    return fragments.groupBy("device_id", chunk_index).agg(
        F.max("captured_at").alias("exported_at"),
        F.expr("count_if(section = 1) as task_count"),
        F.expr("count_if(section = 3) as event_count"),
        F.expr("min_by(task_id, if(section = 1, position, null)) as first_task_id"),
        F.expr("max_by(event_id, if(section = 3, position, null)) as last_event_id"),
        _concat_in_order("position", delimited).alias("text"),
    )


def build_backup_documents(chunks: DataFrame) -> DataFrame:
    """Combine chunks into one row per device with backup metadata and the full ``document``.

    Each document must fit in memory. If one may be too large, drop the column or stream the
    chunks to a file instead.
    """
    return chunks.groupBy("device_id").agg(
        F.max("exported_at").alias("exported_at"),
        F.sum("task_count").alias("task_count"),
        F.sum("event_count").alias("event_count"),
        F.expr(
            "min_by(first_task_id, if(task_count > 0, piece_no, null)) as first_task_id"
        ),
        F.expr(
            "max_by(last_event_id, if(event_count > 0, piece_no, null)) as last_event_id"
        ),
        _concat_in_order("piece_no", F.col("text")).alias("document"),
    )


def validate_backups(uploads: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each upload, plus its entries and entry counts if it is ``ok``."""
    rejection_rules = {
        "not_json": ~is_valid_json("content"),
        "wrong_app": ~is_one_of("app", (APP_NAME,)),
        "no_arrays": F.expr("tasks is null or events is null"),
    }
    parsed = uploads.select("*", json_fields("content", _DOCUMENT_SCHEMA))
    validated = evaluate_once(
        parsed, "verdict", first_matching_label(rejection_rules).otherwise("ok")
    )
    return validated.selectExpr(
        *uploads.columns,
        "verdict",
        "if(verdict = 'ok', bigint(size(tasks)), null) as task_count",
        "if(verdict = 'ok', bigint(size(events)), null) as event_count",
        "if(verdict = 'ok', tasks, null) as tasks",
        "if(verdict = 'ok', events, null) as events",
    )


def latest_backups(validated_backups: DataFrame) -> DataFrame:
    """Return the most recently uploaded valid backup for each device."""
    newest_first = [F.desc("uploaded_at"), F.desc("backup_id")]
    return first_row_per_key(
        validated_backups.filter("verdict = 'ok'"), ["device_id"], newest_first
    )


def _explode_entries(validated_backups: DataFrame, array_col: str) -> DataFrame:
    """Explode ``tasks`` or ``events`` into one row per entry, with its JSON text as ``body``."""
    # As text, a string containing a JSON object looks like an object; variants distinguish them.
    variants = F.from_json("content", f"{array_col} array<variant>")[array_col]
    bodies = F.zip_with(
        array_col,
        F.coalesce(variants, F.array()),
        lambda text, variant: F.when(json_string(variant).isNull(), text),
    )
    entries = validated_backups.filter("verdict = 'ok'").select(
        "backup_id", "device_id", F.posexplode(bodies).alias("entry_no", "body")
    )
    # One Spark task explodes each document. Rebalance to parse a large one's entries in parallel.
    return entries.hint("rebalance")


def _parse_entries(
    validated_backups: DataFrame, array_col: str, schema: str
) -> DataFrame:
    """Parse entries using ``schema``. An object or array in a string field becomes null."""

    def coerce(value: Column, dtype: DataType) -> Column:
        if isinstance(dtype, ArrayType):
            return F.transform(value, lambda item: coerce(item, dtype.elementType))
        if isinstance(dtype, StructType):
            fields = {
                field.name: coerce(value[field.name], field.dataType) for field in dtype
            }
            return F.when(value.isNotNull(), make_struct(**fields))
        return json_scalar(value) if dtype == StringType() else value

    variant_schema = f"marker string, {schema.replace(' string', ' variant')}"
    entries = _explode_entries(validated_backups, array_col).select(
        "*", json_fields("body", variant_schema)
    )
    dtypes = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    return entries.withColumns(
        {name: coerce(F.col(name), dtype) for name, dtype in dtypes.items()}
    )


def _try_parse_timestamp(column: str) -> Column:
    has_valid_format = matches_pattern(column, LOCAL_TIMESTAMP_PATTERN + OFFSET_PATTERN)
    return F.when(has_valid_format, parse_timestamp(column, F.lit("UTC")))


def extract_backup_tasks(validated_backups: DataFrame) -> DataFrame:
    """Extract tasks as ``device_tasks`` rows. Missing or unparseable values become null."""
    return _parse_entries(validated_backups, "tasks", _TASK_ENTRY_SCHEMA).select(
        "device_id",
        F.col("id").alias("task_id"),
        F.col("entry_no").alias("list_pos"),
        "text",
        "quadrant",
        "done",
        parse_date("date").alias("plan_date"),
        "subtasks",
        _try_parse_timestamp("created_at").alias("created_at"),
        _try_parse_timestamp("completed_at").alias("completed_at"),
    )


def extract_backup_events(validated_backups: DataFrame) -> DataFrame:
    """Extract events as ``device_events`` rows. Missing or unparseable values become null."""
    entries = _parse_entries(validated_backups, "events", _EVENT_ENTRY_SCHEMA)
    values = {name: F.col(name) for name in ("device_id", *EVENT_KEYS)}
    values |= {
        "occurred_at": _try_parse_timestamp("occurred_at"),
        "local_date": parse_date("local_date"),
    }
    return entries.select(*build_log_row(seq=F.col("entry_no") + 1, **values))


def recoverable_events(
    validated_backups: DataFrame, validated_events: DataFrame
) -> DataFrame:
    """Return valid backup events that are missing from staging, with the reason in ``cause``."""
    backup_events = filter_valid(
        validate(_explode_entries(validated_backups, "events"))
    ).select(
        "event_id",
        "backup_id",
        "device_id",
        "entry_no",
        "event_type",
        "task_id",
        "pomodoro_id",
        "occurred_at",
        "local_date",
        "focused_secs",
    )
    delivered = validated_events.groupBy("event_id").agg(
        F.bool_or(F.isnull("invalid_reason")).alias("staged")
    )
    # Force a sort-merge join: Spark underestimates the parsed ids' size and would broadcast them.
    return (
        first_row_per_key(backup_events, ["event_id"], ["backup_id", "entry_no"])
        .join(delivered.hint("merge"), "event_id", "left")
        .filter("staged is not true")
        .withColumn(
            "cause", F.expr("if(staged is null, 'not_delivered', 'quarantined')")
        )
        .drop("staged")
    )
