"""Test data builders. All ids, text and timestamps are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from focuslake.sources.tables import SCHEMAS, table_path

MONDAY = datetime(2026, 1, 5, tzinfo=UTC)
_event_counter = count(1_000_000)


def uuid(number: int) -> str:
    return f"00000000-0000-4000-a000-{number:012d}"


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``MONDAY`` (midnight UTC)."""
    return MONDAY + timedelta(hours=hours, **timedelta_kwargs)


def day(offset: int) -> date:
    return MONDAY.date() + timedelta(offset)


def event(
    kind: str, event_time: datetime, task=1, quadrant="do", session=1, **fields
) -> dict:
    """Build a valid event. ``fields`` override matching top-level keys; others go in the payload."""
    event_date = event_time.date()
    end_payload = {"focused_secs": 600, "planned_secs": 1500}
    payloads = {
        "task_created": {"text": f"task {task}", "date": str(event_date)},
        "task_edited": {"old_text": f"task {task}", "new_text": "edited"},
        "task_carried_over": {
            "from_date": str(event_date - timedelta(1)),
            "to_date": str(event_date),
        },
        "pomodoro_started": {"planned_secs": 1500},
        "pomodoro_finished": {**end_payload, "early": True},
        "pomodoro_abandoned": {**end_payload, "reason": "gave_up"},
    }
    record = {
        "event_id": uuid(next(_event_counter)),
        "schema_version": 1,
        "event_type": kind,
        "task_id": task and uuid(task),
        "quadrant": quadrant,
        "from_quadrant": None,
        "pomodoro_id": uuid(500 + session) if kind.startswith("pomodoro") else None,
        "payload": payloads.get(kind, {}),
        "occurred_at": event_time.isoformat(),
        "local_date": str(event_date),
        "timezone": "UTC",
        "source": "app",
    }
    for key, value in fields.items():
        (record if key in record else record["payload"])[key] = value
    return record


def move_event(
    event_time: datetime, from_quadrant: str, to_quadrant: str, task=1
) -> dict:
    return event(
        "task_moved", event_time, task, to_quadrant, from_quadrant=from_quadrant
    )


def make_raw_rows(
    events: list[dict | str], arrived_on: date = day(0), user_id: int = 1
) -> list[dict]:
    """Build raw table rows from events or already serialized bodies."""
    return [
        {
            "arrived_on": arrived_on,
            "line_no": line_no,
            "user_id": user_id,
            "body": body if isinstance(body, str) else json.dumps(body),
            "source_file": "events.jsonl",
            "loaded_at": MONDAY,
        }
        for line_no, body in enumerate(events, start=1)
    ]


def to_jsonl(events: list[dict]) -> str:
    return "".join(f"{json.dumps(record)}\n" for record in events)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing fields are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(output_dir, tables: dict[str, list[dict]]) -> str:
    """Write a full set of input tables; those not given are empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), table_path(output_dir, name)
        )
    return str(output_dir)
