"""Build device event log rows and serialize them as JSON or flat CSV."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from focuslake.contract import EVENT_KEYS, SCHEMA_VERSION
from focuslake.functions.clock import (
    format_utc_timestamp_lossless,
    format_utc_timestamp,
)
from focuslake.functions.columns import alias_columns, make_struct
from focuslake.functions.json_text import (
    compact_json,
    json_with_nulls,
    json_without_nulls,
)
from focuslake.functions.text import csv_cell
from focuslake.sources.tables import PAYLOAD_TYPE, SCHEMAS


def _fill(schema: str, values: dict[str, object]) -> list[Column]:
    """Return ``values`` as typed columns in schema order, filling missing fields with null."""
    fields = StructType.fromDDL(schema)
    if unknown := values.keys() - fields.names:
        raise ValueError(f"no such field: {', '.join(sorted(unknown))}")
    return [F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in fields]


def build_payload(**fields: object) -> Column:
    """Build an event payload struct from the given fields."""
    return F.struct(*_fill(PAYLOAD_TYPE, fields))


def build_log_row(**fields: object) -> list[Column]:
    """Build the columns of a device log row from the given fields."""
    return _fill(SCHEMAS["device_events"], {"schema_version": SCHEMA_VERSION, **fields})


def event_to_json(**overrides: Column) -> Column:
    """Serialize a device log row as JSON, with optional field overrides.

    Null fields before the payload are written as JSON null. From the payload onward, null fields
    are omitted, which drops the payload's unused fields.
    """
    values = {name: F.col(name) for name in EVENT_KEYS}
    values |= {"occurred_at": format_utc_timestamp_lossless("occurred_at"), **overrides}
    payload_idx = EVENT_KEYS.index("payload")
    head = json_with_nulls(
        make_struct(**{name: values[name] for name in EVENT_KEYS[:payload_idx]})
    )
    tail = json_without_nulls(
        make_struct(**{name: values[name] for name in EVENT_KEYS[payload_idx:]})
    )
    return F.concat(F.rtrim(head, F.lit("}")), F.lit(","), F.ltrim(tail, F.lit("{")))


def flatten_events(device_events: DataFrame) -> DataFrame:
    """Return ``device_id``, ``seq`` and the twelve event fields as strings, with payload last."""
    columns = {
        name: F.col(name).cast("string") for name in EVENT_KEYS if name != "payload"
    }
    columns |= {
        "occurred_at": format_utc_timestamp("occurred_at", 3),
        "payload": compact_json("payload"),
    }
    return device_events.select("device_id", "seq", *alias_columns(columns))


def to_csv_lines(flat_events: DataFrame) -> DataFrame:
    """Format the output of :func:`flatten_events` as CSV records."""
    line = F.concat_ws(",", *map(csv_cell, flat_events.columns[2:]))
    return flat_events.select("device_id", "seq", line.alias("line"))
