"""Carry over unfinished tasks from earlier days to the device's current date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslake.functions.clock import device_today, zone_or_utc
from focuslake.functions.columns import zero_if_null
from focuslake.functions.text import deterministic_uuid
from focuslake.operators.device_log import build_log_row, build_payload
from focuslake.operators.ordered import count_before, scan
from focuslake.operators.relational import skew_join
from focuslake.sources.scratch import materialize


def plan_carry_overs(
    devices: DataFrame, device_tasks: DataFrame, device_events: DataFrame
) -> DataFrame:
    """Return one row per open task planned before its device's current date.

    Sequence numbers continue from the last ``seq`` in the device log.
    """
    last_seqs = device_events.groupBy("device_id").agg(F.max("seq").alias("last_seq"))
    device_state = devices.join(last_seqs, "device_id", "left").select(
        "device_id",
        zero_if_null("last_seq").alias("last_seq"),
        device_today().alias("to_date"),
        F.col("captured_at").alias("occurred_at"),
        zone_or_utc("timezone").alias("timezone"),
    )
    open_tasks = device_tasks.filter("not done").selectExpr(
        "device_id", "task_id", "list_pos", "quadrant", "plan_date as from_date"
    )
    overdue = materialize(
        skew_join(open_tasks, device_state, ["device_id"]).filter("from_date < to_date")
    )
    seq = F.expr("last_seq + place + 1")
    return scan(
        overdue, ["device_id"], ["list_pos", "task_id"], {"place": count_before()}
    ).select(
        "device_id",
        "task_id",
        seq.alias("seq"),
        deterministic_uuid("carry", "device_id", seq, "to_date", "task_id").alias(
            "event_id"
        ),
        "quadrant",
        "from_date",
        "to_date",
        F.datediff("to_date", "from_date").alias("days_carried"),
        "occurred_at",
        "timezone",
    )


def build_carry_over_events(carry_overs: DataFrame) -> DataFrame:
    """Convert carry-overs to device log rows."""
    passthrough_cols = (
        "device_id",
        "seq",
        "event_id",
        "task_id",
        "quadrant",
        "occurred_at",
        "timezone",
    )
    return carry_overs.select(
        *build_log_row(
            **{name: F.col(name) for name in passthrough_cols},
            event_type="task_carried_over",
            payload=build_payload(
                from_date=F.col("from_date"), to_date=F.col("to_date")
            ),
            local_date=F.col("to_date"),
            source="app",
        )
    )


def apply_carry_overs(device_tasks: DataFrame, carry_overs: DataFrame) -> DataFrame:
    """Update ``plan_date`` on carried-over tasks. Tasks keep their ids and are not duplicated."""
    # Join on device_id only, since a restored list may have duplicate or missing task ids.
    target_dates = carry_overs.select("device_id", "to_date").distinct()
    return (
        skew_join(device_tasks, target_dates, ["device_id"], "left")
        .withColumn(
            "plan_date",
            F.expr("if(not done and plan_date < to_date, to_date, plan_date)"),
        )
        .select(*device_tasks.columns)
    )
