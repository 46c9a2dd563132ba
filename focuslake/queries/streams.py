"""Queries that run each streaming job by replaying a stored table in micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from focuslake.operators.relational import skew_join, union_all
from focuslake.operators.timers import get_timers_as_of
from focuslake.queries import inputs
from focuslake.sources.tables import read_table
from focuslake.sources.warehouse import Snapshot
from focuslake.streaming import events
from focuslake.streaming.runner import StreamJob, replay
from focuslake.streaming.task_writes import TASK_WRITES
from focuslake.streaming.timers import LIVE_TIMERS, TIMER_FEED, get_current_timers

# SQL expressions that give the arrival order of each source table's rows.
_REPLAY_ORDER_EXPRS = {
    "raw_events": "unix_date(arrived_on)",
    "task_writes": "unix_micros(received_at)",
    "device_events": "seq",
    "timer_feed": "unix_micros(received_at)",
}


def _replay_stream(
    spark: SparkSession, data_dir: str, job: StreamJob, *attached: str
) -> Snapshot:
    warehouse = inputs.scratch_warehouse(spark, data_dir, *attached)
    history = read_table(spark, data_dir, job.source_table)
    replay(job, warehouse, history, F.expr(_REPLAY_ORDER_EXPRS[job.source_table]))
    return warehouse.snapshot()


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ingested line with its destination: accepted or quarantine."""
    snapshot = _replay_stream(spark, data_dir, events.INGEST)
    accepted = snapshot["accepted_lines"].selectExpr("*", "'accepted' as destination")
    quarantined = snapshot["quarantined_lines"].selectExpr(
        "*", "'quarantine' as destination"
    )
    return union_all(
        [accepted, quarantined.withColumnRenamed("raw_body", "body")]
    ).select(
        "arrived_on",
        "line_no",
        "user_id",
        "event_id",
        "destination",
        "invalid_reason",
        "body",
    )


def stream_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged event table, maintained by a stream that deduplicates retries."""
    return _replay_stream(spark, data_dir, events.STAGE)["live_events"]


def stream_focus_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return focus sessions, updated from start, pause and end events up to three days late."""
    return _replay_stream(spark, data_dir, events.SESSIONS)["live_sessions"]


def stream_daily_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily focus totals, updated from session end events up to three days late."""
    return _replay_stream(spark, data_dir, events.DAILY_FOCUS)["live_daily_focus"]


def stream_downgrade_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every downgrade within 72 hours of a task being created as urgent."""
    return _replay_stream(spark, data_dir, events.DOWNGRADE_ALERTS)["downgrade_alerts"]


def stream_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of received, quarantined, late and repaired rows per arrival date."""
    return _replay_stream(spark, data_dir, events.DELIVERY_COUNTS)[
        "live_delivery_counts"
    ]


def stream_task_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cloud task table after applying a stream of upserts and soft deletes."""
    return _replay_stream(spark, data_dir, TASK_WRITES, "cloud_tasks")["cloud_tasks"]


def stream_live_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timer states as of each device's capture time: running, paused, or closed and why."""
    timers = _replay_stream(spark, data_dir, LIVE_TIMERS)["timers"]
    capture_times = read_table(spark, data_dir, "devices").select(
        "device_id", "captured_at"
    )
    as_of = F.coalesce("captured_at", capture_times.agg(F.max("captured_at")).scalar())
    return get_timers_as_of(
        skew_join(timers, capture_times, ["device_id"], "left"), as_of
    ).drop("captured_at")


def stream_timer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed timer as of its last message, handling late messages and clock skew."""
    return get_current_timers(_replay_stream(spark, data_dir, TIMER_FEED))
