"""Streaming jobs over delivered events.

A retry can arrive weeks after the original event and carry a different timestamp, so no watermark
can safely expire deduplication state. Instead, jobs deduplicate against a table bucketed by event
id, so only the micro-batch is shuffled. Results match the batch jobs as long as days arrive in
ascending order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslake.contract import (
    DELIVERY_ORDER,
    LOOKBACK_DAYS,
    SESSION_KEY,
    EVENT_TIME_ORDER,
    TASK_KEY,
)
from focuslake.functions.columns import alias_columns
from focuslake.functions.events import (
    delay_days,
    is_downgrade,
    is_session_end,
    is_type,
    is_urgent_creation,
)
from focuslake.operators import quality, sessions, staging, urgency
from focuslake.operators.relational import (
    deduplicate_against_history,
    replace_rows,
    semi_join_keys,
    union_all,
)
from focuslake.operators.validation import filter_valid, validate
from focuslake.plans.parallel import run_concurrently
from focuslake.sources.scratch import materialize
from focuslake.sources.tables import ensure_min_parallelism
from focuslake.sources.warehouse import Transaction, rebalance_for_write
from focuslake.streaming.runner import StreamJob


def _validate_batch(batch: DataFrame) -> DataFrame:
    return validate(ensure_min_parallelism(batch.drop("source_file", "loaded_at")))


def _append_new_events(
    tables: Transaction, table_name: str, deliveries: DataFrame
) -> DataFrame:
    """Append the first accepted delivery of each event that is not already in the table."""
    new_events = deduplicate_against_history(
        deliveries, tables.get(table_name), "event_id", DELIVERY_ORDER
    )
    return tables.append(table_name, new_events, by_id="event_id")


def _route_lines(tables: Transaction, batch: DataFrame) -> None:
    validated = materialize(
        _validate_batch(batch).select(*staging.VALIDATION_RESULT_COLUMNS, "body")
    )
    run_concurrently(
        tables.spark,
        lambda: tables.append(
            "accepted_lines", filter_valid(validated).drop("invalid_reason")
        ),
        lambda: tables.append(
            "quarantined_lines",
            rebalance_for_write(staging.build_quarantine_rows(validated)),
        ),
    )


def _stage_events(tables: Transaction, batch: DataFrame) -> None:
    validated = materialize(staging.without_accepted_bodies(_validate_batch(batch)))
    deliveries = filter_valid(validated).select(*staging.STAGED_COLUMNS)
    run_concurrently(
        tables.spark,
        lambda: _append_new_events(tables, "live_events", deliveries),
        lambda: tables.append(
            "live_quarantine",
            rebalance_for_write(staging.build_quarantine_rows(validated)),
        ),
    )


def _update_sessions(tables: Transaction, batch: DataFrame) -> None:
    """Rebuild and write only the sessions affected by the batch."""
    is_too_late = delay_days() > LOOKBACK_DAYS
    late_body = F.when(is_too_late, F.col("body")).alias("body")
    deliveries = materialize(
        filter_valid(_validate_batch(batch)).select(
            "event_id", *sessions.SESSION_INPUT_COLUMNS, late_body
        )
    )
    on_time_events = deliveries.filter(~is_too_late).drop("body")
    late_events = deliveries.filter(is_too_late).select(
        *DELIVERY_ORDER, "user_id", "event_id", "body"
    )
    new_events, _ = run_concurrently(
        tables.spark,
        lambda: _append_new_events(tables, "session_stream_events", on_time_events),
        lambda: tables.append("too_late_events", rebalance_for_write(late_events)),
    )
    affected_keys = sessions.select_session_events(new_events).select(*SESSION_KEY)
    session_events = materialize(
        semi_join_keys(tables["session_stream_events"], affected_keys)
    )
    tables.patch(
        "live_sessions", affected_keys, sessions.rebuild_sessions(session_events)
    )


def _update_daily_focus(tables: Transaction, batch: DataFrame) -> None:
    """Add the batch's new session end events to the daily totals."""
    keys = ("user_id", "local_date", "quadrant")
    input_columns = ("event_id", *DELIVERY_ORDER, *keys, "event_type", "focused_secs")
    end_events = materialize(
        filter_valid(_validate_batch(batch))
        .filter(is_session_end())
        .select(*input_columns)
    )
    is_too_late = delay_days() > LOOKBACK_DAYS
    late_counts = (
        end_events.filter(is_too_late)
        .groupBy("arrived_on")
        .agg(F.count("*").alias("ends"))
    )
    new_events, _ = run_concurrently(
        tables.spark,
        lambda: _append_new_events(
            tables, "counted_session_ends", end_events.filter(~is_too_late)
        ),
        lambda: tables.append("too_late_session_ends", late_counts),
    )

    metrics = new_events.select(
        *keys,
        "focused_secs",
        is_type("pomodoro_finished").cast("int").alias("sessions_finished"),
        is_type("pomodoro_abandoned").cast("int").alias("sessions_abandoned"),
    )
    affected_days = []
    if "live_daily_focus" in tables:
        # Safe to collect: the number of days is bounded by the calendar, not by data volume.
        affected_days = [
            day for (day,) in new_events.select("local_date").distinct().collect()
        ]
        metrics = metrics.unionByName(
            tables.read_days("live_daily_focus", affected_days)
        )
    totals = metrics.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in metrics.columns[len(keys) :])
    )
    tables.replace_days(
        "live_daily_focus",
        rebalance_for_write(totals, "local_date"),
        "local_date",
        affected_days,
    )


def _raise_alerts(tables: Transaction, batch: DataFrame) -> None:
    """Append an alert for each creation/downgrade pair completed by this batch."""
    table_name = "alert_stream_events"
    is_relevant = is_urgent_creation() | is_downgrade()
    history = tables.get(table_name)
    input_columns = (
        "event_id",
        *TASK_KEY,
        *EVENT_TIME_ORDER,
        "event_type",
        "quadrant",
        "from_quadrant",
    )
    on_time_events = (
        filter_valid(_validate_batch(batch))
        .filter(delay_days() <= LOOKBACK_DAYS)
        .select(*input_columns)
    )
    new = _append_new_events(tables, table_name, materialize(on_time_events)).filter(
        is_relevant
    )
    alerts = [urgency.find_quick_downgrades(new, new)]
    if history is not None:
        existing = materialize(
            semi_join_keys(history.filter(is_relevant), new.select(*TASK_KEY))
        )
        alerts += [
            urgency.find_quick_downgrades(existing, new),
            urgency.find_quick_downgrades(new, existing),
        ]
    tables.append("downgrade_alerts", union_all(alerts))


def _count_deliveries(stream: DataFrame) -> DataFrame:
    """Compute running delivery counts. State is one row per arrival day, so it needs no eviction."""
    return (
        validate(stream)
        .groupBy("arrived_on")
        .agg(*alias_columns(quality.delivery_counts()))
    )


def _write_delivery_counts(tables: Transaction, batch: DataFrame) -> None:
    counts = materialize(batch)
    if "live_delivery_counts" in tables:
        counts = replace_rows(
            tables["live_delivery_counts"], counts.select("arrived_on"), counts
        )
    tables.replace("live_delivery_counts", rebalance_for_write(counts))


# Routes every line to accepted_lines or quarantined_lines.
INGEST = StreamJob("ingest", "raw_events", _route_lines)
# Keeps live_events equal to the batch staging output, with rejected rows in live_quarantine.
STAGE = StreamJob("stage", "raw_events", _stage_events)
# Keeps live_sessions current; events later than the lookback go to too_late_events.
SESSIONS = StreamJob("sessions", "raw_events", _update_sessions)
# Keeps live_daily_focus current; end events later than the lookback are counted in
# too_late_session_ends.
DAILY_FOCUS = StreamJob("daily-focus", "raw_events", _update_daily_focus)
# Appends to downgrade_alerts as soon as both a creation and its quick downgrade have arrived.
DOWNGRADE_ALERTS = StreamJob("downgrade-alerts", "raw_events", _raise_alerts)
# Keeps live_delivery_counts current, so a spike in invalid rows is visible before the day ends.
DELIVERY_COUNTS = StreamJob(
    "delivery-counts", "raw_events", _write_delivery_counts, _count_deliveries, "update"
)
