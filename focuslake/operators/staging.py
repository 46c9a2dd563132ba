"""Deduplicate validated deliveries to one row per event, by full refresh or incrementally."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslake.contract import DELIVERY_ORDER, LOOKBACK_DAYS
from focuslake.functions.columns import first_matching_label, is_true
from focuslake.operators.relational import (
    first_row_per_key,
    deduplicate_against_history,
    might_contain_key,
    skew_join,
    deduplicate,
)
from focuslake.operators.validation import EVENT_COLUMNS, filter_valid, filter_invalid

STAGED_COLUMNS = ("event_id", "user_id", *EVENT_COLUMNS[1:], *DELIVERY_ORDER)
VALIDATION_RESULT_COLUMNS = (
    *DELIVERY_ORDER,
    "user_id",
    "event_id",
    "event_type",
    "invalid_reason",
)


def stage(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep the first valid delivery of each event. Retries are ignored even if they differ."""
    deliveries = filter_valid(validated).select(*STAGED_COLUMNS, *extra_columns)
    return first_row_per_key(deliveries, ["event_id"], DELIVERY_ORDER)


def stage_materialized(validated: DataFrame) -> DataFrame:
    """Stage materialized input, with the same result as :func:`stage`.

    The input is read three times, but only possible duplicates are shuffled.
    """
    deliveries = filter_valid(validated).select(*STAGED_COLUMNS)
    return deduplicate(deliveries, ["event_id"], DELIVERY_ORDER)


def without_accepted_bodies(validated: DataFrame) -> DataFrame:
    """Null out ``body`` on valid rows to save storage, as the typed columns hold the same data."""
    return validated.withColumn(
        "body", F.when(F.isnotnull("invalid_reason"), F.col("body"))
    )


def build_quarantine_rows(validated: DataFrame) -> DataFrame:
    """Return every invalid delivery with its rejection reason and raw body."""
    return filter_invalid(validated).select(
        *VALIDATION_RESULT_COLUMNS, F.col("body").alias("raw_body")
    )


def build_quarantine(validated: DataFrame) -> DataFrame:
    """Extend :func:`build_quarantine_rows` with ``recovered``: whether a valid copy arrived too."""
    has_both = F.bool_or(F.isnull("invalid_reason")) & F.bool_or(
        F.isnotnull("invalid_reason")
    )
    candidates = validated.filter(
        might_contain_key(filter_invalid(validated).select("event_id"))
    )
    recovered_ids = (
        candidates.groupBy("event_id").agg(has_both.alias("mixed")).filter("mixed")
    )
    return flag_recovered(build_quarantine_rows(validated), recovered_ids)


def flag_recovered(quarantined: DataFrame, valid_ids: DataFrame) -> DataFrame:
    """Add ``recovered``: whether the row's event ID is in ``valid_ids``, which must be distinct."""
    flags = valid_ids.selectExpr("event_id", "true as recovered")
    return skew_join(quarantined, flags, ["event_id"], "left").select(
        *quarantined.columns, is_true("recovered").alias("recovered")
    )


def get_lookback_start(staged: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> date:
    """Return the first arrival date to read incrementally, or ``date.min`` if staging is empty."""
    latest_arrival = staged.agg(F.max("arrived_on")).first()[0]
    return (
        date.min
        if latest_arrival is None
        else latest_arrival - timedelta(days=lookback_days)
    )


def find_new_events(validated: DataFrame, staged: DataFrame | None) -> DataFrame:
    """Return the first valid delivery of each event not yet staged. Reads ``validated`` twice."""
    deliveries = filter_valid(validated).select(*STAGED_COLUMNS)
    return deduplicate_against_history(deliveries, staged, "event_id", DELIVERY_ORDER)


def find_staging_drift(incremental: DataFrame, full_refresh: DataFrame) -> DataFrame:
    """Find events that differ between incremental staging and a full refresh.

    ``missed`` events arrived before the lookback window, ``stale`` events were removed when their
    day was redelivered, and ``changed`` events now have a different first delivery. Line numbers
    shift on every reload, so they are not compared.
    """
    record = F.struct(
        *(name for name in STAGED_COLUMNS if name not in ("event_id", "line_no"))
    )
    joined = incremental.select("event_id", record.alias("incremental")).join(
        full_refresh.select("event_id", record.alias("full")), "event_id", "full"
    )
    drift_conditions = {
        "missed": F.isnull("incremental"),
        "stale": F.isnull("full"),
        "changed": F.col("incremental") != F.col("full"),
    }
    return joined.select(
        "event_id",
        first_matching_label(drift_conditions).alias("drift"),
        *(
            F.col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in ("arrived_on", "occurred_at")
            for side in ("incremental", "full")
        ),
    ).filter("drift is not null")
