"""Repeatable delivery faults, laid over real logs to rehearse ingestion.

An event's fate is a hash of the seed and its id. It is therefore the same on every run, on every
retry of a task, and whichever other events or days are present.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from focuslake.functions.clock import (
    format_utc_timestamp_lossless,
    format_local_timestamp,
    zone_or_utc,
)
from focuslake.functions.columns import first_matching_label, is_true, zero_if_null
from focuslake.operators.device_log import event_to_json
from focuslake.operators.relational import constant_rows, first_row_per_key

DEFAULT_SEED = 7
MAX_DELAY_DAYS = 3

# The chance of each problem. An event has at most one.
DEFAULT_RATES = {
    "dropped": 0.002,
    "naive_timestamps": 0.002,
    "malformed": 0.002,
    "duplicates": 0.01,
    "late_arrivals": 0.03,
}
# The ways in which an event is malformed, all equally likely.
MALFORMATIONS = (
    "legacy_event_type",
    "legacy_quadrant",
    "missing_timezone",
    "string_schema_version",
)

# For the manifest: each problem's cause, how it shows, and what the warehouse does about it.
_FAULT_DESCRIPTIONS = {
    "dropped": (
        "An upload vanished on the way.",
        "Tasks without a creation and sessions without a start or an end.",
        "Keep and flag what is left. Only a backup can bring the event back.",
    ),
    "naive_timestamps": (
        "A client wrote its wall-clock time and forgot the offset.",
        "The strict schema check finds no offset.",
        "Staging reads the time in the event's own zone.",
    ),
    "malformed": (
        "An outdated client still speaks an older format.",
        "Validation gives the row an invalid_reason.",
        "The row goes to the quarantine and into no metric.",
    ),
    "duplicates": (
        "A client missed the acknowledgement and sent the event again.",
        "The audit reports duplicate_event_id.",
        "Staging keeps the first delivery of each event.",
    ),
    "late_arrivals": (
        "A device had no connection for a while.",
        "The arrival day is after the local date.",
        "Metrics go by when an event happened, and each run looks back a few days.",
    ),
}
_NUM_HASH_BUCKETS = 10**9


def _hash_bucket(seed: int, purpose: str, outcomes: int) -> Column:
    """A number from 0 to ``outcomes - 1`` that depends only on the seed and the event's id."""
    return F.pmod(F.xxhash64(F.lit(f"{purpose}:{seed}"), "event_id"), outcomes).cast(
        "int"
    )


def inject_faults(
    device_events: DataFrame,
    seed: int = DEFAULT_SEED,
    rates: Mapping[str, float] = DEFAULT_RATES,
) -> DataFrame:
    """One row per distinct event: its problem, and the body that is delivered when, how often."""
    if not rates.keys() <= DEFAULT_RATES.keys() or sum(rates.values()) > 1:
        raise ValueError(
            f"rates must be for {', '.join(DEFAULT_RATES)} and add up to at most 1"
        )
    draw = _hash_bucket(seed, "problem", _NUM_HASH_BUCKETS)
    bands = {}
    edge = 0.0
    for name in DEFAULT_RATES:
        edge += rates.get(name, 0.0)
        bands[name] = draw < round(edge * _NUM_HASH_BUCKETS)

    problem = F.col("problem")
    malformation = F.get(
        F.lit(list(MALFORMATIONS)), _hash_bucket(seed, "how", len(MALFORMATIONS))
    )
    fated = (
        first_row_per_key(device_events, ["event_id"], ["device_id", "seq"])
        .withColumn("problem", first_matching_label(bands).otherwise("none"))
        .withColumn("how", F.when(problem == "malformed", malformation))
    )
    delay = F.when(
        problem == "late_arrivals", 1 + _hash_bucket(seed, "delay", MAX_DELAY_DAYS)
    )
    arrives = problem != "dropped"
    return fated.select(
        "event_id",
        "local_date",
        "problem",
        "how",
        F.when(~arrives, 0)
        .when(problem == "duplicates", 2)
        .otherwise(1)
        .alias("copies"),
        F.when(arrives, F.date_add("local_date", delay.otherwise(0))).alias(
            "arrived_on"
        ),
        F.when(arrives, _faulty_body()).alias("body"),
        "occurred_at",
    )


def _faulty_body() -> Column:
    def broken(how: str, wrong: Column, right: Column) -> Column:
        return F.when(is_true(F.col("how") == how), wrong).otherwise(right)

    naive_time = format_local_timestamp("occurred_at", zone_or_utc("timezone"), 3)
    return event_to_json(
        event_type=broken("legacy_event_type", F.lit("task_done"), F.col("event_type")),
        quadrant=broken("legacy_quadrant", F.lit("Q1"), F.col("quadrant")),
        timezone=broken("missing_timezone", F.lit(None), F.col("timezone")),
        schema_version=broken(
            "string_schema_version",
            F.lit("1").cast("variant"),
            F.col("schema_version").cast("variant"),
        ),
        occurred_at=F.when(
            F.col("problem") == "naive_timestamps", naive_time
        ).otherwise(format_utc_timestamp_lossless("occurred_at")),
    )


def build_deliveries(faults: DataFrame) -> DataFrame:
    """The lines as they are delivered, sorted: by day, with late events after the on-time ones."""
    return (
        faults.filter("copies > 0")
        .withColumn("body", F.explode(F.array_repeat("body", "copies")))
        .orderBy(
            "arrived_on", F.col("problem") == "late_arrivals", "occurred_at", "event_id"
        )
        .select("arrived_on", "body")
    )


def get_ingestion_outcomes(
    faults: DataFrame, validated: DataFrame, staged: DataFrame
) -> DataFrame:
    """Each event's problem next to what the warehouse made of it: lost, quarantined or staged."""
    loaded = validated.groupBy("event_id").agg(F.count("*").alias("rows_loaded"))
    kept = "event_type task_text focused_secs occurred_at timestamp_repaired arrived_on".split()
    outcome = first_matching_label(
        {"lost": F.isnull("rows_loaded"), "quarantined": F.isnull("event_type")}
    )
    return (
        faults.select("event_id", "local_date", "problem")
        .join(loaded, "event_id", "left")
        .join(staged.select("event_id", *kept), "event_id", "left")
        .withColumn("outcome", outcome.otherwise("staged"))
        .withColumn("rows_loaded", zero_if_null("rows_loaded"))
        .select("event_id", "local_date", "problem", "rows_loaded", "outcome", *kept)
    )


def get_affected_events(faults: DataFrame) -> DataFrame:
    return faults.filter("problem != 'none'").select(
        "problem", "event_id", "how", "local_date", "arrived_on"
    )


def get_expected_quarantine(faults: DataFrame) -> DataFrame:
    return faults.filter("problem = 'malformed'").select("event_id", "how")


def summarize_faults(faults: DataFrame) -> DataFrame:
    """One row per problem: what it stands for and how many events it hit."""
    names = ("problem", "cause", "detection", "fix")
    playbook = constant_rows(
        faults.sparkSession,
        (
            dict(zip(names, (problem, *notes)))
            for problem, notes in _FAULT_DESCRIPTIONS.items()
        ),
        "problem string, cause string, detection string, fix string",
    )
    return playbook.join(faults.groupBy("problem").count(), "problem", "left").fillna(
        0, ["count"]
    )
