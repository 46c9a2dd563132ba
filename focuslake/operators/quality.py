"""Data quality metrics for ingested rows and the cleanup applied in staging."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from focuslake.functions.columns import alias_columns, make_struct
from focuslake.functions.events import delay_days
from focuslake.operators.relational import union_all

# Maps each dashboard measure name to its SQL expression over the table counts.
_MEASURES = {
    "rows received": "received",
    "events after dedupe": "events",
    "duplicate rows removed": "received - quarantined - events",
    "rows quarantined": "quarantined",
    "timestamps repaired": "repaired",
    "late events (arrived after the day they happened)": "late",
    "sessions missing a start or end (lost events)": "incomplete",
    "tasks missing their created event (lost events)": "orphans",
}


def delivery_counts() -> dict[str, Column]:
    """Return count expressions over validated rows, including duplicates."""
    is_valid = F.isnull("invalid_reason")
    return {
        "rows_received": F.count("*"),
        "rows_quarantined": F.count("invalid_reason"),
        "late_rows": F.count_if(is_valid & (delay_days() > 0)),
        "repaired_timestamps": F.count_if(is_valid & F.col("timestamp_repaired")),
    }


def compute_daily_quality(validated: DataFrame) -> DataFrame:
    """Count received, quarantined, same-day duplicate, late and repaired rows per arrival day."""
    counts = delivery_counts()
    # A valid id is a lowercase UUID, so its 36 characters pack losslessly into 16 bytes.
    packed_id = F.unhex(F.replace("event_id", F.lit("-")))
    accepted_id = F.when(F.isnull("invalid_reason"), packed_id).alias("accepted_id")
    duplicate_count = F.sum(
        F.when(F.isnotnull("accepted_id"), F.col("rows_received") - 1)
    )
    return (
        validated.groupBy("arrived_on", accepted_id)
        .agg(*alias_columns(counts))
        .groupBy("arrived_on")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            duplicate_count.alias("repeats")
        )
        .selectExpr(
            "arrived_on",
            "rows_received",
            "rows_quarantined",
            "repeats as duplicate_rows_same_day",
            "late_rows",
            "repaired_timestamps",
        )
    )


def summarize_quality(
    validated: DataFrame, events: DataFrame, sessions: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Return one row for each of the eight warehouse-wide data quality measures."""
    counts = union_all(
        [
            validated.selectExpr(
                "count(*) as received", "count(invalid_reason) as quarantined"
            ),
            events.agg(
                F.count("*").alias("events"),
                F.count_if("timestamp_repaired").alias("repaired"),
                F.count_if(delay_days() > 0).alias("late"),
            ),
            sessions.selectExpr("count_if(not is_complete) as incomplete"),
            tasks.selectExpr("count_if(not has_create_event) as orphans"),
        ]
    )
    measures = [
        make_struct(measure=name, label=name.capitalize(), value=F.expr(formula))
        for name, formula in _MEASURES.items()
    ]
    totals = counts.agg(*(F.sum(name).alias(name) for name in counts.columns))
    return totals.select(F.inline(F.array(*measures)))
