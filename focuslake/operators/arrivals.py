"""Late-arrival and duplicate-delivery statistics for choosing a lookback window.

The window functions run over daily aggregates, so their partition size depends on the date range
rather than the data volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from focuslake.contract import DELIVERY_ORDER, LOOKBACK_DAYS
from focuslake.functions.columns import zero_if_null, make_struct, sum_if
from focuslake.functions.events import delay_days, is_session_end
from focuslake.operators.relational import skew_join, union_all
from focuslake.operators.staging import STAGED_COLUMNS
from focuslake.operators.validation import filter_valid
from focuslake.sources.scratch import materialize


def arrival_backlog(raw: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the backlog of events that had occurred but not arrived as of each arrival date.

    An event is pending from its local date until it arrives. Each event contributes a delta on
    those two dates, and a running sum of the deltas avoids joining events to every horizon.
    """
    daily_totals = events.groupBy("user_id", "local_date", "arrived_on").agg(
        F.count("*").alias("events"),
        sum_if(is_session_end(), "focused_secs").alias("secs"),
    )
    count, secs = F.col("events"), F.col("secs")
    occurrence_delta = make_struct(
        day=F.col("local_date"), happened=count, pending=count, secs=secs
    )
    arrival_delta = make_struct(
        day=F.greatest("local_date", "arrived_on"),
        happened=0,
        pending=-count,
        secs=-secs,
    )
    user_deltas = (
        daily_totals.select(
            "user_id", F.inline(F.array(occurrence_delta, arrival_delta))
        )
        .groupBy("user_id", "day")
        .agg(*(F.sum(name).alias(name) for name in ("happened", "pending", "secs")))
    )

    backlog = F.sum("pending").over(Window.partitionBy("user_id").orderBy("day"))
    has_backlog = backlog > 0
    had_backlog = backlog - F.col("pending") > 0
    deltas = user_deltas.withColumn(
        "waiting", has_backlog.cast("int") - had_backlog.cast("int")
    )
    horizons = raw.selectExpr("arrived_on as day", "arrived_on as horizon").distinct()

    measures = ("happened", "pending", "secs", "waiting")
    daily_deltas = (
        union_all([deltas, horizons])
        .groupBy("day")
        .agg(
            F.max("horizon").alias("horizon"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
    running_totals = {
        name: zero_if_null(F.sum(name).over(Window.orderBy("day"))) for name in measures
    }
    return (
        daily_deltas.withColumns(running_totals)
        .filter("horizon is not null")
        .selectExpr(
            "horizon",
            "happened",
            "happened - pending as arrived",
            "pending as not_yet_arrived",
            "secs as pending_focus_secs",
            "waiting as users_waiting",
        )
    )


def late_arrival_profile(
    events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute event and user counts and the cumulative event share per source and delay in days."""
    delay_counts = events.groupBy("source", delay_days().alias("delay_days")).agg(
        F.count("*").alias("events"), F.count_distinct("user_id").alias("users")
    )
    source_window = Window.partitionBy("source")
    cumulative_events = F.sum("events").over(source_window.orderBy("delay_days"))
    return delay_counts.withColumns(
        {
            "is_late": F.col("delay_days") > 0,
            "beyond_lookback": F.col("delay_days") > lookback_days,
            "cumulative_share": cumulative_events / F.sum("events").over(source_window),
        }
    )


def duplicate_deliveries(
    validated: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count copies, distinct versions and copies beyond the lookback for each duplicated event.

    Only valid deliveries are counted. Versions are compared by a SHA-256 digest of the typed
    content to avoid shuffling text.
    """
    excluded_columns = {
        "event_id",
        "occurred_at",
        "timestamp_repaired",
        *DELIVERY_ORDER,
    }
    content = F.struct(
        F.unix_micros("occurred_at").alias("occurred_at"),
        *(name for name in STAGED_COLUMNS if name not in excluded_columns),
    )
    content_hash = F.unhex(F.sha2(F.to_json(content), 256)).alias("version")
    deliveries = materialize(
        filter_valid(validated).select(
            "event_id", "user_id", *DELIVERY_ORDER, content_hash
        )
    )
    duplicate_ids = (
        deliveries.groupBy("event_id")
        .agg(F.count("*").alias("copies"), F.min("arrived_on").alias("first_arrival"))
        .filter("copies > 1")
    )
    return (
        skew_join(deliveries, duplicate_ids, ["event_id"])
        .groupBy("event_id")
        .agg(
            F.min_by("user_id", F.struct(*DELIVERY_ORDER)).alias("user_id"),
            F.count("*").alias("copies"),
            F.count_distinct("version").alias("versions"),
            F.min("arrived_on").alias("first_arrival"),
            F.max("arrived_on").alias("last_arrival"),
            F.count_if(F.datediff("arrived_on", "first_arrival") > lookback_days).alias(
                "beyond_lookback"
            ),
        )
    )
