"""Headline metrics for the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslake.functions.columns import first_matching_label, max_if
from focuslake.functions.rounding import integer_ratio


def compute_headline_metrics(
    daily_focus: DataFrame, quadrant_focus: DataFrame, downgrades: DataFrame
) -> DataFrame:
    """Return one row per user with the date range, focus totals and urgency downgrade metrics."""
    date_range = daily_focus.groupBy("user_id").agg(
        F.min("focus_date").alias("first_day"), F.max("focus_date").alias("last_day")
    )
    session_count = F.expr("sum(sessions_finished + sessions_abandoned)")
    focus_metrics = quadrant_focus.groupBy("user_id").agg(
        integer_ratio(F.sum("focused_secs"), 3600).alias("focus_hours"),
        session_count.alias("sessions"),
        F.try_divide(F.sum("sessions_abandoned"), session_count).alias("abandon_share"),
        max_if(F.col("quadrant") == "do", "focus_vs_list").alias("do_focus_vs_list"),
    )
    urgency_metrics = downgrades.select(
        "user_id",
        "downgraded",
        "downgraded_within_72h",
        "downgrade_rate_among_open_next_morning",
        "median_days_to_downgrade",
    )
    return date_range.join(focus_metrics, "user_id", "right").join(
        urgency_metrics, "user_id", "left"
    )


def get_publication_status(
    failures: DataFrame, published: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return each user's dashboard metrics with a status of current, stale or withheld."""
    published_metrics = published.join(metrics, "user_id")
    status = first_matching_label(
        {"withheld": F.isnull("data_through"), "stale": F.col("failures") > 0}
    )
    return failures.join(published_metrics, "user_id", "left").select(
        "user_id",
        status.otherwise("current").alias("status"),
        "failures",
        *published_metrics.columns[1:]
    )
