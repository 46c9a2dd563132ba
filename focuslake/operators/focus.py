"""Focus time metrics by quadrant: daily, weekly and relative to task list share."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from focuslake.contract import QUADRANTS
from focuslake.functions.clock import week_start
from focuslake.functions.columns import make_struct, sum_if
from focuslake.functions.rounding import ratio
from focuslake.operators.relational import union_all


def aggregate_by_quadrant(
    df: DataFrame, keys: Sequence[str], metric_cols: Sequence[str]
) -> DataFrame:
    """Return four rows per key, one per quadrant, using a single aggregation.

    Each metric is summed per quadrant, and across all four as ``total_<metric>``. Rows with a null
    or unknown quadrant are excluded from the sums, but their key still appears in the output.
    """
    quadrant_structs = []
    for sort_order, quadrant in enumerate(QUADRANTS, start=1):
        in_quadrant = F.col("quadrant") == quadrant
        sums = {name: sum_if(in_quadrant, name) for name in metric_cols}
        quadrant_structs.append(
            make_struct(quadrant=quadrant, sort_order=sort_order, **sums)
        )
    is_known_quadrant = F.col("quadrant").isin(*QUADRANTS)
    totals = [
        sum_if(is_known_quadrant, name).alias(f"total_{name}") for name in metric_cols
    ]
    grouped = df.groupBy(*keys).agg(F.array(*quadrant_structs).alias("cells"), *totals)
    return grouped.select("*", F.inline("cells")).drop("cells")


def active_users(events: DataFrame) -> DataFrame:
    return events.select("user_id").distinct()


def aggregate_daily_focus(sessions: DataFrame) -> DataFrame:
    """Aggregate the focus time and count of ended sessions by user, day and quadrant."""
    daily_totals = (
        sessions.filter("outcome != 'unfinished'")
        .groupBy("user_id", "focus_date", "quadrant")
        .agg(
            F.sum("focused_secs").alias("focused_secs"),
            F.count("*").alias("sessions"),
            F.expr("count_if(outcome = 'finished') as sessions_finished"),
            F.expr("count_if(outcome = 'abandoned') as sessions_abandoned"),
        )
    )
    return daily_totals.select(
        "user_id",
        "focus_date",
        "quadrant",
        F.concat("focus_date", F.lit("|"), "quadrant").alias("day_quadrant_key"),
        "focused_secs",
        ratio("focused_secs", 60, 1).alias("focused_minutes"),
        "sessions",
        "sessions_finished",
        "sessions_abandoned",
    )


def compute_weekly_share(daily_focus: DataFrame) -> DataFrame:
    """Compute each quadrant's share of a user's weekly focus time."""
    weekly_focus = daily_focus.groupBy(
        "user_id", week_start("focus_date").alias("week_start"), "quadrant"
    ).agg(F.sum("focused_secs").alias("focused_secs"))
    # Each window partition has at most five rows: the four quadrants and null.
    week_total = F.sum("focused_secs").over(Window.partitionBy("user_id", "week_start"))
    return weekly_focus.withColumns(
        {
            "focused_minutes": ratio("focused_secs", 60, 1),
            "focus_share": ratio("focused_secs", week_total, 4),
        }
    )


def pivot_weekly_share(weekly_share: DataFrame) -> DataFrame:
    """Pivot weekly shares to one column per quadrant, for a trend chart."""
    return weekly_share.groupBy("user_id", "week_start").agg(
        *(
            sum_if(F.col("quadrant") == quadrant, "focus_share").alias(
                f"{quadrant}_share"
            )
            for quadrant in QUADRANTS
        )
    )


def focus_by_quadrant(
    users: DataFrame, daily_focus: DataFrame, task_days: DataFrame
) -> DataFrame:
    """Compare each quadrant's share of a user's focus time with its share of their task list.

    ``focus_vs_list`` above 1 means that the quadrant's focus share exceeds its share of task days.
    """
    focus_cols = ("focused_secs", "sessions_finished", "sessions_abandoned")
    combined = union_all(
        [
            users,
            daily_focus.select("user_id", "quadrant", *focus_cols),
            task_days.selectExpr("user_id", "quadrant", "1 as task_days"),
        ]
    )
    # Express the ratio of the two shares as a single fraction so that it is rounded only once.
    numerator = F.col("focused_secs").cast("decimal(19,0)") * F.col("total_task_days")
    denominator = F.col("total_focused_secs").cast("decimal(19,0)") * F.col("task_days")
    return aggregate_by_quadrant(
        combined, ["user_id"], [*focus_cols, "task_days"]
    ).select(
        "user_id",
        "quadrant",
        "sort_order",
        "focused_secs",
        ratio("focused_secs", 3600, 1).alias("focused_hours"),
        ratio("focused_secs", "total_focused_secs", 4).alias("focus_share"),
        "sessions_finished",
        "sessions_abandoned",
        "task_days",
        ratio("task_days", "total_task_days", 4).alias("list_share"),
        ratio(numerator, denominator, 3).alias("focus_vs_list"),
    )
