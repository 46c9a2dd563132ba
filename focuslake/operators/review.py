"""Build each user's weekly review: metrics, commentary and the rendered Markdown report."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from focuslake.contract import QUADRANTS
from focuslake.functions.clock import iso_week
from focuslake.functions.columns import ColumnOrName, as_column, zero_if_null
from focuslake.functions.events import quadrant_label
from focuslake.functions.rounding import ratio_half_even
from focuslake.operators.focus import aggregate_by_quadrant
from focuslake.operators.relational import union_all

SUNDAY = 6

# The commentary draws no conclusions below LOW_SESSION_THRESHOLD sessions. A quadrant counts as
# neglected when its share of focus time is at least NEGLECT_GAP below its share of the task list.
LOW_SESSION_THRESHOLD = 3
NEGLECT_GAP = 0.1

_WEEK_TOTALS = (
    "sessions_finished",
    "sessions_abandoned",
    "urgent_created",
    "downgraded",
    "downgraded_within_72h",
    "open_next_morning",
)


def compute_weekly_metrics(
    daily_focus: DataFrame,
    task_days: DataFrame,
    urgent_tasks: DataFrame,
    last_weekday: int = SUNDAY,
) -> DataFrame:
    """Compute focus share, task list share and urgent task outcomes per user and week.

    Returns four rows per user and week, one for each quadrant. Weeks end on ``last_weekday``
    (Monday is 0).
    """
    focus_metrics = daily_focus.filter("quadrant is not null").selectExpr(
        "user_id",
        "focus_date as day",
        "quadrant",
        "focused_secs",
        "sessions_finished",
        "sessions_abandoned",
    )
    list_metrics = task_days.selectExpr(
        "user_id", "plan_date as day", "quadrant", "1 as listed"
    )
    urgency_metrics = urgent_tasks.selectExpr(
        "user_id",
        "created_date as day",
        "created_quadrant as quadrant",
        "1 as urgent_created",
        "int(downgraded) as downgraded",
        "int(downgraded_within_72h) as downgraded_within_72h",
        "int(open_next_morning) as open_next_morning",
    )
    week_ending = F.date_add("day", F.pmod(last_weekday - F.weekday("day"), 7))
    combined = union_all([focus_metrics, list_metrics, urgency_metrics]).withColumn(
        "week_ending", week_ending
    )
    metric_columns = ["focused_secs", "listed", *_WEEK_TOTALS]
    return aggregate_by_quadrant(
        combined, ["user_id", "week_ending"], metric_columns
    ).select(
        "user_id",
        iso_week("week_ending").alias("week"),
        "quadrant",
        "week_ending",
        ratio_half_even("focused_secs", 3600, 1).alias("focus_hours"),
        ratio_half_even("focused_secs", "total_focused_secs", 3).alias(
            "share_of_focus"
        ),
        ratio_half_even("listed", "total_listed", 3).alias("share_of_list"),
        ratio_half_even("total_focused_secs", 3600, 1).alias("week_focus_hours"),
        *(F.col(f"total_{name}").alias(name) for name in _WEEK_TOTALS),
    )


def get_most_carried_tasks(
    tasks: DataFrame, top_n: int = 3, min_carries: int = 3
) -> DataFrame:
    """Return each user's most carried-over open tasks. Spark ranks them on the map side first."""
    window = Window.partitionBy("user_id").orderBy(
        F.desc("carry_count"), F.asc_nulls_last("task_text"), "task_id"
    )
    return (
        tasks.filter(f"status = 'open' and carry_count >= {min_carries}")
        .withColumn("place", F.row_number().over(window))
        .filter(f"place <= {top_n}")
        .select(
            "user_id",
            "place",
            "task_id",
            "task_text",
            "current_quadrant",
            "carry_count",
        )
    )


def with_commentary(weekly_metrics: DataFrame) -> DataFrame:
    """Return one row per user and week, with its four ``quadrants`` and a ``commentary``.

    The text is generated by rules from that week's metrics, so it is deterministic and every
    figure in it can be traced to the warehouse.
    """
    stats = F.struct("share_of_focus", "share_of_list", "focus_hours", "quadrant")
    quadrant_stats = [
        F.max(F.when(F.col("quadrant") == quadrant, stats)) for quadrant in QUADRANTS
    ]
    user_weeks = weekly_metrics.groupBy("user_id", "week", "week_ending").agg(
        F.array(*quadrant_stats).alias("quadrants"),
        *(F.max(name).alias(name) for name in ("week_focus_hours", *_WEEK_TOTALS)),
    )
    commentary = F.concat_ws(
        " ", _focus_commentary(), _urgency_commentary(), _suggestion()
    )
    return user_weeks.withColumn("commentary", commentary)


def _format_percent(share: Column) -> Column:
    percent = F.round(share.cast("decimal(20,3)") * 100).cast("bigint")
    return F.coalesce(F.concat(percent, F.lit("%")), F.lit("–"))


def _format_count(count: ColumnOrName, noun: str) -> Column:
    count = as_column(count)
    return F.concat(count, F.when(count == 1, f" {noun}").otherwise(f" {noun}s"))


def _session_count() -> Column:
    return F.expr("sessions_finished + sessions_abandoned")


def _focus_commentary() -> Column:
    top = F.array_max("quadrants")
    total_text = F.format_string(
        "You focused for %.1f hours over %s.",
        "week_focus_hours",
        _format_count(_session_count(), "session"),
    )
    list_share_text = F.format_string(
        " and made up %s of your list", _format_percent(top["share_of_list"])
    )
    top_quadrant_text = F.format_string(
        "%s got %s of that time%s.",
        quadrant_label(top["quadrant"]),
        _format_percent(top["share_of_focus"]),
        F.when(top["share_of_list"].isNotNull(), list_share_text).otherwise(""),
    )
    sentences = F.concat_ws(
        " ",
        total_text,
        F.when(top["share_of_focus"].isNotNull(), top_quadrant_text),
        F.when(
            _session_count() < LOW_SESSION_THRESHOLD,
            "That is too little to call a pattern.",
        ),
    )
    return F.when(_session_count() > 0, sentences).otherwise(
        "You ended no focus session this week."
    )


def _urgency_commentary() -> Column:
    task_count_text = _format_count("urgent_created", "task")
    downgraded_text = F.format_string(
        "You marked %s as urgent and later downgraded %d, %d within three days.",
        task_count_text,
        "downgraded",
        "downgraded_within_72h",
    )
    no_downgrade_text = F.format_string(
        "You marked %s as urgent and have downgraded none so far.", task_count_text
    )
    return (
        F.when(F.expr("downgraded > 0"), downgraded_text)
        .when(F.expr("urgent_created > 0"), no_downgrade_text)
        .otherwise("You marked no new task as urgent.")
    )


def _suggestion() -> Column:
    schedule = F.get("quadrants", QUADRANTS.index("schedule"))
    share_gap = F.round(
        schedule["share_of_list"] - zero_if_null(schedule["share_of_focus"]), 3
    )
    advice = (
        F.when(
            _session_count() < LOW_SESSION_THRESHOLD,
            "start the timer once on each working day",
        )
        .when(
            share_gap >= NEGLECT_GAP,
            "give the first session of each day to a Schedule task",
        )
        .when(
            F.expr("2 * downgraded > urgent_created"),
            "sleep on a task before you mark it as urgent",
        )
        .when(
            F.expr("sessions_abandoned > sessions_finished"),
            "pick a step small enough to finish before you start the timer",
        )
        .otherwise("keep the routine that you have")
    )
    return F.format_string("Next week, %s.", advice)


def render_reviews(reviews: DataFrame, carried_tasks: DataFrame) -> DataFrame:
    """Render a Markdown review for each row returned by :func:`with_commentary`."""
    single_line_text = F.coalesce(
        F.regexp_replace("task_text", r"\s+", " "), F.lit("(no text)")
    )
    escaped_text = F.regexp_replace(single_line_text, r"([\\`*_\[\]<>|])", r"\\$1")
    item = F.format_string(
        "%d. %s (carried %d times)", "place", escaped_text, "carry_count"
    )
    # The collected list stays small: ``carried_tasks`` holds only each user's top few tasks.
    items = F.sort_array(F.collect_list(F.struct("place", item.alias("item"))))["item"]
    task_lists = carried_tasks.groupBy("user_id").agg(
        F.array_join(items, "\n").alias("carried")
    )

    def format_table_row(stats: Column) -> Column:
        return F.format_string(
            "| %s | %.1f h | %s | %s |",
            quadrant_label(stats["quadrant"]),
            stats["focus_hours"],
            _format_percent(stats["share_of_focus"]),
            _format_percent(stats["share_of_list"]),
        )

    header = "| Quadrant | Focus | Share of focus | Share of list |\n| --- | ---: | ---: | ---: |"
    markdown = F.concat_ws(
        "\n\n",
        F.concat(F.lit("# Your week "), "week"),
        F.concat(F.date_sub("week_ending", 6), F.lit(" to "), "week_ending"),
        F.concat_ws("\n", F.lit(header), F.transform("quadrants", format_table_row)),
        F.format_string(
            "- Sessions: %d finished, %d abandoned\n"
            "- Urgent tasks: %d created, %d downgraded, %d of those within 72 hours, "
            "%d still open the next morning",
            *_WEEK_TOTALS,
        ),
        F.concat(F.lit("## Carried over most often\n\n"), "carried"),
        F.concat(F.lit("## Commentary\n\n"), "commentary", F.lit("\n")),
    )
    return reviews.join(task_lists, "user_id", "left").select(
        "user_id", "week_ending", markdown.alias("markdown")
    )
