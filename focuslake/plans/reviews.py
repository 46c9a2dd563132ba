"""Publish the weekly reviews."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslake.operators import review
from focuslake.sources.files import publishing


def publish_reviews(
    tables: Mapping[str, DataFrame],
    output: str,
    last_day: date,
    users: DataFrame | None = None,
) -> str:
    """Publish Markdown reviews of the week ending on ``last_day``, for ``users`` or all users.

    The reviews are written as a new version of ``<output>/reviews/<ISO week>``, in JSON Lines
    format with ``user_id`` and ``markdown`` fields. Returns the path of that version's directory.
    """

    def filter_to_week(table_name: str, date_column: str) -> DataFrame:
        return tables[table_name].filter(
            F.col(date_column).between(last_day - timedelta(6), last_day)
        )

    weekly_metrics = review.compute_weekly_metrics(
        filter_to_week("daily_focus_metrics", "focus_date"),
        filter_to_week("task_days", "plan_date"),
        filter_to_week("urgent_tasks", "created_date"),
        last_day.weekday(),
    )
    if users is not None:
        weekly_metrics = weekly_metrics.join(users, "user_id", "left_semi")
    return write_reviews(weekly_metrics, tables["dim_tasks"], output, last_day)


def write_reviews(
    weekly_metrics: DataFrame, tasks: DataFrame, output: str, last_day: date
) -> str:
    """Render and publish reviews from precomputed weekly metrics. See :func:`publish_reviews`."""
    annotated = review.with_commentary(
        weekly_metrics.filter(F.col("week_ending") == last_day)
    )
    documents = review.render_reviews(annotated, review.get_most_carried_tasks(tasks))
    with publishing(
        documents.sparkSession, output, f"reviews/{last_day:%G-W%V}"
    ) as version_dir:
        documents.write.json(version_dir.path)
    return version_dir.path
