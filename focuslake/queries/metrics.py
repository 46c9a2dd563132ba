"""Focus time, task urgency and user activity metrics."""

from pyspark.sql import DataFrame, SparkSession

from focuslake.operators import activity, fates, focus, review, tasks, urgency
from focuslake.queries import inputs
from focuslake.queries.entities import dim_tasks


def daily_focus_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate focus time and sessions by user, day and quadrant."""
    return inputs.build_daily_mart(inputs.staged(spark, data_dir))


def weekly_focus_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quadrant's share of focus time per user and week."""
    return focus.compute_weekly_share(daily_focus_metrics(spark, data_dir))


def weekly_share_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the weekly focus shares to one column per quadrant."""
    return focus.pivot_weekly_share(weekly_focus_share(spark, data_dir))


def focus_by_quadrant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each quadrant's share of a user's focus time with its share of their task list."""
    events = inputs.materialize_events(spark, data_dir)
    return inputs.build_quadrant_mart(events, inputs.build_daily_mart(events))


def urgent_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tasks created as urgent, with their downgrade status and time to downgrade."""
    return urgency.urgent_tasks(dim_tasks(spark, data_dir))


def downgrade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the downgrade rate and time to downgrade of each user's urgent tasks."""
    return inputs.build_downgrade_mart(inputs.materialize_events(spark, data_dir))


def most_carried_open_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three open tasks that each user has carried over most often."""
    return review.get_most_carried_tasks(dim_tasks(spark, data_dir))


def downgrade_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of time to downgrade for urgent tasks, in one-day bins."""
    return urgency.compute_lag_histogram(urgent_tasks(spark, data_dir))


def approx_downgrade_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of time to downgrade, by quadrant and creation week."""
    return urgency.compute_lag_percentiles(urgent_tasks(spark, data_dir))


def urgency_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of tasks still urgent at each age, accounting for censored tasks."""
    events = inputs.materialize_events(spark, data_dir)
    return urgency.estimate_survival_curve(events, tasks.rebuild_tasks(events))


def quadrant_fate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of eventual task completion or deletion, per user and quadrant."""
    return fates.compute_outcome_probabilities(inputs.staged(spark, data_dir))


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active users and tasks over trailing 1-, 7- and 28-day windows."""
    return activity.trailing_activity(inputs.staged(spark, data_dir))
