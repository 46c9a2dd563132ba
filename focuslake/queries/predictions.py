"""Predictive models and user segmentation based on the event log."""

from pyspark.sql import DataFrame, SparkSession

from focuslake.contract import SESSION_KEY, TASK_KEY
from focuslake.operators import features, sessions
from focuslake.plans.learning import publish_segments, train_and_evaluate
from focuslake.queries import inputs
from focuslake.sources.scratch import materialize, create_scratch_dir


def predict_downgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 72-hour downgrade probability for urgent tasks created on or after the cutoff."""
    examples = features.downgrade_examples(inputs.materialize_events(spark, data_dir))
    predictions = train_and_evaluate(
        examples, create_scratch_dir(spark, "models"), "downgrade"
    )
    return predictions.select(*TASK_KEY, "label", "probability")


def predict_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the abandonment probability for sessions started on or after the cutoff."""
    events = inputs.staged(spark, data_dir).filter("pomodoro_id is not null")
    examples = features.abandonment_examples(materialize(events))
    predictions = train_and_evaluate(
        examples, create_scratch_dir(spark, "models"), "abandonment"
    )
    return predictions.select(*SESSION_KEY, "label", "probability")


def user_focus_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by focus distribution and write the centroids."""
    all_sessions = sessions.summarize_sessions(inputs.staged(spark, data_dir))
    return publish_segments(all_sessions, create_scratch_dir(spark, "models"))
