"""Reconcile warehouse outputs against expected results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslake.contract import QUADRANTS
from focuslake.functions.columns import first_matching_label, is_true, sum_if
from focuslake.operators.answer_key import METRICS, unpivot_metrics
from focuslake.operators.relational import union_all
from focuslake.operators.validation import filter_invalid

# The marts and the answer key round ties differently, so the third decimal can differ by one.
METRIC_TOLERANCE = "0.001"


def find_daily_focus_mismatches(
    daily_focus: DataFrame, answer_key: DataFrame
) -> DataFrame:
    """Return the user, date and quadrant rows where the daily mart and the answer key differ."""
    keys = ("user_id", "local_date", "quadrant")
    actual = daily_focus.withColumnRenamed("focus_date", "local_date").selectExpr(
        *keys, "focused_secs as model_secs", "sessions as model_sessions"
    )
    expected = answer_key.selectExpr(
        *keys, "focused_secs as truth_secs", "sessions as truth_sessions"
    )
    value_cols = ("model_secs", "truth_secs", "model_sessions", "truth_sessions")
    return (
        union_all([actual, expected])
        .groupBy(*keys)
        .agg(*(F.max(name).alias(name) for name in value_cols))
        .filter("not (model_secs <=> truth_secs and model_sessions <=> truth_sessions)")
    )


def compare_metrics(
    by_quadrant: DataFrame, downgrades: DataFrame, answer_key: DataFrame
) -> DataFrame:
    """Compare each answer key metric with its mart value, within ``METRIC_TOLERANCE``."""
    focus_metrics = by_quadrant.groupBy("user_id").agg(
        F.sum("focused_secs").alias("h1_total_focused_secs"),
        F.sum("sessions_finished").alias("h1_sessions_finished"),
        F.sum("sessions_abandoned").alias("h1_sessions_abandoned"),
        *(
            sum_if(F.col("quadrant") == name, "focused_secs").alias(
                f"h1_focused_secs_{name}"
            )
            for name in QUADRANTS
        ),
    )
    urgency_metrics = downgrades.select(
        "user_id",
        *(F.col(name[3:]).alias(name) for name in METRICS if name.startswith("h2_")),
    )
    actual = unpivot_metrics(focus_metrics.join(urgency_metrics, "user_id", "full"))
    joined = answer_key.withColumnRenamed("value", "truth_value").join(
        actual.withColumnRenamed("value", "model_value"), ["user_id", "metric"], "left"
    )
    diff_sql = "cast(model_value as decimal(30,6)) - cast(truth_value as decimal(30,6))"
    matches = F.expr(
        f"model_value <=> truth_value or abs({diff_sql}) <= {METRIC_TOLERANCE}"
    )
    return joined.select(
        "user_id",
        "metric",
        "model_value",
        "truth_value",
        is_true(matches).alias("matches"),
    )


def compare_quarantine(expected: DataFrame, validated: DataFrame) -> DataFrame:
    """Compare the intentionally corrupted events with those rejected by validation."""
    rejected_by_id = filter_invalid(validated).groupBy("event_id")
    reasons = rejected_by_id.agg(F.min("invalid_reason").alias("invalid_reason"))
    verdict_rules = {
        "unexpected": F.isnull("how"),
        "missed": F.isnull("invalid_reason"),
    }
    return expected.join(reasons, "event_id", "full").withColumn(
        "verdict", first_matching_label(verdict_rules).otherwise("matched")
    )
