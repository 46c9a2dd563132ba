"""Active user and task counts over trailing windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 registers give a HyperLogLog sketch a standard error of about 0.8%.
_SKETCH_PRECISION_BITS = 14


def trailing_activity(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count events exactly and estimate distinct users and tasks per active day and window length.

    Events are aggregated into daily sketches, which are then merged for each window, so longer
    windows need no additional pass over the events.
    """
    daily_sketches = events.groupBy("local_date").agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("user_id", _SKETCH_PRECISION_BITS).alias("users"),
        # Sketches ignore empty strings, so append a suffix to count empty IDs too.
        F.hll_sketch_agg(F.concat("task_id", F.lit(".")), _SKETCH_PRECISION_BITS).alias(
            "tasks"
        ),
    )
    return (
        daily_sketches.withColumn("window_days", F.explode(F.lit(list(window_days))))
        .withColumn("age", F.expr("explode(sequence(0, window_days - 1))"))
        .groupBy(F.date_add("local_date", "age").alias("activity_date"), "window_days")
        .agg(
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"),
            F.hll_sketch_estimate(F.hll_union_agg("tasks")).alias("active_tasks"),
            F.min("age").alias("days_since_activity"),
        )
        .filter("days_since_activity = 0")
        .drop("days_since_activity")
    )
