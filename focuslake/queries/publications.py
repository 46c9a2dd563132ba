"""Queries for published outputs: CSV exports, dashboard metrics and weekly reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from focuslake.operators import lineage, review, staging, tasks, urgency
from focuslake.operators.validation import validate
from focuslake.plans import exports
from focuslake.plans.parallel import run_concurrently
from focuslake.plans.reviews import write_reviews
from focuslake.queries import inputs
from focuslake.queries.entities import dim_tasks
from focuslake.sources.scratch import materialize, create_scratch_dir, store
from focuslake.sources.tables import read_table, ensure_min_parallelism


def export_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the nine marts as sorted CSV, read them back and return one summary row each."""
    marts = inputs.materialize_all_models(spark, data_dir)
    output_dir = create_scratch_dir(spark, "exports")
    return exports.export_marts(
        marts, output_dir, data_dir, with_dashboard=False
    ).describe()


def read_task_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the task mart and read its values back as strings, as a dashboard tool would."""
    output_dir = create_scratch_dir(spark, "exports")
    marts = {"dim_tasks": materialize(dim_tasks(spark, data_dir))}
    export = exports.export_marts(
        marts, output_dir, data_dir, list(marts), with_dashboard=False
    )
    return export.read("dim_tasks", as_text=True).select(
        F.col("user_id").cast("bigint"),
        "task_id",
        "has_create_event",
        "created_at",
        "created_date",
        "task_text",
        "current_quadrant",
        "planned_date",
        "carry_count",
        "first_downgrade_at",
        "completed_at",
        "status",
        "open_next_morning",
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's KPIs from the exported marts and publish them as JSON."""
    events = inputs.materialize_events(spark, data_dir)

    def build_focus_marts() -> tuple[DataFrame, DataFrame]:
        daily_mart = materialize(inputs.build_daily_mart(events))
        return daily_mart, materialize(inputs.build_quadrant_mart(events, daily_mart))

    focus_marts, downgrade_mart = run_concurrently(
        spark,
        build_focus_marts,
        lambda: materialize(inputs.build_downgrade_mart(events)),
    )
    marts = dict(zip(exports.DASHBOARD_MARTS, (*focus_marts, downgrade_mart)))
    output_dir = create_scratch_dir(spark, "exports")
    return exports.export_marts(marts, output_dir, data_dir, list(marts)).dashboard()


def trace_dashboard_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each user's focus, task-list and urgency totals to source events and raw lines."""
    validated = validate(
        ensure_min_parallelism(read_table(spark, data_dir, "raw_events"))
    )
    events = staging.stage(validated, "source_file")
    return lineage.trace_metrics(store(inputs.without_task_text(events)))


def _compute_all_weekly_metrics(events: DataFrame) -> DataFrame:
    urgent_tasks = urgency.urgent_tasks(tasks.rebuild_tasks(events))
    return review.compute_weekly_metrics(
        inputs.build_daily_mart(events), tasks.task_days(events), urgent_tasks
    )


def weekly_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review metrics per user and week, and publish the latest week as Markdown."""
    events = inputs.materialize_events(spark, data_dir)
    metrics = materialize(_compute_all_weekly_metrics(events))
    latest_week = metrics.agg(F.max("week_ending")).first()[0]
    if latest_week is not None:
        output_dir = create_scratch_dir(spark, "reviews")
        write_reviews(metrics, tasks.rebuild_tasks(events), output_dir, latest_week)
    return metrics


def weekly_review_commentary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return short commentary per user and week on focus, urgency and one suggested next step."""
    reviews = review.with_commentary(
        _compute_all_weekly_metrics(inputs.materialize_events(spark, data_dir))
    )
    return reviews.select("user_id", "week", "week_ending", "commentary")
