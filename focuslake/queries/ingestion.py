"""Queries that ingest delivered files and run the warehouse jobs."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from focuslake.operators import loading
from focuslake.operators.dashboard import get_publication_status
from focuslake.operators.relational import constant_rows
from focuslake.plans import load, models, runs
from focuslake.plans.checking import count_failures_by_user
from focuslake.plans.exports import Export
from focuslake.plans.parallel import run_concurrently
from focuslake.queries import inputs
from focuslake.sources.landing import land_uploads
from focuslake.sources.scratch import create_scratch_dir
from focuslake.sources.tables import read_tables
from focuslake.sources.warehouse import Warehouse


def _prepare_warehouse_and_landing(
    spark: SparkSession, data_dir: str, uploads: DataFrame | None = None
) -> tuple[Warehouse, str]:
    """Create a warehouse seeded with the raw table and a landing area with the pending files."""
    raw, inbox = read_tables(spark, data_dir, "raw_events", "inbox_files")
    warehouse = inputs.scratch_warehouse(spark, data_dir)
    landing = create_scratch_dir(spark, "landing")
    run_concurrently(
        spark,
        lambda: load.import_raw_events(warehouse, raw),
        lambda: land_uploads(inbox if uploads is None else uploads, landing),
    )
    return warehouse, landing


def load_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after each pending day overwrites its partition or is fully rejected."""
    warehouse, landing = _prepare_warehouse_and_landing(spark, data_dir)
    load.load_deliveries(warehouse, landing)
    return warehouse.table("raw_events").drop("source_file", "loaded_at")


def load_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what loading each pending day would add, remove or reject (dry run)."""
    return loading.build_load_report(
        *read_tables(spark, data_dir, "inbox_files", "raw_events")
    )


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox and rebuild the warehouse; return one row per written table and per check."""
    report = runs.rebuild(*_prepare_warehouse_and_landing(spark, data_dir))
    schema = "name string, kind string, status string, row_count bigint"
    return constant_rows(spark, map(asdict, report.lines), schema)


def _prepare_next_day(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, str, date | None]:
    """Return a warehouse, a landing area and the first pending day after the last loaded day."""
    raw, inbox = read_tables(spark, data_dir, "raw_events", "inbox_files")
    is_new = F.col("arrived_on") > raw.agg(F.max("arrived_on")).scalar()
    day = inbox.filter(is_new).agg(F.min("arrived_on")).first()[0]
    return (
        *_prepare_warehouse_and_landing(
            spark, data_dir, inbox.filter(F.col("arrived_on") == day)
        ),
        day,
    )


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the next arrival day; return the daily focus mart with its previous focus seconds."""
    warehouse, landing, day = _prepare_next_day(spark, data_dir)
    report = runs.rebuild(warehouse)
    previous_mart = warehouse.table("daily_focus_metrics")
    if day:
        output = create_scratch_dir(spark, "exports")
        report = runs.run_day(warehouse, landing, day, output).report or report

    # A struct key makes the join null-safe, so rows with a null quadrant still match.
    join_key = F.struct("user_id", "focus_date", "quadrant").alias("row_key")
    previous_focus = previous_mart.select(
        join_key, F.col("focused_secs").alias("previous_secs")
    )
    return (
        warehouse.table("daily_focus_metrics")
        .select("*", join_key)
        .join(previous_focus, "row_key", "left")
        .drop("row_key", "day_quadrant_key", "focused_minutes")
        .withColumn("checks_passed", F.lit(report.passed))
    )


def publish_user_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish passing users' dashboards before and after the next daily run; report freshness."""
    warehouse, landing, day = _prepare_next_day(spark, data_dir)
    output = create_scratch_dir(spark, "exports")
    runs.rebuild(warehouse)
    runs.publish_passing_users(warehouse, output)
    if day:
        runs.run_day(warehouse, landing, day, output, per_user=True)
    export = Export.latest(spark, output)
    failures = count_failures_by_user(warehouse.snapshot())
    return get_publication_status(failures, export.users(), export.dashboard())


def _build_backfilled_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse, landing = _prepare_warehouse_and_landing(spark, data_dir)
    with warehouse.transaction() as tables:
        models.replace_staging(tables, models.refresh_validated(tables))
    runs.backfill(warehouse, landing)
    return warehouse


def backfill_arrival_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill pending days incrementally; return staged events with the run that added each."""
    return _build_backfilled_warehouse(spark, data_dir).table("stage_events")


def incremental_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the inbox, then find events that differ between staging and a full refresh."""
    return runs.find_drift(_build_backfilled_warehouse(spark, data_dir))
