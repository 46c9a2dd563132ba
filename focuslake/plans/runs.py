"""Warehouse jobs: full rebuilds, daily runs and backfills."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslake.contract import DELIVERY_ORDER, LOOKBACK_DAYS
from focuslake.operators import staging
from focuslake.operators.relational import (
    deduplicate_against_history,
    might_contain_key,
    skew_join,
)
from focuslake.operators.review import SUNDAY
from focuslake.operators.validation import filter_valid, validate
from focuslake.plans import models
from focuslake.plans.checking import RunReport, count_failures_by_user, run_checks
from focuslake.plans.exports import export_marts, export_users
from focuslake.plans.load import RejectedDay, days_to_load, load_days
from focuslake.plans.reviews import publish_reviews
from focuslake.sources.scratch import materialize, store
from focuslake.sources.warehouse import Transaction, Warehouse, rebalance_for_write

log = logging.getLogger(__name__)


@dataclass
class BackfillResult:
    rows_by_day: dict[date, int] = field(default_factory=dict)
    refused: list[RejectedDay] = field(default_factory=list)
    too_old: dict[date, int] = field(default_factory=dict)
    """Daily counts of valid rows before the lookback window, unstaged until a full rebuild."""


@dataclass(frozen=True)
class DailyResult:
    refusal: RejectedDay | None = None
    report: RunReport | None = None

    @property
    def published(self) -> bool:
        return self.report is not None and self.report.passed


def rebuild(
    warehouse: Warehouse, landing: str | None = None, with_reconciliation: bool = True
) -> RunReport:
    """Load all delivered days, then rebuild and check every table in a single transaction.

    Failed checks mark the run as failed but do not block the commit.
    """
    with warehouse.transaction() as tables:
        if landing is not None:
            load_days(tables, landing, days_to_load(warehouse, landing))
        models.build_all_models(tables, restage=True, with_key=with_reconciliation)
        return run_checks(tables, with_reconciliation)


def run_day(
    warehouse: Warehouse,
    landing: str,
    day: date,
    output: str,
    lookback_days: int = LOOKBACK_DAYS,
    take_over: bool = False,
    per_user: bool = False,
) -> DailyResult:
    """Load and stage one arrival day, update the tables, and publish if the checks pass.

    A new day is processed incrementally: only users with new data are recomputed, checked and
    written. A day that is redelivered with different content or arrives out of order triggers a
    recompute of all users. A rejected day changes nothing, and a rerun recomputes no users.

    The exports and the dashboard are published together, plus the weekly reviews on Sundays. Any
    error blocks all of these outputs or, with ``per_user``, only those of the affected user.
    """
    with warehouse.exclusive_run(take_over=take_over):
        with warehouse.transaction() as tables:
            delivered_days = days_to_load(warehouse, landing, day)
            load_result = load_days(
                tables, landing, delivered_days, keep_unchanged=True
            )
            if load_result.refused:
                return DailyResult(refusal=load_result.refused[0])
            _stage_new_events(tables, [day], lookback_days, keep_verdicts=True)
            if (new_days := models.find_new_days(tables)) is None:
                models.build_all_models(tables, restage=False)
                report = run_checks(tables)
            else:
                report = run_checks(
                    tables, only=models.build_incremental(tables, new_days)
                )
        review_day = day if day.weekday() == SUNDAY else None
        if per_user:
            publish_passing_users(warehouse, output, review_day)
        elif report.passed:
            export_marts(tables, output, source=warehouse.root.path)
            if review_day:
                publish_reviews(tables, output, review_day)
        return DailyResult(report=report)


def publish_passing_users(
    warehouse: Warehouse, output: str, review_day: date | None = None
) -> None:
    """Publish outputs for users who passed the latest checks; others keep their last version."""
    tables = warehouse.snapshot()
    passing_users = store(
        count_failures_by_user(tables).filter("failures = 0").select("user_id")
    )
    data_through = max(tables.day_folders("raw_events"), default=None)
    export_users(
        tables, passing_users, data_through, output, source=warehouse.root.path
    )
    if review_day:
        publish_reviews(tables, output, review_day, passing_users)


def backfill(
    warehouse: Warehouse,
    landing: str,
    first_day: date = date.min,
    last_day: date = date.max,
    lookback_days: int = LOOKBACK_DAYS,
    days_per_commit: int = 30,
) -> BackfillResult:
    """Load and stage the delivered days in a date range, as if each were run sequentially.

    Days are processed in ascending order, so the lookback window never advances past a pending
    day. Each batch can therefore share one deduplication pass against the staged IDs and one
    commit. An interrupted backfill is safe to rerun: processing a committed day is idempotent.

    Valid rows too old to be staged are counted in the result and written to ``too_old_rows``.
    """
    days = [
        day for day in days_to_load(warehouse, landing) if first_day <= day <= last_day
    ]
    result = BackfillResult()
    for batch in batched(days, days_per_commit):
        with warehouse.transaction() as tables:
            load_result = load_days(tables, landing, batch, keep_unchanged=True)
            result.refused += load_result.refused
            if not load_result.rows_by_day:
                continue
            result.too_old |= _stage_new_events(
                tables, list(load_result.rows_by_day), lookback_days
            )
        result.rows_by_day |= load_result.rows_by_day
    for day, row_count in result.too_old.items():
        log.warning(
            "%d rows of %s are before the lookback and wait for a rebuild",
            row_count,
            day,
        )
    return result


def find_drift(warehouse: Warehouse, repair: bool = False) -> DataFrame:
    """Write differences between staging and the raw table to ``staging_drift``; optionally repair.

    Unlike a rebuild, this parses only the days that were loaded since they were last validated.
    The marts are updated by the next daily run.
    """
    with warehouse.transaction() as tables:
        staged = tables["stage_events"]
        validated = models.refresh_validated(tables)
        expected = (
            models.replace_staging(tables, validated)
            if repair
            else staging.stage(validated)
        )
        return tables.replace(
            "staging_drift",
            rebalance_for_write(staging.find_staging_drift(staged, expected)),
        )


def _stage_new_events(
    tables: Transaction,
    run_days: Sequence[date],
    lookback_days: int,
    keep_verdicts: bool = False,
) -> dict[date, int]:
    """Stage new events in the lookback window and return daily counts of rows too old to stage.

    With ``keep_verdicts``, events are read from ``validate_events``, so only new loads are parsed.
    """
    staged = tables.get("stage_events")
    window_start = (
        date.min
        if staged is None
        else staging.get_lookback_start(staged, lookback_days)
    )
    window_days = [
        day for day in tables.day_folders("raw_events") if day >= window_start
    ]
    if keep_verdicts:
        models.refresh_validated(tables)
        candidates = tables.read_days("validate_events", window_days)
    else:
        validated = validate(tables.read_days("raw_events", window_days))
        candidates = materialize(
            validated.select(*staging.STAGED_COLUMNS, "invalid_reason")
        )
    if staged is not None:
        staged = staged.filter(might_contain_key(candidates.select("event_id")))
    new_events = staging.find_new_events(candidates, staged)
    # Rows from other days were loaded earlier but never staged; attribute them to the first run.
    arrived_on = F.col("arrived_on")
    added_by_run = F.when(arrived_on.isin(*run_days), arrived_on).otherwise(run_days[0])
    models.append_staging(tables, new_events.withColumn("added_by_run", added_by_run))
    days_before_window = [day for day in run_days if day < window_start]
    return (
        _count_rows_before_lookback(tables, days_before_window)
        if days_before_window
        else {}
    )


def _count_rows_before_lookback(
    tables: Transaction, days: Sequence[date]
) -> dict[date, int]:
    valid = filter_valid(validate(tables.read_days("raw_events", days)))
    candidates = materialize(valid.select("event_id", "user_id", *DELIVERY_ORDER))
    staged = tables["stage_events"].filter(
        might_contain_key(candidates.select("event_id"))
    )
    missing_events = deduplicate_against_history(
        candidates, staged, "event_id", DELIVERY_ORDER
    )
    unstaged_rows = skew_join(
        candidates, missing_events.select("event_id"), ["event_id"], "left_semi"
    )
    tables.replace_days(
        "too_old_rows",
        rebalance_for_write(unstaged_rows, "arrived_on"),
        "arrived_on",
        days,
    )
    return dict(
        tables.read_days("too_old_rows", days).groupBy("arrived_on").count().collect()
    )
