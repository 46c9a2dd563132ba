"""Build the warehouse tables in dependency order."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslake.contract import DELIVERY_ORDER
from focuslake.operators import (
    answer_key,
    focus,
    quality,
    sessions,
    staging,
    strict,
    tasks,
    urgency,
)
from focuslake.operators.relational import might_contain_key, semi_join_keys, union_all
from focuslake.operators.validation import filter_valid, validate
from focuslake.plans.parallel import PersistFn, persist_all, run_concurrently
from focuslake.sources.scratch import materialize, store
from focuslake.sources.warehouse import Transaction, rebalance_for_write

MODEL_TABLES = (
    "raw_events",
    "validate_events",
    "quarantine_events",
    "stage_events",
    "dim_tasks",
    "task_days",
    "focus_sessions",
    "fct_focus_sessions",
    "daily_focus_metrics",
    "weekly_focus_share",
    "focus_by_quadrant",
    "urgent_tasks",
    "downgrade_summary",
    "data_quality_daily",
    "data_quality_summary",
)
_BUILD_INPUTS_KEY = "raw folders behind the marts and the key"


@dataclass(frozen=True)
class RecomputedUsers:
    """Users recomputed by an incremental build, and their rows in each table the checks read."""

    users: DataFrame
    tables: Mapping[str, DataFrame]


def build_user_models(events: DataFrame, persist: PersistFn) -> dict[str, DataFrame]:
    """Build and persist the tables where a user's rows depend only on that user's stored events."""
    models, users = {}, focus.active_users(events)

    def build(**builders: Callable[[], DataFrame]) -> None:
        models.update(persist_all(events.sparkSession, persist, builders))

    build(
        dim_tasks=lambda: tasks.rebuild_tasks(events),
        task_days=lambda: tasks.task_days(events),
        focus_sessions=lambda: sessions.rebuild_sessions(events),
    )
    all_tasks = models["dim_tasks"]
    all_sessions = models["focus_sessions"]
    build(
        fct_focus_sessions=lambda: sessions.with_task_details(all_sessions, all_tasks),
        daily_focus_metrics=lambda: focus.aggregate_daily_focus(all_sessions),
        urgent_tasks=lambda: urgency.urgent_tasks(all_tasks),
    )
    daily_focus = models["daily_focus_metrics"]
    build(
        weekly_focus_share=lambda: focus.compute_weekly_share(daily_focus),
        focus_by_quadrant=lambda: focus.focus_by_quadrant(
            users, daily_focus, models["task_days"]
        ),
        downgrade_summary=lambda: urgency.downgrade_summary(
            users, models["urgent_tasks"]
        ),
    )
    return models


def build_quality_tables(
    tables: Mapping[str, DataFrame], persist: PersistFn
) -> dict[str, DataFrame]:
    """Build and persist the quarantine and data quality tables, which span all users."""
    validated = tables["validate_events"]
    builders = {
        "quarantine_events": lambda: rebalance_for_write(
            staging.build_quarantine(validated)
        ),
        "data_quality_daily": lambda: quality.compute_daily_quality(validated),
        "data_quality_summary": lambda: _build_quality_summary(tables),
    }
    return persist_all(validated.sparkSession, persist, builders)


def _build_quality_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    sources = ("validate_events", "stage_events", "focus_sessions", "dim_tasks")
    return quality.summarize_quality(*(tables[name] for name in sources))


def refresh_validated(tables: Transaction, everything: bool = False) -> DataFrame:
    """Refresh ``validate_events`` from the raw table."""

    def parse(raw: DataFrame) -> DataFrame:
        return staging.without_accepted_bodies(validate(raw))

    return _parse_changed_days(tables, "validate_events", parse, everything)


def refresh_schema_checks(tables: Transaction, everything: bool = False) -> DataFrame:
    """Refresh ``strict_contract_check`` from the raw table."""

    def parse(raw: DataFrame) -> DataFrame:
        return strict.without_stageable_bodies(strict.check_schema(raw))

    return _parse_changed_days(tables, "strict_contract_check", parse, everything)


def _parse_changed_days(
    tables: Transaction,
    name: str,
    parse: Callable[[DataFrame], DataFrame],
    everything: bool,
) -> DataFrame:
    """Parse each raw partition once per load, since JSON parsing is the most expensive step."""
    raw_partitions = tables.day_folders("raw_events")
    checkpoint_key = f"parsed into {name}"
    if everything or checkpoint_key not in tables.marks:
        raw = tables["raw_events"]
        tables.replace(name, parse(raw.drop("source_file", "loaded_at")), "arrived_on")
    else:
        parsed_folders = set(tables.marks[checkpoint_key])
        changed_days = [
            day
            for day, folder in raw_partitions.items()
            if folder not in parsed_folders
        ]
        removed_days = [
            day for day in tables.day_folders(name) if day not in raw_partitions
        ]
        if changed_days or removed_days:
            raw = tables.read_days("raw_events", changed_days)
            parsed = parse(raw.drop("source_file", "loaded_at"))
            tables.replace_days(name, parsed, "arrived_on", changed_days + removed_days)
    tables.marks[checkpoint_key] = sorted(raw_partitions.values())
    return tables[name]


def replace_staging(tables: Transaction, validated: DataFrame) -> DataFrame:
    """Rebuild staging from the validated rows. ``added_by_run`` is only set by incremental runs."""
    events = staging.stage_materialized(validated).withColumn(
        "added_by_run", F.lit(None).cast("date")
    )
    tables.marks.pop(_BUILD_INPUTS_KEY, None)
    tables.clear("too_old_rows")
    return tables.replace("stage_events", events)


def append_staging(tables: Transaction, events: DataFrame) -> None:
    """Append new events to staging and record the users whose marts are now stale."""
    appended = tables.append("stage_events", events)
    tables.append("users_with_new_events", focus.active_users(appended))


def build_all_models(tables: Transaction, restage: bool, with_key: bool = True) -> None:
    """Rebuild all marts and the answer key; with ``restage``, rebuild their upstream tables too."""

    def build_marts() -> None:
        validated = refresh_validated(tables, restage)
        events = (
            replace_staging(tables, validated) if restage else tables["stage_events"]
        )
        build_user_models(events, tables.replace)
        build_quality_tables(tables, tables.replace)

    def build_key() -> None:
        schema_checked = refresh_schema_checks(tables, restage)
        events = strict.stage_materialized_strict(schema_checked)
        _build_answer_key(tables.replace("stage_events_strict", events), tables.replace)
        tables.replace(
            "set_aside_events",
            rebalance_for_write(strict.filter_unstageable(schema_checked)),
        )

    run_concurrently(
        tables.spark, *([build_marts, build_key] if with_key else [build_marts])
    )
    tables.clear("users_with_new_events")
    tables.marks[_BUILD_INPUTS_KEY] = tables.folders("raw_events") if with_key else None


def find_new_days(tables: Transaction) -> list[date] | None:
    """Return the days loaded since the last build, if they all follow the days already processed.

    Returns None after a redelivery or backfill, which can change which copy of an event is first.
    """
    processed_folders = tables.marks.get(_BUILD_INPUTS_KEY)
    days = sorted(tables.day_folders("raw_events"))
    folders = tables.day_folders("raw_events")
    if processed_folders is None or {
        folders[day] for day in days[: len(processed_folders)]
    } != set(processed_folders):
        return None
    return days[len(processed_folders) :]


def build_incremental(tables: Transaction, days: Sequence[date]) -> RecomputedUsers:
    """Incrementally update all tables for the days returned by :func:`find_new_days`.

    Only users with new rows are recomputed, and only their rows are written. The history is
    scanned for their events, but other users' events are not shuffled.
    """
    spark = tables.spark
    batch_users = tables.read_days("raw_events", days).select("user_id")
    users = store(
        union_all(
            [batch_users, tables.get("users_with_new_events", batch_users)]
        ).distinct()
    )

    def replace_user_rows(name: str, df: DataFrame) -> DataFrame:
        return tables.patch(name, users, df)

    def update_marts() -> dict[str, DataFrame]:
        events = store(semi_join_keys(tables["stage_events"], users))
        return build_user_models(events, replace_user_rows) | {"stage_events": events}

    def update_key() -> dict[str, DataFrame]:
        refresh_schema_checks(tables)
        schema_checked = tables.read_days("strict_contract_check", days)
        tables.append(
            "set_aside_events",
            rebalance_for_write(strict.filter_unstageable(schema_checked)),
        )
        staged = tables["stage_events_strict"].filter(
            might_contain_key(schema_checked.select("event_id"))
        )
        tables.append(
            "stage_events_strict", strict.stage_strict(schema_checked, staged)
        )
        return _build_answer_key(
            store(semi_join_keys(tables["stage_events_strict"], users)),
            replace_user_rows,
        )

    def update_quality() -> dict[str, DataFrame]:
        _update_quality_tables(tables, days)
        tables_to_check = ("raw_events", "quarantine_events")
        return {name: semi_join_keys(tables[name], users) for name in tables_to_check}

    mart_tables, key_tables, delivery_tables = run_concurrently(
        spark, update_marts, update_key, update_quality
    )
    tables.replace("data_quality_summary", _build_quality_summary(tables))
    tables.clear("users_with_new_events")
    tables.marks[_BUILD_INPUTS_KEY] = tables.folders("raw_events")
    return RecomputedUsers(users, mart_tables | key_tables | delivery_tables)


def _update_quality_tables(tables: Transaction, days: Sequence[date]) -> None:
    """Append daily quality metrics, quarantine invalid rows and flag earlier rows now recovered."""
    valid_ids = filter_valid(refresh_validated(tables)).select("event_id")
    batch = tables.read_days("validate_events", days)
    tables.append("data_quality_daily", quality.compute_daily_quality(batch))
    newly_recovered = semi_join_keys(
        tables["quarantine_events"], filter_valid(batch).select("event_id")
    )
    quarantined = materialize(
        staging.build_quarantine_rows(batch).unionByName(
            newly_recovered.drop("recovered")
        )
    )
    recovered_ids = semi_join_keys(valid_ids, quarantined.select("event_id")).distinct()
    flagged = rebalance_for_write(staging.flag_recovered(quarantined, recovered_ids))
    tables.patch("quarantine_events", quarantined.select(*DELIVERY_ORDER), flagged)


def _build_answer_key(events: DataFrame, persist: PersistFn) -> dict[str, DataFrame]:
    builders = {
        "answer_key_daily_focus": lambda: answer_key.expected_daily_focus(events),
        "answer_key_summary": lambda: answer_key.unpivot_metrics(
            answer_key.headline_metrics(events)
        ),
    }
    return persist_all(events.sparkSession, persist, builders)
