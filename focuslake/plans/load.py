"""Ingest existing tables and daily file deliveries into the warehouse."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslake.operators import loading
from focuslake.sources.landing import list_delivery_dates, read_lines
from focuslake.sources.scratch import materialize
from focuslake.sources.tables import SCHEMAS, table_path
from focuslake.sources.warehouse import Transaction, Warehouse, rebalance_for_write

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RejectedDay:
    """An arrival date that was not loaded, and the location of its first malformed JSON line."""

    day: date
    source_file: str
    line_in_file: int


@dataclass
class LoadResult:
    rows_by_day: dict[date, int] = field(default_factory=dict)
    refused: list[RejectedDay] = field(default_factory=list)


def attach_tables(warehouse: Warehouse, data_dir: str, *names: str) -> None:
    """Register the product's source tables in the warehouse without copying their data."""
    with warehouse.transaction() as tables:
        for name in names:
            tables.attach(name, table_path(data_dir, name), SCHEMAS[name])


def import_raw_events(warehouse: Warehouse, raw: DataFrame) -> None:
    """Initialize the raw table from existing rows, partitioned by arrival date."""
    with warehouse.transaction() as tables:
        existing_partitions = (
            tables.day_folders("raw_events") if "raw_events" in tables else {}
        )
        _write_raw_days(tables, raw, list(existing_partitions))


def load_deliveries(
    warehouse: Warehouse,
    landing_dir: str,
    day: date | None = None,
    allow_malformed: bool = False,
) -> LoadResult:
    """Load all delivery dates, or only ``day``. The load is idempotent."""
    with warehouse.transaction() as tables:
        return load_days(
            tables,
            landing_dir,
            days_to_load(warehouse, landing_dir, day),
            allow_malformed,
        )


def days_to_load(
    warehouse: Warehouse, landing_dir: str, day: date | None = None
) -> list[date]:
    """Return all delivery dates, or only ``day``, raising if it has no file."""
    days = list_delivery_dates(warehouse.spark, landing_dir)
    if day is not None and day not in days:
        raise FileNotFoundError(f"{landing_dir} has no file for {day}")
    return days if day is None else [day]


def load_days(
    tables: Transaction,
    landing_dir: str,
    days: Sequence[date],
    allow_malformed: bool = False,
    keep_unchanged: bool = False,
) -> LoadResult:
    """Overwrite each day's raw partition with the lines from its delivered files.

    A malformed JSON line means a file was corrupted in transit, so the whole day is rejected and
    keeps its existing rows. Rejections are logged and returned. If no clean copy is expected,
    ``allow_malformed`` loads the day anyway, and validation later quarantines those lines.

    With ``keep_unchanged``, a partition whose contents already match is not rewritten, so its
    downstream tables stay up to date.
    """
    result = LoadResult(dict.fromkeys(days, 0))
    if not days:
        return result
    numbered_lines = materialize(
        loading.number_lines(read_lines(tables.spark, landing_dir, days))
    )
    counts_per_day = loading.count_lines_by_day(numbered_lines).collect()
    for counts in sorted(counts_per_day):
        if counts.bad_lines and not allow_malformed:
            rejection = RejectedDay(
                counts.arrived_on, counts.bad_file, counts.bad_line_in_file
            )
            log.warning(
                "refused %s: %s, line %d, is not JSON", *vars(rejection).values()
            )
            result.refused.append(rejection)
            del result.rows_by_day[rejection.day]
        else:
            result.rows_by_day[counts.arrived_on] = counts.lines - counts.blank_lines

    loaded_days = list(result.rows_by_day)
    lines = loading.select_event_lines(numbered_lines)
    if keep_unchanged:
        loaded_days = _find_changed_days(tables, lines, loaded_days)
    df = lines.filter(F.col("arrived_on").isin(loaded_days))
    _write_raw_days(
        tables, df.withColumn("loaded_at", F.current_timestamp()), loaded_days
    )
    return result


def _find_changed_days(
    tables: Transaction, lines: DataFrame, days: Sequence[date]
) -> list[date]:
    """Return the days whose raw partition is missing or differs from ``lines``."""
    existing_partitions = (
        tables.day_folders("raw_events") if "raw_events" in tables else {}
    )
    redelivered_days = [day for day in days if day in existing_partitions]
    if not redelivered_days:
        return list(days)
    existing = tables.read_days("raw_events", redelivered_days).select(
        *lines.columns, F.lit(-1).alias("side")
    )
    incoming = lines.filter(F.col("arrived_on").isin(redelivered_days)).withColumn(
        "side", F.lit(1)
    )
    count_diffs = (
        existing.union(incoming)
        .groupBy(lines.columns)
        .agg(F.sum("side").alias("gained"))
    )
    changed_days = (
        count_diffs.filter("gained != 0").select("arrived_on").distinct().collect()
    )
    return sorted(
        {*days} - {*redelivered_days} | {row.arrived_on for row in changed_days}
    )


def _write_raw_days(tables: Transaction, df: DataFrame, days: Sequence[date]) -> None:
    tables.replace_days(
        "raw_events", rebalance_for_write(df, "arrived_on"), "arrived_on", days
    )
