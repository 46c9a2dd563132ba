"""Command-line interface with one subcommand per job, for scheduled or manual runs.

The exit status is 0 on success, 1 if a day was rejected or a check failed with an error, and 2 if
the job could not run.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time
from pathlib import Path

from pyspark.sql import SparkSession

from focuslake.contract import LOOKBACK_DAYS
from focuslake.operators import faults, features
from focuslake.plans import (
    checking,
    cloud,
    devices,
    exports,
    key_files,
    learning,
    load,
    rehearsal,
    reviews,
    runs,
)
from focuslake.queries.catalog import all_queries
from focuslake.session import create_session
from focuslake.sources.backup_files import write_backup_files
from focuslake.sources.files import Location, published
from focuslake.sources.landing import land_uploads
from focuslake.sources.tables import SCHEMAS, read_table, table_path
from focuslake.sources.warehouse import Warehouse, WarehouseError
from focuslake.streaming import events, runner, task_writes, timers

_STREAMS = {
    job.name: job
    for job in (
        events.INGEST,
        events.STAGE,
        events.SESSIONS,
        events.DAILY_FOCUS,
        events.DOWNGRADE_ALERTS,
        events.DELIVERY_COUNTS,
        task_writes.TASK_WRITES,
        timers.LIVE_TIMERS,
        timers.TIMER_FEED,
    )
}
_EXAMPLES = {
    "downgrade": features.downgrade_examples,
    "abandonment": features.abandonment_examples,
}

# argparse settings for each subcommand parameter.
_DAY = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_CLI_OPTIONS = {
    "warehouse": {"help": "folder of the warehouse"},
    "data": {"help": "folder that holds the product's tables as <name>.parquet"},
    "landing": {"help": "folder of delivered files in arrived_on=YYYY-MM-DD folders"},
    "source": {"help": "folder of input files"},
    "output": {"help": "folder to write to"},
    "day": _DAY,
    "first_day": _DAY,
    "last_day": _DAY,
    "cutoff": {**_DAY, "help": "learn from before this day (UTC), and test from it on"},
    "lookback_days": {
        "type": int,
        "help": "arrival days to read again (default: %(default)s)",
    },
    "no_reconciliation": {"action": "store_true", "help": "skip the answer key"},
    "accept_damaged": {
        "action": "store_true",
        "help": "also load lines that are not JSON",
    },
    "repair": {
        "action": "store_true",
        "help": "also bring staging in line with the raw table",
    },
    "take_over": {
        "action": "store_true",
        "help": "start although a killed run holds the lease",
    },
    "per_user": {
        "action": "store_true",
        "help": "publish every user whose own checks pass",
    },
    "table": {"help": "name of a warehouse table"},
    "seed": {"type": int},
    "device": {"type": int},
    "file": {"type": Path, "help": "new local file"},
    "job": {"choices": _STREAMS},
    "interval": {"help": "keep running with this trigger interval, like '1 minute'"},
    "model": {"choices": _EXAMPLES},
    "name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "see the command list-queries",
    },
}
_COMMANDS: dict[str, Callable[..., bool | None]] = {}


def _command(function: Callable[..., bool | None]) -> Callable[..., bool | None]:
    """Register a subcommand. A subcommand returns False to signal a data quality failure."""
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _print_report(report: checking.RunReport) -> bool:
    for line in report.lines:
        print(f"{line.status:6} {line.name:30} {line.row_count:15,}")
    return report.passed


@_command
def init(spark: SparkSession, warehouse: Warehouse, data: str):
    """Initialize a new warehouse from the available product tables."""
    if warehouse.snapshot():
        raise WarehouseError(f"{warehouse.root} already holds tables")
    table_names = [
        name for name in SCHEMAS if Location(spark, table_path(data, name)).exists()
    ]
    if not table_names:
        raise FileNotFoundError(f"{data} holds none of the product's tables")
    if "raw_events" in table_names:
        load.import_raw_events(warehouse, read_table(spark, data, "raw_events"))
    load.attach_tables(
        warehouse, data, *(name for name in table_names if name != "raw_events")
    )


@_command
def land(spark: SparkSession, data: str, landing: str):
    """Write the uploads in inbox_files to the landing zone."""
    for day in land_uploads(read_table(spark, data, "inbox_files"), landing):
        print(f"landed {day}")


@_command
def load_days(
    warehouse: Warehouse,
    landing: str,
    day: date | None = None,
    accept_damaged: bool = False,
):
    """Overwrite the raw table's partitions for all delivered days, or for a single day."""
    result = load.load_deliveries(warehouse, landing, day, accept_damaged)
    for loaded_day, row_count in result.rows_by_day.items():
        print(f"loaded {loaded_day}: {row_count:,} rows")
    return not result.refused


@_command
def rebuild(
    warehouse: Warehouse, landing: str | None = None, no_reconciliation: bool = False
):
    """Load all delivered days, then rebuild and validate every table."""
    return _print_report(runs.rebuild(warehouse, landing, not no_reconciliation))


@_command
def run_day(
    warehouse: Warehouse,
    landing: str,
    day: date,
    output: str,
    lookback_days: int = LOOKBACK_DAYS,
    take_over: bool = False,
    per_user: bool = False,
):
    """Load one day, update and validate the tables, and publish if the checks pass."""
    result = runs.run_day(
        warehouse, landing, day, output, lookback_days, take_over, per_user
    )
    return result.report is not None and _print_report(result.report)


@_command
def backfill(
    warehouse: Warehouse,
    landing: str,
    first_day: date,
    last_day: date,
    lookback_days: int = LOOKBACK_DAYS,
):
    """Load and incrementally stage a range of days."""
    result = runs.backfill(warehouse, landing, first_day, last_day, lookback_days)
    for day, row_count in result.rows_by_day.items():
        print(
            f"loaded {day}: {row_count:,} rows, {result.too_old.get(day, 0):,} too old to stage"
        )
    return not result.refused


@_command
def drift(warehouse: Warehouse, repair: bool = False):
    """Count the staged events that a full rebuild would change."""
    runs.find_drift(warehouse, repair).groupBy("drift").count().show()


@_command
def audit(warehouse: Warehouse):
    """Audit the delivered logs, store the violations and count them by code."""
    counts = checking.audit_event_log(warehouse).groupBy("code").sum("violations")
    counts.orderBy("code").show(truncate=False)


@_command
def export_marts(warehouse: Warehouse, output: str):
    """Publish the marts as CSV, and the dashboard metrics and chart data as JSON."""
    exports.export_marts(warehouse.snapshot(), output, source=warehouse.root.path)


@_command
def review(warehouse: Warehouse, output: str, last_day: date):
    """Publish each user's review for the week ending on the given day."""
    print(reviews.publish_reviews(warehouse.snapshot(), output, last_day))


@_command
def answer_key(warehouse: Warehouse, output: str, last_day: date | None = None):
    """Publish the expected results for reconciliation, optionally up to an arrival date."""
    key_files.publish_answer_key(warehouse.table("raw_events"), output, last_day)


@_command
def inject_faults(
    warehouse: Warehouse,
    output: str,
    day: date | None = None,
    seed: int = faults.DEFAULT_SEED,
):
    """Write the device logs as deliveries with injected faults, along with a manifest."""
    rehearsal.write_faulty_deliveries(
        warehouse.table("device_events"), output, day, seed
    )


@_command
def rehearse(warehouse: Warehouse, output: str, seed: int = faults.DEFAULT_SEED):
    """Load and stage faulty deliveries in an isolated warehouse, and count the outcomes."""
    outcomes = rehearsal.simulate_ingestion(
        warehouse.table("device_events"), output, seed
    )
    outcomes.groupBy("problem", "outcome").count().orderBy("problem", "outcome").show()


@_command
def apply_writes(spark: SparkSession, warehouse: Warehouse, data: str):
    """Merge the requests in task_writes into the cloud task table."""
    cloud.apply_writes(warehouse, read_table(spark, data, "task_writes"))


@_command
def push(warehouse: Warehouse):
    """Push all devices' pending changes to the cloud."""
    cloud.push_changes(warehouse)


@_command
def sync(warehouse: Warehouse):
    """Pull, merge and push for all signed-in devices."""
    cloud.sync_devices(warehouse)


@_command
def carry_over(warehouse: Warehouse):
    """Move unfinished tasks from earlier days to today."""
    print(f"carried {devices.carry_over_open_tasks(warehouse).count():,} tasks")


@_command
def migrate(warehouse: Warehouse):
    """Migrate legacy data for devices that have not been migrated yet."""
    print(f"wrote {devices.migrate_legacy_data(warehouse).count():,} events")


@_command
def export_events(warehouse: Warehouse, output: str):
    """Publish all device logs as flat CSV."""
    devices.export_event_csv(warehouse.table("device_events"), output)


@_command
def export_backups(warehouse: Warehouse, output: str):
    """Publish a backup of every device."""
    snapshot = warehouse.snapshot()
    devices.export_backups(*(snapshot[name] for name in devices.DEVICE_TABLES), output)


@_command
def save_backup(spark: SparkSession, source: str, device: int, file: Path):
    """Save one device's published backup as a JSON file."""
    devices.save_backup(spark, source, device, file)


@_command
def land_backups(spark: SparkSession, data: str, output: str):
    """Write the uploads in backup_files to a new directory for the restore command to read."""
    write_backup_files(read_table(spark, data, "backup_files"), output)


@_command
def restore(warehouse: Warehouse, source: str):
    """Restore each device from its latest valid backup in an upload directory."""
    devices.restore_backups(warehouse, source)


@_command
def stream(warehouse: Warehouse, job: str, source: str, interval: str | None = None):
    """Run a streaming job until it has caught up, or indefinitely with a trigger interval."""
    runner.start(_STREAMS[job], warehouse, source, interval).awaitTermination()


@_command
def compact(warehouse: Warehouse, table: str):
    """Compact an entire table, including its appends and patches, into well-sized files."""
    with warehouse.transaction() as txn:
        txn.compact(table)


@_command
def list_unused(warehouse: Warehouse):
    """List unused table directories that are safe to delete while no job is running."""
    for directory in warehouse.snapshot().unused_folders():
        print(directory)


@_command
def train(
    spark: SparkSession, warehouse: Warehouse, model: str, output: str, cutoff: date
):
    """Train and save a model, and print its evaluation metrics."""
    examples = _EXAMPLES[model](warehouse.table("stage_events"))
    learning.train_and_evaluate(
        examples, output, model, datetime.combine(cutoff, time(), UTC)
    )
    print((published(spark, output, model) / "quality.json").read_text())


@_command
def score(warehouse: Warehouse, model: str, source: str):
    """Score all tasks or sessions with a saved model, and write the <model>_scores table."""
    saved_model = learning.Model.load(published(warehouse.spark, source, model))
    with warehouse.transaction() as txn:
        txn.replace(
            f"{model}_scores", saved_model.score(_EXAMPLES[model](txn["stage_events"]))
        )


@_command
def segment(spark: SparkSession, warehouse: Warehouse, output: str):
    """Publish the users' focus segments, and show each segment's centroid and size."""
    learning.publish_segments(warehouse.table("focus_sessions"), output)
    spark.read.parquet(f"{published(spark, output, 'segments')}/centres").orderBy(
        "segment"
    ).show()


@_command
def list_queries():
    """List the predefined queries."""
    for name, query_fn in all_queries().items():
        print(f"{name:30} {query_fn.__doc__}")


@_command
def query(spark: SparkSession, name: str, data: str, output: str | None = None):
    """Run a predefined query, and show its first rows or write the full result as Parquet."""
    result = all_queries()[name](spark, data)
    if output is None:
        result.show()
    else:
        result.write.parquet(output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="focuslake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in _COMMANDS.items():
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option, parameter in inspect.signature(handler).parameters.items():
            if option != "spark":
                is_required = parameter.default is parameter.empty
                kwargs = (
                    {"required": True}
                    if is_required
                    else {"default": parameter.default}
                )
                command.add_argument(
                    f"--{option.replace('_', '-')}", **_CLI_OPTIONS[option], **kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = vars(_build_parser().parse_args(argv))
    handler = _COMMANDS[args.pop("command")]
    logging.basicConfig(format="%(levelname)s %(message)s")
    if "spark" in inspect.signature(handler).parameters:
        args["spark"] = create_session()
    if "warehouse" in args:
        args["warehouse"] = Warehouse(create_session(), args["warehouse"])
    try:
        return 1 if handler(**args) is False else 0
    except (FileNotFoundError, FileExistsError, WarehouseError) as error:
        print(f"focuslake: {error}", file=sys.stderr)
        return 2
