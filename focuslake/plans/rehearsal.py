"""Simulate ingestion by injecting known faults into real event logs."""

import json
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslake.operators import faults, staging
from focuslake.operators.reconcile import compare_quarantine
from focuslake.operators.relational import constant_rows
from focuslake.operators.validation import validate
from focuslake.plans import models
from focuslake.plans.key_files import publish_key_file
from focuslake.plans.load import days_to_load, load_days
from focuslake.plans.parallel import run_concurrently
from focuslake.sources.files import published, publishing, replacing
from focuslake.sources.landing import day_folder_name
from focuslake.sources.scratch import materialize
from focuslake.sources.tables import SCHEMAS
from focuslake.sources.warehouse import Warehouse, WarehouseError, rebalance_for_write


def write_faulty_deliveries(
    device_events: DataFrame,
    output: str,
    day: date | None = None,
    seed: int = faults.DEFAULT_SEED,
    rates: Mapping[str, float] = faults.DEFAULT_RATES,
) -> DataFrame:
    """Write the landing zone ``<output>/deliveries`` and a manifest; return per-event faults.

    A full run overwrites all partitions. With ``day``, only that day's partition is overwritten,
    with the same lines that a full run would produce.
    """
    spark = device_events.sparkSession
    fault_plan = materialize(faults.inject_faults(device_events, seed, rates))

    def write_all_days() -> None:
        with replacing(spark, output, "deliveries") as folder:
            faults.build_deliveries(fault_plan).write.partitionBy("arrived_on").text(
                folder.path
            )

    def write_one_day() -> None:
        lines = faults.build_deliveries(fault_plan.filter(F.col("arrived_on") == day))
        with replacing(spark, output, f"deliveries/{day_folder_name(day)}") as folder:
            lines.select("body").write.text(folder.path)

    def write_manifest() -> None:
        with publishing(spark, output, "manifest") as folder:
            faults.summarize_faults(fault_plan).write.json(f"{folder}/problems")
            faults.get_affected_events(fault_plan).write.json(f"{folder}/events")
            totals = fault_plan.selectExpr(
                "count(*) as clean_events", "coalesce(sum(copies), 0) as delivered_rows"
            )
            summary = {"seed": seed, "rates": dict(rates), **totals.first().asDict()}
            (folder / "summary.json").create_text(json.dumps(summary))

    run_concurrently(
        spark, write_all_days if day is None else write_one_day, write_manifest
    )
    return fault_plan


def simulate_ingestion(
    device_events: DataFrame,
    output: str,
    seed: int = faults.DEFAULT_SEED,
    rates: Mapping[str, float] = faults.DEFAULT_RATES,
) -> DataFrame:
    """Run faulty deliveries through the real load and staging steps; return each event's outcome.

    The files are loaded into ``<output>/warehouse``, which starts empty on each run and does not
    use the manifest. The run fails if its row counts don't reconcile with the manifest's totals.
    """
    spark = device_events.sparkSession
    landing_dir = f"{output}/deliveries"
    fault_plan = write_faulty_deliveries(device_events, output, seed=seed, rates=rates)
    warehouse = Warehouse(spark, f"{output}/warehouse")
    with warehouse.transaction() as tables:
        tables.replace(
            "raw_events", constant_rows(spark, [], SCHEMAS["raw_events"]), "arrived_on"
        )
        load_days(tables, landing_dir, days_to_load(warehouse, landing_dir))
        validated = models.refresh_validated(tables, everything=True)
        staged, _ = run_concurrently(
            spark,
            lambda: models.replace_staging(tables, validated),
            lambda: tables.replace(
                "quarantine_events",
                rebalance_for_write(staging.build_quarantine(validated)),
            ),
        )
        outcomes = tables.replace(
            "event_outcomes",
            faults.get_ingestion_outcomes(fault_plan, validated, staged),
        )

    summary = json.loads(
        (published(spark, output, "manifest") / "summary.json").read_text()
    )
    reconciled = outcomes.filter("(rows_loaded = 0) = (problem = 'dropped')")
    actual = {"clean_events": reconciled.count(), "delivered_rows": validated.count()}
    expected = {name: summary[name] for name in actual}
    if actual != expected:
        raise WarehouseError(
            f"the load accounts for {actual}, but the manifest says {expected}"
        )
    return outcomes.withColumns(
        {name: F.lit(n).cast("bigint") for name, n in expected.items()}
    )


def simulate_quarantine(
    device_events: DataFrame,
    output: str,
    seed: int = faults.DEFAULT_SEED,
    rates: Mapping[str, float] = faults.DEFAULT_RATES,
) -> DataFrame:
    """Inject faults, publish the expected quarantine and compare it with the rejected events."""
    fault_plan = materialize(faults.inject_faults(device_events, seed, rates))
    expected = publish_key_file(
        faults.get_expected_quarantine(fault_plan), output, "expected_quarantine"
    )
    return compare_quarantine(
        expected, validate(fault_plan.filter("copies > 0").select("body"))
    )
