"""Tests for the shuffle volume and storage size of a rebuild."""

import pytest

from focuslake.operators import staging, strict
from focuslake.plans import models
from focuslake.plans.load import import_raw_events
from tests.builders import at, day, make_raw_rows, event, table
from tests.support import assert_same_rows, count_shuffled_rows, values


@pytest.fixture
def tables(spark, warehouse, configure):
    """Load 2,000 synthetic events, ten retries with a different timestamp and one invalid retry."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    events = [event("task_created", at(9), task) for task in range(1, 2001)]
    retries = [
        original | {"occurred_at": at(10).isoformat()} for original in events[:10]
    ]
    retries.append(events[10] | {"quadrant": "none"})
    raw = table(
        spark, "raw_events", make_raw_rows(retries, day(1)) + make_raw_rows(events)
    )
    import_raw_events(warehouse, raw)
    with warehouse.transaction() as tables:
        yield tables


def test_staging_and_quarantine_shuffle_only_retried_events(tables):
    validated = models.refresh_validated(tables)
    checked = models.refresh_schema_checks(tables)
    for staged, expected in (
        (staging.stage_materialized(validated), staging.stage(validated)),
        (strict.stage_materialized_strict(checked), strict.stage_strict(checked)),
    ):
        assert count_shuffled_rows(staged) < 100
        assert_same_rows(staged, expected)
    quarantined = staging.build_quarantine(validated)
    assert (
        values(quarantined, "recovered") == [True]
        and count_shuffled_rows(quarantined) < 100
    )


def test_stored_ids_compress_to_under_two_thirds_of_raw_size(spark, warehouse):
    with warehouse.transaction() as tables:
        tables.replace("ids", spark.range(30_000).selectExpr("md5(string(id)) as id"))
    assert (warehouse.root / "ids").size() < 30_000 * 32 * 2 / 3
