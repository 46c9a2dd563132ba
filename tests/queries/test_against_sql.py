"""Check that each query with a SQL definition returns the same result as that definition."""

from uuid import UUID

import pytest

from focuslake.plans.exports import MART_SORT_KEYS
from focuslake.queries import definitions, deliveries, device_data, streams
from focuslake.queries.catalog import all_queries
from tests.support import assert_same_rows, run_sql_definition, to_records, values

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in definitions.names()]


def assert_matches_sql(spark, name, dataset):
    result = QUERIES[name](spark, dataset)
    expected = run_sql_definition(name, dataset)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, name, dataset):
    assert_matches_sql(spark, name, dataset)


@pytest.mark.datasets("sample", "empty")
@pytest.mark.parametrize("name", ["stage_events", "quarantine_events", *MART_SORT_KEYS])
def test_warehouse_table_matches_sql(spark, name, dataset):
    assert_matches_sql(spark, name, dataset)


@pytest.mark.datasets("hot")
@pytest.mark.parametrize(
    "name",
    [
        "answer_key_summary",
        "audit_deliveries",
        "downgrade_summary",
        "focus_sessions",
        "load_day_report",
        "migrate_legacy_events",
        "patterns_overview",
        "task_quadrant_history",
    ],
)
def test_query_matches_sql_with_skewed_keys(spark, name, dataset):
    assert_matches_sql(spark, name, dataset)


def test_streaming_sessions_match_batch_sessions_for_on_time_events(spark, dataset):
    expected = run_sql_definition(
        "focus_sessions",
        dataset,
        stage_events=run_sql_definition("timely_events", dataset),
    )
    assert_same_rows(streams.stream_focus_sessions(spark, dataset), expected)


def test_schema_check_reports_problems_for_exactly_the_invalid_rows(spark, dataset):
    rows = to_records(deliveries.strict_contract_check(spark, dataset))
    schema_facts = to_records(run_sql_definition("schema_facts", dataset))
    expected = [
        row | {"conforms": row["well_formed"] and row["has_offset"]}
        for row in schema_facts
    ]
    columns = ("arrived_on", "line_no", "user_id", "conforms")
    assert values(rows, *columns) == values(expected, *columns)
    assert all(row["conforms"] == (row["problem"] is None) for row in rows)


def test_legacy_tasks_are_migrated_with_unique_ids(spark, dataset):
    result = device_data.migrate_legacy_tasks(spark, dataset)
    assert_same_rows(
        result.drop("task_id", "subtasks"),
        run_sql_definition("converted_legacy_tasks", dataset),
    )
    rows = to_records(result)
    ids = values(rows, "task_id") + [
        subtask["id"] for row in rows for subtask in row["subtasks"]
    ]
    assert len(set(ids)) == len(ids)
    assert all(str(UUID(new_id)) == new_id for new_id in ids)
