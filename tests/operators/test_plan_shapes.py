"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F

from focuslake.operators import audit, focus, review, sessions, staging, strict, tasks
from focuslake.operators.relational import (
    deduplicate_against_history,
    semi_join_keys,
    skew_join,
)
from focuslake.operators.validation import validate
from focuslake.queries import app, assurance, device_data
from focuslake.sources.scratch import materialize
from focuslake.sources.tables import read_table
from tests.support import get_executed_plan, count_shuffled_rows, values


@pytest.fixture
def raw(spark, small_data_dir):
    return read_table(spark, small_data_dir, "raw_events")


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_daily_focus_parses_once_and_stays_in_the_jvm(raw):
    plan = get_executed_plan(
        focus.aggregate_daily_focus(
            sessions.summarize_sessions(staging.stage(validate(raw)))
        )
    )
    assert plan.count("from_json(StructField(values") == 1
    assert count_shuffles(plan) == 3
    assert "Python" not in plan and "Join" not in plan
    assert "source_file" not in plan


def test_deduplication_and_ranking_apply_group_limits_before_shuffle(raw):
    plan = get_executed_plan(
        review.get_most_carried_tasks(tasks.rebuild_tasks(staging.stage(validate(raw))))
    )
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 2
    assert count_shuffles(plan) == 3


def test_batch_is_partially_deduplicated_before_history_join(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    batch_df = spark.range(1000).selectExpr("id % 3 as key", "id")
    new_df = deduplicate_against_history(
        batch_df, spark.range(2).toDF("key"), "key", ["id"]
    )
    assert re.search(
        r"Exchange hashpartitioning\(key.*\n.*GroupLimit.*Partial",
        get_executed_plan(new_df),
    )
    assert values(new_df, "key", "id") == [(2, 2)]


def test_batch_lookup_does_not_shuffle_history(spark, configure, warehouse):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with warehouse.transaction() as txn:
        for start in (0, 50_000):
            df = spark.range(start, start + 50_000).selectExpr(
                "string(id)", "id % 9973 as task"
            )
            txn.append("history", df, by_id="id")
    configure({"spark.sql.shuffle.partitions": "5"})
    history_df = warehouse.table("history")

    batch_df = spark.range(99_990, 100_002).selectExpr("string(id)")
    new_df = deduplicate_against_history(batch_df, history_df, "id", ["id"])
    assert values(new_df, "id") == ["100000", "100001"]
    assert (
        "Bucketed: true" in get_executed_plan(new_df)
        and count_shuffled_rows(new_df) <= 4 * batch_df.count()
    )

    matched_df = semi_join_keys(history_df, spark.range(1000, 1010).toDF("task"))
    assert matched_df.count() == 100 and count_shuffled_rows(matched_df) < 200


def test_reading_table_with_large_patches_shuffles_only_patches(
    spark, configure, warehouse, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("focuslake.sources.warehouse._SMALL_PATCH_BYTES", 0)
    with warehouse.transaction() as txn:
        txn.replace("t", spark.range(20_000).selectExpr("id", "1 as n"))
        txn.patch("t", spark.range(10), spark.range(5).selectExpr("id", "100 as n"))
    assert sum(values(warehouse.table("t"), "n")) == 19_990 + 500
    assert count_shuffled_rows(warehouse.table("t")) < 100


@pytest.mark.parametrize(
    "query", [assurance.lost_data_cost, device_data.recover_events_from_backups]
)
def test_delivered_event_ids_are_not_broadcast(spark, messy_dir, monkeypatch, query):
    captured_dfs = []

    def materialize_spy(df):
        captured_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr("focuslake.operators.answer_key.materialize", materialize_spy)
    captured_dfs.append(query(spark, messy_dir))
    assert re.findall(r"(\w+Join) .*event_id", get_executed_plan(captured_dfs[0])) == [
        "SortMergeJoin"
    ]


def test_scan_steps_share_one_shuffle_and_one_sort(raw):
    plan = get_executed_plan(
        audit.task_lifecycle_violations(
            audit.prepare_log_for_audit(strict.check_schema(raw))
        )
    )
    assert count_shuffles(plan) == 1
    assert len(re.findall(r"\bSort \[", plan)) == 1


def test_unused_payload_fields_are_pruned(spark, small_data_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(app.focus_by_hour(spark, small_data_dir))
    assert "payload:struct<focused_secs:int>" in plan
    assert "In(event_type, [pomodoro_abandoned,pomodoro_finished])" in plan


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id) as key", "xxhash64(id) as value"
    )
    joined_df = skew_join(df, df.groupBy("key").count(), ["key"], "left")
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.max(F.expr("value % count")))
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda raw_df: staging.stage(validate(raw_df)),
        lambda raw_df: strict.filter_conforming(strict.check_schema(raw_df)),
    ],
    ids=["staged", "conforming"],
)
def test_pruning_to_any_single_column_yields_valid_plan(raw, build):
    df = build(raw)
    for column in df.columns:
        optimized_plan = (
            df.select(column)._jdf.queryExecution().optimizedPlan().toString()
        )
        # Spark prefixes an operator with "!" if it references a column missing from its input.
        assert not re.search(r"(^|- )!", optimized_plan, re.MULTILINE), column
