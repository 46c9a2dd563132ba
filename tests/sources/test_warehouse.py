from datetime import timedelta

import pytest

from focuslake.operators.relational import constant_rows
from focuslake.sources.warehouse import WarehouseError
from tests.builders import day
from tests.support import Stopped, get_executed_plan, count_written_rows, stop, values


@pytest.fixture
def numbers(spark):
    def make_df(*n_values, on=day(0)):
        return constant_rows(
            spark, ({"day": on, "n": n} for n in n_values), "day date, n int"
        )

    return make_df


def test_multi_table_transactions_are_atomic(warehouse, numbers):
    with warehouse.transaction() as txn:
        txn.replace("a", numbers(1))
        txn.append("b", numbers(2))
    earlier_snapshot = warehouse.snapshot()
    with pytest.raises(Stopped), warehouse.transaction() as txn:
        txn.replace("a", numbers(3))
        assert values(txn["a"], "n") == [3]
        stop()
    assert values(warehouse.table("a"), "n") == [1]

    with warehouse.transaction() as txn:
        txn.append("b", numbers(4))
    assert values(warehouse.table("b"), "n") == [2, 4]
    assert values(earlier_snapshot["b"], "n") == [2]


def test_date_partitions_are_overwritten_and_pruned_on_read(warehouse, numbers):
    with warehouse.transaction() as txn:
        df = numbers(1).union(numbers(2, on=day(1))).union(numbers(3, on=None))
        txn.replace("t", df, by_day="day")
        txn.replace_days("t", numbers(4, 5), "day", [day(0), day(1)])
    stored_df = warehouse.table("t")
    assert values(stored_df, "day", "n") == [(day(0), 4), (day(0), 5), (None, 3)]
    assert "PartitionFilters: [isnull(day" in get_executed_plan(
        stored_df.filter("day is null")
    )
    assert values(warehouse.snapshot().read_days("t", [day(1)]), "n") == []


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(
    warehouse, numbers
):
    with warehouse.transaction() as txn:
        for i in range(3):
            txn.append("t", numbers(i))
        txn.compact("t")
    assert len(warehouse.table("t").inputFiles()) == 1
    unused_folders = list(warehouse.snapshot().unused_folders())
    assert len(unused_folders) == 3
    assert not any(
        folder in warehouse.table("t").inputFiles()[0] for folder in unused_folders
    )
    assert values(warehouse.table("t"), "n") == [0, 1, 2]


@pytest.mark.parametrize("size, is_folded", [(100_000, False), (20, True)])
def test_patches_replace_rows_by_key_and_are_compacted_when_large(
    spark, warehouse, tmp_path, size, is_folded
):
    with warehouse.transaction() as txn:
        txn.replace("t", spark.range(size).selectExpr("id", "0 as n"))
        for i in range(1, 11):
            keys_df = constant_rows(spark, [{"id": 0}, {"id": i}], "id bigint")
            txn.patch("t", keys_df, keys_df.selectExpr("0L as id", f"{i} as n"))
    assert values(warehouse.table("t").filter("id <= 11"), "id", "n") == [
        (0, 10),
        (0, 10),
        (11, 0),
    ]
    assert (count_written_rows(tmp_path) > 2 * size) == is_folded
    assert len({file.split("/")[-2] for file in warehouse.table("t").inputFiles()}) <= 4

    with warehouse.transaction() as txn:
        txn.append("t", spark.range(1, 2).selectExpr("id", "99 as n"))
    assert values(warehouse.table("t").filter("id <= 1"), "n") == [10, 10, 99]


def test_append_rejects_schema_mismatch(warehouse, numbers):
    with pytest.raises(
        WarehouseError, match="schema of t"
    ), warehouse.transaction() as txn:
        txn.append("t", numbers(1))
        txn.append("t", numbers(1).withColumnRenamed("n", "m"))


def test_only_first_concurrent_commit_succeeds(warehouse):
    with pytest.raises(
        WarehouseError, match="another run"
    ), warehouse.transaction() as slow_txn:
        slow_txn.marks["winner"] = "slow"
        with warehouse.transaction() as quick_txn:
            quick_txn.marks["winner"] = "quick"
    assert warehouse.snapshot().marks == {"winner": "quick"}


def test_transaction_starts_from_latest_commit(warehouse):
    for i in range(40):
        with warehouse.transaction() as txn:
            assert txn.marks.get("count", 0) == i
            txn.marks["count"] = i + 1


def test_exclusive_run_rejects_concurrent_runs_until_lease_ends(warehouse):
    with pytest.raises(Stopped), warehouse.exclusive_run():
        with pytest.raises(WarehouseError, match="holds"), warehouse.exclusive_run():
            pass
        stop()
    with warehouse.exclusive_run(lease=timedelta(0)), warehouse.exclusive_run():
        with warehouse.exclusive_run(take_over=True):
            pass
    assert warehouse.snapshot().marks == {}


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(WarehouseError, match="no table dim_tasks"):
        warehouse.table("dim_tasks")
