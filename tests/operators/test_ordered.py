import random
import statistics

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from focuslake.operators import ordered
from tests.brute_force import group_by
from tests.support import assert_same_rows, values


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: half share one key, some have a null key, and most values are null."""
    rng = random.Random(5)
    return [
        {
            "key": rng.choice([1] * 6 + [None] * 2 + [rng.randrange(40)] * 4),
            "time": rng.choice([None, 1, 2, 3]),
            "id": row_id,
            "value": rng.choice([None] * 15 + [-1, 2, 2, 7]),
        }
        for row_id in range(600)
    ]


def test_running_aggregates_match_python_reference(spark, rows, both_scan_modes):
    result_df = ordered.scan(
        spark.createDataFrame(pa.Table.from_pylist(rows)),
        ["key"],
        ["time", "id"],
        {
            "rank": ordered.count_before(),
            "sum": ordered.sum_before("value"),
            "first": ordered.first_before("value"),
            "last": ordered.last_before("value"),
            "present": ordered.count_overall(F.isnotnull("value")),
        },
        {"rises": F.expr("value > last")},
        {"rises_before": ordered.count_before(F.col("rises"))},
    )
    expected = []
    for group in group_by(
        sorted(rows, key=lambda row: row["time"] or 0), "key"
    ).values():
        seen, increases = [], 0
        non_null_count = sum(row["value"] is not None for row in group)
        for rank, row in enumerate(group):
            first, last = (seen[0], seen[-1]) if seen else (None, None)
            running = {"rank": rank, "sum": sum(seen), "first": first, "last": last}
            expected.append(
                row | running | {"present": non_null_count, "rises_before": increases}
            )
            if row["value"] is not None:
                increases += bool(seen) and row["value"] > last
                seen.append(row["value"])
    assert_same_rows(result_df.drop("rises"), expected)


def test_marked_rows_give_exact_medians(spark, rows, both_scan_modes):
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    grouped = ordered.mark_median_rows(df, ["key"], "value", "id").groupBy("key")
    result_df = grouped.agg(
        F.max("lower_middle").alias("low"), F.max("upper_middle").alias("high")
    )
    expected = []
    for key, group in group_by(rows, "key").items():
        group_values = [row["value"] for row in group if row["value"] is not None] or [
            None
        ]
        low = statistics.median_low(group_values)
        high = statistics.median_high(group_values)
        expected.append({"key": key, "low": low, "high": high})
    assert_same_rows(result_df, expected)


def test_hot_key_is_split_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    total_rows = 3 * (ordered.DEFAULT_HOT_KEY_ROWS + 1)
    df = spark.range(total_rows).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 5000) as key"
    )
    ranked_df = ordered.scan(df, ["key"], ["id"], {"rank": ordered.count_before()})
    partition_stats_df = ranked_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"),
        F.expr("count_if(key = -1 and rank != id / 3) as wrong"),
    )
    partition_stats = values(partition_stats_df, "rows", "wrong")
    assert sum(row_count for row_count, _ in partition_stats) == total_rows
    assert max(row_count for row_count, _ in partition_stats) < total_rows / 10
    assert not any(mismatch_count for _, mismatch_count in partition_stats)
