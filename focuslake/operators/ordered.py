"""Skew-tolerant running aggregates over the ordered rows of each key.

A window function sends all rows of a key to one task. :func:`scan` does that only for non-skewed
keys. The rows of hot keys are range-partitioned into blocks, each block is windowed on its own,
and a one-row summary per block propagates the running values across block boundaries. Both paths
give the same result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from focuslake.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    zero_if_null,
)
from focuslake.sources.scratch import materialize

HOT_KEY_ROWS_SETTING = "spark.focuslake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000


@dataclass(frozen=True)
class WindowMeasure:
    """A window aggregate that can be merged from the partial results of consecutive blocks."""

    value: Column
    along: Callable[[Column, WindowSpec], Column]
    """Evaluates the measure over an ordered window of rows or block summaries."""
    summarise: Callable[[Column, Column], Column]
    """Aggregates a block's values, given each row's position."""
    combine: Callable[[Column, Column], Column]
    """Merges the within-block result with the result over the block summaries."""


ScanStep = Mapping[str, WindowMeasure | Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _first_non_null(value: Column, position: Column) -> Column:
    return F.min_by(value, F.when(value.isNotNull(), position))


def _last_non_null(value: Column, position: Column) -> Column:
    return F.max_by(value, F.when(value.isNotNull(), position))


def _one_if(condition: Column | None) -> Column:
    return F.lit(1) if condition is None else F.when(condition, 1)


def sum_before(amount: ColumnOrName) -> WindowMeasure:
    """Sum ``amount`` over the key's preceding rows, returning 0 for the first row."""
    return WindowMeasure(
        as_column(amount),
        along=lambda value, window: zero_if_null(
            F.sum(value).over(_preceding_frame(window))
        ),
        summarise=lambda value, _: F.sum(value),
        combine=lambda in_block, cross_block: in_block + cross_block,
    )


def count_before(condition: Column | None = None) -> WindowMeasure:
    """Count the key's preceding rows, optionally filtered by ``condition``."""
    return sum_before(_one_if(condition))


def count_overall(condition: Column | None = None) -> WindowMeasure:
    """Count all of the key's rows, optionally filtered by ``condition``."""
    return WindowMeasure(
        _one_if(condition),
        along=lambda value, window: zero_if_null(
            F.sum(value).over(_unbounded_frame(window))
        ),
        summarise=lambda value, _: F.sum(value),
        combine=lambda _, cross_block: cross_block,
    )


def first_before(value: ColumnOrName) -> WindowMeasure:
    """Take the first non-null value from the key's preceding rows."""
    return WindowMeasure(
        as_column(value),
        along=lambda value, window: F.first(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarise=_first_non_null,
        combine=lambda in_block, cross_block: F.coalesce(cross_block, in_block),
    )


def last_before(value: ColumnOrName) -> WindowMeasure:
    """Take the last non-null value from the key's preceding rows."""
    return WindowMeasure(
        as_column(value),
        along=lambda value, window: F.last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarise=_last_non_null,
        combine=F.coalesce,
    )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *steps: ScanStep,
) -> DataFrame:
    """Add each step's columns, partitioning by ``keys`` and sorting by ``order_by`` ascending.

    A step maps new column names to measures or plain expressions, and may reference columns from
    earlier steps. All steps share one shuffle and one sort.

    Hot keys are detected eagerly, so ``df`` is read more than once: pass a stored or
    materialized table, or a cheap projection of one.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_hashes = _find_hot_key_hashes(df, keys, num_partitions)
    if not hot_hashes:
        return _scan_whole_keys(df, keys, order_by, steps)
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    non_skewed = _scan_whole_keys(df.filter(~is_hot), keys, order_by, steps)
    return non_skewed.unionByName(
        _scan_in_blocks(df.filter(is_hot), keys, order_by, steps, num_partitions)
    )


def _find_hot_key_hashes(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> list[int]:
    """Return the hashes of the largest keys above the row threshold.

    A key outside the top ``num_partitions`` is no larger than an average partition, so is skipped.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    key_counts = (
        df.groupBy(F.xxhash64(*keys).alias("hash"))
        .count()
        .filter(f"count > {threshold}")
    )
    return [
        row.hash for row in key_counts.orderBy(F.desc("count")).take(num_partitions)
    ]


def _scan_whole_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    steps: Sequence[ScanStep],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    for step in steps:
        df = df.withColumns(
            {
                name: (
                    expr.along(expr.value, window)
                    if isinstance(expr, WindowMeasure)
                    else expr
                )
                for name, expr in step.items()
            }
        )
    return df


def _scan_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    steps: Sequence[ScanStep],
    num_partitions: int,
) -> DataFrame:
    # Range boundaries are sampled, so materialize the blocks to keep them stable across reads.
    partitioned = df.repartitionByRange(num_partitions, *keys, *order_by)
    block_id = F.struct(
        F.struct(*keys).alias("key"), F.spark_partition_id().alias("number")
    )
    df = materialize(partitioned.withColumn("_block", block_id))

    block_window = Window.partitionBy("_block").orderBy(*order_by)
    summary_window = Window.partitionBy("_block.key").orderBy("_block.number")
    position = F.struct(*order_by)
    for step in steps:
        measures = {
            name: expr for name, expr in step.items() if isinstance(expr, WindowMeasure)
        }
        if measures:
            summaries = df.groupBy("_block").agg(
                *alias_columns(
                    {
                        name: m.summarise(m.value, position)
                        for name, m in measures.items()
                    }
                )
            )
            cross_block = {
                name: m.along(F.col(name), summary_window)
                for name, m in measures.items()
            }
            lookup = summaries.select(
                "_block", F.struct(*alias_columns(cross_block)).alias("_across")
            )
            # Safe to broadcast: one row per hot key and per range boundary, at most 2 * num_partitions.
            df = df.join(F.broadcast(lookup), "_block")
        combined = {
            name: m.combine(m.along(m.value, block_window), F.col("_across")[name])
            for name, m in measures.items()
        }
        df = df.withColumns({**step, **combined}).drop("_across")
    return df.drop("_block")


def mark_median_rows(
    df: DataFrame, keys: Sequence[str], value: str, row_id: str
) -> DataFrame:
    """Add ``lower_middle`` and ``upper_middle``: ``value`` on each key's median rows, else null.

    Taking their maxima per key gives an exact median without collecting a key's values in memory.
    Nulls are ignored; ``row_id`` is a tiebreaker that lets equal values be split across blocks.
    """
    is_not_null = F.isnotnull(value)
    rank, size = F.col("_rank"), F.col("_size")
    return scan(
        df,
        keys,
        [value, row_id],
        {"_rank": count_before(is_not_null), "_size": count_overall(is_not_null)},
        {
            "lower_middle": F.when(rank == F.shiftright(size - 1, 1), F.col(value)),
            "upper_middle": F.when(rank == F.shiftright(size, 1), F.col(value)),
        },
    ).drop("_rank", "_size")
