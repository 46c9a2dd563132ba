"""Generic DataFrame operations that are resilient to key skew."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from focuslake.functions.columns import ColumnOrName

# Caps the Bloom filter at 64 MiB, which gives a 10% false positive rate at 100 million keys.
_MAX_FILTER_WORDS = 1 << 23
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Spark applies a rank limit on the map side (``WindowGroupLimit``), so each input partition
    shuffles one row per key, regardless of the number of duplicates.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split materialized rows into those with a guaranteed unique key and possible duplicates.

    Only key hashes are shuffled. All rows with the same key end up in the same output.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    is_candidate = might_contain_key(duplicate_hashes)
    return hashed.filter(~is_candidate).drop("_hash"), hashed.filter(is_candidate).drop(
        "_hash"
    )


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key of a wide, materialized table.

    Equivalent to :func:`first_row_per_key`, but only possible duplicates are shuffled.
    """
    unique_rows, candidates = split_duplicate_candidates(df, keys)
    return unique_rows.unionByName(first_row_per_key(candidates, keys, order_by))


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join in a way that lets adaptive query execution (AQE) split skewed partitions.

    Spark only splits a skewed join if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Neither holds next to an aggregation on the same
    keys. Adding the key hash to the join keys gives the join its own partitioning.
    """
    key_hash = F.xxhash64(*keys)
    left = df.withColumn("_hash", key_hash)
    right = lookup.withColumn("_hash", key_hash)
    return left.join(right, ["_hash", *keys], how).drop("_hash")


def deduplicate_against_history(
    batch: DataFrame,
    history: DataFrame | None,
    key: str,
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Return the batch's first row for each key that is not already in ``history``.

    ``history`` is a much larger table with one row per key, so it is first filtered to the batch's
    keys. If it is bucketed by that key, this needs no shuffle or sort of the history. The batch is
    read twice, but its rows are shuffled once.
    """
    deduplicated = first_row_per_key(batch, [key], order_by)
    if history is None:
        return deduplicated
    batch_keys = batch.select(key).distinct().hint("shuffle_hash")
    existing_keys = history.select(key).join(batch_keys, key, "left_semi")
    # Spark would push an anti join below the deduplication, where duplicates still cause skew.
    flagged = deduplicated.join(
        existing_keys.withColumn("_seen", F.lit(True)), key, "left"
    )
    return flagged.filter("_seen is null").select(*batch.columns)


def might_contain_key(keys: DataFrame) -> Column:
    """Build a Bloom filter predicate for ``keys``, with few false positives and no false negatives.

    A key's hash selects one word of the filter and one of a fixed set of four-bit masks.
    """
    words, masks = _build_bloom_filter(keys)
    key_hash = F.xxhash64(*keys.columns)
    unset_bits = _array_lookup(keys.sparkSession, ~words, F.shiftright(key_hash, 32))
    return unset_bits.bitwiseAND(_array_lookup(keys.sparkSession, masks, key_hash)) == 0


def build_key_predicate(keys: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a NumPy equivalent of :func:`might_contain_key` for a single column of longs.

    This lets Spark tasks test the keys they compute without first converting them to rows.
    """
    broadcast_filter = keys.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(keys)
    )

    def might_contain(values: np.ndarray) -> np.ndarray:
        (words, masks), hashes = broadcast_filter.value, _xxhash64(values)
        return (
            ~words[(hashes >> 32) & (len(words) - 1)] & masks[hashes & (len(masks) - 1)]
            == 0
        )

    return might_contain


def _build_bloom_filter(keys: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter's word and mask arrays. Both lengths are powers of two."""
    masks = np.bitwise_or.reduce(
        1 << np.random.default_rng(0).integers(64, size=(4, 4096))
    )
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.shiftright(key_hash, 32).bitwiseAND(_MAX_FILTER_WORDS - 1)
    mask = _array_lookup(keys.sparkSession, masks, key_hash)
    key_masks = keys.select(word_index.alias("word"), mask.alias("mask"))
    word_masks = key_masks.groupBy("word").agg(F.bit_or("mask")).toArrow()
    words = np.zeros(
        min(1 << word_masks.num_rows.bit_length(), _MAX_FILTER_WORDS), np.int64
    )
    np.bitwise_or.at(
        words, word_masks[0].to_numpy() % len(words), word_masks[1].to_numpy()
    )
    return words, masks


def _array_lookup(spark: SparkSession, values: np.ndarray, index: Column) -> Column:
    array_subquery = spark.createDataFrame(pa.table({"values": [values]})).scalar()
    return F.get(array_subquery, index.bitwiseAND(len(values) - 1).cast("int"))


def _xxhash64(values: np.ndarray) -> np.ndarray:
    """Compute the XXH64 hash of each long with seed 42, matching ``F.xxhash64``."""
    p1, p2, p3, p4, p5 = _XXH64_PRIMES
    acc = values.view(np.uint64) * p2
    acc = (acc << 31 | acc >> 33) * p1 ^ (42 + p5 + 8)
    acc = (acc << 27 | acc >> 37) * p1 + p4
    acc = (acc ^ acc >> 33) * p2
    acc = (acc ^ acc >> 29) * p3
    return (acc ^ acc >> 32).view(np.int64)


def semi_join_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of a large table that match a batch's ``keys``. Reads ``keys`` twice.

    A Bloom filter drops nearly all non-matching rows during the scan, so the join shuffles about
    as much data as it returns, regardless of the table's layout.
    """
    candidates = table.filter(might_contain_key(keys))
    return skew_join(candidates, keys.distinct(), keys.columns, "left_semi").select(
        *table.columns
    )


def anti_join_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``table`` that do not match ``keys``.

    The table is scanned twice so that only candidate matches are shuffled.
    """
    is_candidate = might_contain_key(keys)
    unmatched = skew_join(
        table.filter(is_candidate), keys.distinct(), keys.columns, "left_anti"
    )
    return table.filter(~is_candidate).unionByName(unmatched)


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that downstream filters can use without recomputing it.

    Predicate pushdown copies the expression when it moves a filter through a projection, but it
    stops at a generator.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))


def flag_rows(df: DataFrame, name: str, conditions: Mapping[str, Column]) -> DataFrame:
    """Emit each row once per matching condition, with the condition's label in column ``name``."""
    labels = F.array(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
    # Project the labels into a column first: Spark 4.1 loses column references when it prunes
    # struct fields that a generator reads directly.
    flagged = df.withColumn(name, labels).withColumn(name, F.explode_outer(name))
    return flagged.filter(F.isnotnull(name))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def replace_rows(
    table: DataFrame, replaced_keys: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Drop the rows that match ``replaced_keys`` and append ``new_rows``."""
    unchanged_rows = skew_join(table, replaced_keys, replaced_keys.columns, "left_anti")
    return unchanged_rows.select(*table.columns).unionByName(
        new_rows.select(*table.columns)
    )


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each table in a single job."""
    labels = union_all(
        df.select(F.lit(name).alias("name")) for name, df in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(labels.groupBy("name").count().collect())


def constant_rows(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame from a plan literal, so reading it needs no Python worker."""
    records = F.from_json(
        F.lit(json.dumps(list(rows), default=str)), f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))
