"""Route each text span to the candidate source blocks it must be compared with.

A single seed is not selective: the larger the corpus, the more blocks contain it by chance. But a
passage starts and ends with a seed, so its source also contains a *partner* of each endpoint:
another seed about one passage length away. Spans and sources are therefore joined on seed pairs.

A *probe* is a seed with its partners on one side. It is encoded as a join ``key``, derived from the
seed and the side, and a slice of its span's ``tags``, which are short hashes of the seeds in order.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from focuslake.llm.chaining import MAX_GAP_EDITS
from focuslake.llm.seeds import PassageRules, find_run_starts
from focuslake.llm.steps import arrow_schema, checkpoint_step
from focuslake.llm.words import Sequences, concat_ranges, mix64
from focuslake.operators.relational import might_contain_key, union_all

PROBES_SCHEMA = (
    "tags array<int>, keys array<long>, firsts array<int>, counts array<int>"
)
# Approximate number of seed pairs matched per task.
TILE_PAIRS = 1 << 20
# Many tiles emit the same routes, so shuffle them as a bitmask of blocks starting at ``first``.
_ROUTES = "node long, offset int, size int, first long, blocks long"
_ROUTE_BITS = 64


def build_span_probes(
    rules: PassageRules,
    seeds: Sequences,
    starts: np.ndarray,
    is_selected: np.ndarray,
    is_unpaired: np.ndarray,
) -> list[pa.Array]:
    """Build :data:`PROBES_SCHEMA` columns for spans whose passages start or end at a selected seed.

    Where that is not guaranteed, ``is_unpaired`` makes each selected seed its own partner.
    """
    can_start, can_end = rules.possible_ends(Sequences(starts, seeds.bounds))
    side_masks = [can_start & ~is_unpaired, can_end & ~is_unpaired, is_unpaired]
    distance = rules.min_words - rules.seed_words
    positions = (seeds.owners() << 32) + starts
    probes = _build_probes(
        seeds.values, positions, distance, distance + rules.max_step - 1
    )
    probe_mask = (np.column_stack(side_masks) & is_selected[:, None]).ravel()
    return _to_arrow_lists(
        seeds, *_merge_overlapping_probes(*(column[probe_mask] for column in probes))
    )


def build_source_probes(
    rules: PassageRules, seeds: Sequences, starts: np.ndarray
) -> list[pa.Array]:
    """Build :data:`PROBES_SCHEMA` columns for sources, widening partner ranges to allow for edits."""
    distance = rules.min_words - rules.seed_words
    slack = 1 + MAX_GAP_EDITS / rules.seed_words
    min_distance = int(distance / slack)
    max_distance = ceil(distance * slack) + rules.max_step
    row_indices = seeds.owners()
    return _to_arrow_lists(
        seeds,
        *_merge_overlapping_probes(
            *_build_probes(
                seeds.values, (row_indices << 32) + starts, min_distance, max_distance
            )
        ),
    )


def _to_arrow_lists(
    seeds: Sequences, keys: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> list[pa.Array]:
    order = np.argsort(starts)
    offsets = starts[order].searchsorted(seeds.bounds)
    columns = (
        (keys, np.int64),
        (seeds.positions()[starts], np.int32),
        (counts, np.int32),
    )
    list_arrays = (
        Sequences(column[order], offsets).to_arrow(dtype) for column, dtype in columns
    )
    return [seeds.to_arrow(np.int32), *list_arrays]


def _build_probes(
    seeds: np.ndarray, positions: np.ndarray, min_distance: int, max_distance: int
) -> Sequence[np.ndarray]:
    """Build three probes per seed: with following partners, preceding partners, and itself."""
    starts = positions.searchsorted(
        np.add.outer([min_distance, -max_distance, 0], positions)
    ).astype(np.int32)
    ends = positions.searchsorted(
        np.add.outer([max_distance, -min_distance, 0], positions), "right"
    ).astype(np.int32)
    keys = seeds.view(np.int64)[:, None] ^ np.arange(3)
    return keys.ravel(), starts.T.ravel(), ends.T.ravel()


def _merge_overlapping_probes(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Sequence[np.ndarray]:
    """Return the keys, slice starts and partner counts of the non-empty probes.

    Overlapping slices with the same key, which occur when a phrase is repeated, are merged.
    """
    order = np.flatnonzero(starts < ends)
    order = order[np.argsort(keys[order], kind="stable")]
    keys = keys[order]
    starts = starts[order]
    ends = ends[order]
    is_run_start = np.ones(len(order), bool)
    is_run_start[1:] = (keys[1:] != keys[:-1]) | (starts[1:] >= ends[:-1])
    return (
        keys[is_run_start],
        starts[is_run_start],
        ends[np.roll(is_run_start, -1)] - starts[is_run_start],
    )


def find_routes(spans_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """For each span, find the blocks where an earlier document shares a probe key and partner.

    Both inputs have ``node`` and the :data:`PROBES_SCHEMA` columns. Spans also have ``offset`` and
    ``size``, and sources have ``block``. Hot keys are salted over a grid of tiles to reduce skew.
    """
    span_probes_df = _explode_probes(spans_df, "node", "offset", "size")
    might_match_span = might_contain_key(span_probes_df.select("key"))
    source_probes_df = _explode_probes(sources_df, "node", "block").filter(
        might_match_span
    )
    probes_df = union_all([span_probes_df, source_probes_df])
    is_source = F.isnotnull("block")
    key_loads_df = checkpoint_step(
        probes_df.groupBy("key").agg(
            *(
                (F.sum(F.when(side, F.col("count")).otherwise(0)) / TILE_PAIRS).alias(
                    name
                )
                for name, side in (("down", ~is_source), ("across", is_source))
            )
        )
    )
    parallelism = probes_df.sparkSession.sparkContext.defaultParallelism
    num_tiles = max(
        ceil(key_loads_df.agg(F.expr("sum(down + across)")).first()[0] or 0),
        parallelism,
    )
    # Small enough to broadcast: at most one row per tile.
    hot_keys_df = F.broadcast(key_loads_df.filter("down > 1 or across > 1"))

    def explode_salts(
        load_column: str, is_partitioned: Column, partition_key: Column
    ) -> Column:
        num_salts = F.greatest(F.ceil(load_column), F.lit(1))
        all_salts = F.sequence(F.lit(0), num_salts - 1)
        return F.explode(
            F.when(is_partitioned, F.array(F.pmod(partition_key, num_salts))).otherwise(
                all_salts
            )
        )

    tiled_df = (
        probes_df.join(hot_keys_df, "key", "left")
        .withColumn(
            "row", explode_salts("down", ~is_source, F.xxhash64("node", "offset"))
        )
        .withColumn("column", explode_salts("across", is_source, F.col("block")))
        .withColumn("tile", F.pmod(F.xxhash64("key", "row", "column"), num_tiles))
        .select("tile", "key", "partners", "node", "offset", "size", "block")
    )
    schema = arrow_schema(_ROUTES)
    routes_df = tiled_df.groupBy("tile").applyInArrow(
        lambda tile: _match_probes(schema, tile), _ROUTES
    )
    merged_df = routes_df.groupBy("node", "offset", "size", "first").agg(
        F.bit_or("blocks").alias("bits")
    )
    set_bits = F.expr(
        f"filter(sequence(0, {_ROUTE_BITS - 1}), bit -> bit_get(bits, bit) = 1)"
    )
    exploded_df = merged_df.withColumn("bit", F.explode(set_bits))
    return checkpoint_step(
        exploded_df.selectExpr("node", "offset", "size", "first + bit as block")
    )


def _explode_probes(df: DataFrame, *columns: str) -> DataFrame:
    probes = F.inline(F.arrays_zip("keys", "firsts", "counts")).alias(
        "key", "first", "count"
    )
    partners = F.expr("array_distinct(slice(tags, first + 1, count)) as partners")
    return df.select(*columns, "tags", probes).select(
        *columns, "key", "count", partners
    )


def _match_probes(schema: pa.Schema, tile: pa.Table) -> pa.Table:
    span_probes = tile.filter(tile["block"].is_null())
    source_probes = tile.filter(tile["block"].is_valid())
    if not len(span_probes) or not len(source_probes):
        return schema.empty_table()
    span_hashes = _hash_probe_pairs(span_probes)
    source_hashes = _hash_probe_pairs(source_probes)
    source_hashes, source_rows = _filter_candidate_pairs(
        source_probes, source_hashes, span_hashes
    )
    span_hashes, span_rows = _filter_candidate_pairs(
        span_probes, span_hashes, source_hashes
    )
    blocks, nodes = (
        source_probes[name].to_numpy()[source_rows] for name in ("block", "node")
    )
    order = np.lexsort((nodes, blocks, source_hashes))
    earliest = order[find_run_starts(source_hashes[order], blocks[order])]
    match_starts = source_hashes[earliest].searchsorted(span_hashes)
    counts = source_hashes[earliest].searchsorted(span_hashes, "right") - match_starts
    span_rows = np.repeat(span_rows, counts)
    matches = earliest[np.repeat(match_starts, counts) + concat_ranges(counts)]
    has_earlier_source = span_probes["node"].to_numpy()[span_rows] > nodes[matches]
    block_groups, bit_offsets = np.divmod(
        blocks[matches[has_earlier_source]], _ROUTE_BITS
    )
    encoded = pc.dictionary_encode(
        block_groups * len(span_probes) + span_rows[has_earlier_source]
    )
    block_groups, span_rows = np.divmod(encoded.dictionary.to_numpy(), len(span_probes))
    bitmasks = np.zeros(len(span_rows), np.int64)
    np.bitwise_or.at(bitmasks, encoded.indices.to_numpy(), 1 << bit_offsets)
    matched_spans = span_probes.select(["node", "offset", "size"]).take(span_rows)
    return pa.table(
        [*matched_spans.columns, block_groups * _ROUTE_BITS, bitmasks], schema=schema
    )


def _hash_probe_pairs(probes: pa.Table) -> np.ndarray:
    """Return a hash for each (probe key, partner) pair."""
    partners = probes["partners"]
    keys = mix64(probes["key"].to_numpy().view(np.uint64))
    repeated_keys = keys.view(np.int64).repeat(
        pc.list_value_length(partners).to_numpy()
    )
    return repeated_keys ^ pc.list_flatten(partners).to_numpy()


def _filter_candidate_pairs(
    probes: pa.Table, pair_hashes: np.ndarray, other_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes found in ``other_hashes`` and their probe rows, allowing false positives."""
    bitmap = np.zeros(16 << len(other_hashes).bit_length(), bool)
    bitmap[other_hashes & (len(bitmap) - 1)] = True
    (indices,) = bitmap.take(pair_hashes & (len(bitmap) - 1)).nonzero()
    ends = pc.list_value_length(probes["partners"]).to_numpy().cumsum()
    return pair_hashes[indices], ends.searchsorted(indices, "right")
