"""Duplicate passage criteria and matching of seeds (word k-mers) across documents.

There is one seed per word, too many to shuffle as rows, so seeds are packed into binary buckets.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from focuslake.llm.chaining import MAX_GAP_EDITS
from focuslake.llm.steps import arrow_schema, attach, map_chunks, checkpoint_step
from focuslake.llm.words import HASH_BYTES, RollingHash, Sequences, hash_words, mix64

# Approximate bytes of input text per bucket. Each bucket's seeds are sorted in a single task.
BUCKET_BYTES = 1 << 22
_ROUNDING_TOLERANCE = 1e-6
_MARK_BITS = 64
_PACKED_SCHEMA = "bucket long, planes binary"
_MATCHES_SCHEMA = "node long, source_id long, start int, end int, source_start int"
_RUNS_SCHEMA = f"{_MATCHES_SCHEMA}, holders long"


@dataclass(frozen=True)
class PassageRules:
    """Criteria for a passage: ``min_words`` or more words also found in a document with a lower id.

    Text is split on ASCII whitespace, with A-Z lowercased. A passage's identity is
    ``1 - edits / words`` and must be at least ``min_identity``. Every n-gram of ``seed_words``
    words is a seed. Words outside the first and last seed only lower the identity and are excluded.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 4

    def __post_init__(self):
        if self.min_seeds < 2:
            raise ValueError(
                "the seeds are too long to find every passage of min_words"
            )

    @property
    def seed_rate(self) -> float:
        """Minimum fraction of intact seeds, given that an edit can break ``seed_words`` seeds."""
        return 1 - self.seed_words * (1 - self.min_identity)

    @property
    def min_seeds(self) -> int:
        """Minimum number of intact seeds in a passage, regardless of where the edits fall."""
        return (
            ceil(self.seed_rate * self.min_words - _ROUNDING_TOLERANCE)
            - self.seed_words
            + 1
        )

    @property
    def min_source_words(self) -> int:
        """Minimum source length in words, reached when every edit is an insertion."""
        return ceil(self.min_words * self.min_identity - _ROUNDING_TOLERANCE)

    @property
    def max_step(self) -> int:
        """Maximum distance in words between the starts of a passage's consecutive intact seeds."""
        return self.seed_words * MAX_GAP_EDITS + 1

    @property
    def _mark_words(self) -> int:
        """Word positions per bit, sized so a passage plus one step fits in a third of the mask."""
        return ceil(3 * (self.min_words - self.seed_words + self.max_step) / _MARK_BITS)

    def marks(self, starts: np.ndarray) -> np.ndarray:
        """Map each seed position to a bit in a circular mask. OR the masks to sketch a seed set."""
        return 1 << (starts // self._mark_words % _MARK_BITS).astype(np.uint64)

    def may_span(self, masks: np.ndarray) -> np.ndarray:
        """Check whether each mask of OR-ed ``marks`` could span a passage, with no false negatives.

        Consecutive seeds in a passage are at most ``max_step`` words apart.
        """

        def reduce_bit_window(
            op: np.ufunc, bitmasks: np.ndarray, width: int
        ) -> np.ndarray:
            """Reduce the circular window of ``width`` bits starting at each bit with ``op``."""
            if width == 1:
                return bitmasks
            half = reduce_bit_window(op, bitmasks, width - width // 2)
            return op(half, _rotate_right(half, width // 2))

        step_bits = ceil(self.max_step / self._mark_words)
        span_bits = (self.min_words - self.seed_words) // self._mark_words
        if not span_bits:
            return masks != 0
        has_next = _rotate_right(reduce_bit_window(np.bitwise_or, masks, step_bits), 1)
        return masks & reduce_bit_window(np.bitwise_and, has_next, span_bits) != 0

    def possible_ends(self, runs: Sequences) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of possible passage starts and ends, by seed density in each sorted run."""
        mirrored = Sequences(-runs.values[::-1], runs.bounds[-1] - runs.bounds[::-1])
        return self._closes(mirrored, self.min_words)[::-1], self._closes(
            runs, self.min_words
        )

    def stretches(self, starts: Sequences, min_length: int) -> Sequences:
        """Find runs of sorted seed positions that could hold a passage of at least ``min_length``.

        Each run is returned as indices into ``starts.values``.
        """
        breaks = np.flatnonzero(np.diff(starts.values) > self.max_step) + 1
        runs = Sequences(
            starts.values, np.sort(np.concatenate([starts.bounds, breaks]))
        )
        is_candidate = runs.select(self._closes(runs, min_length)).lengths() > 0
        return Sequences.ranges(
            runs.bounds[:-1][is_candidate], runs.bounds[1:][is_candidate]
        )

    def _closes(self, runs: Sequences, min_length: int) -> np.ndarray:
        """Flag the seeds that could end a passage of at least ``min_length`` words.

        A passage of n words has at least ``seed_rate * n - seed_words + 1`` intact seeds. The runs
        are concatenated, so each starts with a lower surplus than any preceding seed.
        """
        ranks = runs.positions()
        offsets = np.cumsum(np.where(ranks > 0, np.diff(runs.values, prepend=0), 1))
        surplus = ranks - self.seed_rate * offsets
        latest_start = (
            offsets.searchsorted(offsets - min_length + self.seed_words, "right") - 1
        )
        gains = surplus - np.minimum.accumulate(surplus)[latest_start]
        is_dense = (
            gains + self.seed_words * (1 - self.seed_rate) >= -_ROUNDING_TOLERANCE
        )
        return is_dense & (np.arange(len(ranks)) - latest_start <= ranks)


def _rotate_right(masks: np.ndarray, bits: int) -> np.ndarray:
    return masks >> bits | masks << (_MARK_BITS - bits)


def to_flat_indices(words: Sequences, positions: Sequences) -> Sequences:
    """Convert per-document word positions to indices into ``words.values``."""
    doc_offsets = np.repeat(words.bounds[:-1], positions.lengths())
    return Sequences(doc_offsets + positions.values, positions.bounds)


def seeds_at(words: Sequences, indices: Sequences, width: int) -> Sequences:
    """Return the ``words.ngrams(width)`` hashes starting at these indices into ``words.values``."""
    hashes = RollingHash(words.values).between(indices.values, indices.values + width)
    return Sequences(mix64(hashes), indices.bounds)


def first_occurrences(kmers: Sequences) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate k-mers per document, returning first-occurrence indices and the inverse index."""
    keys = mix64(kmers.values, kmers.owners())
    candidates = _find_duplicate_candidates(keys)
    _, first_idx, inverse = np.unique(
        keys[candidates], return_index=True, return_inverse=True
    )
    originals = candidates[first_idx[inverse]]
    is_first = np.ones(len(keys), bool)
    is_first[candidates] = originals == candidates
    inverse = np.cumsum(is_first) - 1
    inverse[candidates] = inverse[originals]
    return np.flatnonzero(is_first), inverse


def _find_duplicate_candidates(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes whose high bits occur more than once.

    Storing the index in the low bits allows a plain sort, which is much faster than ``argsort``.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sorted_keys = np.sort(
        hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    )
    ties = np.flatnonzero((sorted_keys[1:] ^ sorted_keys[:-1]) <= index_mask)
    is_tied = np.zeros(len(hashes), bool)
    is_tied[sorted_keys[ties] & index_mask] = is_tied[
        sorted_keys[ties + 1] & index_mask
    ] = True
    return np.flatnonzero(is_tied)


def find_shared_runs(texts_df: DataFrame, width: int) -> DataFrame:
    """Find runs of k-mers shared by multiple documents, each with its earliest occurrence.

    Only the first occurrence of a k-mer in each document counts. ``holders`` is the document
    frequency of the run's most common k-mer.
    """
    num_buckets = _num_buckets(texts_df, F.octet_length("text"))
    schema = arrow_schema(_RUNS_SCHEMA)

    def bucket_by_seed(nodes: pa.Array, texts: pa.Array) -> list[pa.Array]:
        kmers = hash_words(pc.ascii_lower(texts)).ngrams(width)
        first_idx, _ = first_occurrences(kmers)
        doc_ids = nodes.to_numpy()[kmers.owners()[first_idx]]
        starts = kmers.positions()[first_idx]
        return _pack(
            num_buckets, kmers.values[first_idx], doc_ids, starts.astype(np.int32)
        ).columns

    def match_seeds(table: pa.Table) -> pa.Table:
        return pa.table(_pack(num_buckets, *_match_earliest_occurrences(table)))

    def merge_runs(table: pa.Table) -> pa.Table:
        columns = _unpack(table, np.int64, np.int32, np.int64, np.int32, np.int64)
        return pa.table(_merge_seed_runs(width, *columns), schema=schema)

    seeds_df = map_chunks(texts_df, bucket_by_seed, _PACKED_SCHEMA)
    shared_df = seeds_df.groupBy("bucket").applyInArrow(match_seeds, _PACKED_SCHEMA)
    return checkpoint_step(
        shared_df.groupBy("bucket").applyInArrow(merge_runs, _RUNS_SCHEMA)
    )


def is_long_seed_start(rules: PassageRules, shared: Sequences) -> np.ndarray:
    """Flag the shared seeds that start a run of consecutive seeds spanning ``min_words`` words."""
    span = rules.min_words - rules.seed_words
    position_keys = (shared.owners() << 32) + shared.values
    is_start = np.zeros(len(position_keys), bool)
    is_start[:-span] = position_keys[span:] - position_keys[:-span] == span
    return is_start


def find_verbatim_matches(
    rules: PassageRules, docs_df: DataFrame, nodes_df: DataFrame
) -> DataFrame:
    """Find runs of passage-length k-mers seen in an earlier document, with their earliest source.

    ``docs_df`` holds each ``node`` with its ``words``, ``shared`` seed positions and ``long_seeds``
    count. Only nodes in ``nodes_df`` are included. A k-mer repeated within a document is shuffled
    to its hash bucket once; the repeats go to the document's bucket and inherit its source.
    """
    num_buckets = _num_buckets(docs_df, F.col("long_seeds") * HASH_BYTES)
    width = rules.min_words
    ddl = f"{_PACKED_SCHEMA}, repeats boolean"
    schema = arrow_schema(_MATCHES_SCHEMA)

    def pack_with_flag(is_repeat: bool, *columns: np.ndarray) -> pa.RecordBatch:
        batch = _pack(num_buckets, *columns)
        return batch.append_column("repeats", pa.repeat(is_repeat, len(batch)))

    def split_repeats(table: pa.Table) -> tuple[pa.Table, pa.Table]:
        return table.filter(pc.invert(table["repeats"])), table.filter(table["repeats"])

    def bucket_by_seed(
        nodes: pa.Array, shared: pa.Array, packed: pa.Array
    ) -> list[pa.Array]:
        words = Sequences.from_binary(packed)
        positions = Sequences.from_binary(shared, np.int32)
        positions = positions.select(is_long_seed_start(rules, positions))
        seeds = seeds_at(words, to_flat_indices(words, positions), width)
        starts = positions.values
        first_idx, inverse = first_occurrences(seeds)
        doc_ids = nodes.to_numpy()[seeds.owners()]
        first_starts = starts[first_idx][inverse]
        unique = pack_with_flag(
            False, seeds.values[first_idx], doc_ids[first_idx], starts[first_idx]
        )
        repeats = pack_with_flag(
            True, *(x[first_starts < starts] for x in (doc_ids, starts, first_starts))
        )
        return pa.concat_batches([unique, repeats]).columns

    def match_seeds(table: pa.Table) -> pa.Table:
        unique, repeats = split_repeats(table)
        nodes, starts, sources, shifts, _ = _match_earliest_occurrences(unique)
        duplicates = (
            column[sources < nodes] for column in (nodes, starts, sources, shifts)
        )
        return pa.concat_tables([pa.table(pack_with_flag(False, *duplicates)), repeats])

    def merge_runs(table: pa.Table) -> pa.Table:
        return pa.table(
            _merge_seed_runs(width, *_expand_repeated_seeds(*split_repeats(table))),
            schema=schema,
        )

    words_df = attach(docs_df.select("node", "shared", "words"), nodes_df, "node")
    matched_df = (
        map_chunks(words_df, bucket_by_seed, ddl)
        .groupBy("bucket")
        .applyInArrow(match_seeds, ddl)
    )
    return checkpoint_step(
        matched_df.groupBy("bucket").applyInArrow(merge_runs, _MATCHES_SCHEMA)
    )


def _num_buckets(df: DataFrame, row_bytes: Column) -> int:
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return max(
        ceil(total_bytes / BUCKET_BYTES),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def _match_earliest_occurrences(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Return (node, start, source, shift, document frequency) for seeds in multiple documents."""
    seeds, nodes, starts = _unpack(table, np.uint64, np.int64, np.int32)
    candidates = _find_duplicate_candidates(seeds)
    order = candidates[np.argsort(seeds[candidates])]
    counts = np.diff(find_run_starts(seeds[order]), append=len(order))
    order, counts = order[np.repeat(counts > 1, counts)], counts[counts > 1]
    nodes, starts = nodes[order], starts[order]
    sources = np.repeat(np.minimum.reduceat(nodes, np.cumsum(counts) - counts), counts)
    source_starts, doc_freqs = (
        np.repeat(x, counts) for x in (starts[nodes == sources], counts)
    )
    return nodes, starts, sources, source_starts - starts, doc_freqs


def _expand_repeated_seeds(matches: pa.Table, repeats: pa.Table) -> list[np.ndarray]:
    """Return (node, start, source, shift) for matched seeds and their within-document repeats."""
    nodes, starts, sources, shifts = _unpack(
        matches, np.int64, np.int32, np.int64, np.int32
    )
    repeat_nodes, repeat_starts, first_starts = _unpack(
        repeats, np.int64, np.int32, np.int32
    )
    keys = _encode_positions(
        np.concatenate([nodes, repeat_nodes]), np.concatenate([starts, first_starts])
    )
    idx = pc.index_in(keys[len(nodes) :], pa.array(keys[: len(nodes)]))
    repeat_starts = repeat_starts[np.asarray(idx.is_valid())]
    idx = idx.drop_null().to_numpy()
    expanded = (
        nodes[idx],
        repeat_starts,
        sources[idx],
        starts[idx] + shifts[idx] - repeat_starts,
    )
    return [
        np.concatenate(pair) for pair in zip((nodes, starts, sources, shifts), expanded)
    ]


def _encode_positions(nodes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Encode each (node, start) pair as an int64 key that preserves order within a document."""
    return (
        pc.dictionary_encode(nodes).indices.to_numpy().astype(np.int64) << 32
    ) + starts


def _merge_seed_runs(width: int, *columns: np.ndarray) -> list[np.ndarray]:
    """Merge consecutive seeds on the same diagonal into a match, taking each extra column's max."""
    order = np.argsort(_encode_positions(*columns[:2]))
    nodes, starts, sources, shifts, *extra_columns = (
        column[order] for column in columns
    )
    run_idx = find_run_starts(nodes, sources, shifts, starts - np.arange(len(starts)))
    ends = starts[run_idx] + np.diff(run_idx, append=len(starts)) + width - 1
    runs = [
        nodes[run_idx],
        sources[run_idx],
        starts[run_idx],
        ends,
        starts[run_idx] + shifts[run_idx],
    ]
    return runs + [np.maximum.reduceat(column, run_idx) for column in extra_columns]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index where any column differs from the previous row."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_start)


def _pack(num_buckets: int, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack one row per hash bucket of the first column, using byte planes to aid compression."""
    keys = (mix64(columns[0].view(np.uint64)) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(keys, kind="stable")
    planes = np.vstack(
        [x[order].view(np.uint8).reshape(-1, x.itemsize).T.copy() for x in columns]
    )
    bucket_starts = find_run_starts(keys[order])
    # ``copy`` moves whole rows at once; without it, ``tobytes`` would read the slice byte by byte.
    slices = pairwise([*bucket_starts.tolist(), len(keys)])
    payloads = [planes[:, start:end].copy().tobytes() for start, end in slices]
    bucket_ids = keys[order[bucket_starts]].astype(np.int64)
    return pa.record_batch(
        {"bucket": bucket_ids, "planes": pa.array(payloads, pa.binary())}
    )


def _unpack(table: pa.Table, *dtypes: type) -> list[np.ndarray]:
    ends = np.cumsum([np.dtype(dtype).itemsize for dtype in dtypes])
    buffers = (
        np.frombuffer(payload.as_buffer(), np.uint8) for payload in table["planes"]
    )
    matrices = [buf.reshape(ends[-1], -1) for buf in buffers] or [
        np.empty((ends[-1], 0), np.uint8)
    ]
    planes = np.split(np.hstack(matrices), ends[:-1])
    return [part.T.copy().view(dtype).ravel() for part, dtype in zip(planes, dtypes)]
