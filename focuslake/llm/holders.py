"""Find duplicate passages whose source is not the earliest document containing their seeds.

Distinct source spans of shared seeds are hash-partitioned into blocks. A query span, one with seeds
not yet fully covered by a passage, is routed to every block where an earlier document could match
it. There it is aligned with each candidate source in turn until all of its seeds are covered.
A frequent seed therefore increases the number of tasks rather than their size.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import compress, count, pairwise
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from focuslake.llm.chaining import (
    MAX_END_EDITS,
    MAX_GAP_EDITS,
    Match,
    Passage,
    align_chain,
    build_chains,
    drop_redundant_matches,
)
from focuslake.llm.routes import (
    PROBES_SCHEMA,
    find_routes,
    build_source_probes,
    build_span_probes,
)
from focuslake.llm.seeds import PassageRules, find_run_starts, to_flat_indices, seeds_at
from focuslake.llm.steps import arrow_schema, attach, map_chunks, checkpoint_step
from focuslake.llm.words import HASH_BYTES, Sequences
from focuslake.operators.relational import build_key_predicate, union_all

PASSAGES_SCHEMA = (
    "node long, source_id long, start int, end int, source_start int, source_end int, "
    "identity double"
)
_UNRESOLVED_SCHEMA = f"node long, offset int, words binary, uncut array<boolean>, seeds array<long>, {PROBES_SCHEMA}"
# Approximate number of source words per task. Each task gets about as many query words.
BLOCK_WORDS = 1 << 20
# Candidates are prefiltered in matrices of about SCREEN_CELLS cells. With FEW_HOLDERS candidates
# or fewer, building a matrix is not worth the overhead.
SCREEN_CELLS, FEW_HOLDERS = 1 << 18, 4
_END = itemgetter(1)


def find_remaining_passages(
    rules: PassageRules, docs: DataFrame, known_passages: DataFrame
) -> DataFrame:
    """Find passages covering the seeds that ``known_passages`` leaves uncovered.

    ``docs`` has one row per ``node``, with its ``words``, the positions of its ``shared`` seeds and,
    in ``holders``, the bit length of each seed's document frequency (0 if no earlier document has it).
    """
    bounds = F.flatten(F.collect_list(F.array("start", "end")))
    covered_ranges = known_passages.groupBy("node").agg(bounds.alias("cut"))
    docs_with_ranges = attach(docs, covered_ranges, "node", "left").select(
        "node", "shared", "holders", "words", F.coalesce("cut", F.array())
    )
    unresolved = checkpoint_step(
        map_chunks(
            docs_with_ranges, partial(_find_unresolved_spans, rules), _UNRESOLVED_SCHEMA
        )
    )
    if unresolved.isEmpty():
        return known_passages.limit(0)
    sources = _build_source_spans(rules, docs, unresolved)
    routes = _routes(rules, unresolved, sources)
    block_loads = routes.groupBy("block").agg(
        F.ceil(F.sum("size") / BLOCK_WORDS).alias("parts")
    )
    salt_counts = checkpoint_step(block_loads)
    query_spans = unresolved.select("node", "offset", "words", "uncut")
    queries = routes.join(salt_counts, "block").join(query_spans, ["node", "offset"])
    queries = queries.withColumn("part", F.pmod(F.xxhash64("offset", "node"), "parts"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    replicated_sources = attach(
        sources.drop("starts"), salt_counts, "block"
    ).withColumn("part", all_salts)
    schema = arrow_schema(PASSAGES_SCHEMA)

    def search_tile(tile: pa.Table) -> pa.Table:
        block = _SourceBlock(rules, tile.filter(tile["uncut"].is_null()))
        rows = list(block.passages(tile.filter(tile["uncut"].is_valid())))
        return (
            pa.table(list(zip(*rows)), schema=schema) if rows else schema.empty_table()
        )

    tiles = union_all([queries, replicated_sources]).groupBy("block", "part")
    return checkpoint_step(
        _keep_longest_passages(tiles.applyInArrow(search_tile, PASSAGES_SCHEMA))
    )


def _any_between(flags: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Return whether any flag is set in each half-open range ``[low, high)``."""
    prefix_sums = np.concatenate([[0], np.cumsum(flags)])
    return prefix_sums[highs] > prefix_sums[lows]


def _to_doc_positions(
    nodes: pa.Array, words: Sequences, flat_indices: np.ndarray
) -> tuple:
    """Convert indices into ``words.values`` to nodes and positions within their documents."""
    doc_indices = words.bounds.searchsorted(flat_indices, "right") - 1
    return nodes.take(doc_indices), (flat_indices - words.bounds[doc_indices]).astype(
        np.int32
    )


def _find_unresolved_spans(
    rules: PassageRules, nodes, shared, holders, packed, cuts
) -> tuple:
    """Return spans with uncovered seeds and their probes, one of which any new source must contain.

    A source must contain an uncovered seed, and also a seed outside any window shorter than a
    passage. Probing with the rarer of these two sets means a common line alone rarely gets a hit.
    """
    width = rules.seed_words
    words = Sequences.from_binary(packed)
    uncovered = np.ones(len(words.values), bool)
    bounds = Sequences(
        cuts.flatten().to_numpy(), cuts.offsets.to_numpy() - cuts.offsets[0].as_py()
    )
    for start, end in to_flat_indices(words, bounds).values.reshape(-1, 2).tolist():
        uncovered[start:end] = False
    log_frequencies = Sequences.from_binary(holders, np.int8).values
    seed_indices = to_flat_indices(
        words, Sequences.from_binary(shared, np.int32)
    ).select(log_frequencies > 0)
    first_seeds, last_seeds = rules.stretches(seed_indices, rules.min_words).ends()
    lows = seed_indices.values[first_seeds]
    highs = seed_indices.values[last_seeds] + width
    seed_uncovered = _any_between(
        uncovered, seed_indices.values, seed_indices.values + width
    )
    is_unresolved = _any_between(seed_uncovered, first_seeds, last_seeds + 1)
    seed_ranges = Sequences.ranges(
        first_seeds[is_unresolved], last_seeds[is_unresolved] + 1
    )
    word_ranges = Sequences.ranges(lows[is_unresolved], highs[is_unresolved])
    span_ids = seed_ranges.owners()

    starts = seed_ranges.of(seed_indices.values)
    seed_uncovered = seed_uncovered[seed_ranges.values]
    frequencies = 1 << log_frequencies[log_frequencies > 0][seed_ranges.values].astype(
        np.int64
    )
    outside_window = _outside_most_common_window(
        starts, frequencies, rules.min_words - width
    )
    use_uncovered = (
        np.add.reduceat(
            frequencies * seed_uncovered - frequencies * outside_window,
            starts.bounds[:-1],
        )
        <= 0
    )
    is_probe = np.where(use_uncovered[span_ids], seed_uncovered, outside_window)

    span_words = word_ranges.of(words.values)
    span_uncovered = word_ranges.of(uncovered)
    kmers = span_words.ngrams(width)
    positions = starts.values - lows[is_unresolved][span_ids]
    seeds = Sequences(kmers.values[kmers.bounds[span_ids] + positions], starts.bounds)
    allow_unpaired = use_uncovered & _has_short_gap(
        word_ranges.select(~span_uncovered.values), 2 * rules.min_words
    )
    probes = build_span_probes(
        rules, seeds, positions, is_probe, allow_unpaired[span_ids]
    )
    span_columns = (
        span_words.to_binary(),
        span_uncovered.to_arrow(bool),
        seeds.to_arrow(),
    )
    return *_to_doc_positions(nodes, words, lows[is_unresolved]), *span_columns, *probes


def _outside_most_common_window(
    starts: Sequences, frequencies: np.ndarray, length: int
) -> np.ndarray:
    """Flag seeds outside their span's first window with the highest total document frequency."""
    span_ids = starts.owners()
    first_seeds = starts.bounds[:-1]
    sort_keys = (span_ids << 32) + starts.values
    prefix_sums = np.concatenate([[0], np.cumsum(frequencies)])
    window_ends = sort_keys.searchsorted(sort_keys + length)
    window_totals = prefix_sums[window_ends] - prefix_sums[:-1]
    max_windows = np.flatnonzero(
        window_totals == np.maximum.reduceat(window_totals, first_seeds)[span_ids]
    )
    best_starts = max_windows[max_windows.searchsorted(first_seeds)][span_ids]
    indices = np.arange(len(span_ids))
    return (indices < best_starts) | (indices >= window_ends[best_starts])


def _has_short_gap(covered: Sequences, length: int) -> np.ndarray:
    """Flag spans with a gap in coverage so short that its uncovered seeds may all be unpaired."""
    gaps = np.diff(covered.values, prepend=0)
    return (
        covered.select(
            (gaps > 1) & (gaps < length) & (covered.positions() > 0)
        ).lengths()
        > 0
    )


def _build_source_spans(
    rules: PassageRules, docs: DataFrame, unresolved: DataFrame
) -> DataFrame:
    """Build source spans from the seeds of ``unresolved`` and assign each to a ``block``.

    Identical spans are deduplicated, keeping the earliest.
    """
    is_query_seed = build_key_predicate(
        unresolved.select(F.explode("seeds").alias("seed"))
    )

    def extract_spans(nodes: pa.Array, packed: pa.Array, shared: pa.Array) -> tuple:
        words = Sequences.from_binary(packed)
        seed_indices = to_flat_indices(words, Sequences.from_binary(shared, np.int32))
        seed_indices = seed_indices.select(
            is_query_seed(seeds_at(words, seed_indices, rules.seed_words).values)
        )
        starts = rules.stretches(seed_indices, rules.min_source_words).of(
            seed_indices.values
        )
        first_starts, last_starts = starts.ends()
        span_words = Sequences.ranges(first_starts, last_starts + rules.seed_words).of(
            words.values
        )
        relative_starts = Sequences(
            starts.values - first_starts[starts.owners()], starts.bounds
        )
        return (
            *_to_doc_positions(nodes, words, first_starts),
            span_words.to_binary(),
            relative_starts.to_binary(np.int32),
        )

    source_docs = docs.select("node", "words", "shared")
    sources = checkpoint_step(
        map_chunks(
            source_docs,
            extract_spans,
            "node long, offset int, words binary, starts binary",
        )
        .groupBy("words")
        .agg(F.min(F.struct("node", "offset", "starts")).alias("first"))
        .select("first.*", "words")
    )
    num_blocks = ceil(
        sources.agg(F.sum(F.length("words") / HASH_BYTES)).first()[0] / BLOCK_WORDS
    )
    return sources.withColumn("block", F.pmod(F.xxhash64("node", "offset"), num_blocks))


def _routes(
    rules: PassageRules, unresolved: DataFrame, sources: DataFrame
) -> DataFrame:
    """Map each query span to the blocks where an earlier document could match it."""

    def build_probes(
        blocks: pa.Array, nodes: pa.Array, packed: pa.Array, packed_starts: pa.Array
    ) -> tuple:
        words = Sequences.from_binary(packed)
        starts = Sequences.from_binary(packed_starts, np.int32)
        seeds = seeds_at(words, to_flat_indices(words, starts), rules.seed_words)
        return blocks, nodes, *build_source_probes(rules, seeds, starts.values)

    source_spans = sources.select("block", "node", "words", "starts")
    source_probes = map_chunks(
        source_spans, build_probes, f"block long, node long, {PROBES_SCHEMA}"
    )
    return find_routes(unresolved.withColumn("size", F.size("uncut")), source_probes)


class _Text(NamedTuple):
    offset: int
    words: np.ndarray
    kmers: np.ndarray

    def parts_like(self, other: "_Text", min_words: int) -> Iterator["_Text"]:
        """Yield segments bounded by shared seeds, split where unmatched words exceed the edit limit."""
        width = len(self.words) - len(self.kmers) + 1
        (starts,) = _fast_isin(self.kmers, other.kmers).nonzero()
        if not len(starts) or starts[-1] + width - starts[0] < min_words:
            return
        unmatched_counts = (~_fast_isin(self.words, other.words)).cumsum()[starts]
        (breaks,) = (
            unmatched_counts[1:] - unmatched_counts[:-1] > MAX_GAP_EDITS
        ).nonzero()
        for prev_last, last in pairwise([-1, *breaks.tolist(), len(starts) - 1]):
            low = starts[prev_last + 1]
            high = starts[last] + width
            if high - low >= min_words:
                kmers = self.kmers[low : high - width + 1]
                yield _Text(self.offset + low, self.words[low:high], kmers)


def _fast_isin(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    """Test membership like ``np.isin``, avoiding its overhead on short arrays."""
    test_values = np.sort(test_values)
    return test_values.take(test_values.searchsorted(values), mode="clip") == values


def _membership_matrix(
    sequences: Sequences, holders: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return a matrix where ``[i, j]`` is true if ``sequences[holders[i]]`` contains ``values[j]``."""
    selected = Sequences.ranges(
        sequences.bounds[holders], sequences.bounds[holders + 1]
    ).of(sequences.values)
    encoded = pc.dictionary_encode(values)
    matrix = np.zeros((len(holders), len(encoded.dictionary) + 1), bool)
    codes = pc.index_in(selected.values, encoded.dictionary).fill_null(-1)
    matrix[selected.owners(), codes.to_numpy()] = True
    return matrix.take(encoded.indices.to_numpy(), axis=1)


class _SourceBlock:
    """Source spans in document order, with an inverted index of their seeds."""

    def __init__(self, rules: PassageRules, sources: pa.Table):
        sources = sources.sort_by([("node", "ascending"), ("offset", "ascending")])
        self._rules = rules
        self._words = Sequences.from_binary(sources["words"].combine_chunks())
        self._nodes = sources["node"].to_numpy()
        self._offsets = sources["offset"].to_numpy()
        self._kmers = kmers = self._words.ngrams(rules.seed_words)
        encoded = pc.dictionary_encode(kmers.values)
        index = np.sort(
            encoded.indices.to_numpy().astype(np.int64) << 32 | kmers.owners()
        )
        # Each entry packs a seed id into the high 32 bits and a source index into the low 32 bits.
        self._seeds = encoded.dictionary
        self._index = index[find_run_starts(index)]

    def passages(self, queries: pa.Table) -> Iterator[tuple]:
        words = Sequences.from_binary(queries["words"].combine_chunks())
        kmers = words.ngrams(self._rules.seed_words)
        uncovered = pc.list_flatten(queries["uncut"])
        nodes = queries["node"].to_numpy()
        offsets = queries["offset"]
        uncovered = np.array(uncovered)
        starts = words.bounds[kmers.owners()] + kmers.positions()
        seed_uncovered = _any_between(
            uncovered, starts, starts + self._rules.seed_words
        )
        for i, candidates in self._candidates(nodes, kmers, seed_uncovered):
            text = _Text(0, words[i], kmers[i])
            span_uncovered = Sequences(uncovered, words.bounds)[i]
            yield from self._cut(
                text, nodes[i], offsets[i].as_py(), span_uncovered, candidates
            )

    def _cut(
        self, text: _Text, node, offset, uncut, holders: np.ndarray
    ) -> Iterator[tuple]:
        rules = self._rules
        for source_index in self._screened(text, uncut, holders):
            source_span = _Text(
                self._offsets[source_index],
                self._words[source_index],
                self._kmers[source_index],
            )
            for query in text.parts_like(source_span, rules.min_words):
                uncovered = uncut[query.offset : query.offset + len(query.words)]
                if not uncovered.any():
                    continue
                for source in source_span.parts_like(query, rules.min_source_words):
                    offsets = np.repeat([offset + query.offset, source.offset], 2)
                    for *bounds, identity in _align_candidate_chains(
                        rules, query, source, uncovered
                    ):
                        if uncovered[bounds[0] : bounds[1]].any():
                            uncovered[bounds[0] : bounds[1]] = False
                            yield node, self._nodes[source_index], *(
                                offsets + bounds
                            ).tolist(), identity
                        if not uncovered.any():
                            break
            if not uncut.any():
                return

    def _candidates(
        self, nodes: np.ndarray, kmers: Sequences, seed_uncovered: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the candidate sources for each query span.

        A candidate comes from an earlier document, contains an uncovered seed, and shares seeds
        that could span a passage.
        """
        num_sources = len(self._nodes)
        query_ids, seed_ids, position_masks, is_uncovered = self._known_seeds(
            kmers, seed_uncovered
        )
        lows = self._index.searchsorted(seed_ids << 32)
        highs = self._index.searchsorted(
            seed_ids << 32 | self._nodes.searchsorted(nodes)[query_ids]
        )
        query_costs = np.bincount(query_ids, highs - lows, len(nodes)) + num_sources
        order = np.argsort(query_ids, kind="stable")
        batch_starts = find_run_starts(
            (query_costs.cumsum() // SCREEN_CELLS)[query_ids[order]]
        )
        for batch in np.split(order, batch_starts)[1:]:
            postings = Sequences.ranges(lows[batch], highs[batch])
            first_query = query_ids[batch[0]]
            counts = postings.lengths()
            rows = (query_ids[batch] - first_query) * num_sources
            cells = rows.repeat(counts) + self._index[postings.values].astype(np.int32)
            pair_masks = np.zeros(rows[-1] + num_sources, np.uint64)
            np.bitwise_or.at(pair_masks, cells, position_masks[batch].repeat(counts))
            has_uncovered = np.zeros(len(pair_masks), bool)
            has_uncovered[cells[is_uncovered[batch].repeat(counts)]] = True
            (cells,) = has_uncovered.nonzero()
            rows, candidates = np.divmod(
                cells[self._rules.may_span(pair_masks[cells])], num_sources
            )
            run_starts = find_run_starts(rows)
            yield from zip(
                (first_query + rows[run_starts]).tolist(),
                np.split(candidates, run_starts)[1:],
            )

    def _known_seeds(
        self, kmers: Sequences, seed_uncovered: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each distinct (query, indexed seed) pair with its position mask and uncovered flag."""
        codes = (
            pc.index_in(kmers.values, self._seeds)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        (indices,) = (codes >= 0).nonzero()
        seed_ids, indices = np.divmod(np.sort(codes[indices] << 32 | indices), 1 << 32)
        query_ids = kmers.owners()[indices]
        position_masks = self._rules.marks(indices - kmers.bounds[query_ids])
        run_starts = find_run_starts(seed_ids, query_ids)
        merged = (
            np.bitwise_or.reduceat(column, run_starts)
            for column in (position_masks, seed_uncovered[indices])
        )
        return query_ids[run_starts], seed_ids[run_starts], *merged

    def _screened(
        self, text: _Text, uncut: np.ndarray, holders: np.ndarray
    ) -> Iterator[int]:
        """Yield candidates whose seeds could span a passage over an uncovered word in one segment.

        Two common lines close together make every text containing them a candidate, so the
        ``parts_like`` segmentation is vectorized over batches of candidates.
        """
        if len(holders) <= FEW_HOLDERS:
            yield from holders
            return
        rules = self._rules
        batch_size = ceil(SCREEN_CELLS / len(text.words))
        for batch in np.split(holders, range(batch_size, len(holders), batch_size)):
            rows, starts = _membership_matrix(self._kmers, batch, text.kmers).nonzero()
            unmatched_counts = (
                ~_membership_matrix(self._words, batch, text.words)
            ).cumsum(axis=1)[rows, starts]
            breaks = (
                np.flatnonzero(
                    (np.diff(rows) > 0) | (np.diff(unmatched_counts) > MAX_GAP_EDITS)
                )
                + 1
            )
            segments = Sequences(starts, np.concatenate([[0], breaks, [len(starts)]]))
            first_seeds, last_seeds = rules.stretches(segments, rules.min_words).ends()
            has_uncovered = _any_between(
                uncut, starts[first_seeds], starts[last_seeds] + rules.seed_words
            )
            yield from batch[np.unique(rows[first_seeds[has_uncovered]])]


class _DiagonalIndex:
    """Maximal matches indexed by diagonal, since repeated phrases put many matches on each one."""

    def __init__(self, matches: list[Match]):
        self._spans = {}
        for start, end, source_start in matches:
            shift = source_start - start
            self._spans.setdefault(shift, []).append((start, end, shift))
        self._shifts = list(self._spans)

    def beside(
        self, shift: int, max_edits: int, low: int, high: int
    ) -> list[tuple[int, int, int]]:
        """Return (start, end, shift) of matches within ``max_edits`` diagonals overlapping [low, high)."""
        shifts, matches = self._shifts, []
        first = bisect_left(shifts, shift - max_edits)
        last = bisect_right(shifts, shift + max_edits)
        for spans in map(self._spans.get, shifts[first:last]):
            begin = bisect_right(spans, low, key=_END)
            matches += spans[begin : bisect_left(spans, (high,), begin)]
        return matches


def _align_candidate_chains(
    rules: PassageRules, query: _Text, source: _Text, uncut: np.ndarray
) -> Iterator[Passage]:
    """Align the chains that could reach the minimum length and an uncovered word, yielding passages."""
    query_words = tuple(query.words.tolist())
    source_words = tuple(source.words.tolist())
    width = rules.seed_words
    matches = _find_exact_matches(query, source, width)
    find_nearby = _DiagonalIndex(matches).beside

    def is_candidate(chain: list[Match]) -> bool:
        """Check the chain's maximum extent; an end only extends to a match on a nearby diagonal."""
        low = len(query_words)
        high = 0
        min_words = rules.min_words
        for query_start, query_end, source_start in chain:
            window = query_start - min_words, query_end + min_words
            for start, end, _ in find_nearby(
                source_start - query_start, MAX_END_EDITS, *window
            ):
                low = start if start < low else low
                high = end if end > high else high
            if high - low >= min_words and uncut[low:high].any():
                return True
        return False

    def extend_with_overlaps(chain: list[Match]) -> list[Match]:
        """Trim and add matches overlapping the chain's ends, as occurs around insertions or deletions."""
        first = chain[0]
        last = chain[-1]
        before = []
        after = []
        latest_start = first.start - width
        earliest_end = last.end + width
        max_edits = MAX_GAP_EDITS
        for start, end, shift in find_nearby(
            first.shift, max_edits, first.start - max_edits, first.start
        ):
            if start <= latest_start:
                trim_at = min(first.start, first.source_start - shift)
                if start + width <= trim_at < end:
                    before.append(Match(start, trim_at, start + shift))
        for start, end, shift in find_nearby(
            last.shift, max_edits, last.end, last.end + max_edits
        ):
            if end >= earliest_end:
                trim_at = max(last.end, last.source_end - shift)
                if start < trim_at <= end - width:
                    after.append(Match(trim_at, end, trim_at + shift))
        if not before and not after:
            return chain
        return (
            sorted(before)[:1] + chain + sorted(after, key=lambda match: -match.end)[:1]
        )

    for chain in build_chains(drop_redundant_matches(matches, rules.min_words)):
        diagonal_jumps = (
            abs(prev.shift - curr.shift) > MAX_GAP_EDITS
            for prev, curr in pairwise(chain)
        )
        for low, high in pairwise([0, *compress(count(1), diagonal_jumps), len(chain)]):
            subchain = chain[low:high]
            extended = extend_with_overlaps(subchain)
            for candidate in filter(
                is_candidate,
                [subchain] if extended == subchain else [extended, subchain],
            ):
                yield from align_chain(
                    query_words,
                    source_words,
                    candidate,
                    rules.min_words,
                    rules.min_identity,
                )


def _find_exact_matches(query: _Text, source: _Text, width: int) -> list[Match]:
    """Return all maximal exact matches of at least ``width`` words, ordered by diagonal.

    Only each match's first and last seeds are enumerated, so the cost stays linear on a repeated phrase.
    """

    def dictionary_encode(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        codes = pc.dictionary_encode(np.concatenate([left, right])).indices.to_numpy()
        return codes[: len(left)].astype(np.int64), codes[len(left) :].astype(np.int64)

    query_kmers, source_kmers = dictionary_encode(query.kmers, source.kmers)
    query_words, source_words = dictionary_encode(query.words, source.words)
    # Pad each text with sentinels that differ from every word and from the other text's sentinels.
    query_words, source_words = np.concatenate(
        [[0], query_words + 2, [0]]
    ), np.concatenate([[1], source_words + 2, [1]])
    bounds = np.sort(source_kmers).searchsorted(np.arange(query_kmers.max() + 2))
    lows = bounds[query_kmers]
    highs = bounds[query_kmers + 1]

    def find_boundary_seeds(neighbour_offset: int) -> tuple[np.ndarray, np.ndarray]:
        query_keys = (
            query_kmers << 32
            | query_words[neighbour_offset : neighbour_offset + len(query_kmers)]
        )
        source_keys = (
            source_kmers << 32
            | source_words[neighbour_offset : neighbour_offset + len(source_kmers)]
        )
        order = source_keys.argsort()
        left, right = (
            source_keys.searchsorted(query_keys, side, order)
            for side in ("left", "right")
        )
        mismatches = Sequences.ranges(np.append(lows, right), np.append(left, highs))
        starts = mismatches.owners() % len(query_kmers)
        return np.divmod(
            np.sort((order[mismatches.values] - starts) * len(query_kmers) + starts),
            len(query_kmers),
        )

    (shifts, starts), (_, last_starts) = find_boundary_seeds(0), find_boundary_seeds(
        width + 1
    )
    return list(
        map(
            Match,
            starts.tolist(),
            (last_starts + width).tolist(),
            (starts + shifts).tolist(),
        )
    )


def _keep_longest_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another, keeping the longest and breaking ties by earliest source.

    These arise because several blocks can match the same words.
    """
    order = ["start", F.desc("end"), "source_id", "source_start", "source_end"]
    preceding_rows = (
        Window.partitionBy("node")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_max_end = F.coalesce(F.max("end").over(preceding_rows), F.lit(0))
    return (
        passages.withColumn("reached", prev_max_end)
        .filter("end > reached")
        .drop("reached")
    )
