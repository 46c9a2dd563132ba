"""Collinear chaining and alignment of exact matches between a document and a source."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from math import inf
from typing import NamedTuple

# Gap penalty per word skipped in either text; each matched word scores 1.
GAP_COST = 0.05
# Maximum edits within a gap (more splits the passage) and when extending either end.
MAX_GAP_EDITS, MAX_END_EDITS = 10, 4


class Match(NamedTuple):
    start: int
    end: int
    source_start: int

    @property
    def shift(self) -> int:
        return self.source_start - self.start

    @property
    def source_end(self) -> int:
        return self.end + self.source_start - self.start


class Passage(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    identity: float


class _MaxFenwickTree:
    """Fenwick tree for prefix-maximum queries, with an exclusive upper bound."""

    def __init__(self, size: int):
        self._best = [(-inf, None)] * (size + 1)

    def offer(self, index: int, entry: tuple) -> None:
        index += 1
        while index < len(self._best) and self._best[index] < entry:
            self._best[index] = entry
            index += index & -index

    def before(self, index: int) -> tuple:
        best = self._best[0]
        while index:
            if best < self._best[index]:
                best = self._best[index]
            index -= index & -index
        return best


def _merge_adjacent_matches(matches: Iterable[Match]) -> list[Match]:
    """Merge overlapping or adjacent matches on the same diagonal and return them sorted."""
    merged, diagonal = [], None
    for shift, match in sorted(
        [(match.source_start - match.start, match) for match in matches]
    ):
        if shift != diagonal or match.start > merged[-1].end:
            merged.append(match)
        elif match.end > merged[-1].end:
            merged[-1] = merged[-1]._replace(end=match.end)
        diagonal = shift
    return sorted(merged)


def drop_redundant_matches(matches: Iterable[Match], min_words: int) -> list[Match]:
    """Drop matches of at least ``min_words`` that are fully covered by other such matches.

    In repetitive text, every position starts another match against the same source span, and
    aligning them all would find nothing new.
    """
    short_matches, long_matches = [], []
    for match in _merge_adjacent_matches(matches):
        if match.end - match.start < min_words:
            short_matches.append(match)
        elif not long_matches or match.end > long_matches[-1].end:
            if len(long_matches) > 1 and match.start <= long_matches[-2].end:
                long_matches.pop()
            long_matches.append(match)
    return short_matches + long_matches


def build_chains(matches: Iterable[Match]) -> Iterator[list[Match]]:
    """Partition the matches into collinear chains, yielding the highest-scoring chain first.

    The gap penalty is additive over both texts, so a match's score as a predecessor is independent
    of its successor. A single sweep over the document therefore finds every best predecessor,
    using a Fenwick tree indexed by the source end positions of earlier matches.
    """
    anchors = _merge_adjacent_matches(matches)
    source_ends = sorted({anchor.source_end for anchor in anchors})
    pending = sorted(anchors, key=lambda anchor: -anchor.end)
    tree = _MaxFenwickTree(len(source_ends))
    scores = {}
    previous = {}
    for anchor in anchors:
        while pending[-1].end <= anchor.start:
            candidate = pending.pop()
            adjusted_score = scores[candidate] + GAP_COST * (
                candidate.end + candidate.source_end
            )
            tree.offer(
                bisect_left(source_ends, candidate.source_end),
                (adjusted_score, candidate),
            )
        adjusted_score, best = tree.before(
            bisect_right(source_ends, anchor.source_start)
        )
        gain = adjusted_score - GAP_COST * (anchor.start + anchor.source_start)
        scores[anchor], previous[anchor] = anchor.end - anchor.start + max(gain, 0), (
            best if gain > 0 else None
        )
    for anchor in sorted(anchors, key=scores.get, reverse=True):
        chain = []
        while anchor in previous:
            chain.append(anchor)
            anchor = previous.pop(anchor)
        if chain:
            yield chain[::-1]


def _furthest_reaching_prefixes(
    one: Sequence, other: Sequence, max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(edits, i, j)`` for the longest alignable prefixes per edit count and diagonal."""
    size, other_size = len(one), len(other)
    # Indexed by diagonal; negative shifts index from the end of the list.
    furthest = [-1] + [-2] * (2 * max_edits + 2)
    for edits in range(max_edits + 1):
        previous = furthest.copy()
        for shift in range(max(-edits, -size), min(edits, other_size) + 1):
            limit = size if size + shift < other_size else other_size - shift
            i = max(previous[shift] + 1, previous[shift + 1] + 1, previous[shift - 1])
            if i > limit:
                i = limit
            while i < limit and one[i] == other[i + shift]:
                i += 1
            furthest[shift] = i
            yield edits, i, i + shift


@lru_cache(maxsize=256)
def gap_edits(one: tuple | str, other: tuple | str) -> float:
    """Return the edit distance, or infinity if it exceeds ``MAX_GAP_EDITS``."""
    if abs(len(one) - len(other)) > MAX_GAP_EDITS:
        return inf
    lengths = (len(one), len(other))
    prefixes = _furthest_reaching_prefixes(one, other, MAX_GAP_EDITS)
    return next((edits for edits, i, j in prefixes if (i, j) == lengths), inf)


@lru_cache(maxsize=1024)
def _extend_alignment(one: tuple, other: tuple, slack: float) -> tuple[int, int, int]:
    """Return ``(edits, i, j)`` for the prefixes with the best margin over the identity threshold.

    Cached because repetitive text produces the same few prefixes for every repetition.
    """
    best = None
    best_margin = -inf
    max_length = min(len(one), len(other))
    for edits, i, j in _furthest_reaching_prefixes(one, other, MAX_END_EDITS):
        if max_length * slack - edits <= best_margin:
            break
        if (margin := (i if i < j else j) * slack - edits) > best_margin:
            best, best_margin = (edits, i, j), margin
    return best


def align_chain(
    words: Sequence,
    source: Sequence,
    chain: list[Match],
    min_words: int,
    min_identity: float,
) -> Iterator[Passage]:
    """Yield the aligned passages along a chain.

    Gaps are aligned word by word, and each end is extended by up to ``min_words`` if that improves
    the margin over ``min_identity``. Spans below the threshold are split at the highest-edit gap.
    """

    def get_left_context(text: tuple, pos: int) -> tuple:
        return text[max(pos - min_words, 0) : pos][::-1]

    def get_right_context(text: tuple, pos: int) -> tuple:
        return text[pos : pos + min_words]

    words, source, slack, left_extensions, right_extensions = (
        tuple(words),
        tuple(source),
        1 - min_identity,
        {},
        {},
    )
    gaps = [
        gap_edits(
            words[left.end : right.start], source[left.source_end : right.source_start]
        )
        for left, right in pairwise(chain)
    ]
    split_points = [
        0,
        *(index for index, edits in enumerate(gaps, 1) if edits == inf),
        len(chain),
    ]
    spans = list(pairwise(split_points))
    while spans:
        low, high = spans.pop()
        first = chain[low]
        last = chain[high - 1]
        inner_edits = gaps[low : high - 1]
        if low not in left_extensions:
            left_contexts = get_left_context(words, first.start), get_left_context(
                source, first.source_start
            )
            left_extensions[low] = _extend_alignment(*left_contexts, slack)
        if high not in right_extensions:
            right_extensions[high] = _extend_alignment(
                get_right_context(words, last.end),
                get_right_context(source, last.source_end),
                slack,
            )
        (left_edits, left_len, source_left_len), (
            right_edits,
            right_len,
            source_right_len,
        ) = (left_extensions[low], right_extensions[high])
        start = first.start - left_len
        end = last.end + right_len
        source_start = first.source_start - source_left_len
        source_end = last.source_end + source_right_len
        alignment_length = max(end - start, source_end - source_start)
        identity = 1 - (left_edits + sum(inner_edits) + right_edits) / alignment_length
        if identity >= min_identity and end - start >= min_words:
            yield Passage(start, end, source_start, source_end, identity)
        elif identity < min_identity and inner_edits:
            split_index = low + inner_edits.index(max(inner_edits)) + 1
            spans += [(low, split_index), (split_index, high)]
