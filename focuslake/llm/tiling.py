"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Runtime scales with the number of maximal matches rather than their lengths, so a long run of one
repeated word, such as a table of zeros, has a cost proportional to its size.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from focuslake.llm.words import RollingHash

_INITIAL_SEARCH_LENGTH = 32


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


class _TiledSequence:
    """A word sequence that tracks which positions are covered by tiles.

    For a covered word, ``ahead`` counts the words to the end of its tile and ``behind`` counts the
    words from the start, each including the word itself. Both are 0 for an uncovered word.
    """

    def __init__(self, words: np.ndarray):
        self.words, self.hash = words, RollingHash(words)
        self.ahead, self.behind = np.zeros((2, len(words)), np.int32)

    def cover(self, start: int, length: int) -> None:
        self.ahead[start : start + length] = np.arange(length, 0, -1)
        self.behind[start : start + length] = np.arange(1, length + 1)

    def room(self) -> np.ndarray:
        """Return the number of consecutive uncovered words starting at each position."""
        positions = np.arange(len(self.words))
        stops = np.where(self.ahead, positions, len(positions))
        return np.minimum.accumulate(stops[::-1])[::-1] - positions

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all uncovered windows of ``length`` words."""
        starts = np.flatnonzero(self.room() >= length)
        return starts, self.hash.between(starts, starts + length)

    def free_word_before(self, start: int) -> int | None:
        return (
            self.words.item(start - 1)
            if start and not self.ahead.item(start - 1)
            else None
        )


def _match_starts(
    item: _TiledSequence, doc: _TiledSequence, length: int
) -> Iterator[tuple[int, int]]:
    """Yield the start positions of matching uncovered windows that cannot be extended left."""
    item_starts, item_hashes = item.free_windows(length)
    if not len(item_starts):
        return
    windows_by_hash = defaultdict(lambda: defaultdict(list))
    for i, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        windows_by_hash[window_hash][item.free_word_before(i)].append(i)
    doc_starts, doc_hashes = doc.free_windows(length)
    is_match = np.isin(doc_hashes, item_hashes)
    for j, window_hash in zip(
        doc_starts[is_match].tolist(), doc_hashes[is_match].tolist()
    ):
        for prev_word, starts in windows_by_hash[window_hash].items():
            if prev_word is None or prev_word != doc.free_word_before(j):
                yield from ((i, j) for i in starts)


def _maximal_matches(
    item: _TiledSequence, doc: _TiledSequence, length: int
) -> list[tuple[int, int, int]]:
    """Return maximal uncovered matches as (-length, item start, document start), longest first.

    Match lengths are found with a vectorized binary search over rolling hashes.
    """
    i, j = np.fromiter(_match_starts(item, doc, length), (np.int64, 2)).T
    if not len(i):
        return []
    low = np.full(len(i), length)
    high = np.minimum(item.room()[i], doc.room()[j])
    while (low < high).any():
        mid = (low + high + 1) // 2
        is_match = item.hash.between(i, i + mid) == doc.hash.between(j, j + mid)
        low = np.where(is_match, mid, low)
        high = np.where(is_match, high, mid - 1)
    return sorted(zip((-low).tolist(), i.tolist(), j.tolist()))


def _trim_match(
    item: _TiledSequence, doc: _TiledSequence, i: int, j: int, length: int
) -> Tile:
    """Trim a match's covered ends or, if it is uncovered, truncate it at the first word mismatch.

    Existing tiles are at least as long as the match, so none can lie strictly inside it.
    """
    left_trim = max(item.ahead.item(i), doc.ahead.item(j))
    right_trim = max(item.behind.item(i + length - 1), doc.behind.item(j + length - 1))
    if left_trim or right_trim:
        return Tile(i + left_trim, j + left_trim, length - left_trim - right_trim)
    mismatches = np.flatnonzero(item.words[i : i + length] != doc.words[j : j + length])
    return Tile(i, j, int(mismatches.min(initial=length)))


def greedy_tiles(
    item_words: np.ndarray, doc_words: np.ndarray, min_match: int
) -> list[Tile]:
    """Tile the item with spans from the document, always taking the longest remaining match.

    Tiles never overlap in either sequence and are at least ``min_match`` words long. Ties are
    broken by the earliest position in the item, then in the document.
    """
    item = _TiledSequence(item_words)
    doc = _TiledSequence(doc_words)
    tiles = []
    search_length = max(_INITIAL_SEARCH_LENGTH, min_match)
    while True:
        heap = _maximal_matches(item, doc, search_length)
        while heap:
            neg_length, i, j = heapq.heappop(heap)
            tile = _trim_match(item, doc, i, j, -neg_length)
            if tile.length == -neg_length:
                item.cover(i, tile.length)
                doc.cover(j, tile.length)
                tiles.append(tile)
            elif tile.length >= search_length:
                heapq.heappush(heap, (-tile.length, tile.item_start, tile.doc_start))
        if search_length == min_match:
            return sorted(tiles)
        search_length = max(search_length // 2, min_match)
