"""Vectorized hashing of words and n-grams into arrays of 64-bit integers."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_BYTES = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
HASH_BYTES = 8

# SplitMix64 constants: the odd increment and the two multipliers.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray, salt: int | np.ndarray = 0) -> np.ndarray:
    """Apply a pseudorandom permutation of the 64-bit integers, determined by ``salt``."""
    mixed = values + np.array(salt, np.uint64, ndmin=1) * np.uint64(_GOLDEN)
    for shift, multiplier in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(length)`` for each of the given lengths."""
    bounds = _lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


class RollingHash:
    """Karp-Rabin rolling hash that hashes any slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        num_prefixes = len(values) + 1
        powers = np.cumprod(np.full(num_prefixes - 1, _GOLDEN, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(num_prefixes, pow(_GOLDEN, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(num_prefixes, np.uint64)
        np.cumsum(values * powers, out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]


@dataclass(frozen=True)
class Sequences:
    """Ragged array of hashes, where sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> "Sequences":
        offsets = list_array.offsets.to_numpy().astype(np.int64)
        return cls(
            list_array.flatten().to_numpy().view(np.uint64), offsets - offsets[0]
        )

    @classmethod
    def from_binary(cls, packed: pa.Array, dtype: type = np.uint64) -> "Sequences":
        packed = packed.cast(pa.large_binary())
        _, offsets, data = packed.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            packed.offset : packed.offset + len(packed) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        return cls(values.view(dtype), (bounds - bounds[0]) // np.dtype(dtype).itemsize)

    @classmethod
    def ranges(cls, starts: np.ndarray, ends: np.ndarray) -> "Sequences":
        """Build an index sequence for each ``[start, end)`` range, for use with :meth:`of`."""
        bounds = _lengths_to_offsets(ends - starts)
        return cls(
            np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts),
            bounds,
        )

    @classmethod
    def joined(cls, *parts: "Sequences") -> "Sequences":
        """Concatenate row-wise: output sequence ``i`` chains sequence ``i`` of every part."""
        bounds = sum(part.bounds for part in parts)
        values = np.empty(bounds[-1], parts[0].values.dtype)
        write_offsets = bounds[:-1]
        for part in parts:
            shifts = np.repeat(write_offsets - part.bounds[:-1], part.lengths())
            values[np.arange(len(part.values)) + shifts] = part.values
            write_offsets = write_offsets + part.lengths()
        return cls(values, bounds)

    def to_arrow(self, dtype: type = np.int64) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.astype(dtype)
        )

    def to_binary(self, dtype: type = np.uint64) -> pa.Array:
        """Pack each sequence into one binary value so Spark avoids copying element by element."""
        values = self.values.astype(dtype, copy=False)
        buffers = [
            None,
            pa.py_buffer(self.bounds * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def of(self, values: np.ndarray) -> "Sequences":
        """Gather elements from ``values``, using these sequences as indices."""
        return Sequences(values[self.values], self.bounds)

    def ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last value of each sequence. All sequences must be non-empty."""
        return self.values[self.bounds[:-1]], self.values[self.bounds[1:] - 1]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        return self.values[self.bounds[number] : self.bounds[number + 1]]

    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent sequence."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def positions(self) -> np.ndarray:
        """Return each value's position within its sequence."""
        return concat_ranges(self.lengths())

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit content hash for each sequence, or null if the sequence is empty."""
        prefix_sums = np.zeros((len(self.values) + 1, 2), np.uint64)
        positional_hashes = mix64(self.values, self.positions())
        np.cumsum(positional_hashes, out=prefix_sums[1:, 0])
        np.cumsum(mix64(positional_hashes), out=prefix_sums[1:, 1])
        digests = np.diff(prefix_sums[self.bounds], axis=0).view("V16").ravel().tolist()
        return pa.array(digests, pa.binary(), mask=self.lengths() == 0)

    def select(self, mask: np.ndarray) -> "Sequences":
        indices = np.flatnonzero(mask)
        return Sequences(self.values[indices], np.searchsorted(indices, self.bounds))

    def distinct(self) -> "Sequences":
        """Sort each sequence in ascending order and remove its duplicates."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.bounds] = True
        return Sequences(values, self.bounds).select(is_first[:-1])

    def ngrams(self, n: int, keep_short: bool = False) -> "Sequences":
        """Hash each run of ``n`` consecutive values.

        With ``keep_short``, a non-empty sequence shorter than ``n`` yields a single hash.
        """
        lengths = self.lengths()
        counts = np.maximum(lengths - n + 1, (lengths > 0) & keep_short)
        starts = np.repeat(self.bounds[:-1], counts) + concat_ranges(counts)
        ends = starts + np.repeat(np.minimum(lengths, n), counts)
        return Sequences(
            mix64(RollingHash(self.values).between(starts, ends)),
            _lengths_to_offsets(counts),
        )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and offsets, treating nulls as empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def hash_words(texts: pa.Array, word_bytes: np.ndarray = WORD_BYTES) -> Sequences:
    """Hash the words of each text. A word is a run of bytes allowed by the ``word_bytes`` mask."""
    data, bounds = utf8_bytes(texts)
    is_word_byte = word_bytes.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts

    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return mix64(
            uint64_windows[offsets] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)],
            bytes_left,
        )

    hashes = hash_chunks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, extra_chunk_counts)
    chunk_offsets = 8 * (concat_ranges(extra_chunk_counts) + 1)
    np.add.at(
        hashes,
        word_indices,
        mix64(
            hash_chunks(
                starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            )
        ),
    )
    return Sequences(hashes, np.searchsorted(starts, bounds))
