"""Elias-Fano encoding of non-decreasing sequences, and trie levels built on it (Pibiri and Venturini, 2017).

A sequence of n values below u takes about 2 + log2(u / n) bits per value and can be searched without decoding.
All lookups are vectorized over arrays of queries.
"""

import numpy as np

from gridfold.llm.arrays import lengths_to_offsets, find_runs

# Lookup table of the set bit positions in each byte value.
_SET_BIT_POSITIONS = np.argsort(
    ~(np.arange(256)[:, None] >> np.arange(8)) & 1, axis=1, kind="stable"
)

# Precomputing the positions of all ones (or zeros) pays off given at least one query per this many high bits.
_BITS_PER_QUERY = 32

# Number of binary searches run in lockstep, small enough that their arrays stay in the CPU cache.
_SEARCH_BATCH_SIZE = 1 << 14


def encode_sequence(values: np.ndarray) -> np.ndarray:
    """Encode non-decreasing values as 64-bit words: count, low-bit width, packed low bits, then unary high bits."""
    count = len(values)
    max_value = int(values.max(initial=0))
    width = max((max_value // max(count, 1)).bit_length() - 1, 0)
    lows, (word, shift) = (values & (1 << width) - 1).astype(np.uint64), _bit_positions(
        np.arange(count), width
    )
    packed = np.zeros(_low_word_count(count, width), np.uint64)
    np.add.at(packed, word, lows << shift)
    np.add.at(packed, word + 1, lows >> 1 >> 63 - shift)
    # Each high-bits bucket starts with a zero. Two extra zeros terminate the last bucket and an empty sentinel bucket.
    unary = np.zeros(((max_value >> width) + count + 3) // 64 * 64 + 64, bool)
    unary[(values >> width) + np.arange(count) + 1] = True
    return np.concatenate(
        [
            np.uint64([count, width]),
            packed,
            np.packbits(unary, bitorder="little").view("<u8"),
        ]
    )


class EliasFano:
    """Zero-copy reader for an encoded sequence, such as one in a memory-mapped file."""

    def __init__(self, words: np.ndarray):
        self._count = int(words[0])
        self._width = int(words[1])
        self._lows, self._unary = np.split(
            words[2:], [_low_word_count(self._count, self._width)]
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._unary))
        self._zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before
        self._lows_by_byte = np.ndarray(
            self._lows.nbytes - 7, "<i8", self._lows, strides=1
        )
        self._listed: dict[bool, np.ndarray] = {}

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._select(indices, ones=True) - indices - 1
        ) << self._width | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether that value equals the target."""
        high = np.minimum(targets >> self._width, self._zeros_before[-1] - 2)
        low = targets & (1 << self._width) - 1
        first = self._select(high, ones=False) - high
        end = self._select(high + 1, ones=False) - high - 1
        is_equal = np.empty(len(targets), bool)
        for start in range(0, len(targets), _SEARCH_BATCH_SIZE):
            batch = slice(start, start + _SEARCH_BATCH_SIZE)
            is_equal[batch] = self._search_lows(first[batch], end[batch], low[batch])
        return first, is_equal

    def _search_lows(
        self, first: np.ndarray, end: np.ndarray, low: np.ndarray
    ) -> np.ndarray:
        """Advance ``first`` in place to the lower bound of ``low`` in ``[first, end)``; return an exact-match mask."""
        active = np.flatnonzero(first < end)
        start = first[active]
        size = (end - first)[active]
        target = low[active]
        while len(active):
            half = size >> 1
            is_below = self._low(start + half) < target
            start += (half + 1) * is_below
            first[active], size = start, (size - is_below) >> 1
            remaining = np.flatnonzero(size > 0)
            active = active[remaining]
            start = start[remaining]
            size = size[remaining]
            target = target[remaining]
        return (first < end) & (self._low(first) == low)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        if self._width <= 56:
            # Up to 56 bits fit in a single 8-byte read, regardless of their offset in the first byte.
            bit_offsets = indices * self._width
            return (
                self._lows_by_byte[bit_offsets >> 3] >> (bit_offsets & 7)
                & (1 << self._width) - 1
            )
        word, shift = _bit_positions(indices, self._width)
        bits = self._lows[word] >> shift | self._lows[word + 1] << 1 << 63 - shift
        return bits.view(np.int64) & (1 << self._width) - 1

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions in the high bits of the ones (or zeros) with the given ranks."""
        if ones not in self._listed and len(ranks) * _BITS_PER_QUERY >= 64 * len(
            self._unary
        ):
            self._listed[ones] = np.flatnonzero(
                np.unpackbits(self._unary.view(np.uint8), bitorder="little") == ones
            )
        if ones in self._listed:
            return self._listed[ones][ranks]
        cumsum = self._ones_before if ones else self._zeros_before
        word = np.searchsorted(cumsum, ranks, side="right") - 1
        bits = self._unary[word] if ones else ~self._unary[word]
        local_rank = (ranks - cumsum[word]).astype(np.uint8)
        shift = np.zeros(len(ranks), np.uint8)
        for half in (32, 16, 8):
            popcount = np.bitwise_count(bits >> shift & (1 << half) - 1)
            in_upper_half = local_rank >= popcount
            local_rank -= popcount * in_upper_half
            shift += np.uint8(half) * in_upper_half
        return (
            64 * word
            + shift
            + _SET_BIT_POSITIONS[(bits >> shift).astype(np.uint8), local_rank]
        )


def encode_trie_level(
    parents: np.ndarray, labels: np.ndarray, parent_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the nodes of a trie level, sorted by parent and label, as pointer and label sequences.

    Each parent's labels are offset by the previous parent's last encoded label, which keeps the sequence increasing.
    """
    pointers = lengths_to_offsets(np.bincount(parents, minlength=parent_count))
    has_prev_sibling = np.diff(parents, prepend=-1) == 0
    deltas = np.where(has_prev_sibling, np.diff(labels, prepend=0), labels + 1)
    return encode_sequence(pointers), encode_sequence(lengths_to_offsets(deltas))


class TrieLevel:
    """An Elias-Fano encoded trie level."""

    def __init__(self, pointers: np.ndarray, labels: np.ndarray):
        self._pointers = EliasFano(pointers)
        self._labels = EliasFano(labels)

    def find(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, label) pair, or -1 if there is none or the parent is -1."""
        valid = np.flatnonzero(parents >= 0)
        queries, inverse = np.unique(
            parents[valid] << 32 | labels[valid], return_inverse=True
        )
        run_starts, lengths = find_runs(queries >> 32)
        unique_parents = queries[run_starts] >> 32
        bases = self._labels[self._pointers[unique_parents]]
        ends = self._pointers[unique_parents + 1]
        indices, is_equal = self._labels.successor(
            np.repeat(bases + 1, lengths) + (queries & 0xFFFFFFFF)
        )
        nodes = np.full(len(parents), -1)
        nodes[valid] = np.where(
            is_equal & (indices <= np.repeat(ends, lengths)), indices - 1, -1
        )[inverse]
        return nodes


def _bit_positions(indices: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit offset at which each element's low bits start."""
    bit_offsets = indices * width
    return bit_offsets >> 6, (bit_offsets & 63).view(np.uint64)


def _low_word_count(count: int, width: int) -> int:
    """Return the low-bits word count, padded so two words can be read at any index, including one past the end."""
    return count * width // 64 + 2
