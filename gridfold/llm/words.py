"""Vectorised word splitting for batches of texts, and hashing of word sequences.

A word is a run of characters other than ASCII whitespace.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gridfold.llm.arrays import (
    list_sums,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    slices_by_weight,
    concat_ranges,
)

WHITE_SPACE = r"\x20\x09-\x0D"

# Processing a text takes about 30 times its size in memory, so tasks work in batches of this size.
BATCH_BYTES = 4 * 1024 * 1024
ROW_BYTES = 64


def text_batches(texts: pa.Array) -> Iterator[slice]:
    """Slice a column of strings or token id lists into batches of about ``BATCH_BYTES``, without splitting a text."""
    sizes = (
        pc.multiply(texts.value_lengths(), 4)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    return slices_by_weight(sizes.fill_null(0).to_numpy() + ROW_BYTES, BATCH_BYTES)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class TokenizedTexts:
    """The flattened words of a batch of texts: ``codes`` index ``vocabulary``, and ``counts`` holds words per text."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower_ascii: bool = False):
        texts = (
            texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        ).fill_null("")
        tokens = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if lower_ascii else texts
        )
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        is_word = codes != pc.index(encoded.dictionary, "").as_py()
        self.vocabulary = encoded.dictionary
        self.codes = codes[is_word]
        self.counts = list_sums(tokens.value_lengths().to_numpy(), is_word)
        self.offsets = lengths_to_offsets(self.counts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of every sliding window of ``width`` words within a single text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return parent_indices(window_counts), concat_ranges(
            self.offsets[:-1], window_counts
        )

    def covered(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a boolean mask of the words covered by the windows beginning at ``starts``."""
        cumulative_starts = np.bincount(starts, minlength=len(self.codes)).cumsum()
        return (
            cumulative_starts
            > np.concatenate([np.zeros(width, np.int64), cumulative_starts])[
                : len(cumulative_starts)
            ]
        )


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a polynomial hash modulo 2**64 of each ``hashes[start:end]`` in O(1). Seeds give independent hashes."""
    base = int(splitmix64(np.zeros(1), seed)[0]) & ~7 | 5
    powers = np.full(len(hashes), base, np.uint64).cumprod()
    inverse_powers = np.full(len(hashes), pow(base, -1, 2**64), np.uint64).cumprod()
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        (splitmix64(hashes, seed) if seed else hashes) * powers, out=prefix_sums[1:]
    )
    return splitmix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )
