"""One shard of a trigram model: an Elias-Fano trie of quantized Kneser-Ney probabilities, in a memory-mapped file.

Each root of the trie is the middle word of trigrams. Its children are the words that follow it (bigrams) and the words
that precede it (contexts), and each context's children are the words that follow both (trigrams). A node's label is
its word's index in a shard-local vocabulary, so labels never collide.

A word's probability is its unigram probability times a factor for each matched node: the back-off weights of the root
and the context, and the gains of the bigram and the trigram over backing off.
"""

import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from gridfold.llm.arrays import lengths_to_offsets, parent_indices, find_runs
from gridfold.llm.elias_fano import (
    EliasFano,
    TrieLevel,
    encode_trie_level,
    encode_sequence,
)
from gridfold.llm.parcels import SHORT_ID_LIMIT, ranked_ids
from gridfold.sources.loose_files import resolve_arrow_filesystem

# Sentinel id for a word omitted from a record or lookup request.
NO_WORD = 0

# Quantization step in log10. Factors are stored as multiples of it, which nearly always fit in a byte.
LOG_STEP = 0.04


class Smoothing(NamedTuple):
    """Kneser-Ney parameters: the discount per count, and the pseudocounts each context adds for the next lower order.

    Discounts below 1 leave some probability mass for singleton n-grams, which make up most trigrams.
    """

    bigram_discount: float = 0.9
    trigram_discount: float = 0.9
    strength: float = 10.0


class NgramCounts(NamedTuple):
    """The records from which a shard is built. Each is a trigram, bigram or totals record.

    A trigram record has its ``count``, the continuation count of its last two words (``preceders``), and the count of
    its last word. A word that is sliced into several roots also has bigram records, which omit ``before``, and totals
    records, which omit both ``before`` and ``after``. A totals record covers the bigrams whose continuation count is
    either above the discount or not: ``count`` is their number and ``preceders`` the sum of their continuation counts.
    """

    root: np.ndarray
    before: np.ndarray
    after: np.ndarray
    count: np.ndarray
    preceders: np.ndarray
    after_count: np.ndarray


def build_trie(
    records: NgramCounts,
    is_sliced: np.ndarray,
    unigram_probs: np.ndarray,
    smoothing: Smoothing,
) -> dict[str, np.ndarray]:
    """Smooth and encode records, given whether each one's root is a slice and its last word's unigram probability."""
    roots, root_codes = ranked_ids(records.root)
    before_vocab, before_codes = ranked_ids(records.before)
    after_vocab, after_codes = ranked_ids(records.after)
    is_trigram = records.before != NO_WORD
    is_total = records.after == NO_WORD

    def group_by_key(
        indices: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the record indices sorted by key, the first index of each group, and the group sizes."""
        order = np.argsort(keys)
        run_starts, run_lengths = find_runs(keys[order])
        return indices[order], indices[order[run_starts]], run_lengths

    selected = np.flatnonzero(~is_total & ~(is_trigram & is_sliced))
    _, bigrams, _ = group_by_key(
        selected, root_codes[selected] * len(after_vocab) + after_codes[selected]
    )
    selected = np.flatnonzero(is_trigram)
    selected, contexts, trigrams_per_context = group_by_key(
        selected, root_codes[selected] * len(before_vocab) + before_codes[selected]
    )
    context_codes = parent_indices(trigrams_per_context)
    trigrams = selected[
        np.argsort(
            context_codes * len(after_vocab) + after_codes[selected], kind="stable"
        )
    ]
    counts = records.count[trigrams]

    def compute_backoff(
        parents: np.ndarray, counts: np.ndarray, discount: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray]:
        totals = np.bincount(parents, counts) + smoothing.strength
        return (
            totals,
            (np.bincount(parents, np.minimum(counts, discount)) + smoothing.strength)
            / totals,
        )

    total_indices = np.concatenate(
        [bigrams[~is_sliced[bigrams]], np.flatnonzero(is_total)]
    )
    discounts = (
        np.where(is_total[total_indices], records.count[total_indices], 1)
        * smoothing.bigram_discount
    )
    root_totals, root_backoff = compute_backoff(
        root_codes[total_indices], records.preceders[total_indices], discounts
    )
    context_totals, context_backoff = compute_backoff(
        context_codes, counts, smoothing.trigram_discount
    )

    def compute_bigram_probs(indices: np.ndarray) -> np.ndarray:
        discounted = np.maximum(
            records.preceders[indices] - smoothing.bigram_discount, 0
        )
        parents = root_codes[indices]
        return (
            discounted / root_totals[parents]
            + root_backoff[parents] * unigram_probs[indices]
        )

    def compute_gain(
        probs: np.ndarray, indices: np.ndarray, applied_steps: np.ndarray
    ) -> np.ndarray:
        """Return the gain over ``applied_steps``, so rounding errors don't accumulate and no probability exceeds 1."""
        unigram_steps = _to_log_steps(unigram_probs[indices])
        return np.maximum(
            np.minimum(
                np.rint(_to_log_steps(probs) - unigram_steps), np.floor(-unigram_steps)
            )
            - applied_steps,
            0,
        )

    root_steps = np.rint(_to_log_steps(root_backoff))
    context_steps = np.rint(_to_log_steps(context_backoff))
    lower_order_probs = compute_bigram_probs(trigrams)
    discounted = np.maximum(counts - smoothing.trigram_discount, 0)
    trigram_probs = (
        discounted / context_totals[context_codes]
        + context_backoff[context_codes] * lower_order_probs
    )
    applied_steps = root_steps[root_codes[trigrams]]
    applied_steps += (
        compute_gain(lower_order_probs, trigrams, applied_steps)
        + context_steps[context_codes]
    )
    bigram_steps = compute_gain(
        compute_bigram_probs(bigrams), bigrams, root_steps[root_codes[bigrams]]
    )
    levels = {
        "bigram": (root_codes[bigrams], after_codes[bigrams], len(roots), bigram_steps),
        "context": (
            root_codes[contexts],
            before_codes[contexts],
            len(roots),
            -context_steps,
        ),
        "trigram": (
            context_codes,
            after_codes[trigrams],
            len(contexts),
            compute_gain(trigram_probs, trigrams, applied_steps),
        ),
    }
    root_counts = np.bincount(root_codes[trigrams], counts, len(roots)).astype(np.int64)
    arrays = {
        "root_values": _quantize_steps(-root_steps),
        "tokens_before": encode_sequence(lengths_to_offsets(root_counts)),
    }
    for name, ids in (
        ("roots", roots),
        ("befores", before_vocab),
        ("afters", after_vocab),
    ):
        short_ids, long_ids = np.split(ids, [np.searchsorted(ids, SHORT_ID_LIMIT)])
        arrays |= {
            f"short_{name}": encode_sequence(short_ids),
            f"long_{name}": encode_sequence(long_ids),
        }
    for name, (parents, word_codes, parent_count, steps) in levels.items():
        pointers, labels = encode_trie_level(parents, word_codes, parent_count)
        arrays |= {
            f"{name}_pointers": pointers,
            f"{name}_labels": labels,
            f"{name}_values": _quantize_steps(steps),
        }
    return arrays


class NgramTrie:
    """Serves n-gram lookups from the arrays produced by ``build_trie``."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self._arrays = arrays
        self._tokens_before = EliasFano(arrays["tokens_before"])
        self._vocabularies = {
            name: (
                EliasFano(arrays[f"short_{name}"]),
                EliasFano(arrays[f"long_{name}"]),
            )
            for name in ("roots", "befores", "afters")
        }
        self._levels = {
            name: TrieLevel(arrays[f"{name}_pointers"], arrays[f"{name}_labels"])
            for name in ("bigram", "context", "trigram")
        }

    def find_roots(self, roots: np.ndarray) -> np.ndarray:
        """Return the node index of each root, or -1 if it is missing."""
        return self._find("roots", roots)

    def root_counts(self, root_nodes: np.ndarray) -> np.ndarray:
        """Return the training count of each root node, or 0 for index -1."""
        return (
            self._tokens_before[root_nodes + 1]
            - self._tokens_before[root_nodes.clip(0)]
        )

    def log_factors(
        self,
        before: np.ndarray,
        root_nodes: np.ndarray,
        after: np.ndarray,
        include_bigram: np.ndarray,
    ) -> np.ndarray:
        """Return the log10 ratio of each ``after`` word's probability, given ``before`` and the root, to its unigram.

        The root and bigram factors apply only where ``include_bigram`` is true, since another slice may supply them.
        """
        before = self._find("befores", before)
        after = self._find("afters", after)
        bigram_roots = np.where(include_bigram, root_nodes, -1)
        contexts = self._child("context", root_nodes, before)
        bigrams = self._child("bigram", bigram_roots, after)
        trigrams = self._child("trigram", contexts, after)
        gains = self._value("bigram", bigrams) + self._value("trigram", trigrams)
        return (
            gains - self._value("root", bigram_roots) - self._value("context", contexts)
        )

    def _find(self, vocab_name: str, ids: np.ndarray) -> np.ndarray:
        unique_ids, inverse = ranked_ids(ids)
        short_vocab, long_vocab = self._vocabularies[vocab_name]
        short_ids, long_ids = np.split(
            unique_ids, [np.searchsorted(unique_ids, SHORT_ID_LIMIT)]
        )
        lookups = (0, *short_vocab.successor(short_ids)), (
            len(short_vocab),
            *long_vocab.successor(long_ids),
        )
        return np.concatenate(
            [
                np.where(is_match, offset + indices, -1)
                for offset, indices, is_match in lookups
            ]
        )[inverse]

    def _child(self, level: str, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return self._levels[level].find(np.where(labels < 0, -1, parents), labels)

    def _value(self, level: str, nodes: np.ndarray) -> np.ndarray:
        return self._arrays[f"{level}_values"][nodes] * LOG_STEP


def _to_log_steps(factors: np.ndarray) -> np.ndarray:
    return np.log10(factors) / LOG_STEP


def _quantize_steps(steps: np.ndarray) -> np.ndarray:
    """Cast steps to the smallest integer dtype that fits, appending a 0 sentinel for missing nodes (index -1)."""
    return np.append(steps, 0).astype(np.min_scalar_type(int(steps.max(initial=0))))


def save_arrays(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays to an Arrow file atomically, so that task retries are safe."""
    filesystem, path = _resolve_filesystem(folder)
    table = pa.table(
        {
            key: pa.LargeListArray.from_arrays([0, len(array)], array)
            for key, array in arrays.items()
        }
    )
    filesystem.create_dir(path)
    tmp_path = f"{path}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(tmp_path) as stream, pa.ipc.new_file(
        stream, table.schema
    ) as writer:
        writer.write(table)
    filesystem.move(tmp_path, f"{path}/{name}.arrow")


def mmap_arrays(folder: str, name: str) -> dict[str, np.ndarray]:
    """Load saved arrays zero-copy. Local or mounted files are memory-mapped; files in remote storage are downloaded."""
    filesystem, path = _resolve_filesystem(folder)
    with filesystem.open_input_file(f"{path}/{name}.arrow") as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {key: batch[key].values.to_numpy() for key in batch.schema.names}


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    filesystem, path = resolve_arrow_filesystem(folder)
    return (
        fs.LocalFileSystem(use_mmap=True)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem
    ), path
