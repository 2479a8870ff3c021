"""Text quality statistics, computed for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridfold.llm.arrays import list_sums, splitmix64, parent_indices
from gridfold.llm.words import WHITE_SPACE, TokenizedTexts, span_hashes

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3
STATISTIC_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_text_statistics(
    texts: pa.Array, words: TokenizedTexts
) -> dict[str, np.ndarray]:
    """Compute the statistics in ``STATISTIC_NAMES`` for each text.

    They count words, code points in words, ``SYMBOL_PATTERN`` matches, non-blank lines that duplicate an earlier line,
    and words covered by a trigram that occurs more than once in the text.
    """
    values = (
        words.counts,
        sum_over_words(words, pc.utf8_length(words.vocabulary)),
        sum_over_words(
            words, pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        ),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    )
    return dict(zip(STATISTIC_NAMES, values))


def sum_over_words(words: TokenizedTexts, vocabulary_values: pa.Array) -> np.ndarray:
    """Sum a number or flag, given per vocabulary entry, over the words of each text."""
    return list_sums(
        words.counts, vocabulary_values.to_numpy(zero_copy_only=False)[words.codes]
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_per_text.flatten().dictionary_encode()
    text_indices = parent_indices(lines_per_text.value_lengths().to_numpy())
    codes = lines.indices.to_numpy()
    has_word = pc.match_substring_regex(lines.dictionary, f"[^{WHITE_SPACE}]").to_numpy(
        zero_copy_only=False
    )
    line_keys = np.sort((text_indices << 32 | codes)[has_word[codes]])
    return np.bincount(
        line_keys[1:][np.diff(line_keys) == 0] >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    text_indices, starts = words.windows(REPEAT_NGRAM_SIZE)
    ngram_keys = span_hashes(
        splitmix64(words.codes), starts, starts + REPEAT_NGRAM_SIZE
    ) + splitmix64(text_indices)
    _, inverse, counts = np.unique(ngram_keys, return_inverse=True, return_counts=True)
    return list_sums(
        words.counts, words.covered(starts[counts[inverse] > 1], REPEAT_NGRAM_SIZE)
    )
