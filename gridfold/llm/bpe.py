"""Byte-level BPE encoding and decoding from a tokenizer file, implemented with contiguous rank arrays."""

import heapq
import json
import unicodedata
from array import array
from itertools import chain, pairwise, starmap

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from gridfold.llm.arrays import (
    from_list_array,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
)
from gridfold.llm.chunks import CHUNK_DELIMITERS, ChunkEncoder
from gridfold.llm.corpus import apply_text_udf

# Scanning a rank array for every merge takes quadratic time, so longer words keep their ranks in a heap instead.
SHORT_WORD_BYTES = 128

# Byte-level pre-tokenizer pattern: contractions, letters, digits, other symbols, whitespace.
_WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NO_MERGE = np.iinfo(np.int32).max


def encode_texts(
    docs: DataFrame, tokenizer_json: str, text_col: str = "text", ids_col: str = "ids"
) -> DataFrame:
    """Add a column with the token ids of each text, without truncation, padding or added special tokens.

    Special tokens that appear literally in the text are encoded as their ids. Null or empty text gives an empty list.
    Rows are encoded independently with no shuffle, so duplicate rows are preserved. Text of any length is supported,
    empty input gives empty output, and an existing ``ids_col`` is overwritten.
    """
    encode = ChunkEncoder(ByteLevelBpeTokenizer(tokenizer_json).encode)
    return docs.withColumn(ids_col, apply_text_udf(encode, "array<int>", text_col))


def decode_ids(
    docs: DataFrame, tokenizer_json: str, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Add a column with the decoded text of each list of token ids, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    return docs.withColumn(
        text_col,
        apply_text_udf(ByteLevelBpeTokenizer(tokenizer_json).decode, "string", ids_col),
    )


class ByteLevelBpeTokenizer:
    """A byte-level BPE tokenizer that splits text into words, merges their bytes and decodes token ids."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _check_supported(config)
        vocabulary = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        self._merges = MergeTable(config["model"])
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            "(" + ("|".join(map(regex.escape, longest_first)) or "(?!)") + ")"
        )
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        # The last entry is an empty sentinel that all unknown ids map to.
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and the flattened token ids."""
        joined = " ".join(texts)
        has_specials = self._specials.search(joined)
        use_fast_path = not has_specials and all(
            unicodedata.category(char) != "Cn" for char in set(joined)
        )
        word_lists = (
            list(map(_WORD_PATTERN.findall, texts))
            if use_fast_path
            else self._split_with_care(texts)
        )
        words = list(chain.from_iterable(word_lists))
        specials = (
            {i: word for i, word in enumerate(words) if word in self._special_ids}
            if has_specials
            else {}
        )

        # Replace each special token with a single-byte placeholder.
        for i in specials:
            words[i] = " "
        counts, ids = self._merges.apply(pa.array(words, pa.string()))
        ids[lengths_to_offsets(counts)[list(specials)]] = [
            self._special_ids[word] for word in specials.values()
        ]
        return (
            list_sums(
                np.fromiter(map(len, word_lists), np.int64, len(word_lists)), counts
            ),
            ids,
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        unknown_id = len(self._spellings) - 1
        counts, ids = from_list_array(id_lists, null=unknown_id)
        token_bytes = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = np.frombuffer(token_bytes.buffers()[1], np.int64)[
            lengths_to_offsets(counts)
        ].tolist()
        data = memoryview(token_bytes.buffers()[2] or b"")
        return pa.array(
            [
                str(data[start:end], "utf-8", "replace")
                for start, end in pairwise(offsets)
            ],
            pa.string(),
        )

    def _split_with_care(self, texts: list[str]) -> list[list[str]]:
        """Split texts into words, keeping special tokens intact.

        Regex engines disagree on recently added Unicode characters, so non-ASCII text uses the ``tokenizers`` engine.
        """
        splitter = pre_tokenizers.Split(Regex(_WORD_PATTERN.pattern), "isolated")

        def split_part(index: int, part: str) -> list[str]:
            if index % 2:
                return [part]
            return (
                _WORD_PATTERN.findall(part)
                if part.isascii()
                else [word for word, _ in splitter.pre_tokenize_str(part)]
            )

        return [
            list(
                chain.from_iterable(
                    starmap(split_part, enumerate(self._specials.split(text)))
                )
            )
            for text in texts
        ]


class MergeTable:
    """The ranked merge rules of a byte-level BPE model, stored as arrays.

    A symbol is a byte value, plus 256 if it is the last byte of a word, which some vocabularies mark with a suffix.
    """

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        alphabet = _byte_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        pairs = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
            + [2**62]
        )
        self._pair_ranks = np.argsort(pairs).astype(np.int32)
        self._pairs = pairs[self._pair_ranks]
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        suffixes = "", model.get("end_of_word_suffix") or ""
        self._symbol_ids = np.array(
            [vocabulary[char + suffix] for suffix in suffixes for char in alphabet],
            np.int32,
        )
        self._first_ranks = self._rank(
            self._symbol_ids[:256, None], self._symbol_ids[None, :]
        )

    def apply(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each word and the flattened token ids. Words must be non-empty."""
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset :][
            : len(words) + 1
        ].astype(np.int64)
        symbols = np.frombuffer(words.buffers()[2] or b"", np.uint8).astype(np.uint16)
        symbols[offsets[1:] - 1] += 256
        starts, lengths = offsets[:-1], np.diff(offsets)

        # Merged tokens are written in place, at the start of each word's slice.
        ids = self._symbol_ids[symbols]
        counts = self._merge_short_words(symbols, ids, starts, lengths)
        long_words = np.flatnonzero(lengths > SHORT_WORD_BYTES)
        rank_by_pair = (
            dict(zip(self._pairs.tolist(), self._pair_ranks.tolist()))
            if len(long_words)
            else {}
        )
        for i in long_words:
            merged = self._merge_long_word(
                ids[starts[i] : starts[i] + lengths[i]].tolist(), rank_by_pair
            )
            ids[starts[i] : starts[i] + len(merged)], counts[i] = merged, len(merged)
        return counts, ids[concat_ranges(starts, counts)]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_MERGE
        )

    def _merge_short_words(
        self,
        symbols: np.ndarray,
        ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Merge all short words in one vectorised batch and return the token count of each.

        Words with the same number of parts share two matrices, one row per word: ``parts`` holds the token ids, and
        ``ranks`` the rank of merging each token with the next. Each iteration finds the lowest rank in each row, merges
        that pair and updates the ranks on either side. The rows are then batched with the words one part shorter.
        """
        counts = lengths.copy()
        max_length = int(lengths[lengths <= SHORT_WORD_BYTES].max(initial=0))
        active_words, parts, ranks = np.empty(0, np.int64), *np.empty(
            (2, 0, max_length), np.int32
        )
        for width in range(max_length, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            positions = starts[new_words, None] + np.arange(width)
            initial_ranks = np.full(positions.shape, _NO_MERGE, np.int32)
            initial_ranks[:, :-1] = self._first_ranks[
                symbols[positions[:, :-1]], symbols[positions[:, 1:]]
            ]
            active_words = np.append(active_words, new_words)
            parts = np.vstack([parts, ids[positions]])
            ranks = np.vstack([ranks, initial_ranks])

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            done = min_ranks == _NO_MERGE
            (
                ids[starts[active_words[done], None] + np.arange(width)],
                counts[active_words[done]],
            ) = (parts[done], width)

            keep_mask = ~done[:, None] & (np.arange(width) != merge_pos[:, None] + 1)
            active_words = active_words[~done]
            merge_pos = merge_pos[~done]
            rows = np.arange((~done).sum())
            parts = parts[keep_mask].reshape(len(rows), width - 1)
            ranks = ranks[keep_mask].reshape(len(rows), width - 1)
            parts[rows, merge_pos], ranks[rows, merge_pos] = (
                self._merged_ids[min_ranks[~done]],
                _NO_MERGE,
            )
            for left in (merge_pos - 1, merge_pos):
                in_bounds = (left >= 0) & (left < width - 2)
                row, column = rows[in_bounds], left[in_bounds]
                ranks[row, column] = self._rank(
                    parts[row, column], parts[row, column + 1]
                )
        return counts

    def _merge_long_word(
        self, ids: list[int], rank_by_pair: dict[int, int]
    ) -> list[int]:
        """Merge one word using a heap and a doubly linked list, in the same order as ``_merge_short_words``."""
        end = len(ids)
        ranks = [
            rank_by_pair.get(left << 32 | right) for left, right in pairwise(ids)
        ] + [None]
        prev_pos = array("i", range(-1, end))
        next_pos = array("i", range(1, end + 1))
        heap = sorted(
            rank << 32 | pos for pos, rank in enumerate(ranks) if rank is not None
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos], ranks[pos], ranks[removed_pos] = (
                int(self._merged_ids[rank]),
                None,
                None,
                None,
            )
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    ranks[left] = rank_by_pair.get(
                        ids[left] << 32 | ids[next_pos[left]]
                    )
                    if ranks[left] is not None:
                        heapq.heappush(heap, ranks[left] << 32 | left)
        return [token for token in ids if token is not None]


def is_plain_bpe_model(model: dict) -> bool:
    """Check whether a tokenizer model is plain BPE, i.e. it only applies its ``MergeTable`` to each word."""
    unsupported_options = "dropout", "continuing_subword_prefix", "ignore_merges"
    return model.get("type") == "BPE" and not any(map(model.get, unsupported_options))


def _byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if it is visible, otherwise one from U+0100 onwards."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported.append(model.get("end_of_word_suffix"))
    for token in config["added_tokens"]:
        unsupported += [
            *map(token.get, ("single_word", "lstrip", "rstrip")),
            set(token["content"]) & set(CHUNK_DELIMITERS),
        ]
    if (
        not is_plain_bpe_model(model)
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
