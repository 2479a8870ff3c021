"""Token ids from any tokenizer file, exactly as the tokenizers library gives them, with few calls to it."""

import json
from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gridfold.llm.arrays import from_list_array, to_list_array
from gridfold.llm.bpe import MergeTable, is_plain_bpe_model
from gridfold.llm.chunks import ChunkEncoder

# How a lower-casing word tokenizer prepares a text for its merges.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# A word of those Latin and Cyrillic letters that these steps only put in lower case, one letter for one.
_PLAIN_WORD_PATTERN = r"^[ \n]*[A-Za-zÀ-ÖØ-öø-įı-ſЀ-џ]+$"

_CHUNKS_PER_CALL = 32


class WordTokenizer:
    """A tokenizer, without its truncation and padding, in a form that can be sent to tasks.

    With ``splits_words`` each distinct word is tokenised once. If the tokenizer is a lower-casing word tokenizer, plain
    words also skip the library and are merged all at once on rank arrays.
    """

    def __init__(self, tokenizer_json: str, splits_words: bool = True):
        definition = json.loads(tokenizer_json) | {"truncation": None, "padding": None}
        self._json = json.dumps(definition)
        self._splits_words = splits_words
        self._merges = (
            MergeTable(definition["model"])
            if splits_words and _only_lowercases_plain_words(definition)
            else None
        )

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Load the tokenizer, and return a function from texts to their ids. A null text has none."""
        tokenizer = Tokenizer.from_str(self._json)
        if not self._splits_words:
            return partial(_encode_texts, tokenizer)
        return ChunkEncoder(
            partial(
                self._encode_mostly_plain if self._merges else _encode_chunks, tokenizer
            )
        )

    def _encode_mostly_plain(
        self, tokenizer: Tokenizer, chunks: list[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = pa.array(chunks, pa.string())
        is_plain = pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        words = pc.utf8_lower(
            pc.ascii_ltrim_whitespace(texts.filter(is_plain))
        ).dictionary_encode()
        merged = to_list_array(*self._merges.apply(words.dictionary))
        others = to_list_array(
            *_encode_chunks(tokenizer, texts.filter(~is_plain).to_pylist())
        )
        places = np.empty(len(chunks), np.int64)
        places[is_plain], places[~is_plain] = words.indices.to_numpy(), len(
            merged
        ) + np.arange(len(others))
        return from_list_array(pa.concat_arrays([merged, others]).take(places))


def _only_lowercases_plain_words(definition: dict) -> bool:
    return (
        definition.get("normalizer")
        == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and definition.get("pre_tokenizer")
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and is_plain_bpe_model(definition["model"])
        and all(
            token["content"].startswith("<") for token in definition["added_tokens"]
        )
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    return pa.array(ids, pa.list_(pa.int32()))


def _encode_chunks(
    tokenizer: Tokenizer, chunks: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    lengths, ids = np.zeros(len(chunks), np.int32), []
    for start in range(0, len(chunks), _CHUNKS_PER_CALL):
        part = chunks[start : start + _CHUNKS_PER_CALL]
        encoding = tokenizer.encode(
            part, is_pretokenized=True, add_special_tokens=False
        )
        lengths[start : start + len(part)] = np.bincount(
            np.array(encoding.word_ids, int), minlength=len(part)
        )
        ids.append(encoding.ids)
    return lengths, np.fromiter(chain.from_iterable(ids), np.int32)
