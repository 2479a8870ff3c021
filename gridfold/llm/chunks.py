"""Cached tokenization that encodes each distinct text chunk only once per task."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from gridfold.llm.arrays import to_list_array

REMEMBERED_BYTES = 16 * 1024 * 1024
_CHUNK_BATCH_SIZE = 1 << 15


def _byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


# UTF-8 lead bytes of all one-, two- and three-byte whitespace characters.
_WHITESPACE_LEAD_BYTE_MASKS = [
    _byte_mask(leads) for leads in (b"\t\n\v\f\r ", b"\xc2", b"\xe1\xe2\xe3")
]
_ASCII_LETTER_MASK = _byte_mask(
    bytes(code for code in range(128) if chr(code).isalpha())
)
CHUNK_DELIMITERS = " \n.,"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into roughly word-sized chunks, and return the chunks and each text's offset into them.

    Splits occur only where a pre-tokenizer that separates letters, punctuation and whitespace would end a token anyway:
    before a space or newline that starts a whitespace run, and between a letter and a period or comma.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_split = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    for width, lead_byte_mask in enumerate(_WHITESPACE_LEAD_BYTE_MASKS, 1):
        spaces = spaces[~lead_byte_mask[data.take(spaces - width, mode="clip")]]
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_split[spaces] = True
    is_split[punctuation] = _ASCII_LETTER_MASK[data[punctuation - 1]]
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    chunks = pa.Array.from_buffers(
        pa.large_string(),
        len(splits) - 1,
        [None, pa.py_buffer(splits), pa.py_buffer(data)],
    )
    return chunks, np.searchsorted(splits, offsets)


class ChunkEncoder:
    """Tokenize texts with a bounded chunk cache. ``encode_chunks`` returns the token counts and IDs of new chunks."""

    def __init__(
        self, encode_chunks: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
    ):
        self._encode_chunks = encode_chunks
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text."""
        if self._chunks.nbytes > REMEMBERED_BYTES:
            self._forget()
        chunks, text_offsets = split_chunks(texts)
        cached_count = len(self._chunks)
        encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        self._chunks = encoded.dictionary
        for start in range(cached_count, len(self._chunks), _CHUNK_BATCH_SIZE):
            new_chunks = self._chunks[start : start + _CHUNK_BATCH_SIZE]
            lengths, ids = self._encode_chunks(
                new_chunks.to_numpy(zero_copy_only=False).tolist()
            )
            self._lengths = np.concatenate([self._lengths, lengths], dtype=np.int32)
            self._ids = np.concatenate([self._ids, ids], dtype=np.int32)

        ids_by_chunk = to_list_array(self._lengths, self._ids).take(
            encoded.indices[cached_count:]
        )
        return pa.ListArray.from_arrays(
            ids_by_chunk.offsets.take(text_offsets), ids_by_chunk.values
        )

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.large_string())
        self._lengths = self._ids = np.empty(0, np.int32)
