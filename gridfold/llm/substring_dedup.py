"""Remove duplicate passages, using a count-min sketch as a prefilter."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from gridfold.llm.arrays import hash_to_bucket, list_sums, find_runs, to_list_array
from gridfold.llm.corpus import Corpus, column_named, unique_column_name
from gridfold.llm.count_min import with_count_estimates
from gridfold.llm.parcels import (
    HASH_CODEC,
    DELTA_CODEC,
    HASH32_CODEC,
    INT32_CODEC,
    FieldCodec,
    ShuffleCodec,
)
from gridfold.llm.words import BATCH_BYTES, TokenizedTexts, span_hashes

# A window is identified by a 96-bit hash (key and check) and located by its word offset within its block.
_CANDIDATE_FIELDS = {
    "key": HASH_CODEC,
    "check": HASH32_CODEC,
    "block": INT32_CODEC,
    "start": DELTA_CODEC,
    "is_repeated": FieldCodec(np.bool_),
}
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_words array<struct<start:long,length:long>>"


def remove_repeated_substrings(
    docs: DataFrame,
    width: int = 35,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Remove every word covered by a ``width``-word window that occurs more than once, within or across documents.

    The first pass builds a count-min sketch of all windows, and the second groups only those estimated to repeat. The
    sketch never underestimates, so no duplicates are missed. Duplicates are detected on the original input, and all
    occurrences are removed, including the first.

    Returns the documents with their remaining text, ``n_words``, ``n_removed`` and ``removed_words`` (spans of
    ``length`` words from a zero-based ``start``). Retained words keep their trailing whitespace. Texts with fewer than
    ``width`` words, including null and empty ones, are unchanged. Duplicate rows count as repeats of each other. Texts
    are never truncated, empty input returns no rows, and output columns overwrite existing columns of the same name.
    """
    if width < 1:
        raise ValueError("A window needs at least one word")
    corpus = Corpus(docs, id_col, text_col)
    passthrough_cols = [
        lit("").alias(name) if name == text_col else column_named(name)
        for name in docs.columns
    ]
    blocks = corpus.blocks(block_bytes, doc=struct(*passthrough_cols))
    block_count = corpus.block_count(block_bytes)
    shard_codec = ShuffleCodec(block_count // 2 + 1, **_CANDIDATE_FIELDS)
    block_codec = ShuffleCodec(block_count, start=DELTA_CODEC)

    def confirm_duplicates(candidates: pa.Table) -> pa.Table:
        keys, checksums, block_ids, starts, is_repeated = shard_codec.unpack(candidates)
        is_repeated |= _mark_duplicates(keys, checksums)[1]
        return block_codec.pack(block_ids[is_repeated], starts[is_repeated])

    candidates = with_count_estimates(
        blocks,
        block_count,
        corpus.size,
        lambda block: _Windows(block, width),
        lambda windows, estimates: windows.candidates(estimates > 1, shard_codec),
        shard_codec.schema,
    )
    confirmed = (
        shard_codec.delivered(candidates)
        .groupBy("address")
        .applyInArrow(confirm_duplicates, block_codec.schema)
    )
    duplicates = block_codec.delivered(confirmed)

    result_col = unique_column_name(docs, "found")
    schema = (
        StructType()
        .add(blocks.schema["doc"])
        .add(result_col, StructType.fromDDL(_RESULT_SCHEMA))
    )

    def deduplicate_block(block: pa.Table, packed: pa.Table) -> pa.Table:
        block = block.sort_by("row")
        return pa.table(
            {
                "doc": block["doc"],
                result_col: _remove_windows(
                    block["text"], *block_codec.unpack(packed), width
                ),
            }
        )

    deduplicated = (
        blocks.groupBy("block")
        .cogroup(duplicates.groupBy("address"))
        .applyInArrow(deduplicate_block, schema)
    )
    output_cols = {
        text_col if name == "text" else name: col(result_col)[name]
        for name in schema[result_col].dataType.names
    }
    return (
        deduplicated.select("doc.*", result_col)
        .withColumns(output_cols)
        .drop(result_col)
    )


class _Windows:
    """The hashed sliding word windows of a block, in row order."""

    def __init__(self, block: pa.Table, width: int):
        words = TokenizedTexts(block.sort_by("row")["text"])
        self._block = block["block"][0].as_py()
        self._width = width
        self._hashes = words.hashes()
        _, self._starts = words.windows(width)
        self.keys = span_hashes(self._hashes, self._starts, self._starts + width)

    def candidates(
        self, is_candidate: np.ndarray, shard_codec: ShuffleCodec
    ) -> pa.Table:
        """Pack the candidate windows, partitioned into shards by hash.

        To avoid hot keys, only the first occurrence of a window in the block goes to its hash shard. Later occurrences
        are already known to be duplicates, so they are sent with a zeroed hash to a shard derived from the block id.
        """
        keys = self.keys[is_candidate]
        starts = self._starts[is_candidate]
        checksums = span_hashes(
            self._hashes, starts, starts + self._width, seed=1
        ).astype(np.uint32)
        is_first, is_repeated = _mark_duplicates(keys, checksums)
        addresses = np.where(
            is_first,
            hash_to_bucket(keys, shard_codec.addresses),
            self._block % shard_codec.addresses,
        )
        return shard_codec.pack(
            addresses,
            keys * is_first,
            checksums * is_first,
            self._block,
            starts,
            is_repeated,
        )


def _mark_duplicates(
    keys: np.ndarray, checksums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the first occurrence of each window and for all occurrences of duplicated windows."""
    order = np.lexsort((checksums, keys))
    starts, counts = find_runs(keys[order], checksums[order])
    is_first, is_repeated = np.zeros((2, len(keys)), bool)
    is_first[order[starts]] = True
    is_repeated[order] = np.repeat(counts > 1, counts)
    return is_first, is_repeated


def _remove_windows(
    texts: pa.ChunkedArray, starts: np.ndarray, width: int
) -> pa.StructArray:
    """Remove the windows at the given start offsets from a block's texts."""
    words = TokenizedTexts(texts)
    is_covered = words.covered(starts, width)
    doc_indices = words.owners()
    span_starts, lengths = find_runs(is_covered, doc_indices)
    span_starts, lengths = (
        span_starts[is_covered[span_starts]],
        lengths[is_covered[span_starts]],
    )
    doc_indices = doc_indices[span_starts]
    span_starts -= words.offsets[doc_indices]

    remaining = texts.cast(pa.binary()).to_pylist()
    for i, count in zip(*find_runs(doc_indices)):
        remaining[doc_indices[i]] = _remove_word_spans(
            remaining[doc_indices[i]],
            span_starts[i : i + count],
            lengths[i : i + count],
        )
    spans = pa.StructArray.from_arrays([span_starts, lengths], ["start", "length"])
    fields = {
        "text": pa.array(remaining, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "n_removed": list_sums(words.counts, is_covered),
        "removed_words": to_list_array(
            np.bincount(doc_indices, minlength=len(texts)), spans
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _remove_word_spans(
    text: bytes, span_starts: np.ndarray, lengths: np.ndarray
) -> bytes:
    """Remove word spans from a text. If a span ends the text, the whitespace before it is also stripped."""
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_space = (byte_values == 32) | ((byte_values >= 9) & (byte_values <= 13))
    word_offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    keep_starts = [0, *word_offsets[span_starts + lengths]]
    keep_ends = [*word_offsets[span_starts], len(text)]
    remaining = b"".join(text[start:end] for start, end in zip(keep_starts, keep_ends))
    return remaining.rstrip() if keep_starts[-1] == len(text) else remaining
