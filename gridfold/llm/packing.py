"""Pack tokenised documents into training sequences using bounded-space online best-fit bin packing."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from gridfold.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from gridfold.llm.corpus import Corpus
from gridfold.llm.word_tokens import WordTokenizer
from gridfold.llm.words import text_batches
from gridfold.runtime import get_shuffle_partitions

SHARD_BYTES = 32 * 1024 * 1024

_PIECE_SCHEMA = (
    "piece int, start long, length long, ids binary, sequence_id long, offset long"
)


class BestFitPacker:
    """Online best-fit bin packing with a bounded number of open bins (Csirik and Johnson, 2001).

    A bitmask tracks free space: bit ``f`` is set while an open bin has exactly ``f`` free slots. The best fit for an
    item is the lowest set bit at or above its length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._spare_bins = open_bins
        self._free_bits = 0
        self._bins_by_free = defaultdict(list)
        self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item and return its bin id and offset. Close the fullest bin if a new one would exceed the limit."""
        if candidate_mask := self._free_bits >> length << length:
            bin_id, free_space = self._take_lowest(candidate_mask)
        else:
            bin_id, free_space = self._started, self._capacity
            self._started += 1
        if remaining := free_space - length:
            if not self._spare_bins:
                self._take_lowest(self._free_bits)
            self._bins_by_free[remaining].append(bin_id)
            self._free_bits |= 1 << remaining
            self._spare_bins -= 1
        return bin_id, self._capacity - free_space

    def _take_lowest(self, mask: int) -> tuple[int, int]:
        free_space = (mask & -mask).bit_length() - 1
        bin_id = self._bins_by_free[free_space].pop()
        if not self._bins_by_free[free_space]:
            self._free_bits ^= 1 << free_space
        self._spare_bins += 1
        return bin_id, free_space


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = 2048,
    end_id: int = 0,
    open_bins: int = 4096,
    splits_words: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full-length pieces and a remainder. Documents are sharded
    by id and each shard is packed independently, longest piece first, so the result doesn't depend on the input
    partitioning. ``splits_words`` declares that no token spans whitespace or joins a letter to a period or comma, so
    each distinct word only needs to be tokenised once. Disable it for tokenizers that don't guarantee this.

    Returns one row per piece with the id, ``piece`` (zero-based), ``start`` (token offset within the document),
    ``length``, ``ids`` (little-endian 32-bit), ``sequence_id`` and ``offset``. Other input columns are dropped. Null or
    empty text yields only the end token, and duplicate rows are packed separately. Pieces of equal length are placed
    in id order, nulls last. Empty input returns no rows.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("Packing needs room for a token and an open bin")
    corpus = Corpus(docs, id_col, text_col)
    shards = corpus.blocks(shard_bytes, id=id_col)
    shard_count = corpus.block_count(shard_bytes)
    tokenizer = WordTokenizer(tokenizer_json, splits_words)

    def pack_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches).sort_by("row")
        texts = shard["text"].combine_chunks()
        encode = tokenizer.encoder()
        pieces = pa.concat_tables(
            _split_documents(shard["id"][rows], encode(texts[rows]), capacity, end_id)
            for rows in text_batches(texts)
        )
        lengths = pieces["length"].to_numpy()
        packer = BestFitPacker(capacity, open_bins)
        order = np.argsort(-lengths, kind="stable")
        placements = np.empty((len(lengths), 2), np.int64)
        placements[order] = [packer.place(length) for length in lengths[order].tolist()]
        pieces = pieces.append_column(
            "sequence_id", [placements[:, 0] * shard_count + key[0].as_py()]
        )
        yield from pieces.append_column("offset", [placements[:, 1]]).to_batches()

    schema = StructType([shards.schema["id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    num_partitions = min(shard_count, get_shuffle_partitions(docs.sparkSession))
    partitioned = shards.withColumn("block", col("block").cast("int")).repartitionById(
        num_partitions, "block"
    )
    return (
        partitioned.groupBy("block")
        .applyInArrow(pack_shard, schema)
        .withColumnRenamed("id", id_col)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, its ``length`` and the start ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        F.sum("length").alias("length"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _split_documents(
    doc_ids: pa.ChunkedArray, tokens: pa.ListArray, capacity: int, end_id: int
) -> pa.Table:
    """Append ``end_id`` to each document and split it into pieces of at most ``capacity`` tokens."""
    counts, ids = from_list_array(tokens)
    ids = np.insert(ids, lengths_to_offsets(counts)[1:], end_id).astype("<u4")
    counts = counts + 1
    piece_counts = -(-counts // capacity)
    doc_indices = parent_indices(piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(counts[doc_indices] - piece_indices * capacity, capacity)
    byte_lists = to_list_array(lengths * ids.itemsize, ids.view(np.uint8))
    columns = {
        "id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": piece_indices * capacity,
        "length": lengths,
        "ids": pa.Array.from_buffers(
            pa.binary(),
            len(lengths),
            [None, byte_lists.buffers()[1], pa.py_buffer(ids)],
        ),
    }
    return pa.table(columns)
