"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) whose width scales with the corpus.

Each text block builds a sparse sketch listing the counters that its keys hash to. The sketches are merged by stripe
(a contiguous range of counters), and each stripe sends each block the totals of the counters it shares with other
blocks. A hot key therefore costs one record per block, and nothing is broadcast or collected.
"""

from collections.abc import Callable
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridfold.llm.arrays import hash_to_bucket, splitmix64
from gridfold.llm.parcels import (
    INT64_CODEC,
    DELTA_CODEC,
    INT32_CODEC,
    FieldCodec,
    ShuffleCodec,
)

# With two rows and four counters per key in each, about 5% of keys that occur once are overestimated.
DEPTH = 2
COUNTERS_PER_KEY = 4
BYTES_PER_WORD = 6
STRIPE_COUNTERS = 1 << 22


class KeyedBlock(Protocol):
    keys: np.ndarray


Block = TypeVar("Block", bound=KeyedBlock)


def with_count_estimates(
    blocks: DataFrame,
    block_count: int,
    corpus_bytes: int,
    parse_block: Callable[[pa.Table], Block],
    finalize: Callable[[Block, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Estimate the corpus-wide count of each key in each ``block``, and apply ``finalize`` to the block and its counts.

    ``parse_block`` extracts a block's 64-bit keys, about one per word. Counts are never underestimated, and a key gets
    the same estimate in every block.
    """
    width = COUNTERS_PER_KEY * (corpus_bytes // BYTES_PER_WORD + 1)
    n_stripes = DEPTH * width // STRIPE_COUNTERS + 1
    sketch_codec = ShuffleCodec(
        n_stripes,
        counter=FieldCodec(np.int32, rising=True),
        count=INT32_CODEC,
        sender=INT32_CODEC,
    )
    totals_codec = ShuffleCodec(block_count, counter=DELTA_CODEC, total=INT64_CODEC)

    def hash_to_counters(keys: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                row * width + hash_to_bucket(splitmix64(keys, row), width)
                for row in range(DEPTH)
            ]
        )

    def build_sketch(key: tuple, block: pa.Table) -> pa.Table:
        counters, counts = np.unique(
            hash_to_counters(parse_block(block).keys), return_counts=True
        )
        return sketch_codec.pack(
            *np.divmod(counters, STRIPE_COUNTERS), counts, key[0].as_py()
        )

    def merge_sketches(key: tuple, sketches: pa.Table) -> pa.Table:
        counters, counts, block_ids = sketch_codec.unpack(sketches)
        stripe = np.zeros(STRIPE_COUNTERS, np.int64)
        np.add.at(stripe, counters, counts.astype(np.int64))
        totals = stripe[counters]
        shared = np.flatnonzero(totals > counts)
        stripe_offset = np.int64(key[0].as_py() * STRIPE_COUNTERS)
        return totals_codec.pack(
            block_ids[shared], stripe_offset + counters[shared], totals[shared]
        )

    def estimate_counts(block: pa.Table, shared_totals: pa.Table) -> pa.Table:
        parsed, (shared, totals) = parse_block(block), totals_codec.unpack(
            shared_totals
        )
        counters, inverse, counts = np.unique(
            hash_to_counters(parsed.keys), return_inverse=True, return_counts=True
        )
        counts[np.searchsorted(counters, shared)] = totals
        return finalize(parsed, counts[inverse].reshape(DEPTH, -1).min(axis=0))

    sketches = sketch_codec.delivered(
        blocks.groupBy("block").applyInArrow(build_sketch, sketch_codec.schema)
    )
    totals_df = totals_codec.delivered(
        sketches.groupBy("address").applyInArrow(merge_sketches, totals_codec.schema)
    )
    return (
        blocks.groupBy("block")
        .cogroup(totals_df.groupBy("address"))
        .applyInArrow(estimate_counts, schema)
    )
