"""Codecs for efficiently shuffling large numbers of small records.

One Spark row per word would be several times larger than the corpus itself. Instead, each task packs all its records
for a destination address into a single row, storing each field as a compressed array. With many addresses the packed
rows would be nearly empty, so records go through a multi-stage shuffle in which each stage partitions them more finely.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridfold.llm.arrays import slices_by_weight, find_runs

# Maximum number of packed rows that a batch of records is split into.
FAN_OUT = 2048
RECORDS_PER_BATCH = 1 << 19
SHORT_ID_LIMIT = 1 << 23


class FieldCodec(NamedTuple):
    """Compression codec for one field. Numbers are byte-shuffled, after delta encoding if ``rising`` is set."""

    dtype: type
    is_number: bool = True
    rising: bool = False

    def encode(self, values: np.ndarray) -> bytes:
        values = (np.diff(values, prepend=0) if self.rising else values).astype(
            self.dtype
        )
        raw = (
            values.view(np.uint8).reshape(len(values), -1).T
            if self.is_number
            else values
        )
        return pa.compress(np.ascontiguousarray(raw).tobytes(), "zstd", asbytes=True)

    def decode(self, encoded: bytes, count: int) -> np.ndarray:
        raw = np.frombuffer(
            pa.decompress(encoded, count * np.dtype(self.dtype).itemsize, "zstd"),
            np.uint8,
        )
        values = (raw.reshape(-1, count).T.ravel() if self.is_number else raw).view(
            self.dtype
        )
        return values.cumsum(dtype=self.dtype) if self.rising else values


class IdFieldCodec(FieldCodec):
    """Codec for ids that are mostly below ``SHORT_ID_LIMIT``. The rest are stored raw and replaced by a sentinel."""

    def encode(self, values: np.ndarray) -> bytes:
        overflow = values[values >= SHORT_ID_LIMIT].astype(self.dtype).tobytes()
        return (
            len(overflow).to_bytes(4, "little")
            + overflow
            + INT32_CODEC.encode(np.minimum(values, SHORT_ID_LIMIT))
        )

    def decode(self, encoded: bytes, count: int) -> np.ndarray:
        overflow_end = 4 + int.from_bytes(encoded[:4], "little")
        values = INT32_CODEC.decode(encoded[overflow_end:], count).astype(self.dtype)
        values[values == SHORT_ID_LIMIT] = np.frombuffer(
            encoded[4:overflow_end], self.dtype
        )
        return values


ID = IdFieldCodec(np.int64)
HASH_CODEC = FieldCodec(np.uint64, is_number=False)
HASH32_CODEC = FieldCodec(np.uint32, is_number=False)
INT64_CODEC = FieldCodec(np.int64)
INT32_CODEC = FieldCodec(np.int32)
DELTA_CODEC = FieldCodec(np.int64, rising=True)


class ShuffleCodec:
    """Packs records with the given fields and routes them to one of ``addresses`` numbered destinations.

    A packed row has the columns ``address``, ``records`` (the record count) and one column per field. Until the last
    shuffle stage, ``address`` identifies a range of addresses and ``within`` holds each record's offset in that range.
    """

    def __init__(self, addresses: int, **fields: FieldCodec):
        self.addresses = addresses
        self._fields = fields
        self._spans = [1]
        while self._spans[0] * FAN_OUT < addresses:
            self._spans.insert(0, self._spans[0] * FAN_OUT)
        self.schema = "address long, records long, " + ", ".join(
            f"`{name}` binary" for name in (*fields, "within")
        )

    def pack(self, addresses: np.ndarray, *values: np.ndarray | int) -> pa.Table:
        """Pack records, given as one array per field, into rows. Scalars are broadcast to every record."""
        return self._pack(
            self._spans[0],
            addresses,
            [np.broadcast_to(field, addresses.shape) for field in values],
        )

    def delivered(self, packed: DataFrame) -> DataFrame:
        """Run any intermediate shuffle stages, so that each packed row has its records' final address."""
        for span, next_span in pairwise(self._spans):
            shuffled = packed.hint("rebalance", "address").sortWithinPartitions(
                "address"
            )
            packed = shuffled.mapInArrow(
                partial(self._relay, span, next_span), self.schema
            )
        return packed

    def unpack(self, packed: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        """Decode packed rows into one array per field, preserving row order."""
        return [
            _decode_field(packed, name, codec) for name, codec in self._fields.items()
        ]

    def _pack(
        self, span: int, addresses: np.ndarray, values: Sequence[np.ndarray]
    ) -> pa.Table:
        buckets = addresses.astype(np.int64) // span
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
        )
        starts, counts = find_runs(buckets[order])

        def encode_column(codec: FieldCodec, column: np.ndarray) -> pa.Array:
            return pa.array(
                [codec.encode(chunk) for chunk in np.split(column[order], starts)[1:]],
                pa.binary(),
            )

        encoded = dict(
            zip(
                self._fields,
                map(encode_column, self._fields.values(), values),
                strict=True,
            )
        )
        offsets = (
            encode_column(INT64_CODEC, addresses % span)
            if span > 1
            else pa.nulls(len(starts), pa.binary())
        )
        return pa.table(
            {
                "address": buckets[order[starts]],
                "records": counts,
                **encoded,
                "within": offsets,
            }
        )

    def _relay(
        self, span: int, next_span: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            base_addresses = np.repeat(
                batch["address"].to_numpy() * span, batch["records"].to_numpy()
            )
            yield from self._pack(
                next_span,
                base_addresses + _decode_field(batch, "within", INT64_CODEC),
                self.unpack(batch),
            ).to_batches()


def ranked_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and each id's index among them. Short ids use a bitmap to avoid sorting."""
    long_positions = np.flatnonzero(ids >= SHORT_ID_LIMIT)
    long_ids, long_ranks = np.unique(ids[long_positions], return_inverse=True)
    # Map all long ids to one extra slot at the end of the bitmap.
    slots = ids.copy()
    slots[long_positions] = -1
    is_seen = np.zeros(slots.max(initial=0) + 2, bool)
    is_seen[slots] = True
    short_ids = np.flatnonzero(is_seen[:-1])
    rank_by_id = np.empty(len(is_seen), np.int32)
    rank_by_id[short_ids] = np.arange(len(short_ids))
    ranks = rank_by_id[slots].astype(np.int64)
    ranks[long_positions] = len(short_ids) + long_ranks
    return np.concatenate([short_ids, long_ids]), ranks


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches of packed rows into slices of about ``RECORDS_PER_BATCH`` records."""
    return (
        batch[rows]
        for batch in batches
        for rows in slices_by_weight(batch["records"].to_numpy(), RECORDS_PER_BATCH)
    )


def _decode_field(
    packed: pa.Table | pa.RecordBatch, name: str, codec: FieldCodec
) -> np.ndarray:
    chunks = map(codec.decode, packed[name].to_pylist(), packed["records"].to_pylist())
    return np.concatenate([np.empty(0, codec.dtype), *chunks])
