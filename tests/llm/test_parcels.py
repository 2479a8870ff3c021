"""Test that shuffle routing and operator results are independent of the number of intermediate shuffle stages."""

import numpy as np
import pytest

from gridfold.llm import count_min, parcels
from gridfold.llm.language_model import LanguageModel
from gridfold.llm.parcels import HASH_CODEC, INT64_CODEC, DELTA_CODEC, ShuffleCodec
from gridfold.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpora import make_documents_df, make_edge_case_rows
from tests.support import assert_rows_equal


@pytest.mark.parametrize("fan_out", [4, 100])
def test_shuffle_round_trip_respects_fan_out_limit(spark, monkeypatch, fan_out):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    codec = ShuffleCodec(50, key=HASH_CODEC, rising=DELTA_CODEC, constant=INT64_CODEC)
    rng = np.random.default_rng(0)
    destinations = rng.integers(50, size=3000)
    values = rng.integers(-(2**63), 2**63, size=3000)
    packed = codec.pack(destinations, values.view(np.uint64), values, 7)
    assert len(packed) <= fan_out

    shuffled = codec.delivered(spark.createDataFrame(packed, codec.schema)).toArrow()
    keys, *value_columns = codec.unpack(shuffled)
    actual = (
        np.repeat(shuffled["address"].to_numpy(), shuffled["records"].to_numpy()),
        keys.view(np.int64),
        *value_columns,
    )
    assert_rows_equal(
        zip(*actual),
        [
            (destination, value, value, 7)
            for destination, value in zip(destinations, values)
        ],
    )
    assert all(len(field) == 0 for field in codec.unpack(packed[:0]))


def test_multi_stage_shuffle_matches_direct_shuffle(spark, monkeypatch):
    def run_operators():
        docs = make_documents_df(spark, make_edge_case_rows())
        scored_df = LanguageModel.fit(docs, shard_tokens=4000).score(docs)
        deduped_df = remove_repeated_substrings(docs, block_bytes=30_000)
        return scored_df.select("doc_id", "score").collect() + deduped_df.collect()

    expected = run_operators()
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    monkeypatch.setattr(count_min, "STRIPE_COUNTERS", 50_000)
    assert_rows_equal(run_operators(), expected, tolerance=0)
