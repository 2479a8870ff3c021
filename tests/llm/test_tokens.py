"""Tests for encoding, decoding and packing against the tokenizers library and a naive best-fit reference."""

import json
import random
import zlib
from hashlib import sha256
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridfold.llm import chunks
from gridfold.llm.bpe import ByteLevelBpeTokenizer, decode_ids, encode_texts
from gridfold.llm.chunks import ChunkEncoder, read_tokenizer
from gridfold.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from gridfold.llm.queries import (
    BYTE_TOKENIZER,
    PACKING_TOKENIZER,
    best_fit_packing,
    bpe_round_trip,
)
from gridfold.llm.word_tokens import WordTokenizer
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, read_rows

BYTE_JSON = read_tokenizer(BYTE_TOKENIZER)
WORD_JSON = read_tokenizer(PACKING_TOKENIZER)
BYTE_LIBRARY = Tokenizer.from_str(BYTE_JSON)
WORD_LIBRARY = Tokenizer.from_str(WORD_JSON)
BYTE_PAIRS = ByteLevelBpeTokenizer(BYTE_JSON)

EDGE_CASE_CHARS = [*" \n\t\r.,'!sA1é\u0301\xa0\u2028\u3000\x85\x1c\0😀Σİ\u088f"]
EDGE_CASE_CHARS += [" ", " the", "'ll", "<|endoftext|>", "<|startoftext|>"]


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        max_size=5,
    )
)
def test_bpe_encoding_matches_reference_for_arbitrary_text(texts):
    ids = ChunkEncoder(BYTE_PAIRS.encode)(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        encode_with_reference(BYTE_LIBRARY, text) for text in texts
    ]
    assert BYTE_PAIRS.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("length", [127, 128, 129, 5000])
def test_bpe_encoding_matches_reference_for_long_words(length):
    texts = [
        "a" * length,
        " " * length,
        "=" * length,
        "".join(random.Random(0).choices("theand", k=length)),
    ]
    assert ChunkEncoder(BYTE_PAIRS.encode)(pa.array(texts)).to_pylist() == [
        encode_with_reference(BYTE_LIBRARY, text) for text in texts
    ]


def test_spaces_merge_at_end_of_text_and_before_special_token():
    # Replace the last merged token with a double-space token, which many other vocabularies include.
    config = json.loads(BYTE_JSON)
    vocab = config["model"]["vocab"]
    merges = config["model"]["merges"]
    vocab["ĠĠ"] = vocab.pop("".join(merges[-1]).replace(" ", ""))
    merges[-1] = "Ġ Ġ" if isinstance(merges[0], str) else ["Ġ", "Ġ"]
    patched_json = json.dumps(config)
    texts = ["a  ", "b  <|endoftext|>", "c   d", "  ", "e"]
    ids = ChunkEncoder(ByteLevelBpeTokenizer(patched_json).encode)(pa.array(texts))
    reference = Tokenizer.from_str(patched_json)
    assert ids.to_pylist() == [encode_with_reference(reference, text) for text in texts]


def test_chunk_cache_eviction_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(chunks, "REMEMBERED_BYTES", 3000)
    encode = ChunkEncoder(BYTE_PAIRS.encode)
    texts = pa.array([generate_text(seed % 4, 100) for seed in range(9)])
    for i, text in enumerate(texts.to_pylist()):
        assert encode(texts[i : i + 1]).to_pylist() == [
            encode_with_reference(BYTE_LIBRARY, text)
        ]


def test_edge_case_documents_round_trip(spark):
    result_df = decode_ids(
        encode_texts(make_documents_df(spark, make_edge_case_rows()), BYTE_JSON),
        BYTE_JSON,
    )
    expected = [
        (doc_id, encode_with_reference(BYTE_LIBRARY, text), text or "")
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(result_df.select("doc_id", "ids", "text"), expected)


def test_decoding_matches_reference_for_malformed_and_unknown_ids(spark):
    id_lists = [
        [random.Random(seed + i).randrange(300) for i in range(9)] for seed in range(40)
    ]
    id_lists += [[50256, 99999, 64], []]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -1, 64]]], "ids array<int>"
    )
    expected = [
        BYTE_LIBRARY.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", "a"]
    assert [row.text for row in decode_ids(ids_df, BYTE_JSON).collect()] == expected


@pytest.mark.parametrize(
    "changes", [{}, {"normalizer": None}], ids=["lower_case", "keeping_case"]
)
def test_word_tokenizer_matches_reference_for_unicode_text(changes):
    tokenizer_json = json.dumps(json.loads(WORD_JSON) | changes)
    rng = random.Random(0)
    chars = [chr(code_point) for code_point in range(0x500)]
    texts = [f"{char} a{char}\n\n{char}b{char}." for char in chars]
    texts += [
        "".join(rng.choices([*chars[65:384], *EDGE_CASE_CHARS], k=9))
        for _ in range(500)
    ]
    texts += [generate_text(1, 500), "Theand" * 50, "", None]
    encode = WordTokenizer(tokenizer_json).encoder()
    reference = Tokenizer.from_str(tokenizer_json)
    for batch in (["1 + 2"], ["only plain words"], texts):
        assert encode(pa.array(batch)).to_pylist() == [
            encode_with_reference(reference, text) for text in batch
        ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelBpeTokenizer(WORD_JSON)


@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_bitset_packer_matches_naive_best_fit(lengths, max_open_bins):
    packer, fill_by_bin, open_fills = BestFitPacker(20, max_open_bins), {}, []
    for length in lengths:
        expected_offset = max(
            (fill for fill in open_fills if fill + length <= 20), default=0
        )
        if expected_offset:
            open_fills.remove(expected_offset)
        if expected_offset + length < 20:
            open_fills = [
                *sorted(open_fills)[: max_open_bins - 1],
                expected_offset + length,
            ]
        bin_id, actual_offset = packer.place(length)
        assert actual_offset == expected_offset == fill_by_bin.get(bin_id, 0)
        fill_by_bin[bin_id] = expected_offset + length


@pytest.mark.parametrize("splits_words", [True, False])
def test_packing_emits_each_token_once_in_contiguous_sequences(spark, splits_words):
    rng = random.Random(0)
    rows = make_edge_case_rows() + [
        (100 + i, "".join(rng.choices(EDGE_CASE_CHARS, k=30))) for i in range(200)
    ]
    rows += [(500, "a " * 63), (501, "a " * 64)]
    packed_df = pack_documents(
        make_documents_df(spark, rows),
        WORD_JSON,
        capacity=64,
        splits_words=splits_words,
        shard_bytes=100_000,
    )
    segments = sorted(
        packed_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )

    encoded_docs = [
        (doc_id, [*encode_with_reference(WORD_LIBRARY, text), 0])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, start // 64, start, ids[start : start + 64])
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 64)
    ]
    assert_rows_equal(
        [
            (*segment[:3], np.frombuffer(segment.ids, "<u4").tolist())
            for segment in segments
        ],
        expected,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for sequence_id, group in groupby(segments, lambda segment: segment.sequence_id):
        group = list(group)
        *offsets, length = accumulate((segment.length for segment in group), initial=0)
        assert (
            sequences[sequence_id].offsets == offsets
            and sequences[sequence_id].length == length <= 64
        )
        assert sequences[sequence_id].ids == b"".join(segment.ids for segment in group)


def test_packing_is_near_optimal_and_independent_of_partitioning(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    segments = pack_documents(docs_df, WORD_JSON).drop("ids").collect()
    assert (
        len({segment.sequence_id for segment in segments})
        <= 1.01 * sum(segment.length for segment in segments) / 2048
    )
    assert_rows_equal(
        pack_documents(docs_df.repartition(5), WORD_JSON).drop("ids"), segments
    )


def test_query_checksums_match_reference_for_all_sample_documents(spark, sample_dir):
    expected_round_trip, expected_segments = [], []
    for doc in read_rows(sample_dir, "documents"):
        bpe_ids, word_ids_with_eos = encode_with_reference(
            BYTE_LIBRARY, doc["text"]
        ), np.array([*encode_with_reference(WORD_LIBRARY, doc["text"]), 0], "<u4")
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, bpe_ids)), doc["text"] or "")
        )
        expected_round_trip.append((doc["doc_id"], len(bpe_ids), *digests))
        expected_segments += [
            (doc["doc_id"], start, zlib.crc32(word_ids_with_eos[start : start + 2048]))
            for start in range(0, len(word_ids_with_eos), 2048)
        ]
    assert_rows_equal(bpe_round_trip(spark, sample_dir), expected_round_trip)
    assert_rows_equal(
        best_fit_packing(spark, sample_dir).select("doc_id", "start", "ids_crc32"),
        expected_segments,
    )
