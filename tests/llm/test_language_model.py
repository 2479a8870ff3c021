"""Test the Elias-Fano trie against plain arrays, and the language model against an in-memory Kneser-Ney reference."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridfold.llm import language_model
from gridfold.llm.elias_fano import (
    EliasFano,
    TrieLevel,
    encode_trie_level,
    encode_sequence,
)
from gridfold.llm.language_model import LanguageModel
from gridfold.llm.ngram_trie import LOG_STEP, Smoothing, mmap_arrays, save_arrays
from gridfold.llm.parcels import SHORT_ID_LIMIT, ranked_ids
from gridfold.llm.queries import language_model_scores
from tests.llm.corpora import make_documents_df, make_edge_case_rows, split_words
from tests.support import assert_rows_equal

NUMBERS = st.integers(0, 300) | st.integers(0, 2**62)
END_TOKEN = " "


def tokenize_with_end_token(text):
    return [*split_words(text, lower=True), END_TOKEN]


def fit_kneser_ney(training_texts, smoothing):
    """Fit a reference trigram model and return a function that computes a text's log10 probability."""

    def extract_trigrams(text):
        tokens = [END_TOKEN, END_TOKEN, *tokenize_with_end_token(text)]
        return zip(tokens, tokens[1:], tokens[2:])

    unigram_counts = Counter()
    trigram_counts = defaultdict(Counter)
    continuation_counts = defaultdict(Counter)
    for w1, w2, w3 in (
        trigram for text in training_texts for trigram in extract_trigrams(text)
    ):
        unigram_counts[w3] += 1
        trigram_counts[w1, w2][w3] += 1
    for (_, w2), next_counts in trigram_counts.items():
        continuation_counts[w2].update(next_counts.keys())
    oov_count = max(list(unigram_counts.values()).count(1), 1)

    def interpolate(next_counts, word, discount, lower_order_prob):
        backoff_mass = (
            sum(min(count, discount) for count in next_counts.values())
            + smoothing.strength
        )
        return (
            max(next_counts[word] - discount, 0) + backoff_mass * lower_order_prob
        ) / (next_counts.total() + smoothing.strength)

    def compute_probability(w1, w2, w3):
        unigram_prob = (
            unigram_counts[w3] or oov_count / (2 << len(unigram_counts).bit_length())
        ) / (unigram_counts.total() + oov_count)
        bigram_prob = interpolate(
            continuation_counts[w2], w3, smoothing.bigram_discount, unigram_prob
        )
        return interpolate(
            trigram_counts[w1, w2], w3, smoothing.trigram_discount, bigram_prob
        )

    return lambda text: sum(
        math.log10(compute_probability(*trigram)) for trigram in extract_trigrams(text)
    )


@given(st.lists(st.integers(0, 300)) | st.lists(NUMBERS), st.lists(NUMBERS))
def test_elias_fano_indexing_and_search_match_numpy(values, extra_targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        values + extra_targets, np.int64
    )
    encoded = EliasFano(encode_sequence(values))
    positions, is_equal = encoded.successor(targets)
    assert encoded[np.arange(len(values))].tolist() == values.tolist()
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


@pytest.mark.parametrize("top", [10**4, 10**7, 2**62])
@pytest.mark.parametrize("questions", [10, 40_000])
def test_elias_fano_handles_small_and_large_query_batches(top, questions):
    rng = np.random.default_rng(0)
    values = np.sort(rng.integers(0, top, 20_000))
    indices = rng.integers(0, 20_000, questions)
    encoded = EliasFano(encode_sequence(values))
    targets = values[indices] + indices % 2
    positions, is_equal = encoded.successor(targets)
    assert encoded[indices].tolist() == values[indices].tolist()
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


@given(st.lists(NUMBERS | st.integers(SHORT_ID_LIMIT - 1, SHORT_ID_LIMIT + 1)))
def test_ranks_short_and_long_ids_in_sorted_order(ids):
    distinct_ids, ranks = ranked_ids(np.array(ids, np.int64))
    assert distinct_ids.tolist() == sorted(set(ids))
    assert distinct_ids[ranks].tolist() == ids


def test_elias_fano_encoding_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 64 * 10_000, 10_000))
    assert 8 * encode_sequence(values).nbytes / len(values) < 2.1 + 6


@given(st.sets(st.tuples(st.integers(0, 5), st.integers(0, 9))))
def test_trie_level_lookup_is_scoped_to_parent(nodes):
    nodes, queries = sorted(nodes), [
        (parent, label) for parent in range(-1, 6) for label in range(25)
    ]
    level = TrieLevel(
        *encode_trie_level(*np.array(nodes, np.int64).reshape(-1, 2).T, 6)
    )
    assert level.find(*np.array(queries).T).tolist() == [
        nodes.index(query) if query in nodes else -1 for query in queries
    ]


def test_saved_arrays_are_memory_mapped(tmp_path):
    save_arrays(tmp_path.as_uri(), "some", {"values": np.arange(5000)})
    values = mmap_arrays(tmp_path.as_uri(), "some")["values"]
    assert (
        values.tolist() == list(range(5000))
        and not values.flags.owndata
        and not values.flags.writeable
    )


def test_scores_match_kneser_ney_within_quantisation_error(spark):
    rng = random.Random(0)
    smoothing = Smoothing(0.7, 0.8, 1.0)
    phrases = [
        " ".join(f"w{rng.randrange(400)}" for _ in range(rng.randint(1, 4)))
        for _ in range(300)
    ]
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(80)] + [
        "never seen",
        *phrases[:9],
        "",
        None,
    ]
    model = LanguageModel.fit(
        make_documents_df(spark, enumerate(texts[:60])),
        smoothing=smoothing,
        shard_tokens=1000,
    )
    reference_score = fit_kneser_ney(texts[:60], smoothing)
    for row in (
        LanguageModel(model.folder)
        .score(make_documents_df(spark, enumerate(texts)))
        .collect()
    ):
        assert row.score == pytest.approx(
            reference_score(row.text), abs=1.5 * LOG_STEP * math.sqrt(row.n_tokens)
        )


@pytest.mark.parametrize(
    "common_words, shard_tokens, smoothing",
    [
        (1, 1 << 20, Smoothing()),
        (40, 400, Smoothing()),
        (1 << 20, 400, Smoothing(1.5, 0.5, 1.0)),
    ],
)
def test_scores_match_kneser_ney_for_rare_and_sharded_words(
    spark, monkeypatch, common_words, shard_tokens, smoothing
):
    monkeypatch.setattr(language_model, "MAX_COMMON_WORDS", common_words, raising=False)
    rng = random.Random(0)
    words = [f"w{i}" for i in range(600)]
    training = [
        " ".join(rng.choices(words, [1 / (i + 1) for i in range(600)], k=20))
        for _ in range(300)
    ]
    texts = [
        *training[:20],
        *(f"w1 w0 {word}" for word in words),
        *(f"new{i} w0 other{i}" for i in range(300)),
    ]
    model = LanguageModel.fit(
        make_documents_df(spark, enumerate(training)),
        smoothing=smoothing,
        shard_tokens=shard_tokens,
    )
    reference_score = fit_kneser_ney(training, smoothing)
    for row in model.score(make_documents_df(spark, enumerate(texts))).collect():
        assert row.score == pytest.approx(
            reference_score(row.text), abs=1.5 * LOG_STEP * math.sqrt(row.n_tokens)
        )


def test_singleton_trigram_scores_higher_than_unseen_trigram(spark):
    # Both scored texts have the same unigram and bigram frequencies.
    training = [f"first{i} middle last{i}" for i in range(100)]
    model = LanguageModel.fit(make_documents_df(spark, enumerate(training)))
    docs = make_documents_df(
        spark, enumerate(["first0 middle last0", "first0 middle last1"])
    )
    seen, unseen = model.score(docs).orderBy("doc_id").collect()
    assert seen.score > unseen.score + 5 * LOG_STEP


@pytest.mark.parametrize(
    "training, shard_tokens",
    [(make_edge_case_rows()[3:], 4000), (make_edge_case_rows()[:2], 1), ([], 4000)],
)
def test_counts_are_exact_when_common_words_span_shards(spark, training, shard_tokens):
    counts = Counter(
        token for _, text in training for token in tokenize_with_end_token(text)
    )
    model = LanguageModel.fit(
        make_documents_df(spark, training), shard_tokens=shard_tokens
    )
    result = model.score(make_documents_df(spark, make_edge_case_rows())).collect()
    add_one_total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 1) / add_one_total) for token in tokens),
        )
        for doc_id, tokens in (
            (doc_id, tokenize_with_end_token(text))
            for doc_id, text in make_edge_case_rows()
        )
    ]
    assert_rows_equal(
        [
            (row.doc_id, row.n_tokens, row.n_known, row.train_tokens, row.base_score)
            for row in result
        ],
        expected,
    )
    assert all(-math.inf < row.score <= 0 for row in result)


def test_fit_raises_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        LanguageModel.fit(make_documents_df(spark, []), str(tmp_path))


def test_model_outperforms_unigram_baseline_on_held_out_data(spark, sample_dir):
    scores_df = language_model_scores(spark, sample_dir).filter("held_out")
    model_score, baseline_score = scores_df.agg(
        F.sum("score"), F.sum("base_score")
    ).first()
    assert baseline_score < model_score < 0
