"""Text scoring with a sharded trigram language model trained on an entire corpus.

The model is never broadcast or collected. In both training and scoring, each trigram is shuffled to the shard of its
middle word, which is an ``ngram_trie`` in shared storage. All three words are identified by their 62-bit hashes,
regardless of vocabulary size. The most frequent words use short ids instead, purely to save space.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gridfold.llm.arrays import (
    hash_to_bucket,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    factorize_sorted,
    find_runs,
)
from gridfold.llm.corpus import Corpus, releasing_shuffles, stored
from gridfold.llm.ngram_trie import (
    NO_WORD,
    NgramCounts,
    Smoothing,
    NgramTrie,
    build_trie,
    mmap_arrays,
    save_arrays,
)
from gridfold.llm.parcels import (
    ID,
    INT64_CODEC,
    DELTA_CODEC,
    SHORT_ID_LIMIT,
    FieldCodec,
    ShuffleCodec,
    split_batches,
    ranked_ids,
)
from gridfold.llm.words import TokenizedTexts, hash_strings, text_batches
from gridfold.runtime import new_scratch_dir
from gridfold.storage import Folder

SHARD_TOKENS = 1 << 20

# Maximum number of words with a short id and a count in the layout. All other word counts are stored in the shards.
MAX_COMMON_WORDS = 1 << 20

_TRIGRAM_FIELDS = {"root": ID, "before": ID, "after": ID}
_PARTIAL_SUM_FIELDS = {
    "row": DELTA_CODEC,
    "n_tokens": INT64_CODEC,
    "n_known": INT64_CODEC,
    "log_counts": FieldCodec(np.float64),
    "score": INT64_CODEC,
}
_TOTALS_SCHEMA = "row long, n_tokens long, n_known long, log_counts double, score long"

# Scores are summed as fixed-point multiples of this unit, so the result doesn't depend on summation order.
_SCORE_UNIT = 2.0**-20


@dataclass(frozen=True)
class LanguageModel:
    """A trigram model stored in a folder that all executors can read."""

    folder: str

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        smoothing: Smoothing = Smoothing(),
        text_col: str = "text",
        shard_tokens: int = SHARD_TOKENS,
    ) -> "LanguageModel":
        """Train on all texts and save to ``folder``, which must not exist and defaults to a new one in shared storage.

        Tokens are the words, with ASCII letters lowercased, plus one end token per text, even a null or empty one.
        Duplicate rows are all counted. A model trained on no texts assigns all tokens the same probability.
        """
        spark = docs.sparkSession
        target = Folder(spark, folder or new_scratch_dir(spark))
        if target.exists():
            raise FileExistsError(target.path)
        folder, texts = target.uri(), docs.select(col(text_col).alias("text"))
        save_arrays(folder, "layout", _plan_layout(texts, shard_tokens))

        layout = _ModelLayout(folder)
        merge_codec = layout.partial_counts
        shard_codec = layout.counts

        def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            records = _build_shard_records(
                *_merge_trigram_counts(batches, merge_codec),
                _ModelLayout(folder),
                smoothing,
            )
            return iter(
                shard_codec.pack(
                    _partition_for_keys(records.root, shard_codec), *records
                ).to_batches()
            )

        def write_shard(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            save_arrays(
                folder,
                f"shard-{key[0].as_py()}",
                _build_shard(batches, _ModelLayout(folder), smoothing),
            )
            yield pa.record_batch({"shard": [key[0].as_py()]})

        partial_counts = texts.mapInArrow(
            lambda batches: _count_trigrams(batches, _ModelLayout(folder)),
            merge_codec.schema,
        )
        counts = (
            merge_codec.delivered(partial_counts)
            .groupBy("address")
            .applyInArrow(merge_counts, shard_codec.schema)
        )
        # Add a placeholder row per shard so that shards without any trigrams are still written.
        placeholders = spark.range(shard_codec.addresses).selectExpr(
            "id AS address", "0 AS records"
        )
        shards = (
            shard_codec.delivered(counts)
            .unionByName(placeholders, allowMissingColumns=True)
            .groupBy("address")
        )
        with releasing_shuffles(spark):
            shards.applyInArrow(write_shard, "shard long").count()
        return cls(folder)

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Add ``score``, the log10 probability of each whole text, and its ``perplexity``.

        Also adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and ``base_score``, an add-one
        unigram baseline. A null or empty text is a single end token. Identical texts get identical scores. Texts are
        never truncated, empty input gives empty output, and result columns overwrite existing columns of the same name.
        """
        corpus = Corpus(docs, id_col, text_col)
        folder = self.folder
        layout = _ModelLayout(self.folder)
        request_codec = layout.questions
        response_codec = ShuffleCodec(corpus.block_count(), **_PARTIAL_SUM_FIELDS)
        texts = corpus.select(text=text_col)
        requests = texts.mapInArrow(
            lambda batches: _emit_lookup_requests(batches, _ModelLayout(folder)),
            request_codec.schema,
        )
        # Any task can open any shard, so Spark is free to split the requests for a skewed shard.
        by_shard = (
            request_codec.delivered(requests)
            .hint("rebalance", "address")
            .sortWithinPartitions("address")
        )
        responses = by_shard.mapInArrow(
            lambda batches: _process_lookup_requests(batches, folder, response_codec),
            response_codec.schema,
        )
        by_block = response_codec.delivered(responses).groupBy("address")
        totals = by_block.applyInArrow(
            lambda packed: _sum_by_row(*response_codec.unpack(packed)), _TOTALS_SCHEMA
        )
        totals = totals.withColumn("score", col("score") * _SCORE_UNIT)
        log_denominator = float(np.log10(layout.tokens + layout.distinct_tokens + 1))
        return corpus.attach(
            totals.select(
                "row",
                "n_tokens",
                "n_known",
                lit(layout.tokens).cast("long").alias("train_tokens"),
                (col("log_counts") - col("n_tokens") * log_denominator).alias(
                    "base_score"
                ),
                "score",
                F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
            )
        )


class _ModelLayout:
    """Bounded-size model metadata that every task needs: the common words and the partitioning of trigrams.

    Word 0 is the boundary token, which ends one text and starts the next. A hot word that would fill much of a shard
    is salted into several slices, with root ids running consecutively from its own id. Its contexts are partitioned by
    the preceding word, and its bigrams by the following word. All slices are smoothed with the counts of the whole
    word, so slicing doesn't affect scores.
    """

    def __init__(self, folder: str):
        arrays = mmap_arrays(folder, "layout")
        self.tokens, self.distinct_tokens, num_singletons, num_shards = arrays[
            "totals"
        ].tolist()
        self.partial_counts = ShuffleCodec(
            num_shards, **_TRIGRAM_FIELDS, count=INT64_CODEC
        )
        self.counts = ShuffleCodec(
            num_shards,
            **_TRIGRAM_FIELDS,
            count=INT64_CODEC,
            preceders=INT64_CODEC,
            after_count=INT64_CODEC,
        )
        self.questions = ShuffleCodec(num_shards, **_TRIGRAM_FIELDS, row=DELTA_CODEC)
        self._common_words = arrays["common_words"]
        self._common_ids = arrays["common_ids"]
        self._counts = arrays["counts"]
        self._slices = arrays["slices"]
        self._unknown_count = max(num_singletons, 1)

    def trigrams(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``(middle, before, after)`` word ids of the trigram that ends at each token."""
        keys, codes = _encode_tokens(words)
        keys, inverse = np.unique(keys, return_inverse=True)
        nearest = np.searchsorted(self._common_words, keys, side="right") - 1
        ids = np.where(
            self._common_words[nearest] == keys,
            self._common_ids[nearest],
            keys + SHORT_ID_LIMIT,
        )[inverse][codes]
        return (
            ids,
            np.where(ids == self._common_ids[0], ids, np.roll(ids, 1)),
            np.roll(ids, -1),
        )

    def slices(self, ids: np.ndarray) -> np.ndarray:
        """Return the number of slices of each word, given its id or any of its root ids."""
        return self._slices.take(ids, mode="clip")

    def common_counts(self, ids: np.ndarray) -> np.ndarray:
        """Return the count of each common word, given its id or any of its root ids, and 0 for other words."""
        return self._counts.take(ids, mode="clip")

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return the unigram probabilities of words with the given counts.

        Out-of-vocabulary words share the same probability mass as the singletons, and are assumed to number two to
        four times the vocabulary size.
        """
        oov_count = self._unknown_count / (2 << self.distinct_tokens.bit_length())
        return np.where(counts > 0, counts, oov_count) / (
            self.tokens + self._unknown_count
        )


def _plan_layout(texts: DataFrame, shard_tokens: int) -> dict[str, np.ndarray]:
    """Count all words and build the arrays that back ``_ModelLayout``."""
    partial_counts = texts.mapInArrow(_count_words, "word long, count long")
    word_counts = stored(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    histogram = (
        word_counts.groupBy("count")
        .agg(count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    counts = histogram["count"].to_numpy()
    num_words = histogram["words"].to_numpy()
    num_tokens = int(counts @ num_words)
    max_rare_count = int(counts[num_words.cumsum() > MAX_COMMON_WORDS].max(initial=0))
    totals = np.array(
        [
            num_tokens,
            num_words.sum(),
            num_words[counts == 1].sum(),
            num_tokens // shard_tokens + 1,
        ]
    )
    slice_tokens = max(shard_tokens // 8, num_tokens // MAX_COMMON_WORDS) + 1

    common_words = (
        word_counts.filter((col("count") > max_rare_count) | (col("word") == 0))
        .toArrow()
        .sort_by("word")
    )
    keys, counts = (
        common_words[name].to_numpy() if num_tokens else np.zeros(1, np.int64)
        for name in ("word", "count")
    )
    order = np.argsort(-counts, kind="stable")
    ids = np.empty_like(keys)
    num_slices = counts[order] // slice_tokens + 1
    ids[order] = NO_WORD + 1 + lengths_to_offsets(num_slices)[:-1]
    # Arrays indexed by id are padded with a leading entry for NO_WORD and a trailing entry shared by all rare words.
    return {
        "totals": totals,
        "common_words": keys,
        "common_ids": ids,
        "counts": np.pad(np.repeat(counts[order], num_slices), 1),
        "slices": np.pad(np.repeat(num_slices, num_slices), 1, constant_values=1),
    }


def _encode_tokens(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary's hash keys and each token's index into them. Word 0 is prepended to each text."""
    keys = np.append((hash_strings(words.vocabulary) >> 2).astype(np.int64), 0)
    return keys, np.insert(words.codes, words.offsets[:-1], len(keys) - 1)


def _iter_word_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    for batch in batches:
        for chunk in text_batches(batch["text"]):
            yield batch[chunk], TokenizedTexts(batch["text"][chunk], lower_ascii=True)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, words in _iter_word_batches(batches):
        keys, codes = _encode_tokens(words)
        counts = np.bincount(codes)
        yield pa.record_batch({"word": keys[counts > 0], "count": counts[counts > 0]})


def _aggregate_trigrams(
    middle: np.ndarray, before: np.ndarray, after: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sum the counts of identical trigrams, and sort the result by last word and then by middle word."""
    keys = np.zeros(len(counts), np.int64)
    for vocabulary, codes in map(ranked_ids, (after, middle, before)):
        # Refactorize the composite keys so they fit in 64 bits for any vocabulary size.
        if (int(keys.max(initial=0)) + 1) * len(vocabulary) >> 63:
            keys = factorize_sorted(keys)[1]
        keys = keys * len(vocabulary) + codes
    order = np.argsort(keys)
    run_starts, _ = find_runs(keys[order])
    unique_idx = order[run_starts]
    return (
        middle[unique_idx],
        before[unique_idx],
        after[unique_idx],
        np.add.reduceat(counts[order], run_starts),
    )


def _build_shard_records(
    middle: np.ndarray,
    before: np.ndarray,
    after: np.ndarray,
    counts: np.ndarray,
    layout: _ModelLayout,
    smoothing: Smoothing,
) -> NgramCounts:
    """Build shard records from aggregated trigram counts.

    The input must include every trigram that ends in one of its bigrams or rare words.
    """
    run_starts, run_lengths = find_runs(after)
    rare_counts = np.repeat(
        np.add.reduceat(counts, run_starts) * (after[run_starts] >= SHORT_ID_LIMIT),
        run_lengths,
    )
    (run_starts, continuation_counts), num_slices = find_runs(
        after, middle
    ), layout.slices(middle)
    trigrams = (
        middle + before % num_slices,
        before,
        after,
        counts,
        np.repeat(continuation_counts, continuation_counts),
        rare_counts,
    )

    is_sliced = num_slices[run_starts] > 1
    idx, continuation_counts = run_starts[is_sliced], continuation_counts[is_sliced]
    bigrams = (
        middle[idx] + after[idx] % num_slices[idx],
        NO_WORD,
        after[idx],
        0,
        continuation_counts,
        rare_counts[idx],
    )

    groups, group_idx = factorize_sorted(
        middle[idx] * 2 + (continuation_counts > smoothing.bigram_discount)
    )
    num_slices = layout.slices(groups // 2)
    sums = (
        np.repeat(np.bincount(group_idx, weights).astype(np.int64), num_slices)
        for weights in (None, continuation_counts)
    )
    totals = concat_ranges(groups // 2, num_slices), NO_WORD, NO_WORD, *sums, 0
    return NgramCounts(
        *map(
            np.concatenate,
            zip(
                *(
                    np.broadcast_arrays(*fields)
                    for fields in (trigrams, bigrams, totals)
                )
            ),
        )
    )


def _partition_for_keys(keys: np.ndarray, codec: ShuffleCodec) -> np.ndarray:
    return hash_to_bucket(splitmix64(keys), codec.addresses)


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], layout: _ModelLayout
) -> Iterator[pa.RecordBatch]:
    """Emit each batch's trigram counts, partitioned by the last word if it is rare and by the last two otherwise."""
    for _, words in _iter_word_batches(batches):
        middle, before, after = layout.trigrams(words)
        aggregated = middle, _, after, _ = _aggregate_trigrams(
            middle, before, after, np.ones(len(middle), np.int64)
        )
        partition_ids = _partition_for_keys(
            after ^ splitmix64(middle).view(np.int64) * (after < SHORT_ID_LIMIT),
            layout.partial_counts,
        )
        yield from layout.partial_counts.pack(partition_ids, *aggregated).to_batches()


def _merge_trigram_counts(
    batches: Iterator[pa.RecordBatch], counts: ShuffleCodec
) -> tuple[np.ndarray, ...]:
    """Incrementally merge packed partial counts into a single entry per distinct trigram."""
    merged = (np.empty(0, np.int64),) * 4
    for packed in split_batches(batches):
        merged = _aggregate_trigrams(
            *map(np.concatenate, zip(merged, counts.unpack(packed)))
        )
    return merged


def _build_shard(
    batches: Iterator[pa.RecordBatch], layout: _ModelLayout, smoothing: Smoothing
) -> dict[str, np.ndarray]:
    packed = pa.Table.from_batches(batches)
    records = NgramCounts(
        *layout.counts.unpack(packed.filter(packed["root"].is_valid()))
    )
    unigram_probs = layout.unigram(
        records.after_count + layout.common_counts(records.after)
    )
    return build_trie(
        records, layout.slices(records.root) > 1, unigram_probs, smoothing
    )


def _emit_lookup_requests(
    batches: Iterator[pa.RecordBatch], layout: _ModelLayout
) -> Iterator[pa.RecordBatch]:
    """Emit a lookup request per token, plus a bigram request (no ``before`` word) if the middle word is sliced."""
    for batch, words in _iter_word_batches(batches):
        middle, before, after = layout.trigrams(words)
        rows = batch["row"].to_numpy()[parent_indices(words.counts + 1)]
        num_slices = layout.slices(middle)
        sliced_idx = np.flatnonzero(num_slices > 1)
        token_idx = parent_indices(1 + (num_slices > 1))
        roots = (middle + before % num_slices)[token_idx]
        before = before[token_idx]
        bigram_idx = sliced_idx + np.arange(len(sliced_idx))
        roots[bigram_idx], before[bigram_idx] = (
            middle[sliced_idx] + after[sliced_idx] % num_slices[sliced_idx],
            NO_WORD,
        )
        partition_ids = _partition_for_keys(roots, layout.questions)
        yield from layout.questions.pack(
            partition_ids, roots, before, after[token_idx], rows[token_idx]
        ).to_batches()


def _process_lookup_requests(
    batches: Iterator[pa.RecordBatch], folder: str, response_codec: ShuffleCodec
) -> Iterator[pa.RecordBatch]:
    """Process lookup requests sorted by shard, and emit each shard's partial sums per text, partitioned by text.

    Each token is the middle word of exactly one trigram, so its unigram probability is added by its own shard.
    """
    layout = _ModelLayout(folder)
    chunks = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*find_runs(batch["address"].to_numpy()))
    )
    for shard, requests in groupby(chunks, lambda chunk: chunk["address"][0].as_py()):
        trie = NgramTrie(mmap_arrays(folder, f"shard-{shard}"))
        for roots, before, after, rows in map(
            layout.questions.unpack, split_batches(requests)
        ):
            roots, root_codes = ranked_ids(roots)
            root_nodes, is_token = trie.find_roots(roots), before != NO_WORD
            counts = np.maximum(
                trie.root_counts(root_nodes), layout.common_counts(roots)
            )
            root_stats = (
                np.ones_like(counts),
                np.sign(counts),
                np.log10(counts + 1),
                np.log10(layout.unigram(counts)),
            )
            *terms, scores = (values[root_codes] * is_token for values in root_stats)
            scores += trie.log_factors(
                before,
                root_nodes[root_codes],
                after,
                ~is_token | (layout.slices(roots) == 1)[root_codes],
            )
            run_starts, _ = find_runs(rows)
            sums = (
                np.add.reduceat(values, run_starts)
                for values in (*terms, np.rint(scores / _SCORE_UNIT))
            )
            yield from response_codec.pack(
                _partition_for_keys(rows[run_starts], response_codec),
                rows[run_starts],
                *sums,
            ).to_batches()


def _sum_by_row(rows: np.ndarray, *terms: np.ndarray) -> pa.Table:
    order = np.argsort(rows)
    run_starts, _ = find_runs(rows[order])
    return pa.table(
        [
            rows[order[run_starts]],
            *(np.add.reduceat(values[order], run_starts) for values in terms),
        ],
        list(_PARTIAL_SUM_FIELDS),
    )
