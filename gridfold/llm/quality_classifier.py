"""Score text quality with a factorisation machine (Rendle, 2010).

Each feature has a linear weight and a low-rank factor vector, and each pairwise interaction is the dot product of two
such vectors. The sum over all pairs equals half the difference between the square of the sum and the sum of squares,
so scoring is linear in the number of features present in a text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    log2,
    pmod,
    xxhash64,
)

from gridfold.llm.arrays import (
    hash_to_bucket,
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from gridfold.llm.corpus import apply_text_udf
from gridfold.llm.text_statistics import sum_over_words, compute_text_statistics
from gridfold.llm.words import TokenizedTexts, hash_strings

WORD_SLOTS = 4096
METADATA_SLOTS = 64
STRUCTURE_SLOTS = 12

_STEPS = 600
_ROWS_PER_STEP = 64
_LEARNING_RATE = 0.05
_HASHED_PENALTY, _STRUCTURE_PENALTY = 1e-2, 1e-4
_MODEL_SCHEMA = (
    "weights array<float>, factors array<array<float>>, metadata array<string>"
)


@dataclass(frozen=True)
class QualityClassifier:
    """A factorisation machine: per-slot ``weights``, ``factors`` of shape (rank, slots), and metadata column names."""

    weights: np.ndarray
    factors: np.ndarray
    metadata: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        metadata: Sequence[str] = (),
        rank: int = 4,
        max_rows: int = 10_000,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "QualityClassifier":
        """Train on 0/1 labels joined by id, using hashed words, structural features and hashed ``metadata`` values.

        At most ``max_rows`` labelled documents are sampled by id hash. Only their sparse features, bounded by the
        number of slots, are collected to the driver. Rows with a null label or id are ignored, and multiple labels
        for an id are averaged. With no labels, every score is 0.5.
        """
        doc_labels = labels.select(
            col(id_col).alias("id"), col(label_col).cast("double").alias("label")
        ).dropna()
        doc_labels = doc_labels.groupBy("id").agg(avg("label").alias("label"))
        inputs = docs.select(id_col, text_col, _metadata_slots(metadata)).toDF(
            "id", "text", "slots"
        )
        sampled_labels = (
            doc_labels.join(inputs.select("id"), "id", "left_semi")
            .orderBy(xxhash64("id"))
            .limit(max_rows)
        )
        features = apply_text_udf(
            _extract_feature_lists,
            "slots array<short>, values array<float>",
            "text",
            "slots",
        )
        sort_key = xxhash64("id", "text").alias("order")
        examples = inputs.join(broadcast(sampled_labels), "id").select(
            sort_key, "label", features.alias("x")
        )
        sample = (
            examples.select("order", "label", "x.*")
            .orderBy("order")
            .limit(max_rows)
            .toArrow()
        )

        model = cls(*_zero_parameters(rank), tuple(metadata))
        if len(sample):
            (counts, slots), (_, values) = (
                from_list_array(sample[name].combine_chunks())
                for name in ("slots", "values")
            )
            model._descend(
                counts, slots.astype(np.int64), values, sample["label"].to_numpy()
            )
        return model

    def score(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if ``score >= threshold``.

        Null text is treated as empty, and null metadata is hashed like any other value. Rows are scored independently
        without a shuffle, so duplicate rows are kept and get the same score. Texts are never truncated, empty input
        returns no rows, and output columns overwrite existing columns of the same name.
        """

        def predict_proba(texts: pa.Array, metadata: pa.ListArray) -> pa.Array:
            return pa.array(self.forward(*_extract_features(texts, metadata))[0])

        scored = docs.withColumn(
            "score",
            apply_text_udf(
                predict_proba, "double", text_col, _metadata_slots(self.metadata)
            ),
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def forward(
        self, counts: np.ndarray, slots: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each sparse row's probability and its sum per latent factor. Rows must be non-empty."""
        starts = lengths_to_offsets(counts)[:-1]
        terms = self.factors[:, slots] * values
        factor_sums = np.add.reduceat(terms, starts, axis=1, dtype=np.float64)
        unary_sums = np.add.reduceat(
            self.weights[slots] * values - (terms**2).sum(axis=0) / 2,
            starts,
            dtype=np.float64,
        )
        return (
            1 + np.tanh((unary_sums + (factor_sums**2).sum(axis=0) / 2) / 2)
        ) / 2, factor_sums

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to ``path``, which must not already exist."""
        row = self.weights.tolist(), self.factors.tolist(), list(self.metadata)
        spark.createDataFrame([row], _MODEL_SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a saved model."""
        weights, factors, metadata = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        return cls(np.float32(weights), np.float32(factors), tuple(metadata))

    def _descend(
        self,
        counts: np.ndarray,
        slots: np.ndarray,
        values: np.ndarray,
        labels: np.ndarray,
    ) -> None:
        """Minimise the L2-regularised log loss with Adam (Kingma and Ba, 2015) on random mini-batches."""
        rng = np.random.default_rng(0)
        starts = lengths_to_offsets(counts)
        num_features = len(self.weights)
        self.factors[:] = rng.normal(0, 0.01, self.factors.shape)
        penalty = np.where(
            np.arange(num_features) < STRUCTURE_SLOTS,
            _STRUCTURE_PENALTY,
            _HASHED_PENALTY,
        )
        first_moment, second_moment = np.zeros((2, 1 + len(self.factors), num_features))
        for step in range(1, _STEPS + 1):
            batch_rows = rng.integers(len(labels), size=_ROWS_PER_STEP)
            entries = concat_ranges(starts[batch_rows], counts[batch_rows])
            row_indices = parent_indices(counts[batch_rows])
            batch_slots, batch_values = slots[entries], values[entries]
            probabilities, factor_sums = self.forward(
                counts[batch_rows], batch_slots, batch_values
            )
            weight_grad = (
                (probabilities - labels[batch_rows])[row_indices]
                * batch_values
                / _ROWS_PER_STEP
            )
            entry_grads = [
                weight_grad,
                *(
                    weight_grad
                    * (
                        factor_sums[:, row_indices]
                        - self.factors[:, batch_slots] * batch_values
                    )
                ),
            ]
            gradient = np.array(
                [np.bincount(batch_slots, grad, num_features) for grad in entry_grads]
            )
            gradient += penalty * np.vstack([self.weights, self.factors])

            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-4)
            )
            update = _LEARNING_RATE * (1 - step / _STEPS) * direction
            self.weights[:] -= update[0]
            self.factors[:] -= update[1:]


def _zero_parameters(rank: int) -> tuple[np.ndarray, np.ndarray]:
    num_features = STRUCTURE_SLOTS + METADATA_SLOTS + WORD_SLOTS
    return np.zeros(num_features, np.float32), np.zeros(
        (rank, num_features), np.float32
    )


def _metadata_slots(columns: Sequence[str]) -> Column:
    """Hash each column's value to a feature slot. Numeric values are first bucketed by log2 magnitude."""

    def hash_to_slot(name: str) -> Column:
        value = col(name).cast("string")
        magnitude = floor(log2(1 + F.abs(value.try_cast("double")))).cast("string")
        return STRUCTURE_SLOTS + pmod(
            xxhash64(lit(name), coalesce(magnitude, value)), lit(METADATA_SLOTS)
        )

    return array(*map(hash_to_slot, columns)).cast("array<long>")


def _extract_features(
    texts: pa.Array, metadata: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse feature rows as counts, slots and values. Each text's word features have unit L2 norm."""
    words = TokenizedTexts(texts)
    word_slots = hash_to_bucket(
        hash_strings(pc.utf8_lower(words.vocabulary)), WORD_SLOTS
    )[words.codes]
    flat_indices, counts = np.unique(
        words.owners() * WORD_SLOTS + word_slots, return_counts=True
    )
    word_rows, word_slots = np.divmod(flat_indices, WORD_SLOTS)
    metadata_counts, metadata_slots = from_list_array(metadata)
    structure_rows, structure_slots = np.divmod(
        np.arange(len(texts) * STRUCTURE_SLOTS), STRUCTURE_SLOTS
    )

    row_indices = np.concatenate(
        [structure_rows, parent_indices(metadata_counts), word_rows]
    )
    slots = np.concatenate(
        [structure_slots, metadata_slots, STRUCTURE_SLOTS + METADATA_SLOTS + word_slots]
    )
    term_freqs = counts / words.counts[word_rows]
    values = np.concatenate(
        [
            _structural_features(texts, words).ravel(),
            np.ones(len(metadata_slots)),
            np.sqrt(term_freqs),
        ]
    )
    order = np.argsort(row_indices, kind="stable")
    return np.bincount(row_indices), slots[order], values[order].astype(np.float32)


def _extract_feature_lists(texts: pa.Array, metadata: pa.ListArray) -> pa.StructArray:
    counts, slots, values = _extract_features(texts, metadata)
    list_arrays = [
        to_list_array(counts, slots.astype(np.int16)),
        to_list_array(counts, values),
    ]
    return pa.StructArray.from_arrays(list_arrays, ["slots", "values"])


def _structural_features(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Return a bias term and eleven statistics per text, scaled to single-digit magnitudes."""
    stats = compute_text_statistics(texts, words)
    n_words = np.maximum(words.counts, 1)
    n_lines = pc.count_substring(texts.fill_null(""), "\n").to_numpy() + 1

    def word_match_ratio(pattern: str) -> np.ndarray:
        return (
            sum_over_words(words, pc.match_substring_regex(words.vocabulary, pattern))
            / n_words
        )

    ratios = [
        np.minimum(stats["n_symbols"] / n_words, 1),
        stats["n_repeat_words"] / n_words,
        stats["n_dup_lines"] / n_lines,
        np.minimum(n_lines / n_words, 1),
        word_match_ratio(r"\p{Lu}{2}"),
        word_match_ratio(r"\d"),
        word_match_ratio(r"[!?]"),
        word_match_ratio(r"[.,]$"),
        word_match_ratio(r"^\pL{1,3}$"),
    ]
    base_features = [
        np.ones(len(texts)),
        np.log(n_words / 200),
        2 * np.log((stats["word_chars"] / n_words + 1) / 6),
    ]
    return np.column_stack(base_features + [4 * ratio for ratio in ratios])
