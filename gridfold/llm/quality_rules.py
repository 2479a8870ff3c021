"""Heuristic rules that reject low-quality documents and hosts with a high failure rate."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from gridfold.llm.beta_prior import overall_rate, posterior_rate, fit_prior_strength
from gridfold.llm.corpus import Corpus, apply_text_udf, stored
from gridfold.llm.hot_keys import LookupTable
from gridfold.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from gridfold.llm.words import TokenizedTexts


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document and its host must meet."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_symbols_per_word: float = 0.2
    max_mean_word_length: float = 15.0
    max_host_failure_rate: float = 0.6

    def base_failed(self) -> Column:
        """Return whether a document is too short or too repetitive."""
        n_words = col("n_words")
        return (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeated_percent * n_words
        )

    def failed(self) -> Column:
        """Return whether a document fails the base rules or exceeds the symbol ratio or mean word length limit."""
        too_many_symbols = col("n_symbols") > self.max_symbols_per_word * col("n_words")
        words_too_long = col("word_chars") > self.max_mean_word_length * col("n_words")
        return self.base_failed() | too_many_symbols | words_too_long


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Mark documents as kept if they pass the rules and their host's failure rate is within the threshold.

    Each host's failure rate is shrunk towards the overall rate by a beta prior fitted on all hosts, so that a small
    host isn't rejected because of a few failures.

    Adds the ``compute_text_statistics`` columns, ``base_failed``, ``failed``, ``host_failure_rate`` and ``kept``. Null
    or empty text has no words and fails. A document with a null host gets a null rate and is evaluated on the document
    rules only. Duplicate rows are counted separately. Thresholds are inclusive. Texts are never truncated, empty input
    returns no rows, and output columns overwrite existing columns of the same name.
    """
    corpus = Corpus(docs, id_col, text_col)
    statistics = apply_text_udf(
        _compute_statistics,
        ", ".join(f"{name} long" for name in STATISTIC_NAMES),
        text_col,
    )
    doc_stats = corpus.select(host=host_col, statistics=statistics).select(
        "row", "host", "statistics.*"
    )
    flagged = stored(
        doc_stats.withColumns(
            {"base_failed": rules.base_failed(), "failed": rules.failed()}
        )
    )

    by_host = flagged.filter(col("host").isNotNull()).groupBy("host")
    host_stats = by_host.agg(
        count("*").alias("trials"), count_if("failed").alias("failures")
    )
    prior_mean = lit(overall_rate(host_stats))
    host_rates = host_stats.select(
        "host",
        posterior_rate(prior_mean, fit_prior_strength(host_stats, prior_mean)).alias(
            "rate"
        ),
    )

    host_rate = col("verdict.rate")
    is_kept = ~col("failed") & (
        host_rate.isNull() | (host_rate <= rules.max_host_failure_rate)
    )
    joined = LookupTable(host_rates, "host").join(
        flagged, col("host"), "verdict", spread_by="row"
    )
    return corpus.attach(
        joined.withColumns({"host_failure_rate": host_rate, "kept": is_kept}).drop(
            "host", "verdict"
        )
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        list(compute_text_statistics(texts, TokenizedTexts(texts)).values()),
        STATISTIC_NAMES,
    )
