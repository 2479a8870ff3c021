"""Queries that run each operator on a full table in a data directory, using production settings.

Results contain counts and digests instead of texts and token ids, so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from gridfold.llm.bpe import decode_ids, encode_texts
from gridfold.llm.chunks import read_tokenizer
from gridfold.llm.fingerprint_matching import match_fingerprints
from gridfold.llm.jaccard_join import jaccard_components
from gridfold.llm.language_model import LanguageModel
from gridfold.llm.line_dedup import dedup_lines
from gridfold.llm.packing import pack_documents
from gridfold.llm.quality_classifier import QualityClassifier
from gridfold.llm.quality_rules import apply_quality_rules
from gridfold.llm.substring_dedup import remove_repeated_substrings
from gridfold.llm.url_filter import UrlRule, filter_urls, looks_like_spam
from gridfold.llm.words import WHITE_SPACE
from gridfold.sources.tables import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.3
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows across the corpus, keeping the first occurrence."""
    return dedup_lines(_read(spark, data_dir).select("doc_id", "text"))


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        _read(spark, data_dir), read_tokenizer(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on ``URL_RULES`` or its host's spam rate."""
    pages = _read(spark, data_dir, "pages")
    spam_labels = pages.select("url", looks_like_spam(col("html")).alias("is_bad"))
    return filter_urls(pages.select("page_id", "url"), spam_labels, URL_RULES).drop(
        "url"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer = read_tokenizer(BYTE_TOKENIZER, tokenizer_dir)
    return decode_ids(
        encode_texts(_read(spark, data_dir), tokenizer), tokenizer
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and quality flags, using ``source`` as the host."""
    return apply_quality_rules(
        _read(spark, data_dir).select("doc_id", "text", "source")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host_failure_rate",
    )


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster based on its SpotSigs fingerprint."""
    return match_fingerprints(_read(spark, data_dir)).select("doc_id", "class_id")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word passages and return each document's word counts and a digest of the remaining text."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), f"[{WHITE_SPACE}]+", " ")
    )
    deduplicated = remove_repeated_substrings(
        _read(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    docs = _read(spark, data_dir).select(
        "doc_id", (_assign_fold(7) == 2).alias("held_out"), "text"
    )
    return LanguageModel.fit(docs.filter(~col("held_out"))).score(docs).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained on four of five label folds."""
    scored = classify_quality(
        _read(spark, data_dir),
        _read(spark, data_dir, "labels").filter(_assign_fold(5) != 0),
    )
    return scored.select(
        "doc_id", (_assign_fold(5) == 0).alias("held_out"), "score", "predicted"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.9 on 3-word shingles."""
    components = jaccard_components(_read(spark, data_dir), width=3, threshold=0.9)
    return components.select("doc_id", "n_shingles", "component_id")


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the production classifier, with ``n_chars`` as its only metadata feature, and score the documents."""
    return QualityClassifier.fit(docs, labels, metadata=["n_chars"]).score(
        docs, QUALITY_THRESHOLD
    )


def _read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
