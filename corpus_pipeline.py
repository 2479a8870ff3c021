"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, with ``n_chars`` recomputed where the text has changed.

Null and empty texts are kept unless the classifier rejects them, and are packed as a single end token. Nulls in other
columns pass through. Duplicate rows that contain any words are deduplicated by the end of the third stage. Empty input
gives empty output. Extra columns pass through unchanged, regardless of their names, until the packing stage.
"""

import argparse
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from gridfold.identity import InputChangedError, fingerprint_files
from gridfold.llm.chunks import read_tokenizer
from gridfold.llm.corpus import column_named, releasing_shuffles
from gridfold.llm.jaccard_join import jaccard_components
from gridfold.llm.line_dedup import dedup_lines
from gridfold.llm.packing import pack_documents
from gridfold.llm.queries import PACKING_TOKENIZER, classify_quality
from gridfold.llm.substring_dedup import remove_repeated_substrings
from gridfold.llm.words import WHITE_SPACE
from gridfold.runtime import build_session, new_scratch_dir
from gridfold.sources.tables import table_path
from gridfold.storage import Folder

_CORE_COLUMNS = ("doc_id", "text", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table. Keep all if there are no labels."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return _apply_preserving_columns(
        docs, lambda df: classify_quality(df, labels).filter("predicted = 1")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and drop documents that become blank."""
    return _apply_preserving_columns(
        docs,
        lambda df: _update_char_counts(dedup_lines(df), col("n_removed_lines") > 0),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return _apply_preserving_columns(
        docs,
        lambda df: jaccard_components(df, width=5, threshold=0.8).filter(
            "is_representative"
        ),
    )


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all remaining duplicated 35-word passages, and drop documents that become blank."""
    return _apply_preserving_columns(
        docs,
        lambda df: _update_char_counts(
            remove_repeated_substrings(df), col("n_removed") > 0
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document segment and its position in a 2048-token sequence."""
    return pack_documents(docs, read_tokenizer(PACKING_TOKENIZER))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the output of the last.

    Each stage's output is checkpointed as plain Parquet under ``<out_dir>/<stage name>`` and read back from there.
    ``out_dir`` defaults to a new directory in shared storage. Rerunning with the same ``out_dir`` resumes after the
    last completed stage, and raises ``InputChangedError`` if the document or label files have changed.
    """
    docs, labels = (
        spark.read.parquet(table_path(sf_dir, name)) for name in ("documents", "labels")
    )
    out_dir = out_dir or new_scratch_dir(spark)
    input_fingerprint = fingerprint_files(docs, labels)
    for name, stage in STAGES:
        stage_dir = f"{out_dir}/{name}"
        attempt = _find_completed_attempt(spark, stage_dir)
        if attempt is None:
            # Each attempt writes to its own directory, so partial output of an interrupted one is never read or deleted.
            attempt = f"{input_fingerprint}.{uuid.uuid4().hex}"
            result = stage(spark, docs, sf_dir)
            with releasing_shuffles(spark):
                result.write.parquet(f"{stage_dir}/{attempt}")
        elif not attempt.startswith(f"{input_fingerprint}."):
            raise InputChangedError(
                f"{stage_dir} was begun with other input; give a new output folder"
            )
        docs = spark.read.parquet(f"{stage_dir}/{attempt}")
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline and print the row count and output path of each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "out_dir", help="the folder for the stages' tables; reuse it to resume"
    )
    options = parser.parse_args(arguments)
    spark = build_session()
    run(spark, options.data_dir, options.out_dir)
    for name, _ in STAGES:
        stage_dir = f"{options.out_dir}/{name}"
        path = f"{stage_dir}/{_find_completed_attempt(spark, stage_dir)}"
        print(name, spark.read.parquet(path).count(), path)


def _find_completed_attempt(spark: SparkSession, path: str) -> str | None:
    """Return the name of the stage subdirectory that has a ``_SUCCESS`` marker, or None."""
    folder = Folder(spark, path)
    return next(
        (name for name in folder.names() if folder.holds(f"{name}/_SUCCESS")), None
    )


def _apply_preserving_columns(
    docs: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` with the extra columns nested in a struct, so its output columns can't overwrite them."""
    extra_cols = [name for name in docs.columns if name not in _CORE_COLUMNS]
    struct_cols = (
        [struct(*map(column_named, extra_cols)).alias("others")] if extra_cols else []
    )
    result = step(docs.select(*_CORE_COLUMNS, *struct_cols))
    return result.select(
        *(
            col("others")[name].alias(name) if name in extra_cols else name
            for name in docs.columns
        )
    )


def _update_char_counts(docs: DataFrame, has_changed: Column) -> DataFrame:
    remaining = docs.filter(~has_changed | col("text").rlike(f"[^{WHITE_SPACE}]"))
    return remaining.withColumn(
        "n_chars", when(has_changed, length("text")).otherwise(col("n_chars"))
    )


if __name__ == "__main__":
    main()
