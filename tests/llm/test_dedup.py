"""Test line deduplication, substring deduplication and the count-min sketch against exact in-memory results."""

import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from gridfold.llm.count_min import with_count_estimates
from gridfold.llm.line_dedup import dedup_lines
from gridfold.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpora import (
    make_documents_df,
    sort_documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal


def brute_force_line_dedup(rows, width=3):
    seen = set()
    for doc_id, text in sort_documents(rows):
        lines, removed = (text or "").split("\n"), set()
        non_blank = [i for i, line in enumerate(lines) if split_words(line)]
        for indices in zip(*(non_blank[shift:] for shift in range(width))):
            window = tuple(lines[i].strip(" \t\v\f\r") for i in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        yield doc_id, text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)


def brute_force_substring_dedup(rows, width):
    tokenized_docs = [split_words(text) for _, text in rows]
    windows = [
        list(zip(*(words[shift:] for shift in range(width))))
        for words in tokenized_docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), words, doc_windows in zip(rows, tokenized_docs, windows):
        removed = {
            start + offset
            for start, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(width)
        }
        yield doc_id, " ".join(
            word for i, word in enumerate(words) if i not in removed
        ), len(words), len(removed)


def make_random_rows(tokens, separators, count=150):
    rng = random.Random(0)
    return [
        (
            doc_id,
            "".join(
                rng.choice(tokens) + rng.choice(separators)
                for _ in range(rng.randint(0, 25))
            ),
        )
        for doc_id in range(count)
    ]


@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_rows(),
        make_random_rows("abcdefghijk", ["\n", "\n", "\r\n", "\n \n", "\n\t"]),
    ],
)
def test_line_dedup_keeps_first_occurrence(spark, rows):
    result = dedup_lines(make_documents_df(spark, rows))
    assert_rows_equal(
        result.select("doc_id", "text", "n_removed_lines"), brute_force_line_dedup(rows)
    )


def test_line_dedup_merges_removed_lines_into_spans(spark):
    rows = [
        (1, "a\nb\nc\nd\nx\ny\nz"),
        (2, "new\na\nb\n\nc\nd\nown\nx\ny\nz"),
        (3, "a\nb\nother\nc\nd"),
    ]
    result = {
        row.doc_id: row for row in dedup_lines(make_documents_df(spark, rows)).collect()
    }
    assert [result[doc_id].text for doc_id in (1, 2, 3)] == [
        rows[0][1],
        "new\nown",
        rows[2][1],
    ]
    assert [tuple(span) for span in result[2].removed_lines] == [(1, 5), (7, 9)]


@pytest.mark.parametrize(
    "rows, width, block_bytes",
    [
        (make_edge_case_rows(), 35, 50_000),
        (make_random_rows("abcdE", [" ", " ", "\n", "  "]), 5, 1000),
        (make_edge_case_rows()[:5], 1, 100),
    ],
)
def test_substring_dedup_removes_all_occurrences(spark, rows, width, block_bytes):
    result = remove_repeated_substrings(
        make_documents_df(spark, rows), width, block_bytes=block_bytes
    ).collect()
    actual = [
        (row.doc_id, " ".join(split_words(row.text)), row.n_words, row.n_removed)
        for row in result
    ]
    assert_rows_equal(actual, brute_force_substring_dedup(rows, width))


def test_substring_dedup_preserves_whitespace_of_remaining_words(spark):
    rows = [(1, " own\tx y z  middle\n\nx y z "), (2, "x y\n clean \n"), (3, None)]
    result = {
        row.doc_id: row
        for row in remove_repeated_substrings(
            make_documents_df(spark, rows), 3
        ).collect()
    }
    assert [result[doc_id].text for doc_id in (1, 2, 3)] == [
        " own\tmiddle",
        "x y\n clean \n",
        None,
    ]
    assert [tuple(span) for span in result[1].removed_words] == [(1, 3), (5, 3)]


def test_substring_dedup_keeps_passages_shorter_than_window(spark):
    short_passage = generate_text(1, 34, per_line=99)
    long_passage = generate_text(2, 35, per_line=99)
    rows = [
        (1, f"a {short_passage} b {long_passage} c"),
        (2, f"d {short_passage} e {long_passage} f"),
    ]
    assert_rows_equal(
        remove_repeated_substrings(make_documents_df(spark, rows)).select("n_removed"),
        [(35,), (35,)],
    )


def test_substring_dedup_reuses_one_shuffle_for_all_passes(spark, sample_dir):
    result = remove_repeated_substrings(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    result.collect()
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "corpus_bytes, most_false_alarms", [(120_000, 0.1), (600, 1.0), (30_000_000, 0.001)]
)
def test_count_min_sketch_never_underestimates(spark, corpus_bytes, most_false_alarms):
    keys_df = spark.range(20_000).selectExpr(
        "id % 7 AS block", "if(id < 3000, id % 50, id) AS key"
    )
    result = with_count_estimates(
        keys_df,
        7,
        corpus_bytes,
        lambda block: SimpleNamespace(keys=block["key"].to_numpy()),
        lambda block, estimates: pa.table({"key": block.keys, "estimate": estimates}),
        "key long, estimate long",
    ).toArrow()
    overcounts = result["estimate"].to_numpy() - np.where(
        result["key"].to_numpy() < 50, 60, 1
    )
    assert len(overcounts) == 20_000 and overcounts.min() >= 0
    assert (overcounts > 0).mean() <= most_false_alarms
