"""Test all operators on empty input and extra columns, and check the queries against their reference SQL."""

import duckdb
import pytest
from pyspark.sql.functions import lit

from gridfold.llm import queries, sql
from gridfold.llm.bpe import decode_ids, encode_texts
from gridfold.llm.chunks import read_tokenizer
from gridfold.llm.fingerprint_matching import match_fingerprints
from gridfold.llm.jaccard_join import jaccard_components
from gridfold.llm.language_model import LanguageModel
from gridfold.llm.line_dedup import dedup_lines
from gridfold.llm.packing import pack_documents
from gridfold.llm.quality_rules import apply_quality_rules
from gridfold.llm.spot_signatures import fingerprint_documents
from gridfold.llm.substring_dedup import remove_repeated_substrings
from gridfold.llm.url_filter import filter_urls
from tests.llm.corpora import make_documents_df, make_edge_case_rows
from tests.support import assert_rows_equal

BYTE_JSON = read_tokenizer(queries.BYTE_TOKENIZER)
OPERATORS = {
    "line_dedup": dedup_lines,
    "packing": lambda docs: pack_documents(
        docs, read_tokenizer(queries.PACKING_TOKENIZER)
    ),
    "url_filter": lambda docs: filter_urls(
        docs,
        docs.selectExpr("source AS url", "n_chars < 9 AS is_bad"),
        queries.URL_RULES,
        id_col="doc_id",
        url_col="source",
    ),
    "bpe": lambda docs: decode_ids(encode_texts(docs, BYTE_JSON), BYTE_JSON),
    "quality_rules": apply_quality_rules,
    "fingerprints": fingerprint_documents,
    "fingerprint_matching": match_fingerprints,
    "substring_dedup": remove_repeated_substrings,
    "language_model": lambda docs: LanguageModel.fit(docs).score(docs),
    "classifier": lambda docs: queries.classify_quality(
        docs, docs.selectExpr("doc_id", "int(n_chars > 9) AS quality")
    ),
    "jaccard_join": jaccard_components,
}
INTERNAL_COLUMN_NAMES = "row row_number id block salt found covered doc size label slots reputation asked_salt a.b a`b".split()


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_input_and_column_name_collisions(spark, name):
    operator = OPERATORS[name]
    docs = make_documents_df(spark, make_edge_case_rows()[:8])
    baseline_df = operator(docs)
    empty_df = operator(make_documents_df(spark, []))
    assert empty_df.dtypes == baseline_df.dtypes and empty_df.collect() == []

    colliding_columns = [
        column for column in baseline_df.columns if column not in docs.columns
    ] + INTERNAL_COLUMN_NAMES
    result = operator(
        docs.withColumns({column: lit("extra") for column in colliding_columns})
    ).collect()
    assert_rows_equal(
        [[row[column] for column in baseline_df.columns] for row in result], baseline_df
    )
    assert name == "packing" or all(
        row[column] == "extra" for row in result for column in INTERNAL_COLUMN_NAMES
    )


def test_supports_custom_column_names_and_string_ids(spark):
    docs = spark.createDataFrame(
        [("b", "x\ny\nz"), ("a", "x\ny\nz"), ("c", "own")], "key string, body string"
    )
    columns = {"id_col": "key", "text_col": "body"}
    assert_rows_equal(
        dedup_lines(docs, **columns).select("key", "body"),
        [("a", "x\ny\nz"), ("b", ""), ("c", "own")],
    )
    assert_rows_equal(
        remove_repeated_substrings(docs, 2, **columns).select("key", "body"),
        [("a", ""), ("b", ""), ("c", "own")],
    )
    assert_rows_equal(
        jaccard_components(docs, **columns).select("key", "component_id"),
        [("a", "a"), ("b", "a"), ("c", "c")],
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.host_quality_rules, sql.HOST_QUALITY_RULES),
        (queries.substring_dedup, sql.REPEATED_PASSAGES),
        (queries.jaccard_join, sql.SHINGLE_COMPONENTS),
    ],
    ids=["host_quality_rules", "substring_dedup", "jaccard_join"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    expected = connection.sql(statement)
    result = query(spark, sample_dir)
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())
