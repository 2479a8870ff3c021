"""Test URL filtering, quality rules and the quality classifier. All hosts, URLs and junk text are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from gridfold.llm.beta_prior import fit_prior_strength
from gridfold.llm.quality_classifier import QualityClassifier
from gridfold.llm.quality_rules import apply_quality_rules
from gridfold.llm.queries import URL_RULES, quality_scores
from gridfold.llm.text_statistics import STATISTIC_NAMES
from gridfold.llm.url_filter import (
    UrlRule,
    filter_urls,
    estimate_host_reputation,
    looks_like_spam,
)
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal

OUTCOMES_SCHEMA = "url string, is_bad boolean"


def make_outcomes_df(spark, host_counts):
    """Build a DataFrame of labelled pages from a mapping of host to (bad page count, total page count)."""
    rows = [
        (f"http://{host}/{i}", i < n_bad)
        for host, (n_bad, n_pages) in host_counts.items()
        for i in range(n_pages)
    ]
    return spark.createDataFrame(rows, OUTCOMES_SCHEMA)


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def brute_force_text_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_longest_matching_url_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.COM/en/x?y#z",
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=http://x.net/es/", "example.com", "", None, "allow"),
        ("://net/fr/a\nb", "net", "/fr/a\nb", "net/fr/", "block"),
        ("http://Éx.net:80/es/", "Éx.net:80", "/es/", None, "allow"),
        ("example.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (
            "http://x.net/es/" + "y" * 200_000,
            "x.net",
            "/es/" + "y" * 200_000,
            "net/es/",
            "block",
        ),
    ]
    result = filter_urls(
        make_pages_df(spark, [case[0] for case in cases]),
        make_outcomes_df(spark, {}),
        URL_RULES,
    )
    assert_rows_equal(result.select("url", "host", "path", "rule", "verdict"), cases)


def test_url_rule_ties_prefer_longer_host_then_block(spark):
    rules = [
        UrlRule("block", "org", "/ab"),
        UrlRule("allow", "x.org", "/"),
        UrlRule("allow", "test"),
        UrlRule("block", "test"),
    ]
    result = filter_urls(
        make_pages_df(spark, ["http://x.org/ab", "http://a.test"]),
        make_outcomes_df(spark, {}),
        rules,
    )
    assert_rows_equal(
        result.select("rule", "verdict"), [("x.org/", "allow"), ("test", "block")]
    )


def test_blocks_hosts_by_host_or_domain_reputation(spark, either_lookup):
    host_counts = {
        f"{subdomain}.good{i}.co.uk": (i % 3, 20)
        for i in range(20)
        for subdomain in ("www", "blog")
    }
    host_counts |= {f"h{i}.farm.co.uk": (19, 20) for i in range(4)}
    host_counts |= {"unlucky.good1.co.uk": (1, 1), "hacked.good2.co.uk": (60, 60)}
    expected_verdicts = {
        "www.good1.co.uk": "allow",
        "unlucky.good1.co.uk": "allow",
        "hacked.good2.co.uk": "block",
        "h0.farm.co.uk": "block",
        "unlabelled.farm.co.uk:8080": "block",
        "unlabelled.co.uk": "allow",
        "10.0.0.1": "allow",
        "0.1": "allow",
        "x.0.1": "allow",
        "h1.farm.co.uk": "allow",
    }
    pages_df = make_pages_df(spark, [f"https://{host}/" for host in expected_verdicts])
    result = filter_urls(
        pages_df,
        make_outcomes_df(spark, host_counts),
        [UrlRule("allow", "h1.farm.co.uk")],
    )
    assert_rows_equal(result.select("host", "verdict"), expected_verdicts.items())


def test_reputation_applies_shrinkage_at_suffix_domain_and_host_levels(spark):
    outcomes_df = make_outcomes_df(spark, {"a.test": (4, 4)}).union(
        spark.createDataFrame([("http://a.test", None)], OUTCOMES_SCHEMA)
    )
    rate = 5 / 6
    for _ in ("suffix", "domain", "host"):
        rate = (4 + 1000 * rate) / 1004
    assert_rows_equal(
        estimate_host_reputation(outcomes_df, 2),
        [("a.test", 4, rate, rate - 2 * (rate * (1 - rate) / 1005) ** 0.5)],
    )


def test_recovers_prior_strength_from_beta_binomial_counts(spark):
    rng = np.random.default_rng(0)
    trials = rng.integers(1, 60, 4000)
    rows = zip(trials.tolist(), rng.binomial(trials, rng.beta(3, 12, 4000)).tolist())
    counts_df = spark.createDataFrame(rows, "trials long, failures long")
    assert fit_prior_strength(counts_df, lit(0.2)) == pytest.approx(15, rel=0.15)


def test_detects_spam_by_whole_words_or_symbols(spark):
    cases = [
        ("<p>Best CASINO</p>", True),
        ("buy$$$ now", True),
        ("roads and alphabets", False),
        ("", False),
        (None, None),
    ]
    assert_rows_equal(
        spark.createDataFrame(cases, "html string, bad boolean").select(
            "html", looks_like_spam(col("html"))
        ),
        cases,
    )


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(0)
    rows = make_edge_case_rows() + [
        (100 + i, "".join(rng.choices(["a ", "b ", "é#", "\n", "\n", "|\r"], k=i)))
        for i in range(80)
    ]
    result = apply_quality_rules(make_documents_df(spark, rows)).select(
        "doc_id", *STATISTIC_NAMES
    )
    assert_rows_equal(
        result, [(doc_id, *brute_force_text_stats(text)) for doc_id, text in rows]
    )


def test_quality_thresholds_are_inclusive(spark):
    def make_text(unique, repeated=0, symbols=0):
        return " ".join(
            [f"w{i}" + "#" * (i < symbols) for i in range(unique)] + ["x"] * repeated
        )

    texts = [
        make_text(50),
        make_text(49),
        make_text(25, 25),
        make_text(25, 26),
        make_text(50, symbols=10),
        make_text(50, symbols=11),
    ]
    docs = make_documents_df(spark, enumerate(texts)).withColumn(
        "source", lit(None).cast("string")
    )
    expected = [
        (0, False, True),
        (1, True, False),
        (2, False, True),
        (3, True, False),
        (4, False, True),
        (5, False, False),
    ]
    assert_rows_equal(
        apply_quality_rules(docs).select("doc_id", "base_failed", "kept"), expected
    )


def test_rejects_passing_documents_from_hosts_with_high_failure_rate(
    spark, either_lookup
):
    host_counts = {f"fine{i}": (i % 3, 20) for i in range(12)} | {
        "mill": (38, 40),
        "tiny": (2, 3),
        None: (9, 10),
    }
    rows = [
        ("junk" if i < n_bad else generate_text(i, 60), host)
        for host, (n_bad, n_docs) in host_counts.items()
        for i in range(n_docs)
    ]
    docs = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id long, text string, source string",
    )
    result = (
        apply_quality_rules(docs)
        .filter("NOT failed")
        .select("source", "kept")
        .distinct()
    )
    assert_rows_equal(result, [(host, host != "mill") for host in host_counts])


def test_linear_time_forward_pass_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = QualityClassifier(rng.normal(0, 0.2, 30), rng.normal(0, 0.2, (3, 30)))
    feature_indices = rng.permutation(30)[:12]
    values = rng.normal(size=12)
    pairs = combinations(zip(feature_indices, values), 2)
    logit = model.weights[feature_indices] @ values + sum(
        model.factors[:, a] @ model.factors[:, b] * x * y for (a, x), (b, y) in pairs
    )
    assert model.forward(np.array([12]), feature_indices, values)[0] == pytest.approx(
        [1 / (1 + np.exp(-logit))]
    )


def test_classifier_learns_xor_from_feature_interactions(spark, tmp_path):
    rows = [
        (
            i,
            ("alpha", "omega")[i % 2],
            ("forum", "shop")[i // 2 % 2],
            int(i % 4 in (0, 3)),
        )
        for i in range(200)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, kind string, quality int"
    )
    QualityClassifier.fit(docs, docs, metadata=["kind"], max_rows=100).save(
        spark, str(tmp_path / "model")
    )
    scored_df = QualityClassifier.load(spark, str(tmp_path / "model")).score(docs)
    assert scored_df.filter("predicted = quality").count() == 200


def test_classifier_scores_all_edge_case_documents(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    labels_df = spark.createDataFrame(
        [(0, 0), (5, 1), (5, 1), (6, None), (None, 1), (7, 1), (9, 0), (99, 0)],
        "doc_id long, quality int",
    )
    result = QualityClassifier.fit(docs, labels_df).score(docs).collect()
    scores = {row.text: row.score for row in result}
    assert len(result) == len(make_edge_case_rows()) and all(
        0 <= row.score == scores[row.text] <= 1 for row in result
    )
    assert scores[None] == scores[""]
    assert_rows_equal(
        QualityClassifier.fit(docs, labels_df.limit(0))
        .score(docs)
        .select("score", "predicted")
        .distinct(),
        [(0.5, 1)],
    )


def test_classifier_recall_on_held_out_data(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    eval_df = (
        quality_scores(spark, sample_dir).filter("held_out").join(labels_df, "doc_id")
    )
    recalls = dict(
        eval_df.groupBy("quality")
        .agg(avg((col("predicted") == col("quality")).cast("int")))
        .collect()
    )
    assert recalls[0] >= 0.8 and recalls[1] >= 0.97
