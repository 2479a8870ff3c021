"""Test the Jaccard join, fingerprints and connected components against brute-force pairwise comparison."""

import random
import re
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from gridfold.llm import fingerprint_matching, jaccard_join
from gridfold.llm.components import find_component_roots
from gridfold.llm.fingerprint_matching import match_fingerprints
from gridfold.llm.jaccard_join import jaccard_components
from gridfold.llm.spot_signatures import (
    ANCHOR_REACH,
    ANCHORS,
    fingerprint_documents,
    pruned_jaccard,
)
from tests.llm.corpora import (
    make_near_duplicate,
    make_documents_df,
    sort_documents,
    find_connected_components,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal


def make_near_duplicate_rows():
    """Return rows with a near-duplicate cluster, a chain of edits, prefixes of one text and short low-vocabulary texts."""
    rng = random.Random(0)
    base_text = generate_text(10, 150)
    chain = [generate_text(11, 120)]
    for step in range(25):
        chain.append(make_near_duplicate(chain[-1], step, 1))
    texts = [
        make_near_duplicate(base_text, seed % 50, seed % 5) for seed in range(70)
    ] + chain
    texts += [
        " ".join(generate_text(12, 100).split()[:length])
        for length in (100, 92, 83, 75, 60)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 16))) for _ in range(80)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def make_jaccard_predicate(threshold):
    return lambda left, right: bool(left) and len(left & right) >= Fraction(
        str(threshold)
    ) * len(left | right)


def shingles(text, width):
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def signatures(text, chain=2, distance=1):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    anchor_positions = [i for i, word in enumerate(words) if word in ANCHORS]
    covered_positions = {
        i + offset
        for i in anchor_positions
        for offset in range(-ANCHOR_REACH, ANCHOR_REACH + 1)
    }
    start_positions = anchor_positions + [
        i for i in range(len(words)) if i not in covered_positions
    ]
    return {
        (
            words[i] if i >= 0 else None,
            *[word for word in words[i + 1 : i + 40] if word not in ANCHORS][
                distance - 1 :: distance
            ][:chain],
        )
        for i in ([-1, *start_positions] if words else [])
    }


def brute_force_clusters(rows, threshold):
    rows = sort_documents(rows)
    roots, _ = find_connected_components(
        [signatures(text) for _, text in rows], make_jaccard_predicate(threshold)
    )
    return [(row[0], rows[root][0]) for row, root in zip(rows, roots)]


@pytest.mark.parametrize(
    "rows, width, threshold, tile_entries",
    [
        (make_edge_case_rows(), 3, 0.9, 1 << 18),
        (make_near_duplicate_rows(), 3, 0.9, 1500),
        (make_near_duplicate_rows(), 5, 0.8, 1 << 18),
        (make_near_duplicate_rows(), 2, 1, 400),
    ],
)
@pytest.mark.parametrize("count_links", [False, True])
def test_jaccard_join_matches_brute_force(
    spark, rows, width, threshold, tile_entries, count_links
):
    rows = sort_documents(rows)
    shingle_sets = [shingles(text, width) for _, text in rows]
    roots, degrees = find_connected_components(
        shingle_sets, make_jaccard_predicate(threshold)
    )
    expected = [
        (rows[i][0], len(shingle_sets[i]), rows[root][0], i == root, degrees[i])
        for i, root in enumerate(roots)
    ]
    size_options = {"block_bytes": 40_000, "tile_entries": tile_entries}
    result = jaccard_components(
        make_documents_df(spark, rows).select("doc_id", "text"),
        width,
        threshold,
        count_links,
        **size_options,
    )
    assert_rows_equal(
        result.drop("text"), [row if count_links else row[:-1] for row in expected]
    )


def test_jaccard_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "k l m n o p q r s"),
        (4, "k l m n o p q r"),
    ]
    result = jaccard_components(make_documents_df(spark, rows), width=1, threshold=0.9)
    assert_rows_equal(
        result.select("doc_id", "component_id"), [(1, 1), (2, 1), (3, 3), (4, 4)]
    )


def test_counts_all_links_in_cluster_larger_than_row_batch(spark):
    text = generate_text(1, 80)
    result = jaccard_components(
        make_documents_df(spark, [(i, f"{text} end{i}") for i in range(1300)]),
        count_links=True,
    )
    assert_rows_equal(result.select("component_id", "n_links").distinct(), [(0, 1299)])


def test_jaccard_join_scales_linearly_for_cluster_spanning_many_tiles(
    spark, monkeypatch
):
    multiplied_dfs = []
    original_multiply = jaccard_join._BlockedProduct._multiply
    monkeypatch.setattr(
        jaccard_join._BlockedProduct,
        "_multiply",
        lambda self, df: multiplied_dfs.append(df) or original_multiply(self, df),
    )
    text = generate_text(1, 150)
    result = jaccard_components(
        make_documents_df(
            spark, [(i, make_near_duplicate(text, i, 1)) for i in range(2000)]
        ),
        tile_entries=6000,
    )
    assert_rows_equal(result.select("component_id").distinct(), [(0,)])
    assert sum(df.count() for df in multiplied_dfs) < 4 * 2000


def test_connected_components_handle_path_and_star_graphs(spark, either_lookup):
    path = random.Random(0).sample(range(60), 60)
    pairs = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 199))]
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], "node long, parent long"
    )
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 200)
    ]
    assert_rows_equal(find_component_roots(edges_df).table, expected)


@pytest.mark.parametrize("chain, distance", [(2, 1), (3, 2)])
def test_signatures_are_chains_of_content_words(spark, chain, distance):
    base_text = generate_text(1, 90)
    texts = [
        base_text,
        make_near_duplicate(base_text, 1, 9),
        base_text.upper(),
        "the the of",
        "x y z w x y",
        "of x the a y z to w",
        "!?",
        "",
        None,
    ]
    docs = make_documents_df(spark, enumerate(texts))
    result = (
        fingerprint_documents(docs, chain=chain, distance=distance)
        .orderBy("doc_id")
        .collect()
    )
    actual = [set(row.signatures) for row in result]
    expected = [signatures(text, chain, distance) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]
    assert result[0].fingerprint == result[2].fingerprint != result[1].fingerprint
    assert [row.fingerprint for row in result[-3:]] == ["", "", ""]


def test_inserted_anchor_changes_only_nearby_signatures(spark):
    words = [f"item{i}" for i in range(200)]
    anchor_positions = [(), (0,), (100,), (200,), (50, 66), (50, 67), (8, 191)]
    texts = [
        " ".join(
            "the " * (i in positions) + word for i, word in enumerate([*words, ""])
        )
        for positions in anchor_positions
    ]
    docs = make_documents_df(spark, enumerate(texts))
    actual = [
        set(row.signatures)
        for row in fingerprint_documents(docs).orderBy("doc_id").collect()
    ]
    assert all(make_jaccard_predicate(0.8)(actual[0], other) for other in actual)
    expected = list(map(signatures, texts))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]
    assert_rows_equal(match_fingerprints(docs).select("class_id").distinct(), [(0,)])


def test_short_texts_with_common_suffix_have_distinct_fingerprints(spark):
    docs = make_documents_df(
        spark,
        enumerate(
            [
                "Kalo mine rusta of.",
                "Vendor ilka of.",
                "Loka stami of dor.",
                "Neru of dor.",
            ]
        ),
    )
    assert fingerprint_documents(docs).select("fingerprint").distinct().count() == 4


def test_pruned_jaccard_prunes_only_pairs_failing_length_filter(spark):
    cases = [
        ([1, 2, 3], [2, 3, 4], 0.5),
        ([1], list(range(10)), 0.0),
        ([1, 2], [1, 2, 3, 4], 0.5),
        ([], [], 1.0),
        ([], [1], 0.0),
    ]
    pairs_df = spark.createDataFrame(
        cases, "a array<long>, b array<long>, expected double"
    )
    assert_rows_equal(
        pairs_df.select("a", "b", pruned_jaccard(col("a"), col("b"), 0.5)), cases
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), make_near_duplicate_rows()])
def test_fingerprint_clusters_match_brute_force(spark, rows):
    result = match_fingerprints(make_documents_df(spark, rows))
    assert_rows_equal(
        result.select("doc_id", "class_id"), brute_force_clusters(rows, 0.8)
    )


def test_tiled_join_finds_all_matches_without_leader_pairs(spark, monkeypatch):
    empty_pairs_df = spark.createDataFrame([], "node long, parent long")
    monkeypatch.setattr(
        fingerprint_matching, "_leader_pairs", lambda *_: empty_pairs_df
    )
    result = match_fingerprints(
        make_documents_df(spark, make_near_duplicate_rows()), 0.9, tile_sets=4
    )
    assert_rows_equal(
        result.select("doc_id", "class_id"),
        brute_force_clusters(make_near_duplicate_rows(), 0.9),
    )


def test_fingerprint_matching_scales_linearly_when_outliers_precede_cluster(
    spark, monkeypatch
):
    candidate_dfs = []
    original_matches = fingerprint_matching._matches
    monkeypatch.setattr(
        fingerprint_matching,
        "_matches",
        lambda pairs_df, *args: candidate_dfs.append(pairs_df)
        or original_matches(pairs_df, *args),
    )
    # The first two texts contain all of the cluster's signatures, but have too many extra ones to match it.
    text = generate_text(1, 300)
    suffix = generate_text(2, 80)
    rows = [
        (-2, f"{text} {suffix}"),
        (-1, f"{text} {suffix} the end"),
        *((i, make_near_duplicate(text, i, 1)) for i in range(600)),
    ]
    result = match_fingerprints(make_documents_df(spark, rows))
    assert_rows_equal(result.groupBy("class_id").count(), [(-2, 2), (0, 600)])
    assert sum(pairs_df.count() for pairs_df in candidate_dfs) < 4 * len(rows)


def test_fingerprint_plan_has_no_python_udfs_or_shuffles(spark, sample_dir):
    result = fingerprint_documents(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        result._jdf.queryExecution().executedPlan().toString(),
    )
