"""Test both near-duplicate operators against a brute-force all-pairs comparison."""

import math
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import documents, random_text, with_conflicting_columns
from tests.support import collect_sorted
from tripledger.llm.embedding_dedup import HashingRules, find_near_duplicate_vectors
from tripledger.llm.jaccard_join import (
    JaccardJoinSettings,
    build_adaptive_prefixes,
    drop_near_duplicates,
    find_jaccard_components,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_components(num_nodes: int, has_edge) -> list[tuple[int, int]]:
    """Return each node's connected component ID (its lowest reachable node) and degree."""
    roots, degrees = list(range(num_nodes)), [0] * num_nodes
    for i, j in combinations(range(num_nodes), 2):
        if has_edge(i, j):
            degrees[i] += 1
            degrees[j] += 1
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return list(zip(roots, degrees))


def make_near_duplicate_texts(rng: Random) -> list[str]:
    """Generate clusters of texts through successive small edits; most share a common passage."""
    shared_passage, texts = random_text(rng, 25), []
    for num_words, cluster_size in [
        (120, 110),
        (60, 25),
        (20, 25),
        (8, 15),
        (3, 6),
        *[(40, 2)] * 30,
    ]:
        cluster = [
            (
                random_text(rng, num_words) + f" {shared_passage}" * (num_words > 3)
            ).split()
        ]
        for _ in range(cluster_size - 1):
            words = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randint(0, 2)] = rng.choices(
                    "xy", k=rng.randint(0, 2)
                )
            cluster.append(words)
        texts += map(" ".join, cluster)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "rules",
    [JaccardJoinSettings(), JaccardJoinSettings(words=2, percent=45, block_items=16)],
)
def test_jaccard_join_matches_brute_force(spark, rules):
    texts = make_near_duplicate_texts(Random(rules.percent))
    shingles = [
        {
            tuple(words[pos : pos + rules.words])
            for pos in range(max(len(words) - rules.words, 0) + 1)
        }
        - {()}
        for words in map(str.split, texts)
    ]

    def has_edge(i: int, j: int) -> bool:
        intersection_size = len(shingles[i] & shingles[j])
        union_size = len(shingles[i] | shingles[j])
        return 100 * intersection_size >= rules.percent * union_size > 0

    components = reference_components(len(shingles), has_edge)
    expected = [(i, len(shingles[i]), *rest) for i, rest in enumerate(components)]
    assert (
        sorted(collect_sorted(find_jaccard_components(documents(spark, texts), rules)))
        == expected
    )


def test_templated_pages_form_one_fully_connected_component(spark):
    pages_df = spark.range(30_000).selectExpr(
        "id AS doc_id", f"concat('{random_text(Random(2), 30)} page', id DIV 2) AS text"
    )
    result_df = (
        find_jaccard_components(pages_df)
        .groupBy("n_shingles", "component_id", "n_links")
        .count()
    )
    assert collect_sorted(result_df) == [(27, 0, 29_999, 30_000)]


def test_adaptive_prefix_extends_over_rare_shingles_only(spark):
    loads_by_node = {
        0: [2] * 20,
        1: [2] * 7 + [9000] * 13,
        2: [2] + [9000] * 15,
        3: [2] * 15,
    }
    ranked_df = spark.createDataFrame(
        [
            (node, 1, 20, [(load, i) for i, load in enumerate(loads)])
            for node, loads in loads_by_node.items()
        ],
        "node long, copies long, size int, ranked array<struct<load: long, token: long>>",
    )
    prefixes = collect_sorted(
        build_adaptive_prefixes(ranked_df, JaccardJoinSettings()),
        "node",
        "level",
        "keys",
    )
    assert [(node, level, len(keys)) for node, level, keys in prefixes] == [
        (0, 8, 12),
        (1, 3, 7),
        (2, 1, 1),
    ]


def test_handles_edge_case_documents(spark):
    long_text = random_text(Random(1), 60_000)
    expected_rows = [
        (0, None),
        (1, None),
        (2, " \t"),
        (3, ""),
        (4, "a b"),
        (6, "É b"),
        (7, "é b"),
        (8, "a\xa0b"),
        (9, long_text),
        (11, "a b c d e f g h"),
        (13, "p q r s t u v"),
        (14, "p q r s t u v w"),
        (None, "a b"),
        (None, "a b"),
    ]
    duplicate_rows = [
        (5, "A\nB"),
        (10, f"first {long_text}"),
        (12, "a b c d e f g h i"),
        (4, "a b"),
    ]
    corpus = with_conflicting_columns(
        documents(spark, expected_rows + duplicate_rows + [(20, "one"), (20, "other")])
    )
    result_df = drop_near_duplicates(corpus)
    expected_df = with_conflicting_columns(documents(spark, expected_rows))
    assert collect_sorted(
        result_df.filter("doc_id IS DISTINCT FROM 20")
    ) == collect_sorted(expected_df)
    assert result_df.filter("doc_id = 20").count() == 1


def test_empty_input_returns_no_rows(spark):
    assert find_jaccard_components(documents(spark, [])).count() == 0
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], VECTOR_SCHEMA)).count()
        == 0
    )


def test_lsh_has_high_recall_near_threshold(spark):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(60, 32))[np.r_[[0] * 150, rng.integers(60, size=300)]]
    vectors = centroids + rng.normal(size=centroids.shape) * rng.choice(
        [0, 0.2, 0.3], (450, 1)
    )
    labels = rng.integers(2, size=450)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    roots, degrees = np.array(reference_components(450, lambda i, j: adjacency[i, j])).T

    vectors_df = spark.createDataFrame(
        list(zip(range(450), vectors.tolist(), labels.tolist())), VECTOR_SCHEMA
    )
    actual = sorted(
        collect_sorted(
            find_near_duplicate_vectors(vectors_df, HashingRules(block_items=16))
        )
    )
    vec_ids, actual_degrees, actual_roots, is_kept = np.array(actual).T
    assert (
        actual_degrees <= degrees
    ).all() and actual_degrees.sum() >= 0.995 * degrees.sum()
    assert (roots[actual_roots] == roots).all() and (
        actual_roots == roots
    ).mean() >= 0.99
    assert (is_kept == (vec_ids == actual_roots)).all()


def test_pairs_match_just_above_threshold_but_never_below(spark):
    rng = np.random.default_rng(3)
    base_vectors, orthogonal_vectors = np.linalg.qr(rng.normal(size=(1000, 64, 2)))[
        0
    ].transpose(2, 0, 1)
    cosines = np.where(np.arange(1000) < 500, 0.93 + 1e-9, 0.93 - 1e-9)[:, None]
    vectors = np.vstack(
        [
            base_vectors,
            cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal_vectors,
        ]
    )
    vectors_df = spark.createDataFrame(
        [(i, vector, 0) for i, vector in enumerate(vectors.tolist())], VECTOR_SCHEMA
    )

    result_df = find_near_duplicate_vectors(
        vectors_df, HashingRules(tables_per_pass=20)
    )
    duplicates = collect_sorted(
        result_df.filter(~result_df.kept), "vec_id", "component_id", "n_links"
    )
    assert set(duplicates) <= {(i + 1000, i, 1) for i in range(500)}
    assert len(duplicates) >= 496


def test_larger_datasets_use_more_hash_bits_at_same_recall():
    rules = HashingRules()
    collision_prob = 1 - math.acos(0.93) / math.pi
    bit_counts = [
        rules.cheapest_bits(num_vectors, 768)
        for num_vectors in (0, 10**3, 10**6, 10**9)
    ]
    assert bit_counts == sorted(set(bit_counts))
    assert all(
        (1 - collision_prob**bits) ** rules.tables_for(bits) <= 0.001
        for bits in bit_counts
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors * 2]
    singletons += [([1.0, 0.0], None)] * 2 + [
        ([1.0, 0.0], 2),
        ([1.0, 0.0, 0.0], 1),
        ([-1.0, 0.0], 1),
    ]
    duplicates = [
        ([1.0, 0.0], 1),
        ([1.0, 0.0], 1),
        ([1e300, 1e298], 1),
        ([1e-300, 0.0], 1),
    ]
    rows = [(i, *row) for i, row in enumerate(duplicates + singletons)]
    vectors_df = spark.createDataFrame(
        rows + [rows[0], (None, *duplicates[0])], VECTOR_SCHEMA
    )
    assert sorted(
        collect_sorted(
            find_near_duplicate_vectors(with_conflicting_columns(vectors_df))
        )
    ) == [(i, 3, 0, i == 0) if i < 4 else (i, 0, i, True) for i in range(len(rows))]
