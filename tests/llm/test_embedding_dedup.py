import math

import numpy as np
import pytest

from filmlake.llm.cover_tree import CoverTree, chord_distance, find_close_node_pairs
from filmlake.llm.embedding_dedup import cluster_embeddings, find_similar_pairs
from filmlake.llm.queries import embedding_duplicates
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_df_with_conflicts, find_connected_components

VECTORS_DDL = "vec_id long, embedding array<float>"


def make_clustered_vectors(n: int, dim: int, seed: int = 0) -> np.ndarray:
    """Generate clustered vectors with varying noise and exact duplicates, skewed so one cluster holds a third."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n // 8, dim))[
        rng.integers(0, n // 8, n) * (np.arange(n) % 3 > 0)
    ]
    return (
        centres
        + rng.normal(size=(n, dim)) * rng.choice([0, 1e-7, 0.02, 0.3, 1], (n, 1))
    ).astype("f4")


def close_pairs(
    left: np.ndarray, right: np.ndarray, min_similarity: float
) -> list[tuple]:
    left = left.astype(float)
    right = right.astype(float)
    similarities = (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
    return [
        tuple(pair) for pair in np.argwhere(similarities >= min_similarity).tolist()
    ]


def expected_components(
    vectors: np.ndarray, min_similarity: float = 0.9
) -> list[tuple]:
    edges = [
        (src, dst)
        for src, dst in close_pairs(vectors, vectors, min_similarity)
        if src != dst
    ]
    components = find_connected_components(range(len(vectors)), edges)
    degrees = [0] * len(vectors)
    for src, _ in edges:
        degrees[src] += 1
    return [
        (vec_id, degrees[vec_id], root, root == vec_id)
        for vec_id, root in components.items()
    ]


def test_cover_tree_satisfies_nesting_covering_and_separation():
    tree = CoverTree.build(make_clustered_vectors(900, 4), np.arange(900))
    assert sorted(tree.payload) == list(range(900))
    for node in np.flatnonzero((tree.size > 1) & (tree.radius > 1e-4)):
        children, _ = tree.children_of(np.array([node]))
        child_scale = 2.0 ** (math.ceil(math.log2(tree.radius[node])) - 1)
        centres = tree.points[tree.first[children]]
        assert (
            tree.first[children[0]] == tree.first[node]
            and tree.size[children].sum() == tree.size[node]
        )
        assert tree.radius[children].max() <= child_scale + 1e-6
        assert (
            chord_distance(centres @ centres.T)[np.triu_indices(len(children), 1)].min()
            > child_scale - 1e-6
        )


@pytest.mark.parametrize(
    "width, least", [(2, 0.999), (3, 0.9), (8, 0.9), (64, 0.9), (16, -0.5)]
)
def test_traversal_finds_each_similar_pair_once(width, least):
    vectors = make_clustered_vectors(1400, width, seed=width)
    left = CoverTree.build(vectors[:700], np.arange(700))
    right = CoverTree.build(vectors[700:], np.arange(700))
    actual = [
        (left_id, right_id)
        for block in find_close_node_pairs(
            left, CoverTree.from_bytes(right.to_bytes()), least
        )
        for left_node, right_node in zip(*block)
        for left_id in left.payload[left.first[left_node] :][
            : left.size[left_node]
        ].tolist()
        for right_id in right.payload[right.first[right_node] :][
            : right.size[right_node]
        ].tolist()
    ]
    assert sorted(actual) == close_pairs(vectors[:700], vectors[700:], least)


@pytest.mark.parametrize("width, least", [(3, 0.995), (24, 0.9)])
def test_clusters_across_multiple_trees_match_brute_force(
    shuffling_spark, width, least
):
    vectors = make_clustered_vectors(600, width)
    embeddings = make_df_with_conflicts(
        shuffling_spark, enumerate(vectors.tolist()), VECTORS_DDL
    )
    assert collect_sorted_rows(
        cluster_embeddings(embeddings, least, tree_size=40)
    ) == expected_components(vectors, least)


def test_pairs_match_brute_force(spark):
    vectors = np.unique(make_clustered_vectors(300, 6), axis=0)
    pairs_df = find_similar_pairs(
        make_df_with_conflicts(spark, enumerate(vectors.tolist()), VECTORS_DDL),
        tree_size=50,
    )
    assert collect_sorted_rows(pairs_df) == [
        (src, dst) for src, dst in close_pairs(vectors, vectors, 0.9) if src < dst
    ]


def test_handles_edge_case_vectors_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *[
            (10, [1.0, 0.0]),
            (10, [1.0, 0.0]),
            (11, [1e300, -0.0]),
            (None, [1e-310, 0.0]),
            (12, [-1.0, 0.0]),
        ],
        *[
            (20, [1.0, 0.0, 0.0, 0.0]),
            (21, [9.0, 3.0, 3.0, 1.0]),
            (22, [8.99, -3.0, -3.0, -1.0]),
            (30, [2.0]),
        ],
    ]
    assert collect_sorted_rows(
        cluster_embeddings(
            make_df_with_conflicts(spark, rows, "vec_id long, embedding array<double>")
        )
    ) == [
        (None, 3, 10, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *[(10, 3, 10, True), (10, 3, 10, True), (11, 3, 10, False), (12, 0, 12, True)],
        *[(20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True), (30, 0, 30, True)],
    ]
    assert cluster_embeddings(make_df_with_conflicts(spark, [], VECTORS_DDL)).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_rows):
    rows = sorted(sample_rows("embeddings"), key=lambda row: row["vec_id"])
    components = expected_components(np.array([row["embedding"] for row in rows]))
    expected = [
        (rows[i]["vec_id"], degree, rows[root]["vec_id"], is_kept)
        for i, degree, root, is_kept in components
    ]
    assert collect_sorted_rows(embedding_duplicates(spark, sample_dir)) == expected
