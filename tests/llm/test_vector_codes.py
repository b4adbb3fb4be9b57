import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from filmlake.llm.queries import embedding_codes
from filmlake.llm.vector_codes import quantize_vectors, reassign
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_df_with_conflicts

VECTORS_DDL = "vec_id long, embedding array<float>, label int"


def brute_force_nearest(
    points: np.ndarray, codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = ((points[:, None] - codebook) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_lloyd(
    vectors: list, num_subspaces: int, num_centroids: int, iterations: int, scale: int
) -> tuple:
    """Run Lloyd's algorithm per subspace and return the codebooks, codes and errors. Vectors must be sorted by ID."""
    points = np.floor(np.array(vectors, np.float64) * scale).astype(np.int64)
    subspace_results = []
    for subvectors in np.split(points, num_subspaces, axis=1):
        codebook = subvectors[:num_centroids].copy()
        for _ in range(iterations):
            codes = brute_force_nearest(subvectors, codebook)[0]
            for centroid_id in set(codes):
                codebook[centroid_id] = (
                    subvectors[codes == centroid_id].sum(axis=0)
                    // (codes == centroid_id).sum()
                )
        subspace_results.append((codebook, *brute_force_nearest(subvectors, codebook)))
    codebooks, codes, errors = map(np.array, zip(*subspace_results))
    return (
        codebooks,
        [bytes(code) for code in codes.T.tolist()],
        errors.sum(axis=0).tolist(),
    )


def test_reassign_compares_only_moved_centroids_and_breaks_ties_by_lowest_index():
    rng = np.random.default_rng(0)
    points = rng.integers(-2, 3, (500, 2))
    codebook = rng.integers(-2, 3, (8, 2))
    codes, distances = brute_force_nearest(points, codebook)
    for _ in range(50):
        moved = rng.random(8) < 0.25
        codebook[moved] = rng.integers(-2, 3, (moved.sum(), 2))
        num_rescans = moved[codes].sum()
        assert (
            reassign(points, codebook, moved, codes, distances)
            == num_rescans * 8 + (500 - num_rescans) * moved.sum()
        )
        assert np.array_equal((codes, distances), brute_force_nearest(points, codebook))


@pytest.mark.parametrize("iterations, partitions", [(0, 1), (3, 7), (30, 2)])
def test_quantization_with_many_ties_matches_reference_lloyd(
    spark, iterations, partitions
):
    vectors = (np.random.default_rng(1).integers(-6, 7, (400, 6)) / 4).tolist()
    vectors[1] = vectors[0]
    vectors_df = make_df_with_conflicts(
        spark, enumerate(vectors), VECTORS_DDL
    ).repartition(partitions)
    quantized = quantize_vectors(
        vectors_df, parts=3, entries=5, iterations=iterations, scale=2
    )
    codebooks, codes, errors = reference_lloyd(vectors, 3, 5, iterations, 2)
    assert np.array_equal(quantized.codebooks, codebooks)
    assert collect_sorted_rows(quantized.rows) == list(zip(range(400), codes, errors))


def test_quantization_handles_edge_case_rows(spark):
    valid_rows = [
        (None, [-0.1, 0.0, 0.0]),
        (2, [1.0, 2.0, 3.0]),
        (2, [1.0, 2.0, 3.0]),
        (4, []),
    ]
    invalid_rows = [(0, None), (1, [1.0, None]), (3, [math.nan]), (5, [math.inf] * 9)]
    quantized = quantize_vectors(
        make_df_with_conflicts(spark, valid_rows + invalid_rows, VECTORS_DDL),
        parts=2,
        scale=1,
    )
    assert quantized.codebooks.tolist() == [
        [[1, 2], [1, 2], [0, 0], [-1, 0]],
        [[3, 0], [3, 0], [0, 0], [0, 0]],
    ]
    assert collect_sorted_rows(quantized.rows) == [
        (None, b"\3\2", 0),
        (2, b"\0\0", 0),
        (2, b"\0\0", 0),
        (4, b"\2\2", 0),
    ]
    decoded_df = quantized.decode(
        make_df_with_conflicts(spark, [(None,), (b"\3\0",)], "code binary")
    )
    assert collect_sorted_rows(decoded_df, "embedding") == [
        (None,),
        ([-0.5, 0.5, 3.5, 0.5],),
    ]


def test_large_components_are_quantized_exactly_or_rejected(spark):
    vectors = (
        np.random.default_rng(2)
        .integers(-(2**16), 2**16, (40, 8))
        .astype(float)
        .tolist()
    )
    vectors_df = make_df_with_conflicts(spark, enumerate(vectors), VECTORS_DDL)
    encoded_df = quantize_vectors(vectors_df, parts=2, entries=3, iterations=1).rows
    assert collect_sorted_rows(encoded_df) == list(
        zip(range(40), *reference_lloyd(vectors, 2, 3, 1, 4096)[1:])
    )
    with pytest.raises(ValueError, match="too large"):
        quantize_vectors(vectors_df, scale=2**20)


def test_query_returns_no_rows_for_empty_table(spark, tmp_path):
    make_df_with_conflicts(spark, [], VECTORS_DDL).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert embedding_codes(spark, tmp_path).collect() == []


def test_query_matches_reference_lloyd(spark, tmp_path, sample_rows):
    input_rows = sorted(
        (row["vec_id"], row["embedding"], row["label"] or None)
        for row in sample_rows("embeddings")
    )
    make_df_with_conflicts(spark, input_rows[::-1], VECTORS_DDL).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    ids, vectors, labels = zip(*input_rows)
    (codebooks, codes, errors), error_by_label = (
        reference_lloyd(vectors, 8, 16, 6, 4096),
        Counter(),
    )
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(
        ",".join(str(component) for component in codebooks.flat).encode()
    ).hexdigest()
    rows = zip(ids, codes, errors, labels)
    expected = [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, code, error, label in rows
    ]
    assert (
        None in labels
        and collect_sorted_rows(embedding_codes(spark, tmp_path)) == expected
    )
