import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmlake.llm import whitening
from filmlake.llm.queries import whitened_embeddings
from filmlake.llm.spectra import Spectra, rank_one_update
from filmlake.llm.whitening import fit_whitening
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_df_with_conflicts

VECTORS_DDL = "vec_id long, embedding array<double>"
RNG = np.random.default_rng(0)
POINT_CLOUDS = {
    "even": RNG.normal(size=(300, 12)),
    "flat": RNG.normal(size=(100, 3)) @ RNG.normal(size=(3, 12)),
    "graded": RNG.normal(size=(200, 12)) * np.logspace(-8, 6, 12),
    "tied": np.tile(np.vstack([np.eye(12), -np.eye(12)]), (5, 1)),
    "far off": RNG.integers(-2, 3, size=(200, 12)) + 1e3,
    "constant": np.ones((9, 12)),
}


def compute_scatter_matrix(points: np.ndarray) -> np.ndarray:
    centered = points - points.mean(axis=0)
    return centered.T @ centered


def assert_eigendecomposition(
    eigenvalues: np.ndarray, eigenvectors: np.ndarray, matrix: np.ndarray
) -> None:
    assert (
        np.abs(eigenvectors @ eigenvectors.T - np.eye(len(eigenvalues))).max() < 1e-12
    )
    assert (
        np.abs(eigenvectors.T * eigenvalues @ eigenvectors - matrix).max()
        <= 1e-12 * np.abs(matrix).max()
    )
    assert (np.diff(eigenvalues) >= 0).all()


MAGNITUDES = st.sampled_from(
    [0, 1e-30, 1e-15, 1e-9, 1e-4, 0.5, 1, 1 + 2e-16, 1 + 1e-14, 1 + 1e-9, 3, 1e7]
)


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.tuples(MAGNITUDES, MAGNITUDES, st.sampled_from([-1, 1])),
        min_size=1,
        max_size=9,
    )
)
def test_rank_one_update_handles_repeated_eigenvalues_and_tiny_perturbations(entries):
    eigenvalues, magnitudes, signs = np.array(sorted(entries), float).T
    update = magnitudes * signs
    (new_eigenvalues,), (new_eigenvectors,) = rank_one_update(
        eigenvalues[None], np.eye(len(eigenvalues))[None], update[None]
    )
    assert_eigendecomposition(
        new_eigenvalues,
        new_eigenvectors,
        np.diag(eigenvalues) + np.outer(update, update),
    )


@pytest.mark.parametrize("lanes", [1, 7])
@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_updates_and_merges_decompose_scatter_matrix(cloud, lanes):
    points = POINT_CLOUDS[cloud]
    spectra = Spectra.empty(lanes, 12)
    for start in range(0, len(points), lanes):
        spectra = spectra.with_rows(points[start : start + lanes])
    (count,), (mean,), (eigenvalues,), (eigenvectors,) = Spectra.from_bytes(
        [spectra.to_bytes()], 12
    )
    assert count == len(points) and mean == pytest.approx(points.mean(axis=0))
    assert_eigendecomposition(eigenvalues, eigenvectors, compute_scatter_matrix(points))


@pytest.mark.parametrize("partitions, block_rows", [(1, 1), (11, 1), (2, 200)])
def test_principal_axes_match_dense_covariance_eigenvectors(
    spark, monkeypatch, partitions, block_rows
):
    monkeypatch.setattr(whitening, "_SPECTRA_PER_MERGE", 3)
    points = RNG.normal(size=(900, 24)) @ RNG.normal(size=(24, 24)) + 1e6
    vectors_df = make_df_with_conflicts(
        spark, enumerate(points.tolist()), VECTORS_DDL
    ).repartition(partitions)
    model, (eigenvalues, eigenvectors) = fit_whitening(
        vectors_df, 3, block_rows=block_rows
    ), np.linalg.eigh(compute_scatter_matrix(points) / 900)
    assert model.variances == pytest.approx(eigenvalues[:-4:-1], rel=1e-12)
    assert model.total_variance == pytest.approx(eigenvalues.sum(), rel=1e-12)
    assert np.abs(model.axes) == pytest.approx(np.abs(eigenvectors.T[:-4:-1]), abs=1e-9)
    assert (
        model.identity_error(vectors_df)
        < 1e-12
        < 0.01
        < model.identity_error(vectors_df.filter("vec_id < 50"))
    )


def test_whitening_handles_edge_case_rows(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 0.0]),
        (8, [-math.inf, 0.0, 0.0, 0.0]),
    ]
    vectors_df = make_df_with_conflicts(
        spark,
        [
            (1, [4.0, 0.0, 0.0]),
            (1, [4.0, 0.0, 0.0]),
            (None, []),
            (2, [0.0]),
            *invalid_rows,
        ],
        VECTORS_DDL,
    )
    model = fit_whitening(vectors_df, components=4)
    assert (model.count, model.axes.tolist(), model.variances.tolist()) == (
        4,
        [[1, 0, 0]],
        [4],
    )
    whitened_df = model.transform(vectors_df)
    assert whitened_df.columns == [*vectors_df.columns, "whitened"]
    expected = [
        (None, [-1]),
        (1, [1]),
        (1, [1]),
        (2, [-1]),
        *((vec_id, None) for vec_id, _ in invalid_rows),
    ]
    assert collect_sorted_rows(whitened_df, "vec_id", "whitened") == expected


def test_axes_are_orthogonal_when_variances_are_equal(spark):
    vectors_df = make_df_with_conflicts(
        spark, enumerate(POINT_CLOUDS["tied"].tolist()), VECTORS_DDL
    )
    model = fit_whitening(vectors_df, components=2)
    assert (
        model.variances == pytest.approx([1 / 12] * 2)
        and model.identity_error(vectors_df) < 1e-12
    )


@pytest.mark.parametrize("rows", [[], [(1, [])], [(1, [0.5, 2.0]), (2, [0.5, 2.0])]])
def test_zero_variance_input_has_no_components(spark, tmp_path, rows):
    make_df_with_conflicts(spark, rows, VECTORS_DDL).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert whitened_embeddings(spark, tmp_path).collect() == []


def test_query_matches_dense_computation(spark, tmp_path, sample_rows):
    input_rows = [
        (row["vec_id"], row["embedding"]) for row in sample_rows("embeddings")
    ]
    input_rows += [(-1 - vec_id, vector) for vec_id, vector in input_rows[:50]]
    make_df_with_conflicts(
        spark, [*input_rows, (10**6, None)], VECTORS_DDL
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    ids, vectors = zip(*sorted(input_rows))
    points = np.floor(256 * np.array(vectors)).astype(np.int64)
    unique_points = np.unique(points, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        compute_scatter_matrix(unique_points) / len(unique_points)
    )
    expected = (
        (points - unique_points.mean(axis=0))
        @ eigenvectors[:, :-5:-1]
        / np.sqrt(eigenvalues[:-5:-1])
    )

    table = (
        whitened_embeddings(spark, tmp_path).orderBy("vec_id", "component").toArrow()
    )
    result = {
        name: table[name].to_numpy().reshape(-1, 4) for name in table.column_names
    }
    assert (result["vec_id"].T == ids).all() and (
        result["component"] == [1, 2, 3, 4]
    ).all()
    assert (result["n"] == len(unique_points)).all() and result[
        "identity_error"
    ].max() < 1e-12
    assert (
        result["deviation"].T
        == ((len(unique_points) * points - unique_points.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (
        np.abs(result["explained"] - eigenvalues[:-5:-1] / eigenvalues.sum()).max()
        < 1e-14
    )
    assert (
        np.abs(
            result["whitened"] - expected * np.sign(result["whitened"][0] / expected[0])
        ).max()
        < 1e-10
    )
