"""PCA whitening of embeddings using an incremental eigendecomposition of their covariance.

1. Each task accumulates its rows into a spectrum, with one centred rank-one update per row.
2. The per-task spectra are merged by tree reduction, with one rank-one update per eigenpair.
3. A Rayleigh-Ritz pass projects all rows onto the leading eigenvectors and decomposes the small projected covariance,
   which removes the rounding error accumulated by the updates.

Each task holds a few d x d matrices, where d is the vector dimension. The vectors themselves are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, floor, spark_partition_id, when

from filmlake.llm.features import list_array
from filmlake.llm.spectra import Spectra
from filmlake.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    map_groups,
    slice_batches,
    sum_over_partitions,
)
from filmlake.llm.vectors import as_matrix, is_finite
from filmlake.workspace import Scratch

# A task's lanes (independent accumulators) should together fit in the CPU cache, and each needs enough rows to
# justify the cost of merging it.
_ENTRIES_PER_TASK = 1 << 15
_ROWS_PER_LANE_AND_DIMENSION = 4
_SPECTRA_PER_MERGE = 16
_SPARE_DIRECTIONS = 8
# Variances below this fraction of the largest variance are treated as rounding noise.
_VARIANCE_EPSILON = 1e-14


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on ``count`` vectors: their ``mean`` and the unit eigenvectors of their covariance.

    The eigenvectors are the rows of ``axes``, sorted by descending ``variances`` and signed so that the entry with the
    largest magnitude is positive. ``total_variance`` is the trace of the population covariance (divisor ``count``).
    """

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def transform(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add or replace ``whitened`` with the centred vector projected onto each axis and scaled to unit variance.

        The result is null if the vector is null or has a null or non-finite component. Vectors are zero-padded or
        truncated to the fitted dimension. Rows are transformed independently, without a shuffle.
        """
        return df.withColumn(
            "whitened", when(is_finite(column), self._coordinates(df, column))
        )

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix."""
        covariance = _compute_projected_moments(
            _select_valid_vectors(df, column), self.mean, self._scaled_axes
        )[1]
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    @property
    def _scaled_axes(self) -> np.ndarray:
        return self.axes / np.sqrt(self.variances)[:, None]

    def _coordinates(self, df: DataFrame, column: str) -> Column:
        mean, axes = self.mean, self._scaled_axes

        def project(vectors: pa.Array) -> pa.Array:
            coordinates = (as_matrix(vectors, len(mean)) - mean) @ axes.T
            return list_array(
                coordinates.ravel(), np.arange(len(vectors) + 1) * len(axes)
            )

        return make_arrow_udf(df.sparkSession, project, "array<double>")(column)


def fit_whitening(
    df: DataFrame, components: int, column: str = "embedding", block_rows: int = 1
) -> Whitening:
    """Fit a whitening model with the top ``components`` principal axes of the vectors in ``column``.

    Vectors that are null or have a null or non-finite component are dropped. Shorter vectors are zero-padded, rows are
    not deduplicated, and other columns are ignored. Zero-variance directions cannot be whitened and are omitted, so
    empty input or a single vector yields no axes. Equal variances yield arbitrary orthogonal axes.

    Each update costs O(d^3) in the vector dimension d. For high-dimensional vectors, set ``block_rows`` well above d:
    each block of up to that many rows then needs only d updates, with the same result.
    """
    if min(components, block_rows) < 1:
        raise ValueError("components and block_rows must be at least 1")
    vectors = _select_valid_vectors(df, column)
    count, width = vectors.agg(F.count("*"), F.max(array_size("vector"))).first()
    if not width:
        return Whitening(count, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)

    spectrum = _compute_incremental_spectrum(vectors, width, block_rows)
    top_eigenvectors = spectrum.vectors[0, ::-1][: components + _SPARE_DIRECTIONS]
    basis = np.linalg.qr(top_eigenvectors.T)[0].T
    mean, covariance, total_variance = _compute_projected_moments(
        vectors, spectrum.means[0], basis
    )
    variances, rotation = np.linalg.eigh(covariance)
    top_indices = np.flatnonzero(variances > _VARIANCE_EPSILON * variances[-1])[::-1][
        :components
    ]
    axes = rotation.T[top_indices] @ basis
    axes *= np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    return Whitening(count, mean, axes, variances[top_indices], total_variance)


def _select_valid_vectors(df: DataFrame, column: str) -> DataFrame:
    return df.filter(is_finite(column)).select(col(column).alias("vector"))


def _iter_matrices(batches: Batches, width: int) -> Iterator[np.ndarray]:
    return (
        as_matrix(batch["vector"], width)
        for batch in slice_batches(batches, column="vector")
    )


def _compute_spectra_by_row(batches: Batches, width: int) -> Spectra:
    spectra = Spectra.empty(1, width)
    for matrix in _iter_matrices(batches, width):
        if not spectra.counts.any():
            max_lanes = len(matrix) // (_ROWS_PER_LANE_AND_DIMENSION * width)
            spectra = Spectra.empty(
                max(1, min(max_lanes, _ENTRIES_PER_TASK // width**2)), width
            )
        n_lanes = len(spectra.counts)
        for start in range(0, len(matrix), n_lanes):
            spectra = spectra.with_rows(matrix[start : start + n_lanes])
    return spectra


def _compute_spectra_by_block(batches: Batches, width: int, size: int) -> Spectra:
    blocks = (
        batch["vector"][start : start + size]
        for batch in batches
        for start in range(0, len(batch), size)
    )
    return reduce(
        Spectra.with_block,
        (as_matrix(block, width) for block in blocks),
        Spectra.empty(1, width),
    )


def _compute_incremental_spectrum(
    vectors: DataFrame, width: int, block_rows: int
) -> Spectra:
    def compute_partition_spectrum(batches: Batches) -> Batches:
        spectra = (
            _compute_spectra_by_block(batches, width, block_rows)
            if block_rows > width
            else _compute_spectra_by_row(batches, width)
        )
        if spectra.counts.any():
            yield pa.record_batch({"spectrum": [spectra.to_bytes()]})

    def merge_spectra(children: pa.Table) -> pa.Table:
        spectra = Spectra.from_bytes(sorted(children["spectrum"].to_pylist()), width)
        return pa.table(
            {"spectrum": [spectra.to_bytes()], "node": children["node"][:1]}
        )

    with Scratch(vectors.sparkSession) as scratch:
        nodes = scratch.save(
            map_batches(
                vectors, compute_partition_spectrum, "spectrum binary"
            ).withColumn("node", spark_partition_id())
        )
        max_node_id = nodes.agg(F.max("node")).first()[0]
        while max_node_id:
            children = nodes.withColumn("node", floor(col("node") / _SPECTRA_PER_MERGE))
            nodes = map_groups(
                children, ["node"], merge_spectra, "spectrum binary, node long"
            )
            max_node_id //= _SPECTRA_PER_MERGE
        return Spectra.from_bytes([row.spectrum for row in nodes.collect()], width)


def _compute_projected_moments(
    vectors: DataFrame, approx_mean: np.ndarray, basis: np.ndarray
) -> tuple:
    """Return the vectors' mean, their covariance projected onto the rows of ``basis``, and their total variance.

    ``approx_mean`` should be close to the true mean; it is subtracted before any products are computed.
    """
    width, n_axes = len(approx_mean), len(basis)

    def accumulate_moments(batches: Batches) -> np.ndarray:
        totals = np.zeros(2 + width + n_axes * n_axes)
        for matrix in _iter_matrices(batches, width):
            centred = matrix - approx_mean
            projected = centred @ basis.T
            sums = (
                [len(centred), np.vdot(centred, centred)],
                centred.sum(axis=0),
                (projected.T @ projected).ravel(),
            )
            totals += np.concatenate(sums)
        return totals

    totals = sum_over_partitions(
        vectors, accumulate_moments, 2 + width + n_axes * n_axes
    )
    (_, mean_sq_norm), mean_offset, second_moments = np.split(
        totals / max(totals[0], 1), [2, 2 + width]
    )
    covariance = second_moments.reshape(n_axes, n_axes) - np.outer(
        basis @ mean_offset, basis @ mean_offset
    )
    return (
        approx_mean + mean_offset,
        covariance,
        float(mean_sq_norm - mean_offset @ mean_offset),
    )
