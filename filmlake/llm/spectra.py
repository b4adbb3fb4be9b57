"""Incremental eigendecomposition of scatter matrices using rank-one updates.

A scatter matrix is diagonal in its eigenbasis, and each new row adds ``z z'`` to it. The updated
eigenvalues are the roots of the secular equation ``1 + sum(z ** 2 / (values - x)) = 0``, one above each old value
(Bunch, Nielsen and Sorensen, 1978). Directions unaffected by the row are deflated first.

All arrays have a leading batch axis of independent *lanes*. Updates are vectorized across lanes to amortize
interpreter overhead for small matrices.
"""

from typing import NamedTuple

import numpy as np

_NEGLIGIBLE = 4 * np.finfo(np.float64).eps
# The iteration converges quadratically, so a step of this relative size leaves an error below double precision.
_STEP_TOLERANCE = 1e-8
_MAX_STEPS = 120
# Scaled roots are below 2. Deflated directions get placeholder poles from this value up, where they affect no root.
_INACTIVE_POLE = 4.0


class Spectra(NamedTuple):
    """The row count, mean and eigenpairs of the centred scatter matrix for each lane.

    ``values`` is sorted in ascending order, and ``vectors`` holds one eigenvector per row.
    """

    counts: np.ndarray
    means: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, lanes: int, width: int) -> "Spectra":
        return cls(
            np.zeros((lanes, 1)),
            *np.zeros((2, lanes, width)),
            np.tile(np.eye(width), (lanes, 1, 1)),
        )

    @classmethod
    def from_bytes(cls, serialized: list[bytes], width: int) -> "Spectra":
        """Deserialize :meth:`to_bytes` results into one lane each."""
        data = np.frombuffer(b"".join(serialized)).reshape(len(serialized), -1)
        *stats, vectors = np.split(data, [1, 1 + width, 1 + 2 * width], axis=1)
        return cls(*stats, vectors.reshape(len(serialized), width, width))

    def to_bytes(self) -> bytes:
        return b"".join(field[0].tobytes() for field in self.folded())

    def with_rows(self, rows: np.ndarray) -> "Spectra":
        """Add one row to each of the first ``len(rows)`` lanes, centring it on the running mean before updating that."""
        deltas = np.zeros_like(self.means)
        counts = self.counts.copy()
        deltas[: len(rows)] = rows - self.means[: len(rows)]
        counts[: len(rows)] += 1
        weight = 1 / np.maximum(counts, 1)
        eigenpairs = rank_one_update(
            self.values, self.vectors, deltas * np.sqrt(self.counts * weight)
        )
        return Spectra(counts, self.means + deltas * weight, *eigenpairs)

    def with_block(self, rows: np.ndarray) -> "Spectra":
        """Add a block of rows to the only lane, first centring and QR-reducing it to at most one row per dimension."""
        mean = rows.mean(axis=0, keepdims=True)
        r_factor = np.linalg.qr(rows - mean, mode="r")
        return self.merged(
            Spectra(
                np.full((1, 1), len(rows)),
                mean,
                np.ones((1, len(r_factor))),
                r_factor[None],
            )
        )

    def merged(self, other: "Spectra") -> "Spectra":
        """Merge with ``other``, applying a rank-one update for each of its eigenpairs and for the difference in means."""
        counts = self.counts + other.counts
        deltas = other.means - self.means
        weight = other.counts / np.maximum(counts, 1)
        eigenpairs = (self.values, self.vectors)
        updates = other.vectors * np.sqrt(other.values)[:, :, None]
        for update in filter(
            np.any, [*updates.swapaxes(0, 1), deltas * np.sqrt(self.counts * weight)]
        ):
            eigenpairs = rank_one_update(*eigenpairs, update)
        return Spectra(counts, self.means + deltas * weight, *eigenpairs)

    def folded(self) -> "Spectra":
        """Merge all lanes into one by pairwise tree reduction."""
        half = len(self.counts) // 2
        if not half:
            return self
        left, right, remainder = (
            Spectra(*fields)
            for fields in zip(*(np.split(field, [half, 2 * half]) for field in self))
        )
        return Spectra(
            *map(np.concatenate, zip(left.merged(right), remainder))
        ).folded()


def rank_one_update(
    values: np.ndarray, vectors: np.ndarray, update: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenpairs after adding the outer product ``update update'`` to each lane's matrix."""
    z = np.matvec(vectors, update)
    # Scaling by a power of two is exact, and makes all tolerances absolute.
    scale = np.ldexp(
        1.0, np.frexp(np.sqrt(np.maximum(values[:, -1], np.vecdot(z, z))))[1]
    )[:, None]
    values, z = values / scale**2, z / scale
    z *= np.abs(z) * np.linalg.norm(z, axis=1, keepdims=True) > _NEGLIGIBLE
    vectors, z = _deflate_equal_values(values, vectors, z)
    values, vectors, z = _sort_by_keys(z == 0, values, vectors, z)
    with np.errstate(divide="ignore", invalid="ignore"):
        roots, rotation = _solve_deflated(values, z)
    return _sort_by_keys(roots, roots * scale**2, rotation @ vectors)


def _sort_by_keys(keys: np.ndarray, *arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    if (keys[:, 1:] >= keys[:, :-1]).all():
        return arrays
    order = np.arange(len(keys))[:, None], np.argsort(keys, axis=1, kind="stable")
    return tuple(array[order] for array in arrays)


def _deflate_equal_values(
    values: np.ndarray, vectors: np.ndarray, z: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deflate each run of equal eigenvalues with a Householder reflection that zeroes all but its first ``z`` entry."""
    is_run_start = np.diff(values, prepend=-1) > _NEGLIGIBLE
    if is_run_start.all():
        return vectors, z
    run_ids = np.cumsum(is_run_start).reshape(is_run_start.shape)

    def run_norms(entries: np.ndarray) -> np.ndarray:
        return np.sqrt(np.bincount(run_ids.ravel(), entries.ravel() ** 2))[run_ids]

    deflated_z = is_run_start * np.copysign(run_norms(z), -z)
    normal = z - deflated_z
    normal /= np.maximum(run_norms(normal), np.finfo(np.float64).tiny)
    projector = (
        (run_ids[:, :, None] == run_ids[:, None, :])
        * normal[:, :, None]
        * normal[:, None, :]
    )
    return vectors - 2 * projector @ vectors, deflated_z


def _solve_deflated(values: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigendecompose ``diag(values) + z z'``. Values with nonzero ``z`` must be first and distinct; others are unchanged."""
    is_active = z != 0
    indices = np.arange(values.shape[1])
    poles = np.where(is_active, values, _INACTIVE_POLE + indices)
    origins, offsets = _secular_roots(poles, z * z)
    pole_diffs = poles[:, None, :] - origins[:, :, None]
    pole_diffs -= offsets[:, :, None]

    # Recompute z so that the computed roots are exact, which keeps the vectors orthogonal (Gu and Eisenstat, 1994).
    ratios = poles[:, None, :] - poles[:, :, None]
    ratios[:, indices, indices] = -1
    corrected_z = np.copysign(
        np.sqrt(np.divide(pole_diffs, ratios, out=ratios).prod(axis=1)), z
    )
    rotation = np.divide(corrected_z[:, None, :], pole_diffs, out=pole_diffs)
    rotation *= np.vecdot(rotation, rotation)[:, :, None] ** -0.5
    rotation[~is_active] = np.nonzero(~is_active)[1][:, None] == indices
    return np.where(is_active, origins + offsets, values), rotation


def _secular_roots(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the root above each pole with nonzero weight, as the nearest pole and an offset to keep small gaps accurate.

    Each iteration approximates the poles on either side of the root by one pole, matches value and slope, and solves
    the resulting quadratic (Li, 1993). Steps that leave the current bracket fall back to bisection.
    """
    upper_poles = np.column_stack(
        [poles[:, 1:], np.full(len(poles), _INACTIVE_POLE + poles.shape[1])]
    )
    gaps = upper_poles - poles
    unconverged = weights > 0
    is_last = upper_poles >= _INACTIVE_POLE
    low = np.zeros_like(gaps)
    high = np.where(is_last, weights.sum(axis=1, keepdims=True), gaps / 2)
    pole_diffs = poles[:, None, :] - poles[:, :, None]
    value, slope_below, slope_above = _secular_function(pole_diffs, high, weights)

    use_upper_pole = (value < 0) & ~is_last
    origins = np.where(use_upper_pole, upper_poles, poles)
    signs = 1 - 2 * use_upper_pole
    distances = high
    np.subtract(poles[:, None, :], origins[:, :, None], out=pole_diffs)
    for _ in range(_MAX_STEPS):
        residual = signs * value
        far_distances = gaps - distances
        low = np.where(residual < 0, distances, low)
        high = np.where(residual < 0, high, distances)
        near_term = np.where(use_upper_pole, slope_above, slope_below) * distances
        far_term = np.where(use_upper_pole, slope_below, slope_above) * far_distances
        quadratic = residual + near_term - far_term
        constant = near_term * distances * gaps
        linear = quadratic * gaps + near_term * distances + far_term * far_distances
        sqrt_disc = np.sqrt(np.abs(linear * linear - 4 * quadratic * constant))
        guess = np.where(
            linear > 0,
            2 * constant / (linear + sqrt_disc),
            (linear - sqrt_disc) / (2 * quadratic),
        )
        is_valid = ((guess > low) & (guess < high)) | (
            np.abs(guess - distances) <= _STEP_TOLERANCE * distances
        )
        guess = np.where(
            unconverged, np.where(is_valid, guess, (low + high) / 2), distances
        )
        unconverged &= (
            np.abs(guess - distances)
            > np.where(is_valid, _STEP_TOLERANCE, _NEGLIGIBLE) * distances
        )
        distances = guess
        if not unconverged.any():
            break
        value, slope_below, slope_above = _secular_function(
            pole_diffs, signs * distances, weights
        )
    return origins, signs * distances * (weights > 0)


def _secular_function(
    pole_diffs: np.ndarray, offsets: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Evaluate the secular function at each offset, along with the slope contributions of the poles below and above."""
    inverses = pole_diffs - offsets[:, :, None]
    value = 1 + np.matvec(np.reciprocal(inverses, out=inverses), weights)
    inverses_below = np.minimum(inverses, 0)
    inverses -= inverses_below
    return value, *(
        np.matvec(np.square(terms, out=terms), weights)
        for terms in (inverses_below, inverses)
    )
