"""Vector compression by product quantisation, trained with Lloyd iterations that skip unchanged centroids.

Each vector is split into subvectors, and each subvector is encoded as the index of the nearest centroid in its
subspace's codebook. Assignments and exact distances are kept between iterations. If a subvector's centroid has not
moved, no other unchanged centroid can have become nearer, so it is compared only with the centroids that moved. Only
subvectors whose assigned centroid moved scan the full codebook. All arithmetic is in integers, so the result does not
depend on the partitioning.

Each iteration reads the state from shared storage and rewrites it without a shuffle. Each task appends its partial
sums per centroid, and only the aggregated totals are collected.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    asc_nulls_last,
    greatest,
    isnotnull,
    posexplode,
    struct,
)

from filmlake.llm.features import flatten_bytes, list_array
from filmlake.llm.tasks import Batches, make_arrow_udf, map_batches, slice_batches
from filmlake.llm.vectors import as_matrix, is_finite, quantize
from filmlake.workspace import Scratch, materialize

_MAX_ENTRIES = 256


@dataclass(frozen=True)
class VectorCodes:
    """Trained ``codebooks`` and the encoded ``rows``.

    ``codebooks`` is indexed by subspace, centroid and dimension, in units of ``1 / scale``. A row's ``code`` has one
    byte per subvector, and its ``error`` is the squared reconstruction error in those units.
    """

    codebooks: np.ndarray
    scale: int
    rows: DataFrame

    def decode(self, df: DataFrame) -> DataFrame:
        """Add or replace ``embedding`` with the vector reconstructed from ``code``. A null code decodes to null."""
        centroids = (self.codebooks + 0.5) / self.scale
        parts, _, subvector_dim = centroids.shape

        def decode_batch(codes: pa.Array) -> pa.Array:
            indices, offsets = flatten_bytes(codes.fill_null(b""))
            components = centroids[np.arange(parts), indices.reshape(-1, parts)]
            return list_array(
                components.ravel(), offsets * subvector_dim, codes.is_null()
            )

        return df.withColumn(
            "embedding",
            make_arrow_udf(df.sparkSession, decode_batch, "array<double>")("code"),
        )


def quantize_vectors(
    embeddings: DataFrame,
    parts: int = 8,
    entries: int = 16,
    iterations: int = 6,
    scale: int = 4096,
    keep: Sequence[str] = ("vec_id",),
) -> VectorCodes:
    """Train codebooks on the ``embedding`` column and encode every vector, retaining the columns in ``keep``.

    Components are multiplied by ``scale`` and rounded down. The codebooks are initialised from the first ``entries``
    rows, ordered by ``vec_id`` (nulls last) and then by vector. Each iteration assigns every subvector to its nearest
    centroid, breaking ties by lowest index, and updates each non-empty centroid to the mean of its subvectors, rounded
    down. A final assignment follows the last update.

    Rows whose vector is null or has a null or non-finite component are dropped. Vectors are zero-padded to the same
    multiple of ``parts``, and rows are not deduplicated. Fewer rows than ``entries`` produce smaller codebooks, and
    empty input produces empty codebooks and no rows. Raises ``ValueError`` if components are large enough for a
    squared distance to overflow 64 bits.
    """
    if parts < 1 or iterations < 0 or not 0 < entries <= _MAX_ENTRIES:
        raise ValueError(
            f"parts must be positive, iterations not negative, and entries between 1 and {_MAX_ENTRIES}"
        )
    valid_df = embeddings.filter(is_finite("embedding"))
    point_col = quantize("embedding", scale).alias("point")
    width = _get_padded_width(valid_df, parts, scale)
    seeds = (
        valid_df.select("vec_id", point_col)
        .orderBy(asc_nulls_last("vec_id"), "point")
        .limit(entries)
        .toArrow()
    )
    seeds = as_matrix(seeds["point"].combine_chunks(), width, np.int64)
    codebooks = seeds.reshape(-1, parts, width // parts).swapaxes(0, 1)

    with Scratch(embeddings.sparkSession) as scratch:
        points_df = valid_df.select(struct(*keep).alias("row"), point_col)
        state_df = scratch.save(
            _assign_codes(points_df, codebooks, np.ones(codebooks.shape[:2], bool))
        )
        for _ in range(iterations):
            prev_codebooks, codebooks = codebooks, _compute_centroids(
                state_df, codebooks
            )
            moved_mask = (codebooks != prev_codebooks).any(axis=2)
            if not moved_mask.any():
                break
            assigned_df = state_df.filter(isnotnull("point")).select(
                "row", "point", "code", "distances"
            )
            state_df = scratch.replace(
                state_df, _assign_codes(assigned_df, codebooks, moved_mask)
            )
        encoded_df = materialize(
            state_df.filter(isnotnull("code")).select("row.*", "code", "error")
        )
    return VectorCodes(codebooks, scale, encoded_df)


def reassign(
    points: np.ndarray,
    codebook: np.ndarray,
    moved_mask: np.ndarray,
    codes: np.ndarray,
    distances: np.ndarray,
) -> int:
    """Update one subspace's ``codes`` and ``distances`` in place and return the number of distances computed."""
    needs_rescan, n_computed = moved_mask[codes], 0
    for mask, candidates in (
        (needs_rescan, np.arange(len(codebook))),
        (~needs_rescan, np.flatnonzero(moved_mask)),
    ):
        idx = np.flatnonzero(mask)
        if len(idx) and len(candidates):
            subvectors = points[idx]
            centroids = codebook[candidates]
            scores = np.vecdot(centroids, centroids) - subvectors @ (2 * centroids.T)
            nearest = candidates[scores.argmin(axis=1)]
            dist = scores.min(axis=1) + np.vecdot(subvectors, subvectors)
            update = (
                needs_rescan[idx]
                | (dist < distances[idx])
                | ((dist == distances[idx]) & (nearest < codes[idx]))
            )
            codes[idx[update]], distances[idx[update]] = nearest[update], dist[update]
            n_computed += scores.size
    return n_computed


def _get_padded_width(valid_df: DataFrame, parts: int, scale: int) -> int:
    magnitude = greatest(array_max("embedding"), -array_min("embedding"))
    max_length, max_magnitude = valid_df.agg(
        F.max(array_size("embedding")), F.max(magnitude)
    ).first()
    width = parts * -(-(max_length or 1) // parts)
    if 2 * ((max_magnitude or 0) * scale + 1) >= (2**63 / width) ** 0.5:
        raise ValueError(
            f"a component of {max_magnitude} is too large for exact distances at the scale {scale}"
        )
    return width


def _assign_codes(
    df: DataFrame, codebooks: np.ndarray, moved_mask: np.ndarray
) -> DataFrame:
    """Return the next assignment state. Each task appends a ``tally``-only row of sums and counts per centroid."""
    parts, n_centroids, subvector_dim = codebooks.shape

    def assign_partition(batches: Batches) -> Batches:
        centroid_stats = np.zeros((parts, n_centroids, subvector_dim + 1), np.int64)
        state = None
        for batch in slice_batches(batches, column="point"):
            points, codes, distances = _unpack_state(batch, parts, subvector_dim)
            for part, subvectors in enumerate(
                np.split(points.astype(np.int64), parts, axis=1)
            ):
                reassign(
                    subvectors,
                    codebooks[part],
                    moved_mask[part],
                    codes[:, part],
                    distances[:, part],
                )
                for totals, values in zip(centroid_stats[part].T, [*subvectors.T, 1]):
                    np.add.at(totals, codes[:, part], values)
            columns = [
                batch["row"],
                *map(_pack_matrix, (points, codes, distances)),
                distances.sum(axis=1),
            ]
            state = pa.record_batch(
                columns, ["row", "point", "code", "distances", "error"]
            )
            state = state.append_column(
                "tally", pa.nulls(len(batch), pa.list_(pa.int64()))
            )
            yield state
        if state is not None:
            yield pa.RecordBatch.from_pylist(
                [{"tally": centroid_stats.ravel()}], state.schema
            )

    row_ddl = df.schema["row"].dataType.toNullable().toDDL()
    schema = f"row struct<{row_ddl}>, point binary, code binary, distances binary, error long, tally array<long>"
    return map_batches(df, assign_partition, schema)


def _unpack_state(
    batch: pa.RecordBatch, parts: int, subvector_dim: int
) -> tuple[np.ndarray, ...]:
    """Return a batch's points, codes and distances. Before the first assignment, points are lists, not binary."""
    if "code" not in batch.schema.names:
        points = as_matrix(batch["point"], parts * subvector_dim, np.int32)
        shape = (len(batch), parts)
        return points, np.zeros(shape, np.uint8), np.zeros(shape, np.int64)
    dtypes = {"point": np.int32, "code": np.uint8, "distances": np.int64}
    return tuple(
        flatten_bytes(batch[name])[0].copy().view(dtype).reshape(len(batch), -1)
        for name, dtype in dtypes.items()
    )


def _pack_matrix(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def _compute_centroids(state_df: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    totals_df = (
        state_df.select(posexplode("tally"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
    )
    totals = (
        totals_df.toArrow()
        .sort_by("pos")["total"]
        .to_numpy()
        .reshape(*codebooks.shape[:2], codebooks.shape[2] + 1)
    )
    sums = totals[:, :, :-1]
    counts = totals[:, :, -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)
