"""Latent semantic analysis: passages as TF-IDF vectors, reduced by a distributed randomised SVD.

The passage-term matrix ``A`` is never materialised. Each task multiplies its own rows, and only fixed-size partial
sums are aggregated, so fitting costs a few scans of the texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from filmlake.llm.arrays import sizes_to_offsets, element_row_indices, concat_ranges
from filmlake.llm.features import NormalisedCodePoints
from filmlake.llm.tasks import (
    Batches,
    release_memory,
    slice_batches,
    sum_over_partitions,
)

_TERM_BITS = 20
_MIN_IDF = 0.1
_OVERSAMPLING = 8
_SLICE_BYTES = 1 << 20
_ENTRIES_PER_STEP = 1024
_GROUP_SIZE = 16


class Passages:
    """Sliding windows of ``length`` words, ``stride`` apart, over a batch of texts.

    The last window is aligned to the end of its text, and a short text forms a single window. ``terms`` and
    ``frequencies`` have one row per passage, with a repeated term's count stored at its first position in the row.
    """

    def __init__(self, texts: pa.Array, length: int, stride: int):
        hashes, self.text_offsets = NormalisedCodePoints(texts).word_hashes()
        self.words, n_words = hashes[:, 0], np.diff(self.text_offsets)
        max_start = np.maximum(n_words - length, 0)
        counts = (n_words > 0) - (-max_start // stride)
        self.text = element_row_indices(counts)
        self.first = self.text_offsets[self.text] + np.minimum(
            concat_ranges(0, counts) * stride, max_start[self.text]
        )
        self.size = np.minimum(n_words[self.text], length)

        # Term 0 is reserved for padding the windows of short texts.
        terms = np.maximum(
            (self.words >> np.uint64(64 - _TERM_BITS)).astype(np.int32), 1
        )
        self.terms = np.lib.stride_tricks.sliding_window_view(
            np.pad(terms, (0, length)), length
        )[self.first]
        self.terms *= np.arange(length) < self.size[:, None]
        self.terms.sort(axis=1)
        is_first = np.ones(self.terms.shape, bool)
        is_first[:, 1:] = self.terms[:, 1:] != self.terms[:, :-1]
        run_starts = np.flatnonzero(is_first)
        self.frequencies = np.zeros(self.terms.shape, np.float32)
        self.frequencies.ravel()[run_starts] = np.diff(
            run_starts, append=self.terms.size
        )
        self.frequencies *= self.terms > 0

    def __len__(self) -> int:
        return len(self.first)

    def words_of(self, text_idx: int, start: int, end: int) -> np.ndarray:
        """Return ``words[start:end]``, clipped to the bounds of the given text."""
        return self.words[
            max(start, self.text_offsets[text_idx]) : min(
                end, self.text_offsets[text_idx + 1]
            )
        ]


@dataclass(frozen=True)
class LatentSpace:
    """IDF weights for 2 ** 20 hashed terms, and the leading right singular vectors as columns of ``basis``.

    Several terms share each row of the basis. Their IDF weights are signed so that hash collisions cancel out.
    Embeddings are whitened by dividing by ``singular_values``; otherwise the few components of the most frequent words
    would dominate and make all passages look similar.
    """

    passage_words: int
    signed_idf: np.ndarray
    basis: np.ndarray
    singular_values: np.ndarray | float = 1.0

    def weights(self, passages: Passages) -> np.ndarray:
        return np.sqrt(passages.frequencies) * self.signed_idf[passages.terms]

    def embed(self, passages: Passages) -> np.ndarray:
        columns = passages.terms % len(self.basis)
        return (
            _sparse_matmul(self.basis, columns, self.weights(passages))
            / self.singular_values
        )

    def restricted_to(self, terms: np.ndarray) -> "LatentSpace":
        """Return a copy of this space with zero weight for every term not in ``terms``."""
        signed_idf = np.zeros_like(self.signed_idf)
        signed_idf[terms] = self.signed_idf[terms]
        return replace(self, signed_idf=signed_idf)


def fit_latent_space(
    corpora: Sequence[DataFrame],
    passage_words: int = 32,
    rank: int = 128,
    columns: int = 8192,
    passes: int = 1,
) -> LatentSpace:
    """Fit a latent space to all passages in the ``text`` column of ``corpora``, weighting each corpus equally.

    Each of the ``passes`` is a power iteration that multiplies the basis, initially random, by ``A'A``. The singular
    vectors are recovered from the last product alone by the Nystroem method (Halko, Martinsson and Tropp, 2011). Input
    with fewer than ``rank`` linearly independent passages gives a lower-dimensional space.
    """
    if passes < 1 or not 0 < rank <= columns - _OVERSAMPLING:
        raise ValueError(
            f"passes and rank must be positive, and columns must exceed rank by {_OVERSAMPLING}"
        )
    corpora = [texts.select("text") for texts in corpora]
    signed_idf, corpus_sizes = _compute_idf(corpora, passage_words)

    product = np.random.default_rng(0).standard_normal((columns, rank + _OVERSAMPLING))
    for _ in range(passes):
        trial_space = LatentSpace(
            passage_words, signed_idf, np.linalg.qr(product)[0].astype(np.float32, "C")
        )
        release_memory()
        product = sum(
            _gram_product(texts, trial_space) / max(size, 1)
            for texts, size in zip(corpora, corpus_sizes)
        )
    eigvals, eigvecs = np.linalg.eigh(trial_space.basis.T @ product)
    nonzero = eigvals > max(1e-6 * eigvals[-1], 0)
    basis, sigma, _ = np.linalg.svd(
        product @ (eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero])), full_matrices=False
    )
    return LatentSpace(
        passage_words,
        signed_idf,
        basis[:, :rank].astype(np.float32, "C"),
        np.float32(sigma[:rank]),
    )


def _iter_passages(batches: Batches, length: int) -> Iterator[Passages]:
    return filter(
        len,
        (
            Passages(batch["text"], length, length)
            for batch in slice_batches(batches, _SLICE_BYTES)
        ),
    )


def _compute_idf(
    corpora: Sequence[DataFrame], length: int
) -> tuple[np.ndarray, list[float]]:
    """Return each term's randomly signed IDF over all passages, and the passage count of each corpus."""
    counts = [
        _count_passages_per_term(texts, length).astype(np.float32) for texts in corpora
    ]
    total = sum(counts)
    signs = 2 * np.random.default_rng(1).integers(0, 2, len(total), np.int8) - 1
    return (_MIN_IDF + np.log((1 + total[0]) / (1 + total))) * signs, [
        float(count[0]) for count in counts
    ]


def _count_passages_per_term(texts: DataFrame, length: int) -> np.ndarray:
    """Count the passages containing each term. Index 0 holds the total number of passages."""

    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(1 << _TERM_BITS, np.uint32)
        for passages in _iter_passages(batches, length):
            np.add.at(
                counts,
                passages.terms.ravel(),
                (passages.frequencies.ravel() > 0).astype(np.uint32),
            )
            counts[0] += len(passages)
        return counts

    return sum_over_partitions(texts, count_partition, 1 << _TERM_BITS)


def _gram_product(texts: DataFrame, trial_space: LatentSpace) -> np.ndarray:
    """Compute ``A'A`` times the trial basis, where the rows of ``A`` are the L2-normalised passage vectors."""
    space_bc = texts.sparkSession.sparkContext.broadcast(trial_space)
    shape = trial_space.basis.shape

    def multiply_partition(batches: Batches) -> np.ndarray:
        space = space_bc.value
        product = np.zeros(shape, np.float32)
        for passages in _iter_passages(batches, space.passage_words):
            columns = passages.terms % shape[0]
            weights = space.weights(passages)
            weights /= np.linalg.norm(weights, axis=1, keepdims=True)
            _add_transposed_product(
                product, _sparse_matmul(space.basis, columns, weights), columns, weights
            )
        return product.ravel()

    total = sum_over_partitions(
        texts, multiply_partition, trial_space.basis.size
    ).reshape(shape)
    space_bc.unpersist()
    return total


def _sparse_matmul(
    dense: np.ndarray, indices: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Multiply a sparse matrix with a fixed entry count per row by ``dense``, in batches that fit the CPU cache."""
    product = np.empty((len(indices), 1, dense.shape[1]), np.float32)
    batch_size = max(1, _ENTRIES_PER_STEP // indices.shape[1])
    for start in range(0, len(indices), batch_size):
        batch = slice(start, start + batch_size)
        np.matmul(
            weights[batch, None, :],
            dense.take(indices[batch], axis=0),
            out=product[batch],
        )
    return product[:, 0]


def _add_transposed_product(
    out: np.ndarray, dense: np.ndarray, columns: np.ndarray, weights: np.ndarray
) -> None:
    """Add the transposed sparse matrix times ``dense`` to ``out``, packing each column into fixed-size groups."""
    entries = np.flatnonzero(weights != 0)
    keys = columns.ravel()[entries].astype(np.min_scalar_type(len(out)))
    entries = entries[np.argsort(keys, kind="stable")]
    counts = np.bincount(keys, minlength=len(out))
    offsets = sizes_to_offsets(-(-counts // _GROUP_SIZE))
    rows = np.zeros((offsets[-1], _GROUP_SIZE), np.int64)
    packed = np.zeros((offsets[-1], _GROUP_SIZE), np.float32)
    slots = concat_ranges(offsets[:-1] * _GROUP_SIZE, counts)
    rows.ravel()[slots], packed.ravel()[slots] = (
        entries // columns.shape[1],
        weights.ravel()[entries],
    )
    nonempty_cols = np.flatnonzero(counts)
    out[nonempty_cols] += np.add.reduceat(
        _sparse_matmul(dense, rows, packed), offsets[nonempty_cols]
    )
