"""Matching on sequences of hashed words: longest common subsequence (LCS), overlap bounds and exact phrase search."""

from collections.abc import Iterator

import numpy as np

from filmlake.llm.arrays import element_row_indices, concat_ranges
from filmlake.llm.features import SpanHashes

_BUCKETS_PER_ROW = 1 << 10
_HASH_PREFIX_BITS = 22


def common_subsequence_length(pattern: list, words: list) -> int:
    """Return the LCS length, using a bit-parallel algorithm that packs a dynamic programming row into one integer."""
    position_masks: dict = {}
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(pattern)) - 1
    for word_mask in filter(None, map(position_masks.get, words)):
        matched_bits = row & word_mask
        row = ((row + matched_bits) | (row - matched_bits)) & full_mask
    return len(pattern) - row.bit_count()


def has_common_ngram(words: np.ndarray, pattern: np.ndarray, n: int) -> bool:
    """Return whether ``words`` contains any ``n`` consecutive words of ``pattern``."""
    text_bytes = words.tobytes()
    pattern_bytes = pattern.tobytes()
    itemsize = pattern.itemsize
    return any(
        pattern_bytes[i * itemsize : (i + n) * itemsize] in text_bytes
        for i in range(len(pattern) - n + 1)
    )


def compute_overlap_bounds(
    patterns: np.ndarray, lengths: np.ndarray, regions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return upper bounds on the LCS and longest common substring lengths for each pattern and region pair.

    Each pattern is the first ``lengths`` words of its row. Words are matched by hash bucket in both directions,
    so a collision can raise a bound but never lower it.
    """
    positions = np.arange(patterns.shape[1], dtype=np.int32)
    pattern_buckets, region_buckets = (
        _get_bucket_indices(words) for words in (patterns, regions)
    )
    is_match = _is_bucket_occupied(pattern_buckets, region_buckets) & (
        positions < lengths[:, None]
    )
    last_mismatches = np.maximum.accumulate(np.where(is_match, -1, positions), axis=1)
    lcs_bounds = np.minimum(
        is_match.sum(axis=1),
        _is_bucket_occupied(region_buckets, pattern_buckets).sum(axis=1),
    )
    return lcs_bounds, np.minimum(
        lcs_bounds, (positions - last_mismatches).max(axis=1, initial=0)
    )


def _get_bucket_indices(words: np.ndarray) -> np.ndarray:
    return np.arange(len(words))[:, None] * _BUCKETS_PER_ROW + (
        words.view(np.int64) & _BUCKETS_PER_ROW - 1
    )


def _is_bucket_occupied(
    query_buckets: np.ndarray, occupied_buckets: np.ndarray
) -> np.ndarray:
    bitmap = np.zeros(len(query_buckets) * _BUCKETS_PER_ROW, bool)
    bitmap[occupied_buckets] = True
    return bitmap.take(query_buckets)


class PhraseMatcher:
    """An exact-match index of phrases, given as a flat array of words delimited by ``offsets``.

    A phrase with fewer than ``min_inside`` words matches only if it equals an entire text.
    """

    def __init__(self, words: np.ndarray, offsets: np.ndarray, min_inside: int):
        spans = SpanHashes(words)
        lengths = np.diff(offsets)
        phrase_hashes = spans.of(offsets[:-1], offsets[1:])
        self._opening_words = min_inside
        self._phrases = np.flatnonzero(lengths)[
            np.argsort(phrase_hashes[lengths > 0], kind="stable")
        ]
        self._wholes = phrase_hashes[self._phrases]
        starts = offsets[:-1][lengths >= min_inside]
        prefixes_and_lengths = [
            _get_hash_prefix(spans.of(starts, starts + min_inside)),
            lengths[lengths >= min_inside],
        ]
        self._openings, self._sizes = np.unique(prefixes_and_lengths, axis=1)
        self._is_opening = np.zeros(1 << _HASH_PREFIX_BITS, bool)
        self._is_opening[self._openings] = True

    def find(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (text index, phrase index, start offset in ``words``) once per matching text and phrase pair."""
        spans = SpanHashes(words)
        n_starts = max(0, len(words) - self._opening_words + 1)
        prefix_hashes = _get_hash_prefix(
            spans.of(slice(n_starts), slice(self._opening_words, None))
        )
        positions = np.flatnonzero(self._is_opening[prefix_hashes])
        candidates, prefix_idx = _find_matching_indices(
            prefix_hashes[positions], self._openings
        )
        starts = np.concatenate([positions[candidates], offsets[:-1]])
        text_idx = np.concatenate(
            [
                np.searchsorted(offsets, positions[candidates], "right") - 1,
                np.arange(len(offsets) - 1),
            ]
        )
        ends = np.concatenate(
            [positions[candidates] + self._sizes[prefix_idx], offsets[1:]]
        )
        in_bounds = np.flatnonzero(ends <= offsets[text_idx + 1])
        hits, hash_idx = _find_matching_indices(
            spans.of(starts[in_bounds], ends[in_bounds]), self._wholes
        )
        pairs, first_idx = np.unique(
            [text_idx[in_bounds[hits]], self._phrases[hash_idx]],
            axis=1,
            return_index=True,
        )
        return zip(*pairs.tolist(), starts[in_bounds[hits[first_idx]]].tolist())


def _get_hash_prefix(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _HASH_PREFIX_BITS)).view(np.int64)


def _find_matching_indices(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into both arrays for every pair of equal elements."""
    starts = np.searchsorted(sorted_values, values, "left")
    counts = np.searchsorted(sorted_values, values, "right") - starts
    return element_row_indices(counts), concat_ranges(starts, counts)
