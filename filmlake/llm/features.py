"""Vectorised extraction and hashing of words and character trigrams. Null texts are treated as empty."""

import unicodedata
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filmlake.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets, splitmix64

SPARSE_ROW_SCHEMA = "columns array<int>, values array<float>"

# Inclusive code point ranges of scripts written without spaces. Each character is treated as a word.
_UNSPACED_SCRIPT_RANGES = {
    "Thai and Lao": (0x0E00, 0x0EFF),
    "Myanmar": (0x1000, 0x109F),
    "Khmer": (0x1780, 0x17FF),
    "Tai scripts": (0x1950, 0x1AAF),
    "Balinese": (0x1B00, 0x1B7F),
    "Kana, ideographs and Yi": (0x2E80, 0xA4CF),
    "Javanese to Tai Viet": (0xA980, 0xAADF),
    "Compatibility ideographs": (0xF900, 0xFAFF),
    "Half-width kana": (0xFF66, 0xFF9F),
    "Tangut to Nushu": (0x16FE0, 0x1B2FF),
    "Ideographic planes": (0x20000, 0x3FFFF),
}
# All Unicode letters are in the first four planes.
_LETTER_PLANES_END = 0x40000
_HASH_BASE = 0x100000001B3
_CACHED_POWERS = 1 << 20
_PREFILTER_SIZE = 1 << 16


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in to_byte_strings(texts)]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and each text's offset. Texts must not be null."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting the bytes of ``data`` at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray, is_null: pa.Array | None = None
) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values, mask=is_null)


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and each text's offset into it."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    is_blank = pc.binary_length(words).to_numpy() == 0
    if not is_blank.any():
        return words, offsets.astype(np.int64)
    return words.filter(~is_blank), offsets - np.searchsorted(
        np.flatnonzero(is_blank), offsets
    )


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix with one row per text."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def counting(
        cls, columns: np.ndarray, offsets: np.ndarray, bits: int
    ) -> "SparseRows":
        """Count the occurrences of each column index per text. All ``columns`` must be below ``2 ** bits``."""
        dtype = np.uint32 if len(offsets) << bits < 1 << 32 else np.uint64
        row_start_keys = np.arange(len(offsets), dtype=dtype) << dtype(bits)
        keys = np.repeat(row_start_keys[:-1], np.diff(offsets))
        keys |= columns.astype(dtype, copy=False)
        keys.sort()
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        distinct_columns = (keys & dtype((1 << bits) - 1)).astype(np.int32)
        return cls(
            distinct_columns,
            np.diff(runs).astype(np.float32),
            np.searchsorted(keys, row_start_keys),
        )

    def to_arrow(self) -> pa.Array:
        """Convert the rows to an Arrow struct array matching ``SPARSE_ROW_SCHEMA``."""
        lists = [
            list_array(entries, self.offsets) for entries in (self.columns, self.values)
        ]
        return pa.StructArray.from_arrays(lists, ["columns", "values"])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> "SparseRows":
        sizes = self.sizes[rows]
        entries = concat_ranges(self.offsets[rows], sizes)
        return SparseRows(
            self.columns[entries], self.values[entries], sizes_to_offsets(sizes)
        )

    def among(self, columns: np.ndarray) -> "SparseRows":
        """Select the given ``columns``, which must be distinct, and reindex them by their position in that array."""
        order = np.argsort(columns)
        prefilter = np.zeros(_PREFILTER_SIZE, bool)
        prefilter[columns & _PREFILTER_SIZE - 1] = True
        entries = np.flatnonzero(prefilter.take(self.columns & _PREFILTER_SIZE - 1))
        positions = order.take(
            np.searchsorted(columns[order], self.columns[entries]), mode="clip"
        )
        is_match = columns[positions] == self.columns[entries]
        entries = entries[is_match]
        return SparseRows(
            positions[is_match],
            self.values[entries],
            np.searchsorted(entries, self.offsets),
        )


class SpanHashes:
    """A 64-bit rolling hash over an array of unsigned integers that hashes any span in constant time."""

    def __init__(self, values: np.ndarray):
        powers, self._inverse_powers = _hash_powers(
            max(len(values) + 1, _CACHED_POWERS)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, powers[: len(values)], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return splitmix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


class NormalisedCodePoints:
    """Texts stored as one array of lowercase code points, with 0 for anything but a letter, mark or digit.

    Code points of scripts written without spaces are negated.
    """

    def __init__(self, texts: pa.Array):
        strings = decode_strings(texts)
        code_points = np.frombuffer(f" {' '.join(strings)} ".encode("utf-32-le"), "<u4")
        self._codes = _letter_table().take(code_points, mode="clip")
        self._offsets = sizes_to_offsets(
            np.array([len(text) + 1 for text in strings], np.int64)
        )

    def trigrams(self, bits: int) -> SparseRows:
        """Count hashed character trigrams, one centred on each letter and padded at word boundaries."""
        codes = self._codes.view(np.uint32)
        hashes = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(
            0x85EBCA77
        )
        hashes ^= hashes >> np.uint32(15)
        hashes += codes[2:]
        hashes *= np.uint32(0xC2B2AE3D)
        positions = np.flatnonzero(codes[1:-1] > 0)
        return SparseRows.counting(
            hashes[positions] >> np.uint32(32 - bits),
            np.searchsorted(positions, self._offsets),
            bits,
        )

    def word_hashes(self, *stem_lengths: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of 64-bit hashes per word, and each text's offset into those rows.

        The first column hashes the whole word, and the others hash its prefixes of the given lengths.
        """
        is_letter = self._codes != 0
        is_spaced_letter = self._codes > 0
        is_boundary = ~(is_spaced_letter[1:] & is_spaced_letter[:-1])
        starts = np.flatnonzero(is_boundary & is_letter[1:])
        word_ends = np.flatnonzero(is_boundary & is_letter[:-1])
        spans = SpanHashes(self._codes[1:].view(np.uint32))
        ends = [
            word_ends,
            *(np.minimum(word_ends, starts + length) for length in stem_lengths),
        ]
        return np.stack(
            [spans.of(starts, end) for end in ends], axis=1
        ), np.searchsorted(starts, self._offsets)


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    characters = map(chr, range(_LETTER_PLANES_END))
    table = np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
            for c in characters
        ],
        np.int32,
    )
    for first, last in _UNSPACED_SCRIPT_RANGES.values():
        table[first : last + 1] *= -1
    return table


@lru_cache(maxsize=1)
def _hash_powers(size: int) -> tuple[np.ndarray, ...]:
    """Return powers of the hash base and its inverse modulo 2 ** 64, used to derive span hashes from prefix sums."""
    return tuple(
        np.cumprod(np.full(size, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
