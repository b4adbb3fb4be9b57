"""A wavelet matrix over token ids, and the shard file format that stores it.

A shard file is a :data:`HEADER` followed by one Zstandard frame with these little-endian arrays:

====================  ======  =====================================================
``doc_ids``           int64   document ids in ascending order
``doc_sizes``         int64   the token count of each document
``alphabet``          uint32  the shard's distinct token ids, most frequent first
``planes``            uint64  one bit per token and level, padded to whole blocks
``directory``         uint32  per level, the set bits before each block of 512 bits
====================  ======  =====================================================
"""

import struct
from dataclasses import dataclass

import numpy as np
import zstandard

MAGIC = b"WAVELET1"
HEADER_FIELDS = (
    "first_doc_id",
    "last_doc_id",
    "part",
    "offset",
    "n_docs",
    "n_tokens",
    "n_symbols",
    "frame_bytes",
)
HEADER = struct.Struct(f">{len(MAGIC)}s{len(HEADER_FIELDS)}q")

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_QUERIES_PER_STEP = 1 << 14


@dataclass(frozen=True)
class WaveletMatrix:
    """A token sequence stored as bit planes, supporting access, rank and select queries without decoding.

    A token's code is its index in ``alphabet``. Each level stores one bit of every code, most significant first, and
    stably partitions the sequence by that bit (zeros first) for the next level. Frequent tokens have low codes, so the
    upper planes are sparse and compress well.
    """

    size: int
    alphabet: np.ndarray
    planes: np.ndarray
    directory: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes = id_to_code[ids]
        planes = np.zeros((*_get_shape(len(ids), len(alphabet)), _BLOCK_WORDS), "<u8")
        for level, plane in enumerate(planes):
            bits = (codes & (1 << (len(planes) - 1 - level))) > 0
            plane.reshape(-1).view(np.uint8)[: (len(ids) + 7) // 8] = np.packbits(
                bits, bitorder="little"
            )
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        popcounts = np.bitwise_count(planes).sum(axis=2)
        return cls(
            len(ids),
            alphabet.astype("<u4"),
            planes,
            (popcounts.cumsum(axis=1) - popcounts).astype("<u4"),
        )

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting each level's permutation, starting from the last level."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(self.planes[::-1]):
            bits = np.unpackbits(
                plane.view(np.uint8), count=self.size, bitorder="little"
            ).view(bool)
            zero_positions = np.flatnonzero(~bits)
            parent_codes = np.empty_like(codes)
            parent_codes[zero_positions] = codes[: len(zero_positions)]
            parent_codes[np.flatnonzero(bits)] = codes[len(zero_positions) :] | (
                1 << shift
            )
            codes = parent_codes
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        codes = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = (
                plane.reshape(-1).view(np.uint8)[positions >> 3] >> (positions & 7)
            ) & 1
            codes = 2 * codes + bits
            positions = self._descend(level, positions, bits)
        return self.alphabet[codes]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token in ``[start, end)``."""
        return len(
            self._run(self._bits_of(token), start, self.size if end is None else end)
        )

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        bits = self._bits_of(token)
        positions = np.array(self._run(bits, 0, self.size), np.int64)
        for chunk in np.split(
            positions, range(_QUERIES_PER_STEP, len(positions), _QUERIES_PER_STEP)
        ):
            for level, bit in reversed(list(enumerate(bits))):
                chunk[:] = self._select(level, bit, chunk - bit * self._zeros(level))
        return positions

    def _bits_of(self, token: int) -> list[int]:
        """Return the bits of a token's code, one per level, or an empty list if the token does not occur."""
        shifts = range(len(self.planes) - 1, -1, -1)
        return [
            (int(code) >> shift) & 1
            for code in np.flatnonzero(self.alphabet == token)
            for shift in shifts
        ]

    def _run(self, bits: list[int], start: int, end: int) -> range:
        """Map a code's occurrences in ``[start, end)`` to their contiguous range after the last level."""
        bounds = np.clip([start, end], 0, self.size if bits else 0)
        for level, bit in enumerate(bits):
            bounds = self._descend(level, bounds, bit)
        return range(*bounds)

    def _descend(
        self, level: int, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        ranks = self._rank(level, positions)
        return np.where(bits, self._zeros(level) + ranks, positions - ranks)

    def _zeros(self, level: int) -> int:
        return self.size - int(self._rank(level, np.array([self.size]))[0])

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        n_bits = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        masks = np.where(
            n_bits == 64,
            ~np.uint64(0),
            (np.uint64(1) << (n_bits & np.uint64(63))) - np.uint64(1),
        )
        return self.directory[level, blocks] + np.bitwise_count(
            self.planes[level, blocks] & masks
        ).sum(1, np.int64)

    def _select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` (zero-based) for each k in ``ranks``."""
        ones_before = self.directory[level].astype(np.int64)
        block_ranks = (
            ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(ones_before)) - ones_before
        )
        blocks, inverse = np.unique(
            np.searchsorted(block_ranks, ranks, "right") - 1, return_inverse=True
        )
        hits = np.flatnonzero(
            np.unpackbits(self.planes[level, blocks].view(np.uint8), bitorder="little")
            == bit
        )
        first_hits = np.searchsorted(hits, _BLOCK_BITS * np.arange(len(blocks)))
        return (
            blocks[inverse] * _BLOCK_BITS
            + hits[first_hits[inverse] + ranks - block_ranks[blocks[inverse]]]
            % _BLOCK_BITS
        )


@dataclass(frozen=True)
class Shard:
    """The tokens of consecutive documents."""

    doc_ids: np.ndarray
    doc_sizes: np.ndarray
    matrix: WaveletMatrix

    def to_bytes(self, partition_id: int, offset: int = 0) -> bytes:
        """Serialise the shard. ``offset`` is its token offset within corpus partition ``partition_id``."""
        doc_ids = self.doc_ids.astype("<i8")
        matrix = self.matrix
        arrays = (
            doc_ids,
            self.doc_sizes.astype("<i8"),
            matrix.alphabet,
            matrix.planes,
            matrix.directory,
        )
        frame = zstandard.ZstdCompressor(write_checksum=True).compress(
            b"".join(array.tobytes() for array in arrays)
        )
        sizes = (len(doc_ids), matrix.size, len(matrix.alphabet), len(frame))
        return (
            HEADER.pack(MAGIC, doc_ids[0], doc_ids[-1], partition_id, offset, *sizes)
            + frame
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialise a shard. The frame's checksum detects corruption; trailing bytes are ignored."""
        magic, *_, n_docs, n_tokens, n_symbols, frame_bytes = HEADER.unpack_from(
            content
        )
        if magic != MAGIC:
            raise ValueError("not a token shard")
        body = np.frombuffer(
            zstandard.decompress(content[HEADER.size :][:frame_bytes]), np.uint8
        )
        levels, blocks = _get_shape(n_tokens, n_symbols)
        buffers = np.split(
            body,
            np.cumsum(
                [
                    8 * n_docs,
                    8 * n_docs,
                    4 * n_symbols,
                    levels * blocks * _BLOCK_BITS // 8,
                ]
            ),
        )
        dtypes = ("<i8", "<i8", "<u4", "<u8", "<u4")
        doc_ids, doc_sizes, alphabet, planes, directory = (
            buf.copy().view(dtype) for buf, dtype in zip(buffers, dtypes)
        )
        planes = planes.reshape(levels, blocks, _BLOCK_WORDS)
        directory = directory.reshape(levels, blocks)
        return cls(
            doc_ids, doc_sizes, WaveletMatrix(n_tokens, alphabet, planes, directory)
        )


def _get_shape(n_tokens: int, n_symbols: int) -> tuple[int, int]:
    """Return the number of levels and the number of blocks per level."""
    return max(1, (n_symbols - 1).bit_length()), n_tokens // _BLOCK_BITS + 1
