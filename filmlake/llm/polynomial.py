"""Composable polynomial hashing: a byte string's fingerprint can be combined from the fingerprints of its chunks."""

from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, repeat

import numpy as np

# These sizes keep the dot product of a byte block and the limbs below 2 ** 53, so it is exact in float64.
_BLOCK_BYTES = 1 << 14
_LIMB_BITS = 31


@dataclass(frozen=True)
class PolynomialHash:
    """A hash defined as the sum of ``byte * base ** position`` modulo the prime ``modulus``.

    Shifting a chunk by ``offset`` bytes multiplies its fingerprint by ``base ** offset``. Chunks can therefore be
    hashed independently, shifted by their start offsets, and summed in any order. Two distinct strings of ``n`` bytes
    collide for at most ``n`` choices of base.
    """

    base: int = 0x1F3D_5B79_A2C4_E687
    modulus: int = (1 << 61) - 1

    def __post_init__(self):
        if not 1 < self.modulus <= 1 << 2 * _LIMB_BITS:
            raise ValueError(
                f"the modulus must lie between 2 and 2 ** {2 * _LIMB_BITS}"
            )

    def fingerprint(self, content: bytes | np.ndarray) -> int:
        data = np.frombuffer(content, np.uint8)
        limbs = _power_limbs(self)
        total = 0
        for start in range(0, len(data), _BLOCK_BYTES):
            block = data[start : start + _BLOCK_BYTES]
            low, high = (limbs[:, : len(block)] @ block.astype(np.float64)).tolist()
            total += self.shifted(int(low) + (int(high) << _LIMB_BITS), start)
        return total % self.modulus

    def shifted(self, fingerprint: int, offset: int) -> int:
        """Return the contribution of a chunk starting at ``offset`` to the fingerprint of the full string."""
        return fingerprint * pow(self.base, offset, self.modulus) % self.modulus


@lru_cache(maxsize=4)
def _power_limbs(polynomial: PolynomialHash) -> np.ndarray:
    factors = repeat(polynomial.base, _BLOCK_BYTES - 1)
    powers = np.array(
        list(
            accumulate(
                factors,
                lambda power, base: power * base % polynomial.modulus,
                initial=1,
            )
        )
    )
    return np.array(np.divmod(powers, 1 << _LIMB_BITS)[::-1], np.float64)
