"""Rolling hashes for word sequences of any length, each computed in constant time."""

import numpy as np

# Odd constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values in which every input bit affects all output bits."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


class RollingHash:
    """Polynomial rolling hash over 64-bit word hashes. Each `lane` selects an independent hash function."""

    def __init__(self, word_hashes: np.ndarray, lane: int = 0):
        base = pow(_GOLDEN, 2 * lane + 1, 1 << 64)
        terms = mix_bits(word_hashes.view(np.uint64) + base) * _powers(
            base, len(word_hashes)
        )
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        self._inverse_powers = _powers(pow(base, -1, 1 << 64), len(word_hashes))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return signed 64-bit hashes of the word sequences with the given `starts` and `lengths`."""
        sums = self._sums[starts + lengths] - self._sums[starts]
        return mix_bits(sums * self._inverse_powers[starts]).view(np.int64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))
