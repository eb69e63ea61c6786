"""The binary Golay code (23, 12) as a fuzzy hash.

The code is perfect: every 23-bit word lies within three bits of exactly one
codeword. Two words at most two bits apart have a common neighbour at most one
bit from each, so the codewords nearest to a word and to its 23 one-bit
neighbours (one or six different ones) include a shared codeword.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

BITS = 23
DATA_BITS = 12
CHECK_BITS = BITS - DATA_BITS
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def _remainder(word: int) -> int:
    for shift in range(DATA_BITS - 1, -1, -1):
        if word >> (shift + CHECK_BITS) & 1:
            word ^= GENERATOR << shift
    return word


_OF_DATA = np.array([_remainder(d << CHECK_BITS) for d in range(1 << DATA_BITS)], dtype=np.int64)
_ERROR = np.zeros(1 << CHECK_BITS, dtype=np.int64)
for _weight in (1, 2, 3):
    for _places in combinations(range(BITS), _weight):
        _pattern = sum(1 << p for p in _places)
        _ERROR[_remainder(_pattern)] = _pattern
_FLIPS = np.array([0] + [1 << p for p in range(BITS)], dtype=np.int64)


def nearest(words: np.ndarray) -> np.ndarray:
    """The index (0 to 4095) of the codeword nearest to each 23-bit word."""
    syndrome = _OF_DATA[words >> CHECK_BITS] ^ (words & ((1 << CHECK_BITS) - 1))
    return (words ^ _ERROR[syndrome]) >> CHECK_BITS


def nearby(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in `words`, codeword index) of every codeword near each word."""
    found = np.sort(nearest(words[:, None] ^ _FLIPS[None, :]), axis=1)
    fresh = np.ones(found.shape, dtype=bool)
    fresh[:, 1:] = found[:, 1:] != found[:, :-1]
    return np.nonzero(fresh)[0], found[fresh]
