"""Fuzzy hashing with the binary Golay code (after Berkovich and El-Qawasmeh, 2000).

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Two words at
distance 2 or less have a word midway between them, whose codeword is within distance 4 of both. Each word has one
or six codewords within distance 4, so using their indices as hash keys guarantees that any two such words collide.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
TOLERATED_ERRORS = 2

_CHECK_BITS = WORD_BITS - INDEX_BITS
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, the generator polynomial of the code.
_GENERATOR = 0b110001110101


def build_error_table() -> np.ndarray:
    """Map each syndrome to its six error patterns of weight at most 4. A single pattern is repeated six times."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(WORD_BITS), weight)
    ]
    by_syndrome = [[] for _ in range(1 << _CHECK_BITS)]
    for pattern, syndrome in zip(patterns, _syndromes(np.array(patterns))):
        by_syndrome[syndrome].append(pattern)
    return np.array([(syndrome_patterns * 6)[:6] for syndrome_patterns in by_syndrome])


def nearby_indices(words: np.ndarray, error_table: np.ndarray) -> np.ndarray:
    """Return an ``(n, 6)`` array with the indices of the codewords within Hamming distance 4 of each word."""
    return (words[:, None] ^ error_table[_syndromes(words)]) >> _CHECK_BITS


def _syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (_GENERATOR << shift)
    return words
