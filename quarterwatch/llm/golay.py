"""Fuzzy hashing with the binary Golay code: 23-bit words that differ in one bit share a 12-bit index.

The code is perfect: every word is within Hamming distance 3 of exactly one codeword, whose 12 message
bits form the word's primary index. A word at distance exactly 3 has one-bit neighbors in five other
Hamming spheres, whose indices serve as its additional keys.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
CHECK_BITS = 11
MAX_INDICES = 6
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's remainder modulo the generator polynomial. Codewords have a zero syndrome."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return each word's primary index followed by those of its one-bit neighbors, padded with the primary index."""
    return (words >> CHECK_BITS)[:, None] ^ _INDEX_FLIP_MASKS[compute_syndromes(words)]


def _build_index_flip_masks() -> np.ndarray:
    """Build, for each syndrome, the XOR masks that map a word's message bits to those of nearby codewords."""
    error_patterns = np.array(
        [
            sum(1 << bit for bit in bits)
            for weight in range(4)
            for bits in combinations(range(WORD_BITS), weight)
        ]
    )
    error_by_syndrome = error_patterns[np.argsort(compute_syndromes(error_patterns))]
    bit_flips = error_patterns[: WORD_BITS + 1]
    neighbor_masks = (
        bit_flips
        ^ error_by_syndrome[
            np.arange(len(error_patterns))[:, None] ^ compute_syndromes(bit_flips)
        ]
    ) >> CHECK_BITS
    distinct_masks = [list(dict.fromkeys(masks)) for masks in neighbor_masks.tolist()]
    return np.array(
        [masks + masks[:1] * (MAX_INDICES - len(masks)) for masks in distinct_masks],
        np.uint64,
    )


_INDEX_FLIP_MASKS = _build_index_flip_masks()
