"""Shingle hashing, b-bit MinHash signatures and multi-index hashing for finding similar signatures."""

import math
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

# A signature stores the low 16 bits of this many MinHash values. Hamming distance counts the positions that differ.
SIGNATURE_LENGTH = 120
SYMBOL = np.dtype("<u2")

_FALSE_NEGATIVE_PROBABILITY = 1e-9
_CHUNK_WIDTHS = (12, 10, 8, 6, 5, 4, 3, 2)
_SHINGLE_BATCH_SIZE = 2048
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Each position permutes 32-bit hashes with an odd multiplier and an offset, derived from fixed seeds to stay stable.
_SEEDS = np.array(
    [[xxh3_64_intdigest(b"", seed=position)] for position in range(SIGNATURE_LENGTH)],
    np.uint64,
)
_FACTORS = _SEEDS.astype(np.uint32) | 1
_SHIFTS = (_SEEDS >> 32).astype(np.uint32)


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return sorted, distinct 64-bit hashes of the ASCII-lowercased word shingles. A shorter text is one shingle."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    width = min(shingle_words, len(word_hashes))
    count = len(word_hashes) - width + 1
    hashes = word_hashes[:count]
    for offset in range(1, width):
        hashes = (hashes ^ hashes >> 29) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + count
        ]
    hashes.sort()
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


def signature(shingles: np.ndarray) -> np.ndarray:
    hashes = (shingles ^ shingles >> 32).astype(np.uint32)
    min_hashes = np.full(SIGNATURE_LENGTH, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        permuted = _FACTORS * hashes[start : start + _SHINGLE_BATCH_SIZE]
        permuted += _SHIFTS
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return min_hashes.astype(SYMBOL)


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between each signature in ``left`` and each signature in ``right``."""
    if len(left) > len(right):
        return pairwise_distances(right, left).T
    return np.array(
        [
            np.bitwise_count((right != row).view(np.uint64)).sum(axis=1, dtype=np.uint8)
            for row in left
        ]
    )


@dataclass(frozen=True)
class MultiIndex:
    """An index that splits signatures into chunks of ``width`` positions, with one key per wildcard position.

    By the pigeonhole principle, two signatures within :attr:`radius` have a chunk with at most one mismatch, and so
    share a key (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Slightly
    more distant pairs almost always share one too, and are treated as candidates up to ``max_distance``.
    """

    width: int
    max_distance: int

    @classmethod
    def for_similarity(cls, similarity: float) -> "MultiIndex":
        """Return the most selective index for the given Jaccard ``similarity``.

        Its keys and its distance threshold each have a false negative rate below 1 in 10^9 at that similarity.
        """

        def miss_probability(width: int) -> float:
            return _mismatch_tail_probability(1, width, similarity) ** (
                SIGNATURE_LENGTH // width
            )

        width = next(
            (
                width
                for width in _CHUNK_WIDTHS
                if miss_probability(width) < _FALSE_NEGATIVE_PROBABILITY
            ),
            None,
        )
        if width is None:
            raise ValueError(
                f"A similarity of {similarity} is too low for signatures of {SIGNATURE_LENGTH} places."
            )
        thresholds = range(cls(width, SIGNATURE_LENGTH).radius, SIGNATURE_LENGTH + 1)
        return cls(
            width,
            next(
                d
                for d in thresholds
                if _mismatch_tail_probability(d, SIGNATURE_LENGTH, similarity)
                < _FALSE_NEGATIVE_PROBABILITY
            ),
        )

    @property
    def radius(self) -> int:
        return 2 * (SIGNATURE_LENGTH // self.width) - 1

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one bucket key per signature and position: a hash of the enclosing chunk without that position."""
        terms = (signatures * (_SEEDS.T | 1)).reshape(len(signatures), -1, self.width)
        masked_hashes = (terms.sum(axis=2, keepdims=True) - terms).reshape(
            -1, SIGNATURE_LENGTH
        )
        return (masked_hashes ^ _SEEDS.T).view(np.int64)


def _mismatch_tail_probability(
    max_mismatches: int, length: int, similarity: float
) -> float:
    counts = range(max_mismatches + 1, length + 1)
    return sum(
        math.comb(length, n) * (1 - similarity) ** n * similarity ** (length - n)
        for n in counts
    )
