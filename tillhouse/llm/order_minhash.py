"""Order MinHash sketching for a single text.

See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).
"""

import re
from collections.abc import Iterable
from functools import reduce

import numpy as np
from xxhash import xxh3_64_intdigest

WORD_PATTERN = re.compile(r"\w+")
MAX_CELLS_PER_BATCH = 2**20
# The increment and multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB


def hash_shingles(text: str, size: int) -> np.ndarray:
    """Hash each shingle of `size` words in text order, ignoring case and punctuation.

    A text with fewer words yields a single shingle. Punctuation-only text is split on whitespace.
    """
    words = WORD_PATTERN.findall(text.casefold()) or text.split() or [""]
    hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )
    num_shingles = max(len(words) - size + 1, 1)
    return _combine_hashes(
        hashes[offset : offset + num_shingles]
        for offset in range(min(size, len(words)))
    )


def label_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Combine each hash with its occurrence index so that repeated hashes become distinct."""
    order = hashes.argsort(kind="stable")
    sorted_hashes = hashes[order]
    positions = np.arange(len(hashes), dtype=np.uint64)
    is_first = np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
    occurrence = np.empty_like(hashes)
    occurrence[order] = positions - np.maximum.accumulate(positions * is_first)
    return _mix_bits(hashes + occurrence * np.uint64(GOLDEN))


def permutation_multipliers(count: int) -> np.ndarray:
    """Return `count` odd multipliers, each defining a different permutation of the hash space."""
    return _mix_bits(
        np.arange(1, count + 1, dtype=np.uint64) * np.uint64(GOLDEN)
    ) | np.uint64(1)


def compute_sketch(
    shingles: np.ndarray, multipliers: np.ndarray, length: int
) -> np.ndarray:
    """For each permutation, hash the `length` lowest-ranked labelled shingles in text order."""
    labelled = label_occurrences(shingles)
    batch_size = max(MAX_CELLS_PER_BATCH // len(shingles), 1)
    batches = (
        multipliers[start : start + batch_size]
        for start in range(0, len(multipliers), batch_size)
    )
    indices = np.hstack(
        [_bottom_k_indices(batch[:, None] * labelled, length) for batch in batches]
    )
    return _combine_hashes([multipliers, *shingles[np.sort(indices, axis=0)]])


def _bottom_k_indices(ranks: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's `k` smallest values as a column. Mutates `ranks`."""
    rows, indices = np.arange(len(ranks)), []
    for _ in range(min(k, ranks.shape[1])):
        indices.append(ranks.argmin(axis=1))
        ranks[rows, indices[-1]] = 2**64 - 1
    return np.array(indices)


def _combine_hashes(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine several arrays element-wise into an order-sensitive hash."""
    return _mix_bits(
        reduce(lambda acc, hashes: acc * np.uint64(GOLDEN) + hashes, arrays)
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * np.uint64(MIX_FIRST)
    values = (values ^ (values >> 27)) * np.uint64(MIX_SECOND)
    return values ^ (values >> 31)
