"""Bit-parallel banded edit distance, using one bit per cell of the diagonal band.

See Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances" (2003).
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.order_minhash import label_occurrences

INITIAL_BAND_MARGIN = 12
MAX_CELLS_PER_BATCH = 2**22


def within_edit_distance(first: np.ndarray, second: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_edits`.

    The result is exact: the band is widened as needed to cover every alignment within that limit.
    """
    shared = np.intersect1d(
        label_occurrences(first), label_occurrences(second), assume_unique=True
    )
    if max(len(first), len(second)) - len(shared) > max_edits:
        return False
    margin = INITIAL_BAND_MARGIN
    max_margin = (max_edits - abs(len(first) - len(second))) // 2
    while banded_distance(first, second, min(margin, max_margin)) > max_edits:
        if margin >= max_margin:
            return False
        margin *= 8
    return True


def banded_distance(first: np.ndarray, second: np.ndarray, margin: int) -> int:
    """Return the minimum alignment cost in a band with `margin` extra diagonals on each side."""
    length_diff = len(first) - len(second)
    offset = margin + max(-length_diff, 0)
    width = abs(length_diff) + 2 * margin + 1
    band_mask = (1 << width) - 1
    # Following the paper, `vp` and `vn` mark vertical deltas of +1 and -1, `hp` horizontal deltas
    # of +1, and `d0` diagonal deltas of 0. `top_cost` is the cost at the top of the band's column.
    top_cost, vn = offset, (1 << offset) - 1
    vp = band_mask ^ vn
    for match_mask in _match_masks(first, second, offset, width):
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        hp = vn | ~(d0 | vp)
        top_cost += ~d0 & 1
        vn = (d0 >> 1) & hp
        vp = ((vp & d0) | ~((d0 >> 1) | hp)) & band_mask
    end_mask = (1 << (length_diff + offset)) - 1
    return top_cost + (vp & end_mask).bit_count() - (vn & end_mask).bit_count()


def _match_masks(
    first: np.ndarray, second: np.ndarray, offset: int, width: int
) -> Iterator[int]:
    """Yield a bitmask for each element of `second`, marking its in-band matches in `first`.

    Zero is used as padding, so the sequences must not contain it.
    """
    padded = np.zeros(len(second) + width, first.dtype)
    padded[offset : offset + len(first)] = first
    bands = sliding_window_view(padded, width)[:-1]
    step = max(MAX_CELLS_PER_BATCH // width, 1)
    for start in range(0, len(second), step):
        matches = bands[start : start + step] == second[start : start + step, None]
        packed = np.packbits(matches, axis=1, bitorder="little")
        for row in packed.view(f"V{packed.shape[1]}").ravel().tolist():
            yield int.from_bytes(row, "little")
