"""Build the suffix array and longest previous factor (LPF) array for one partition of suffixes.

A suffix's longest match with any earlier suffix is with the nearest earlier suffix on either side of it in sorted
order (Crochemore and Ilie, "Computing Longest Previous Factor in Linear Time and Applications", 2008).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_ROWS_PER_STEP = 1 << 14


def build_suffix_array(
    data: np.ndarray, positions: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``positions`` by their first ``depth`` bytes and return the sort order and LCP array.

    ``lcp[i]`` is the length in bytes of the longest common prefix of ranks ``i - 1`` and ``i``, capped at ``depth``.
    """
    prefixes = sliding_window_view(data, depth)[positions]
    order = np.argsort(prefixes.view(f"S{depth}").ravel())
    lcp = np.zeros(len(order), np.int32)
    for start in range(1, len(order), _ROWS_PER_STEP):
        sorted_prefixes = prefixes.take(
            order[start - 1 : start + _ROWS_PER_STEP], axis=0
        )
        mismatches = np.ones((len(sorted_prefixes) - 1, depth + 1), bool)
        mismatches[:, :depth] = sorted_prefixes[1:] != sorted_prefixes[:-1]
        lcp[start : start + _ROWS_PER_STEP] = mismatches.argmax(axis=1)
    return order, lcp


def longest_previous_factors(
    data: np.ndarray, positions: np.ndarray, order_keys: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest match length, up to ``depth``, against suffixes with a strictly lower order key."""
    order, lcp = build_suffix_array(data, positions, depth)
    order_keys = order_keys[order]
    left_lcp = _match_with_previous_smaller(order_keys, lcp)
    right_lcp = _match_with_previous_smaller(
        order_keys[::-1].copy(), np.roll(lcp, -1)[::-1]
    )[::-1]
    lpf = np.empty_like(lcp)
    lpf[order] = np.maximum(left_lcp, right_lcp)
    return lpf


def _match_with_previous_smaller(order_keys: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each rank's LCP length with the nearest preceding rank that has a lower order key, or 0 if none exists.

    All ranks are searched at once using pointer jumping, tracking the minimum LCP over the skipped ranks.
    """
    previous = np.arange(len(order_keys)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths)
    while len(
        active := active[
            (order_keys[previous[active]] >= order_keys[active])
            & (match_lengths[active] > 0)
        ]
    ):
        skipped = previous[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        previous[active] = previous[skipped]
    return match_lengths
