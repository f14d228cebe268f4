"""Configuration LP for bin packing: choose how many sequences to pack with each combination of a few item sizes.

The LP is solved by column generation (Gilmore and Gomory, "A Linear Programming Approach to the Cutting-Stock
Problem", 1961). Runtime depends on the number of distinct sizes and the capacity, not on the number of items.
"""

import numpy as np

# Stop once the solution is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 2e-4
_PIVOT_TOLERANCE = 1e-7


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (rows of item counts per size) and the bin count of each to meet ``demands`` exactly.

    Bin counts are fractional, and their sum is minimal to within ``_OPTIMALITY_GAP``.
    """
    configurations = np.diag(capacity // sizes).astype(float)
    basis_inverse = np.diag(1 / configurations.diagonal())
    # Equal demands cause degenerate pivots, which can make the simplex method cycle. A small perturbation prevents this.
    bin_counts = basis_inverse @ (
        demands * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    )
    lower_bound = sizes.astype(float) @ demands / capacity
    while bin_counts.sum() > lower_bound * (1 + _OPTIMALITY_GAP):
        dual_prices = basis_inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        lower_bound = max(
            lower_bound, bin_counts.sum() / max((candidates @ dual_prices).max(), 1)
        )
        # Steepest-edge pricing (gain per unit distance) selects much better pivots than the gain alone.
        steepness = (candidates @ dual_prices - 1) / np.sqrt(
            1 + np.square(candidates @ basis_inverse.T).sum(axis=1)
        )
        for candidate in candidates[np.argsort(-steepness)[: max(len(sizes) // 8, 1)]]:
            gain = candidate @ dual_prices - 1
            if gain > _PIVOT_TOLERANCE:
                leaving = _pivot(basis_inverse, bin_counts, candidate)
                configurations[leaving] = candidate
                dual_prices -= gain * basis_inverse[leaving]
    return configurations.astype(np.int64), np.maximum(basis_inverse @ demands, 0)


def _pivot(
    basis_inverse: np.ndarray, bin_counts: np.ndarray, entering: np.ndarray
) -> int:
    """Pivot a configuration into the basis, update the inverse and bin counts in place, and return the leaving row."""
    nonzero_indices = np.flatnonzero(entering)
    direction = basis_inverse[:, nonzero_indices] @ entering[nonzero_indices]
    eligible_rows = np.flatnonzero(direction > _PIVOT_TOLERANCE)
    leaving = eligible_rows[
        np.argmin(bin_counts[eligible_rows] / direction[eligible_rows])
    ]
    pivot_row = basis_inverse[leaving] / direction[leaving]
    step_size = bin_counts[leaving] / direction[leaving]
    basis_inverse -= np.outer(direction, pivot_row)
    bin_counts -= direction * step_size
    basis_inverse[leaving], bin_counts[leaving] = pivot_row, step_size
    return leaving


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find, for each size, the highest-value configuration containing it."""
    min_size = sizes.min()
    # Best value for each remaining capacity. Negative capacities index the second half, which marks them infeasible.
    best_value = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    best_item = np.full(capacity + 1, -1)
    for block_start in range(min_size, capacity + 1, min_size):
        remaining_capacity = np.arange(
            block_start, min(block_start + min_size, capacity + 1)
        )
        candidate_values = best_value[remaining_capacity[:, None] - sizes] + dual_prices
        best_value[remaining_capacity] = np.maximum(candidate_values.max(axis=1), 0)
        best_item[remaining_capacity] = np.where(
            best_value[remaining_capacity] > 0, candidate_values.argmax(axis=1), -1
        )
    configurations = np.eye(len(sizes))
    remaining_capacity = capacity - sizes
    while len(active_rows := np.flatnonzero(best_item[remaining_capacity] >= 0)):
        next_items = best_item[remaining_capacity[active_rows]]
        configurations[active_rows, next_items] += 1
        remaining_capacity[active_rows] -= sizes[next_items]
    return configurations
