"""The configuration linear program (LP) for bin packing, solved by column generation (Gilmore and Gomory, 1961).

A *configuration* lists the items in one bin as indices into ``sizes``. The LP assigns a fractional bin count
to each configuration so that the demand for every size is met with the fewest bins.
Running time depends on the number of distinct sizes, not on the demands.
"""

import numpy as np

Configuration = list[int]

# Stop at this relative gap to the lower bound, or at the iteration limit. Every intermediate solution is feasible.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 100
_EPSILON = 1e-9


def optimise_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[Configuration, float]]:
    """Return ``len(sizes)`` configurations with their fractional bin counts. ``sizes`` must be in descending order."""
    basis, bin_counts = _build_greedy_basis(sizes, demands, capacity)
    inverse = _invert_basis(basis)
    lower_bound = float(sizes @ demands) / capacity
    for _ in range(_MAX_ITERATIONS):
        dual_prices = inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        lower_bound = max(
            lower_bound, bin_counts.sum() / max(dual_prices[candidates[0]].sum(), 1)
        )
        if bin_counts.sum() <= lower_bound * (1 + _TOLERANCE):
            break
        for candidate in candidates:
            if (gain := dual_prices[candidate].sum() - 1) > _TOLERANCE / 10:
                leaving_idx = _pivot(
                    inverse, bin_counts, inverse[:, candidate].sum(axis=1)
                )
                basis[leaving_idx] = candidate
                dual_prices -= gain * inverse[leaving_idx]
    return list(zip(basis, bin_counts.tolist(), strict=True))


def _build_greedy_basis(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[list[Configuration], np.ndarray]:
    """Build an initial basis by greedily filling bins with the largest remaining sizes.

    Each configuration is repeated until it exhausts the demand for one size, and is stored at that size's index.
    """
    unmet_demand = dict(enumerate(demands.astype(float)))
    basis = [[] for _ in sizes]
    bin_counts = np.zeros(len(sizes))
    while unmet_demand:
        configuration, remaining_capacity = [], capacity
        for idx in unmet_demand:
            copies, remaining_capacity = divmod(remaining_capacity, int(sizes[idx]))
            configuration += [idx] * copies
        bin_count, exhausted_idx = min(
            (unmet_demand[idx] / configuration.count(idx), idx) for idx in configuration
        )
        for idx in configuration:
            unmet_demand[idx] = max(unmet_demand[idx] - bin_count, 0.0)
        del unmet_demand[exhausted_idx]
        basis[exhausted_idx], bin_counts[exhausted_idx] = configuration, bin_count
    return basis, bin_counts


def _invert_basis(basis: list[Configuration]) -> np.ndarray:
    """Invert the greedy basis. It is triangular up to a permutation, so no pivot search is needed.

    Avoids ``np.linalg.inv``, which can hang when multithreaded in a process that has forked, as Spark startup does.
    """
    inverse = np.eye(len(basis))
    for idx, configuration in enumerate(basis):
        _update_basis_inverse(inverse, inverse[:, configuration].sum(axis=1), idx)
    return inverse


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> list[Configuration]:
    """Solve the pricing knapsack, returning the highest-priced configuration containing each size, best first."""
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    min_size = int(sizes[-1])
    for block_start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(block_start, min(block_start + min_size, capacity + 1))
        residuals = capacities[:, None] - sizes
        candidate_values = np.where(
            residuals >= 0, best_value[residuals] + dual_prices, 0
        )
        best_value[capacities] = candidate_values.max(axis=1).clip(0)
        last_added[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )

    def backtrack(idx: int) -> Configuration:
        configuration, remaining_capacity = [], capacity
        while idx >= 0:
            configuration.append(int(idx))
            remaining_capacity -= sizes[idx]
            idx = last_added[remaining_capacity]
        return configuration

    return [
        backtrack(idx)
        for idx in np.argsort(
            -dual_prices - best_value[capacity - sizes], kind="stable"
        )
    ]


def _pivot(inverse: np.ndarray, bin_counts: np.ndarray, direction: np.ndarray) -> int:
    """Perform one revised simplex pivot in place and return the index of the configuration leaving the basis."""
    eligible_rows = np.flatnonzero(direction > 1e-6)
    leaving_idx = int(
        eligible_rows[
            np.argmin(
                (bin_counts[eligible_rows].clip(0) + _EPSILON)
                / direction[eligible_rows]
            )
        ]
    )
    step_size = max(bin_counts[leaving_idx], 0) / direction[leaving_idx]
    bin_counts -= step_size * direction
    bin_counts[leaving_idx] = step_size
    _update_basis_inverse(inverse, direction, leaving_idx)
    return leaving_idx


def _update_basis_inverse(
    inverse: np.ndarray, direction: np.ndarray, leaving_idx: int
) -> None:
    """Update the basis inverse in place when a new configuration replaces the one at ``leaving_idx``."""
    pivot_row = inverse[leaving_idx] / direction[leaving_idx]
    nonzero_rows = np.flatnonzero(np.abs(direction) > _EPSILON)
    inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
    inverse[leaving_idx] = pivot_row
