"""Compute a sequence packing plan from a histogram of piece sizes.

Implements non-negative least-squares histogram packing (Krell et al., 2021). Its cost depends only on the number of
distinct sizes, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np

PackingStrategy = tuple[int, ...]


def plan_packing(histogram: np.ndarray, max_depth: int = 3) -> Counter[PackingStrategy]:
    """Return the sequence count for each strategy (combination of sizes), packing every piece exactly once.

    ``histogram[size]`` is the piece count for each size, from 0 (always empty) to the sequence capacity. The
    least-squares solver selects from strategies of up to ``max_depth`` sizes that fill a sequence exactly. Its counts
    are rounded and capped by the available pieces, and any remaining pieces are packed greedily.
    """
    capacity = len(histogram) - 1
    strategies = [
        strategy
        for strategy in enumerate_exact_strategies(capacity, max_depth, capacity)
        if histogram[list(strategy)].all()
    ]
    packing_matrix = np.zeros((len(strategies), capacity + 1), np.int64)
    for row, strategy in zip(packing_matrix, strategies, strict=True):
        np.add.at(row, list(strategy), 1)
    repeat_counts = np.rint(
        non_negative_least_squares(
            packing_matrix.T.astype(float), histogram.astype(float)
        )
    )

    plan = Counter()
    remaining = histogram.astype(np.int64)
    for index in sorted(
        np.flatnonzero(repeat_counts), key=lambda index: -repeat_counts[index]
    ):
        sizes = list(strategies[index])
        plan[strategies[index]] = int(
            min(
                repeat_counts[index],
                *(remaining[sizes] // packing_matrix[index, sizes]),
            )
        )
        remaining -= plan[strategies[index]] * packing_matrix[index]
    return plan + best_fit_decreasing(remaining)


def enumerate_exact_strategies(
    total: int, max_depth: int, max_size: int
) -> Iterator[PackingStrategy]:
    """Yield non-increasing tuples of up to ``max_depth`` sizes, each at most ``max_size``, that sum to ``total``."""
    if not total:
        yield ()
    elif max_depth:
        for size in range(min(total, max_size), (total - 1) // max_depth, -1):
            yield from (
                (size, *rest)
                for rest in enumerate_exact_strategies(
                    total - size, max_depth - 1, size
                )
            )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the ``x >= 0`` that minimizes ``||matrix @ x - target||``, using the Lawson-Hanson active-set method.

    The solution has no more nonzero entries than the matrix has rows, so rounding it introduces little error.
    """
    solution = np.zeros(matrix.shape[1])
    passive_set = np.empty(0, np.int64)
    residual = target
    tolerance = 1e-9 * np.abs(target).max()
    while (gradient := residual @ matrix).max(
        initial=0
    ) > tolerance and gradient.argmax() not in passive_set:
        passive_set = np.append(passive_set, gradient.argmax())
        while True:
            columns = matrix[:, passive_set]
            trial = np.linalg.solve(columns.T @ columns, target @ columns)
            infeasible = np.flatnonzero(trial < 0)
            if not len(infeasible):
                break
            # Step toward the unconstrained solution until a variable reaches zero, then remove it from the passive set.
            step_sizes = solution[passive_set[infeasible]] / (
                solution[passive_set[infeasible]] - trial[infeasible]
            )
            solution[passive_set] += step_sizes.min() * (trial - solution[passive_set])
            solution[passive_set[infeasible[step_sizes.argmin()]]] = 0
            passive_set = np.delete(passive_set, infeasible[step_sizes.argmin()])
        solution[passive_set] = trial
        residual, prev_residual = target - columns @ trial, residual
        if residual @ residual >= prev_residual @ prev_residual:
            break
    return solution


def best_fit_decreasing(histogram: np.ndarray) -> Counter[PackingStrategy]:
    """Assign each piece, largest first, to the fullest sequence it fits in. Identical sequences are updated in bulk."""
    capacity = len(histogram) - 1
    by_free_space: dict[int, list[tuple[PackingStrategy, int]]] = defaultdict(
        list, {capacity: [((), int(histogram.sum()))]}
    )
    for size in range(capacity, 0, -1):
        remaining = int(histogram[size])
        while remaining:
            free_space = next(
                free_space
                for free_space in range(size, capacity + 1)
                if by_free_space[free_space]
            )
            strategy, count = by_free_space[free_space].pop()
            per_sequence = min(free_space // size, remaining)
            n_updated = min(count, remaining // per_sequence)
            by_free_space[free_space - per_sequence * size].append(
                (strategy + (size,) * per_sequence, n_updated)
            )
            if n_updated < count:
                by_free_space[free_space].append((strategy, count - n_updated))
            remaining -= per_sequence * n_updated
    plan = Counter()
    for free_space in range(capacity):
        for strategy, count in by_free_space[free_space]:
            plan[strategy] += count
    return plan
