"""Bin packing over a length histogram, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one sequence. The LP chooses how often to use
each configuration so that demand for every length is covered with the fewest sequences (Gilmore
and Gomory, 1961). Its size depends only on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

Configuration = tuple[int, ...]

# The maximum fraction of a length's demand covered per step, and the fraction by which its price
# decays once all its demand is covered. Keeping prices close to the lengths favors full sequences.
_STEP_FRACTION = 0.5
_LEARNING_RATE = 0.02

# A solution may exceed the LP's proven lower bound by this fraction, plus one sequence.
OPTIMALITY_GAP = 0.005

_INITIAL_CLASS_COUNT = 64
_EPSILON = 1e-6


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return the sequence count per configuration needed to pack ``demand[length]`` pieces.

    The capacity is the last index of ``demand``. The LP solution is rounded down, and the few
    remaining pieces are packed with best-fit decreasing.
    """
    remaining, plan = demand.copy(), Counter()
    for configuration, usage in solve_relaxation(demand).items():
        if count := int(usage + _EPSILON / len(demand)):
            plan[configuration] = count
            np.subtract.at(remaining, list(configuration), count)
    return _add_by_best_fit(plan, remaining)


def solve_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Return fractional configuration counts covering ``demand``, within ``OPTIMALITY_GAP``.

    Multiplicative weights usually fills every sequence, which is optimal. Otherwise the LP is
    solved by column generation, with lengths rounded up to progressively finer size classes, until
    a dual bound certifies the gap or every length has its own class.
    """
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    usage = _solve_by_multiplicative_weights(demand)
    num_classes = _INITIAL_CLASS_COUNT
    class_bounds = ()
    target_count = (1 + OPTIMALITY_GAP) * (
        np.arange(capacity + 1.0) @ demand
    ) / capacity + 1
    while sum(usage.values()) > target_count and len(class_bounds) < len(lengths):
        class_bounds = _class_upper_bounds(demand, num_classes)
        counts = np.bincount(np.searchsorted(class_bounds, lengths), demand[lengths])
        class_usage, prices = _solve_by_column_generation(
            class_bounds, counts, capacity, target_count
        )
        if sum(class_usage.values()) < sum(usage.values()):
            usage = _restore_original_lengths(class_usage, class_bounds, demand)
        interpolated = np.interp(
            np.arange(capacity + 1), [0, *class_bounds], [0, *prices[class_bounds]]
        )
        for dual_prices in (
            interpolated * (demand > 0),
            np.maximum.accumulate(prices) * (demand > 0),
        ):
            best_value = dual_prices[list(solve_knapsack(dual_prices, capacity))].sum()
            target_count = max(
                target_count,
                (1 + OPTIMALITY_GAP) * (dual_prices @ demand) / best_value + 1,
            )
        num_classes *= 2
    return usage


def _class_upper_bounds(demand: np.ndarray, num_classes: int) -> np.ndarray:
    """Return each size class's maximum length. Frequent lengths become bounds to avoid rounding."""
    lengths = np.flatnonzero(demand)
    if num_classes >= len(lengths):
        return lengths
    cum_weights = np.cumsum(
        np.sqrt(demand[lengths] * np.diff(lengths, append=lengths[-1] + 1))
    )
    quantile_indices = np.searchsorted(
        cum_weights, np.linspace(0, cum_weights[-1], num_classes)
    )
    return lengths[
        np.union1d(
            quantile_indices,
            np.argsort(demand[lengths], kind="stable")[-num_classes // 8 :],
        )
    ]


def _solve_by_column_generation(
    lengths: np.ndarray, counts: np.ndarray, capacity: int, target_count: float
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Solve the LP using the simplex method with knapsack pricing.

    Returns the fractional configuration counts and the prices of the best dual bound. Stops at
    ``target_count`` sequences, or within a quarter of ``OPTIMALITY_GAP`` of that bound.
    """
    basis = [(length,) * (capacity // length) for length in lengths.tolist()]
    basis_inv = np.diag(1 / (capacity // lengths))
    # Perturb the demands slightly to break ties that could make the simplex method cycle.
    usage = basis_inv @ (
        counts * (1 + _EPSILON * np.random.default_rng(0).random(len(counts)))
    )
    best_bound, best_prices = 0.0, None
    while True:
        prices = np.zeros(capacity + 1)
        prices[lengths] = basis_inv.sum(axis=0).clip(0)
        configuration = solve_knapsack(prices, capacity)
        if (
            dual_bound := prices[lengths] @ counts / prices[list(configuration)].sum()
        ) > best_bound:
            best_bound, best_prices = dual_bound, prices
        if usage.sum() <= max(target_count, (1 + OPTIMALITY_GAP / 4) * best_bound):
            return dict(zip(basis, usage)), best_prices
        direction = basis_inv[:, np.searchsorted(lengths, configuration)].sum(axis=1)
        candidates = np.flatnonzero(direction > _EPSILON / capacity)
        leaving = candidates[(usage[candidates] / direction[candidates]).argmin()]
        step = usage[leaving] / direction[leaving]
        pivot_row = basis_inv[leaving] / direction[leaving]
        usage = (usage - step * direction).clip(0)
        basis_inv -= np.outer(direction, pivot_row)
        basis[leaving], usage[leaving], basis_inv[leaving] = (
            configuration,
            step,
            pivot_row,
        )


def _restore_original_lengths(
    class_usage: dict[Configuration, float],
    class_bounds: np.ndarray,
    demand: np.ndarray,
) -> dict[Configuration, float]:
    """Assign the original lengths in each size class to the slots planned for its upper bound."""
    remaining = demand.astype(np.float64)
    usage = defaultdict(float)
    class_lengths = defaultdict(list)
    for length in np.flatnonzero(demand).tolist():
        class_lengths[class_bounds[np.searchsorted(class_bounds, length)]].append(
            length
        )
    for slots, unassigned in class_usage.items():
        while unassigned > _EPSILON and any(class_lengths[bound] for bound in slots):
            configuration = tuple(
                class_lengths[bound][-1] for bound in slots if class_lengths[bound]
            )
            lengths, copies = np.unique(configuration, return_counts=True)
            step = min(unassigned, (remaining[lengths] / copies).min())
            usage[configuration] += step
            remaining[lengths] -= step * copies
            unassigned -= step
            for bound in slots:
                if (
                    class_lengths[bound]
                    and remaining[class_lengths[bound][-1]] < _EPSILON
                ):
                    class_lengths[bound].pop()
    return usage


def _solve_by_multiplicative_weights(demand: np.ndarray) -> dict[Configuration, float]:
    """Return fractional configuration counts covering ``demand``, using multiplicative weights.

    Each step picks the highest-value configuration containing the longest uncovered length, then
    decays the prices of its lengths exponentially in the fraction of their demand it covers. Fully
    covered lengths are priced at zero, as in Young's method for covering programs.
    """
    capacity = len(demand) - 1
    remaining = demand.astype(np.float64)
    usage = defaultdict(float)
    prices = np.arange(capacity + 1.0) * (demand > 0)
    step_limits = np.ceil(_STEP_FRACTION * demand)
    while prices.any():
        longest = int(np.flatnonzero(prices)[-1])
        configuration = (longest, *solve_knapsack(prices, capacity - longest))
        lengths, copies = np.unique(configuration, return_counts=True)
        step = (np.minimum(remaining, step_limits)[lengths] / copies).min()
        # Take integer steps first so that counts in the billions lose no pieces to rounding error.
        step = np.floor(step) if step > 1 / _EPSILON**0.5 else step
        usage[configuration] += step
        remaining[lengths] -= step * copies
        prices[lengths] *= np.exp(-_LEARNING_RATE * step * copies / demand[lengths])
        prices[remaining < _EPSILON] = 0
    return usage


def solve_knapsack(prices: np.ndarray, capacity: int) -> Configuration:
    """Solve the unbounded knapsack for maximum total price, returning lengths longest first."""
    best_value = np.maximum.accumulate(prices[: capacity + 1])
    length, half_capacity = 0, capacity // 2
    # At most one piece can exceed half the capacity, and ``best_value`` is initialized from single
    # pieces. Skip any length that is dominated by a combination of shorter ones.
    while length < half_capacity:
        candidates = slice(length + 1, half_capacity + 1)
        undominated = (prices[candidates] >= best_value[candidates]) & (
            prices[candidates] > 0
        )
        if not undominated.any():
            break
        length += 1 + int(undominated.argmax())
        size, value = length, prices[length]
        while size <= capacity:
            np.maximum(
                best_value[size:], best_value[:-size] + value, out=best_value[size:]
            )
            size, value = 2 * size, 2 * value

    selected = []
    while best_value[capacity] > 0:
        item_prices = prices[1 : capacity + 1]
        selected.append(
            1
            + int(
                np.where(
                    item_prices > 0, item_prices + best_value[:capacity][::-1], 0
                ).argmax()
            )
        )
        capacity -= selected[-1]
    return tuple(sorted(selected, reverse=True))


def _add_by_best_fit(
    plan: Counter[Configuration], demand: np.ndarray
) -> Counter[Configuration]:
    """Add pieces, longest first, to the fullest sequences they fit in (best-fit decreasing)."""
    capacity = len(demand) - 1
    by_free_space = defaultdict(list)
    for configuration, count in plan.items():
        by_free_space[capacity - sum(configuration)].append((configuration, count))
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            candidates = (
                free
                for free, groups in by_free_space.items()
                if free >= length and groups
            )
            free = min(candidates, default=capacity)
            configuration, count = (
                by_free_space[free].pop() if free < capacity else ((), remaining)
            )
            copies = min(free // length, remaining)
            used_count = min(count, remaining // copies)
            if configuration and count > used_count:
                by_free_space[free].append((configuration, count - used_count))
            by_free_space[free - copies * length].append(
                (configuration + (length,) * copies, used_count)
            )
            remaining -= copies * used_count

    final_plan = Counter()
    for groups in by_free_space.values():
        for configuration, count in groups:
            final_plan[configuration] += count
    return final_plan
