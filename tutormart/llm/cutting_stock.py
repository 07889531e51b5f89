"""Cutting stock solver that plans bin packing from a histogram of item lengths.

The linear program has one row per length bucket and one column per packing pattern. It is solved by
column generation: the simplex method stores only the basis, and a knapsack over the dual prices
generates the next column. Runtime depends on the bin capacity, not on the number of items.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np

# Column generation stops once the relative optimality gap is within this tolerance.
TOLERANCE = 5e-4

_PIVOTS_PER_CLASS = 40
_EPSILON = 1e-9


def bucket_lengths(
    lengths: np.ndarray, counts: np.ndarray, limit: int
) -> tuple[np.ndarray, ...]:
    """Round ascending lengths up into at most ``limit`` buckets; return their lengths and counts.

    Each step greedily merges a bucket into the next, choosing the merge that adds the least padding.
    """
    counts = counts.copy()
    while len(lengths) > limit:
        merge_idx = (counts[:-1] * np.diff(lengths)).argmin()
        counts[merge_idx + 1] += counts[merge_idx]
        lengths = np.delete(lengths, merge_idx)
        counts = np.delete(counts, merge_idx)
    return lengths, counts


def find_best_pattern(
    widths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack for the item counts that maximize one bin's total price."""
    best_value = np.zeros(capacity + 1)
    for width, price in zip(widths.tolist(), prices.tolist(), strict=True):
        while width <= capacity and price > best_value[width] + _EPSILON:
            np.maximum(
                best_value[width:], best_value[:-width] + price, out=best_value[width:]
            )
            width, price = 2 * width, 2 * price
    pattern = np.zeros(len(widths), np.int64)
    remaining = capacity
    while best_value[remaining] > _EPSILON:
        feasible = np.flatnonzero((widths <= remaining) & (prices > 0))
        item = feasible[
            (best_value[remaining - widths[feasible]] + prices[feasible]).argmax()
        ]
        pattern[item] += 1
        remaining -= widths[item]
    return pattern


def solve_lp_relaxation(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (as rows) and fractional bin counts that meet demand with the fewest bins."""
    patterns = np.diag(capacity // widths)
    basis_inverse = np.diag(1 / (capacity // widths))
    bin_counts = basis_inverse @ demand
    lower_bound = widths @ demand.astype(float) / capacity
    for _ in range(_PIVOTS_PER_CLASS * len(widths)):
        dual_prices = basis_inverse.sum(axis=0)
        entering = find_best_pattern(widths, dual_prices, capacity)
        lower_bound = max(lower_bound, bin_counts.sum() / (dual_prices @ entering))
        if bin_counts.sum() <= lower_bound * (1 + TOLERANCE):
            break
        direction = basis_inverse @ entering
        candidates = np.flatnonzero(direction > _EPSILON)
        leaving = candidates[(bin_counts[candidates] / direction[candidates]).argmin()]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        basis_inverse[leaving], patterns[leaving] = pivot_row, entering
        bin_counts = np.maximum(basis_inverse @ demand, 0)
    return patterns, bin_counts


def solve_cutting_stock(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> Counter[tuple[int, ...]]:
    """Return integer bin counts per pattern that exactly meet demand. Widths must be ascending.

    The solution to the LP relaxation is rounded down, leaving less than one bin per pattern. The
    remaining items are packed with best-fit decreasing.
    """
    plan: Counter[tuple[int, ...]] = Counter()
    unmet = demand.copy()
    for pattern, lp_bins in zip(
        *solve_lp_relaxation(widths, demand, capacity), strict=True
    ):
        bins = min(
            int(lp_bins + _EPSILON),
            int((unmet[pattern > 0] // pattern[pattern > 0]).min()),
        )
        plan[tuple(pattern.tolist())] += bins
        unmet -= bins * pattern
    plan.update(_pack_best_fit(widths, unmet, capacity))
    return +plan


def plan_additional_splits(
    histogram: Mapping[int, int], capacity: int, classes: int, max_slack: float
) -> dict[int, list[int]]:
    """Return the lengths to split, and their parts, to keep unused capacity within ``max_slack``.

    Items just over half the bin capacity cannot be packed efficiently. Each iteration therefore
    splits a half, quarter, etc. of a bin off the lengths that cause the most slack, since those
    sizes pack tightly.
    """
    split_sizes = [capacity >> shift for shift in range(capacity.bit_length())]
    splits = {length: [length] for length in histogram}
    while splittable := [
        parts for parts in splits.values() if parts[-1] not in split_sizes
    ]:
        part_counts: Counter[int] = Counter()
        for length, parts in splits.items():
            for part in parts:
                part_counts[part] += histogram[length]
        widths, demand = bucket_lengths(
            *np.array(sorted(part_counts.items())).T, classes
        )
        remainder_buckets = np.searchsorted(widths, [parts[-1] for parts in splittable])
        slack = _compute_slack_by_width(widths, demand, capacity, max_slack)[
            remainder_buckets
        ]
        if not slack.any():
            break
        for idx in np.flatnonzero(2 * slack > slack.max()):
            remainder = splittable[idx].pop()
            split_size = max(
                split_size for split_size in split_sizes if split_size < remainder
            )
            splittable[idx] += split_size, remainder - split_size
    return {length: parts for length, parts in splits.items() if len(parts) > 1}


def _compute_slack_by_width(
    widths: np.ndarray, demand: np.ndarray, capacity: int, max_slack: float
) -> np.ndarray:
    """Attribute slack to each width, or return zeros if the plan is within one bin of the limit."""
    plan = solve_cutting_stock(widths, demand, capacity)
    used_by_width = np.array(list(plan)) * widths
    used_capacity = used_by_width.sum(axis=1)
    slack = np.array(list(plan.values())) * (1 - used_capacity / capacity)
    return (
        (slack / used_capacity)
        @ used_by_width
        * (slack.sum() > max_slack * plan.total() + 1)
    )


def _pack_best_fit(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[int, ...]]:
    patterns: list[list[int]] = []
    remaining = np.zeros(0, np.int64)
    for item in np.repeat(np.arange(len(widths)), demand)[::-1]:
        if not (remaining >= widths[item]).any():
            patterns.append([0] * len(widths))
            remaining = np.append(remaining, capacity)
        best_bin = np.where(remaining >= widths[item], remaining, capacity + 1).argmin()
        patterns[best_bin][item] += 1
        remaining[best_bin] -= widths[item]
    return list(map(tuple, patterns))
