"""Bin packing by bin completion (Korf, AAAI 2002): a branch-and-bound search that fills one bin at a time."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np


class _SearchState:
    """Tracks the unpacked item sizes and the remaining search ``budget``."""

    def __init__(self, sizes: Sequence[int], budget: int):
        self.counts = Counter(sizes)
        self.present = sum(1 << size for size in self.counts)
        self.budget = budget

    def change(self, sizes: Sequence[int], delta: int) -> None:
        for size in sizes:
            self.counts[size] += delta
            self.present = (
                self.present | 1 << size
                if self.counts[size]
                else self.present & ~(1 << size)
            )

    def largest(self, limit: int) -> int:
        """Return the largest unpacked size that is at most ``limit``, or -1 if there is none."""
        return (self.present & (2 << limit) - 1).bit_length() - 1


def pack_sizes(sizes: Sequence[int], capacity: int, budget: int) -> list[list[int]]:
    """Pack ``sizes`` (each 1 to ``capacity``) into as few bins as possible, trying at most ``budget`` candidate bins.

    Best fit decreasing gives the initial incumbent, so the result is complete and never worse than that. A branch is
    pruned once it wastes more space than a packing with one fewer bin allows. If the search finishes within its
    budget or reaches the lower bound, the result is optimal.
    """
    best = best_fit_decreasing(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    total_size = sum(sizes)
    state = _SearchState(sizes, budget)
    bins = []
    waste = 0
    branches = [_undominated_bins(state, capacity)]
    while branches and len(best) > min_bins and state.budget > 0:
        candidate = next(branches[-1], None)
        if (
            candidate is None
            or waste + capacity - sum(candidate)
            > (len(best) - 1) * capacity - total_size
        ):
            branches.pop()
            if bins:
                waste -= capacity - sum(bins[-1])
                state.change(bins.pop(), 1)
            continue
        bins.append(candidate)
        waste += capacity - sum(candidate)
        state.change(candidate, -1)
        branches.append(_undominated_bins(state, capacity))
        if not state.present:
            best = list(bins)
    return best


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items in decreasing size order, placing each in the bin where it leaves the least residual capacity."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := residual_mask >> size:
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_mask |= 1 << residual - size
    return bins


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return the Martello-Toth lower bound: an item ``> capacity - k`` cannot share a bin with an item ``>= k``."""
    counts = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1)
    cum_counts = np.cumsum(counts)
    cum_sizes = np.cumsum(counts * np.arange(capacity + 1))
    k = np.arange(1, (capacity + 1) // 2 + 1)
    bounds = (
        cum_counts[-1]
        - cum_counts[capacity - k]
        - (cum_sizes[k - 1] - cum_sizes[capacity - k]) // capacity
    )
    return int(max(bounds.max(), cum_counts[-1] - cum_counts[capacity // 2]))


def _undominated_bins(state: _SearchState, capacity: int) -> Iterator[list[int]]:
    """Yield the undominated bins that contain the largest unpacked item, fullest first."""
    largest_size = state.largest(capacity)
    if largest_size < 0:
        return
    residual = capacity - largest_size
    if state.counts[residual] > (residual == largest_size):
        state.budget -= 1
        yield [largest_size, residual]
        return
    for completion in _feasible_completions(state, largest_size, residual):
        state.budget -= 1
        if state.budget < 0:
            return
        if not _is_dominated(
            state, largest_size, completion, residual - sum(completion)
        ):
            yield [largest_size, *completion]


def _feasible_completions(
    state: _SearchState, largest_size: int, residual: int
) -> Iterator[list[int]]:
    """Yield every item subset that fits in ``residual``, fullest first. Ties favor leaving small items unpacked."""
    # subset_sums[i] is a bitset of the totals reachable with the i largest sizes, used to skip infeasible branches.
    size_counts, subset_sums = [], [1]

    def iter_subsets_ending_at(i: int, total: int) -> Iterator[list[int]]:
        size, count = size_counts[i]
        for copies in range(1, min(count, total // size) + 1):
            remainder = total - copies * size
            if subset_sums[i] >> remainder & 1:
                yield from (
                    prefix + [size] * copies for prefix in iter_subsets(i, remainder)
                )

    def iter_subsets(n_sizes: int, total: int) -> Iterator[list[int]]:
        if not total:
            yield []
            return
        for i in range(n_sizes):
            if subset_sums[i + 1] >> total & 1:
                yield from iter_subsets_ending_at(i, total)

    size, capacity_mask = state.largest(residual), (2 << residual) - 1
    while size > 0:
        count = min(state.counts[size] - (size == largest_size), residual // size)
        reachable = subset_sums[-1]
        for _ in range(count):
            reachable |= reachable << size & capacity_mask
        size_counts.append((size, count))
        subset_sums.append(reachable)
        if reachable >> residual:
            yield from iter_subsets_ending_at(len(size_counts) - 1, residual)
        size = state.largest(size - 1)
    totals_mask = subset_sums[-1] & capacity_mask >> 1 | 1
    while totals_mask:
        total = totals_mask.bit_length() - 1
        totals_mask ^= 1 << total
        yield from iter_subsets(len(size_counts), total)


def _is_dominated(
    state: _SearchState, largest_size: int, completion: list[int], slack: int
) -> bool:
    """Check whether an excluded item could be added to the bin, or replace part of ``completion`` without loss."""
    state.change([largest_size, *completion], -1)
    excluded_mask = state.present
    state.change([largest_size, *completion], 1)
    single_item_sums = multi_item_sums = 0
    for size in completion:
        multi_item_sums |= (single_item_sums | multi_item_sums) << size
        single_item_sums |= 1 << size
    # A single item is dominated only by a larger one; multiple items are also dominated by one equal to their sum.
    dominating_mask = multi_item_sums
    if slack:
        larger_mask = (1 | single_item_sums | multi_item_sums) << 1
        span = 1
        while span < slack:
            larger_mask |= larger_mask << min(span, slack - span)
            span *= 2
        dominating_mask |= larger_mask
    return bool(dominating_mask & excluded_mask)
