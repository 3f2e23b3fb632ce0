"""Bin completion (Korf, 2002): branch-and-bound bin packing that fills one bin at a time.

Each search node puts the largest remaining item into a new bin and branches on the undominated sets
of other items that fit with it. Improving on the incumbent solution limits the total wasted space,
so completions that exceed the remaining waste budget are pruned.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

Bin = Sequence[int]

# Number of enumeration steps over which completions are buffered and ranked by waste.
_LOOKAHEAD_STEPS = 256


def complete_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items of size 1 to ``capacity`` into bins, optimally unless ``max_steps`` is reached.

    The result never uses more bins than `best_fit`, which provides the initial incumbent and
    completes the partial packing whenever the search backtracks from a new maximum depth.
    """
    best, min_bins, total_size = (
        best_fit(sizes, capacity),
        lower_bound(sizes, capacity),
        sum(sizes),
    )
    unpacked = _UnpackedItems(sizes, capacity, max_steps)
    bins: list[Bin] = []
    waste = max_depth = 0

    def get_waste_budget() -> int:
        return (len(best) - 1) * capacity - total_size - waste

    branches = [unpacked.fillings(get_waste_budget())]
    while branches and len(best) > min_bins:
        completion = next(branches[-1], None)
        if completion is None:
            if len(bins) > max_depth or not unpacked.present:
                max_depth = max(max_depth, len(bins))
                remaining_sizes = unpacked.remaining()
                best = min(best, bins + best_fit(remaining_sizes, capacity), key=len)
                unpacked.steps -= len(remaining_sizes)
            branches.pop()
            if bins:
                waste -= capacity - sum(bins[-1])
                unpacked.change(bins.pop(), +1)
        elif capacity - sum(completion) <= get_waste_budget():
            bins.append(completion)
            waste += capacity - sum(completion)
            unpacked.change(completion, -1)
            branches.append(unpacked.fillings(get_waste_budget()))
    return best


def best_fit(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Pack by best-fit decreasing: put each item, largest first, in the fullest bin it fits."""
    bins: list[Bin] = []
    bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        if residual_mask >> size:
            residual = size + _lowest_bit(residual_mask >> size)
            target_bin = bins_by_residual[residual].pop()
            residual_mask ^= (not bins_by_residual[residual]) << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_mask |= 1 << residual - size
    return bins


def lower_bound(sizes: Iterable[int], capacity: int) -> int:
    """Compute a lower bound on the bin count from total size and large items' unavoidable waste."""
    sorted_sizes = sorted(sizes)
    waste = carryover = small_index = 0
    for large_size in reversed(sorted_sizes):
        residual = capacity - large_size
        if large_size <= residual:
            break
        while sorted_sizes[small_index] <= residual:
            carryover += sorted_sizes[small_index]
            small_index += 1
        waste += max(residual - carryover, 0)
        carryover = max(carryover - residual, 0)
    return -(-(sum(sorted_sizes) + waste) // capacity)


class _UnpackedItems:
    """Multiset of unpacked items. Bit ``n`` of ``present`` is set if any of size ``n`` remain."""

    def __init__(self, sizes: Iterable[int], capacity: int, steps: int):
        self.capacity = capacity
        self.steps = steps
        self.counts = [0] * (capacity + 1)
        self.present = 0
        self.change(sizes, +1)

    def change(self, sizes: Iterable[int], delta: int) -> None:
        for size in sizes:
            self.counts[size] += delta
            if self.counts[size] == max(delta, 0):
                self.present ^= 1 << size

    def remaining(self) -> list[int]:
        return [size for size, count in enumerate(self.counts) for _ in range(count)]

    def fillings(self, max_waste: int) -> Iterator[Bin]:
        """Yield undominated completions for the largest item that waste at most ``max_waste``.

        Within each lookahead window, fuller bins are yielded first.
        """
        if not self.present:
            return
        selected = []
        completions = []
        used_counts = defaultdict(int)
        available_mask = self.present
        residual = self.capacity
        max_size = self.capacity
        flush_at = self.steps - _LOOKAHEAD_STEPS
        while self.steps > 0:
            self.steps -= 1
            while (
                size := (
                    available_mask & (2 << min(max_size, residual)) - 1
                ).bit_length()
                - 1
            ) > 0:
                selected.append(size)
                used_counts[size] += 1
                available_mask ^= (used_counts[size] == self.counts[size]) << size
                residual, max_size = residual - size, size
                self.steps -= 1
            if residual <= max_waste and not _is_dominated(
                selected[1:], residual, available_mask
            ):
                completions.append(tuple(selected))
            if len(selected) == 1:
                break
            if completions and (residual == 0 or self.steps <= flush_at):
                yield from sorted(completions, key=sum, reverse=True)
                completions = []
                flush_at = self.steps - _LOOKAHEAD_STEPS
            size = selected.pop()
            used_counts[size] -= 1
            available_mask |= 1 << size
            residual += size
            # Substituting a smaller item is dominated unless it leaves space for another item.
            max_size = min(size - 1, residual - _lowest_bit(available_mask))
        yield from sorted(completions, key=sum, reverse=True)


def _is_dominated(items: Sequence[int], residual: int, available_mask: int) -> bool:
    """Check whether an available item could be added, or improve the bin by replacing items."""
    item_mask = subset_sum_mask = 0
    for size in items:
        subset_sum_mask |= (item_mask | subset_sum_mask) << size
        item_mask |= 1 << size
    dominating_mask = subset_sum_mask | item_mask << 1 | 1
    span = 1
    if residual == 0:
        return bool(subset_sum_mask & available_mask)
    while span < residual:
        shift = min(span, residual - span)
        dominating_mask |= dominating_mask << shift
        span += shift
    return bool((dominating_mask | (subset_sum_mask | 1) << residual) & available_mask)


def _lowest_bit(mask: int) -> int:
    return (mask & -mask).bit_length() - 1
