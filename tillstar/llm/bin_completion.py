"""Bin packing using bin completion (Korf, 2002), for a bounded set of items within one task."""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice

Bin = tuple[int, ...]

_MIN_STEPS = 200_000
_MIN_STEPS_PER_BIN = 300


def pack_sizes(sizes: Sequence[int], capacity: int, effort: int) -> list[Bin]:
    """Pack ``sizes`` into bins. Each size must be between 1 and ``capacity``.

    Best-fit decreasing provides the initial incumbent, which is replaced by each better packing
    found. The search stops when it reaches the lower bound, exhausts the search space, or uses
    about ``effort`` steps per item, in which case best-fit decreasing completes the current branch.
    Limiting steps rather than elapsed time keeps task retries deterministic.
    """
    incumbent = best_fit_decreasing(sizes, capacity)
    search = _BinCompletionSearch(sizes, capacity, max(effort * len(sizes), _MIN_STEPS))
    return search.improve(incumbent, bin_count_lower_bound(sizes, capacity))


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin that can hold it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(open_bins, (size, 0))
        if index == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        residual, bin_id = open_bins.pop(index)
        bins[bin_id].append(size)
        if residual > size:
            insort(open_bins, (residual - size, bin_id))
    return [tuple(items) for items in bins]


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Compute a bin count lower bound from the unavoidable waste of items over half capacity."""
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = carry = 0
    for residual in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= residual:
            carry += small_sizes.pop()
        waste += max(residual - carry, 0)
        carry = max(carry - residual, 0)
    return -(-(sum(sizes) + waste) // capacity)


class _BinCompletionSearch:
    """Depth-first search that completes one bin at a time, starting with the largest unpacked item."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.total = sum(sizes)
        self.steps = max_steps
        self.steps_per_bin = max(max_steps // max(len(sizes), 1), _MIN_STEPS_PER_BIN)
        self.counts = Counter(sizes)
        self.left = sorted(self.counts)
        self.left_bits = sum(1 << size for size in self.left)
        # Remaining waste budget for a packing that improves on the incumbent.
        self.spare = 0

    def improve(self, incumbent: list[Bin], lower_bound: int) -> list[Bin]:
        self.spare = (len(incumbent) - 1) * self.capacity - self.total
        packed: list[Bin] = []
        stack = [self._completions()]
        while stack and self.steps > 0 and len(incumbent) > lower_bound:
            if len(packed) == len(stack):
                self._move(packed.pop(), +1)
            candidate = next(stack[-1], None)
            if candidate is None or self.capacity - sum(candidate) > self.spare:
                stack.pop()
                continue
            packed.append(candidate)
            self._move(candidate, -1)
            if self.left:
                stack.append(self._completions())
            else:
                self.spare -= (len(incumbent) - len(packed)) * self.capacity
                incumbent = list(packed)
        if not packed:
            return incumbent
        remaining_bins = best_fit_decreasing(
            list(self.counts.elements()), self.capacity
        )
        return min(incumbent, packed + remaining_bins, key=len)

    def _move(self, items: Bin, delta: int) -> None:
        """Remove a bin's items from the unpacked pool (``delta=-1``) or restore them (``+1``)."""
        self.spare += delta * (self.capacity - sum(items))
        for size in items:
            previous_count = self.counts[size]
            self.counts[size] += delta
            if not previous_count:
                insort(self.left, size)
                self.left_bits ^= 1 << size
            elif not self.counts[size]:
                del self.left[bisect_left(self.left, size)]
                self.left_bits ^= 1 << size

    def _completions(self) -> Iterator[Bin]:
        """Yield undominated bins with the largest item, within the waste budget, fullest first."""
        largest = self.left[-1]
        residual = self.capacity - largest
        if self.counts[residual] > (residual == largest):
            yield largest, residual
            return
        for waste, items in self._tried(largest, reserve=self.left[0]):
            if not waste and not self._dominated(items, waste):
                yield items
        candidates = self._tried(largest, reserve=0)
        inexact_fits = [
            (waste, len(items), items)
            for waste, items in candidates
            if 0 < waste <= self.spare
        ]
        for waste, _, items in sorted(inexact_fits):
            if not self._dominated(items, waste):
                yield items

    def _tried(self, largest: int, reserve: int) -> Iterator[tuple[int, Bin]]:
        candidates = self._fillings(
            (largest,), self.capacity - largest, len(self.left), reserve
        )
        for candidate in islice(candidates, self.steps_per_bin):
            self.steps -= 1
            yield candidate

    def _fillings(
        self, items: Bin, residual: int, end: int, reserve: int
    ) -> Iterator[tuple]:
        """Yield (residual capacity, bin) for each extension of ``items`` from ``self.left[:end]``.

        An item is added only if it fills the bin exactly or leaves at least ``reserve`` free.
        """
        num_fitting = bisect_right(self.left, residual, hi=end)
        if reserve and num_fitting and self.left[num_fitting - 1] == residual:
            if self.counts[residual] > (residual == items[0]):
                yield 0, (*items, residual)
        for index in reversed(
            range(bisect_right(self.left, residual - reserve, hi=num_fitting))
        ):
            size = self.left[index]
            available = self.counts[size] - (size == items[0])
            for copies in range(min(available, residual // size), 0, -1):
                extended = items + (size,) * copies
                yield from self._fillings(
                    extended, residual - size * copies, index, reserve
                )
        yield residual, items

    def _dominated(self, items: Bin, waste: int) -> bool:
        """Check whether an excluded item could be added, or replace smaller items and still fit.

        Sets of sizes and subset sums are stored as integer bitsets.
        """
        excluded_sizes = self.left_bits
        for size in set(items):
            if items.count(size) == self.counts[size]:
                excluded_sizes ^= 1 << size
        subset_sums, multi_item_sums = 1, 0
        for size in items[1:]:
            multi_item_sums |= (subset_sums ^ 1) << size
            subset_sums |= subset_sums << size
        improving_sizes = subset_sums << 1 if waste else 0
        span = 1
        while span < waste:
            improving_sizes |= improving_sizes << min(span, waste - span)
            span *= 2
        return bool(excluded_sizes & (multi_item_sums | improving_sizes))
