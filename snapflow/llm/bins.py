"""Bin packing for one bounded shard: best-fit decreasing, then swap-based local search."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations, groupby

Bin = list[int]
ItemGroup = tuple[int, ...]


def pack_sizes(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Pack sizes from 1 to `capacity` into bins, heuristically minimizing the bin count."""
    bins = best_fit(sizes, capacity)
    while swap_pass(bins, capacity):
        bins = [sizes for sizes in bins if sizes]
    return bins


def best_fit(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Put each size, largest first, into the fullest bin that has room for it."""
    bins, free_space_index = [], _BinSizeIndex()
    for size in sorted(sizes, reverse=True):
        if free_space := free_space_index.least_from(size):
            number, _ = free_space_index.newest(free_space)
            free_space_index.remove(free_space, number)
        else:
            number, free_space = len(bins), capacity
            bins.append([])
        bins[number].append(size)
        free_space_index.add(free_space - size, number)
    return bins


def swap_pass(bins: list[Bin], capacity: int) -> bool:
    """Run one local search pass in place and return whether any bin changed.

    Each underfull bin, fullest first, swaps with bins of equal or lower load. A swap moves one
    item, or exchanges one for one or two for one in either direction. It is applied only if it
    raises the sum of squared loads, which concentrates free space in a few bins until they empty.
    """
    underfull = sorted(
        (sizes for sizes in bins if sum(sizes) < capacity), key=sum, reverse=True
    )
    candidates = {1: _BinSizeIndex(), 2: _BinSizeIndex()}

    def add_candidates(number: int) -> None:
        for group in _candidate_item_groups(underfull[number]):
            candidates[len(group)].add(sum(group), number, group)

    def remove_candidates(number: int) -> None:
        for group in _candidate_item_groups(underfull[number]):
            candidates[len(group)].remove(sum(group), number)

    def find_best_swap(target: Bin) -> tuple[int, int, ItemGroup, ItemGroup] | None:
        load, swaps = sum(target), []
        for outgoing in [(), *_candidate_item_groups(target)]:
            for count in (1, 2) if len(outgoing) == 1 else (1,):
                size = candidates[count].greatest_up_to(sum(outgoing) + capacity - load)
                if (gain := size - sum(outgoing)) > 0:
                    partner, incoming = candidates[count].newest(size)
                    if load + gain > sum(underfull[partner]):
                        swaps.append((gain, partner, outgoing, incoming))
        return max(swaps, default=None)

    def fill_bin(target: Bin) -> bool:
        initial_load = sum(target)
        while swap := find_best_swap(target):
            _, partner, outgoing, incoming = swap
            remove_candidates(partner)
            _move_items(outgoing, target, underfull[partner])
            _move_items(incoming, underfull[partner], target)
            add_candidates(partner)
        return sum(target) > initial_load

    loads, swapped = list(map(sum, underfull)), False
    for number in range(len(underfull)):
        add_candidates(number)
    for _, equal_load_bins in groupby(range(len(underfull)), loads.__getitem__):
        # A bin that cannot be improved stays a candidate for other bins with the same load.
        unchanged = []
        for number in equal_load_bins:
            remove_candidates(number)
            if fill_bin(underfull[number]):
                swapped = True
            else:
                add_candidates(number)
                unchanged.append(number)
        for number in unchanged:
            remove_candidates(number)
    return swapped


def _candidate_item_groups(sizes: Bin) -> list[ItemGroup]:
    """Return a bin's distinct single items, plus one pair of items for each distinct pair sum."""
    counts = Counter(sizes)
    pairs = [
        *combinations(counts, 2),
        *((size, size) for size in counts if counts[size] > 1),
    ]
    return [*zip(counts), *{sum(pair): pair for pair in pairs}.values()]


def _move_items(group: ItemGroup, source: Bin, target: Bin) -> None:
    for size in group:
        source.remove(size)
    target.extend(group)


class _BinSizeIndex:
    """An index of bins by size, with a bitmask of sizes in use for fast nearest-size lookups."""

    def __init__(self) -> None:
        self._filed: dict[int, dict[int, ItemGroup]] = defaultdict(dict)
        self._in_use = 0

    def add(self, size: int, number: int, group: ItemGroup = ()) -> None:
        self._filed[size][number] = group
        self._in_use |= 1 << size

    def remove(self, size: int, number: int) -> None:
        del self._filed[size][number]
        if not self._filed[size]:
            self._in_use ^= 1 << size

    def newest(self, size: int) -> tuple[int, ItemGroup]:
        return next(reversed(self._filed[size].items()))

    def least_from(self, size: int) -> int | None:
        upper_bits = self._in_use >> size
        return (
            size + (upper_bits & -upper_bits).bit_length() - 1 if upper_bits else None
        )

    def greatest_up_to(self, size: int) -> int:
        return (self._in_use & ((2 << size) - 1)).bit_length() - 1
