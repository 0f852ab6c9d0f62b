"""Plan the bin packing of a length histogram into few sequences.

A *configuration* is a multiset of lengths that fits in one sequence. The linear program minimizes
the fractional number of configurations needed to cover the histogram. It is solved by
multiplicative weights (Plotkin, Shmoys and Tardos, 1995): a knapsack solver picks the most
valuable configuration at the current prices, and the prices of its lengths are then lowered. The
solution is rounded to whole sequences, their last slots are filled with pieces that fit exactly,
and the remaining pieces are placed by best fit. The running time depends only on the capacity,
not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The LP has one constraint per size class; a class's size is its longest length.
_MAX_SIZE_CLASSES = 256
# Each step covers at most this fraction of a class; full coverage divides its price by e^2.
_SIZE_CLASS_STEP = 1 / 12
_PRICE_DECAY = 2.0
# Fractions of the LP solution to try when rounding. Size classes overestimate lengths, so
# reserving some pieces to fill the gaps can save sequences.
_ROUNDING_FRACTIONS = (1.0, 0.97, 0.93, 0.85, 0.7, 0.5)
_TINY_PIECE_RATIO = 1 / 8

PatternContents = tuple[tuple[int, int], ...]


class PackingPattern(NamedTuple):
    """A group of `count` sequences with the same `contents`, given as (length, copies) pairs."""

    contents: PatternContents
    count: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns with exactly one slot for each piece counted in `histogram`."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    if not histogram:
        return []
    size_classes = _build_size_classes(histogram, capacity)
    sizes = np.array([lengths[-1] for lengths in size_classes])
    demands = np.array(
        [sum(histogram[length] for length in lengths) for lengths in size_classes]
    )
    solution = solve_configuration_lp(sizes, demands, capacity)
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    plans = {}
    for fraction in _ROUNDING_FRACTIONS:
        if lower_bound not in plans:
            plan = _round_lp_solution(
                solution, fraction, size_classes, histogram, capacity
            )
            plans.setdefault(sum(pattern.count for pattern in plan), plan)
    return plans[min(plans)]


def _build_size_classes(histogram: Mapping[int, int], capacity: int) -> list[list[int]]:
    width = (
        1 if len(histogram) <= _MAX_SIZE_CLASSES else -(-capacity // _MAX_SIZE_CLASSES)
    )
    size_classes = defaultdict(list)
    for length in sorted(histogram):
        size_classes[(length - 1) // width].append(length)
    return list(size_classes.values())


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> dict[PatternContents, float]:
    """Return the fractional amount of each configuration needed to cover `demands`.

    Configurations are (index, copies) pairs that index into `sizes`, which must be ascending.
    """
    coverage = np.zeros(len(sizes))
    solution = defaultdict(float)
    while (is_uncovered := coverage < 1 - 1e-9).any():
        prices = np.where(is_uncovered, sizes * np.exp(-_PRICE_DECAY * coverage), 0)
        copies = solve_knapsack(sizes, prices, capacity)
        selected = np.flatnonzero(copies)
        amount = (
            np.minimum(_SIZE_CLASS_STEP, 1 - coverage[selected])
            * demands[selected]
            / copies[selected]
        ).min()
        coverage += amount * copies / demands
        solution[tuple(zip(selected.tolist(), copies[selected].tolist()))] += amount
    return solution


def solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem by dynamic programming.

    Returns the number of copies of each item in `sizes`, which must be ascending.
    """
    best_value = np.zeros(capacity + 1)
    for size, price in zip(sizes.tolist(), prices.tolist()):
        # Skip an item, or a doubling of it, if the same space already yields at least its value.
        while size <= capacity and price > best_value[size]:
            np.maximum(
                best_value[size:], best_value[:-size] + price, out=best_value[size:]
            )
            size, price = 2 * size, 2 * price
    copies = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while best_value[free_space] > 0:
        candidates = np.flatnonzero((sizes <= free_space) & (prices > 0))
        item = candidates[
            np.argmax(prices[candidates] + best_value[free_space - sizes[candidates]])
        ]
        copies[item] += 1
        free_space -= sizes[item]
    return copies


def _round_lp_solution(
    solution: Mapping[PatternContents, float],
    fraction: float,
    size_classes: list[list[int]],
    histogram: Mapping[int, int],
    capacity: int,
) -> list[PackingPattern]:
    """Round `fraction` of the solution to whole sequences and pack the remaining pieces.

    Each configuration's fractional remainder carries over to the next configuration.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    initial_bins = _BestFitIndex(capacity)
    final_bins = _BestFitIndex(capacity)
    carry = 0.0
    for configuration, amount in sorted(
        solution.items(), key=lambda item: item[0][::-1]
    )[::-1]:
        count, carry = divmod(carry + fraction * amount + 1e-9, 1)
        slots = [
            (size_classes[index], copies) for index, copies in reversed(configuration)
        ]
        if len(size_classes) < len(histogram):
            # Leave the last and tiny slots empty so they can be filled using the actual lengths.
            slots[1:] = [
                slot
                for slot in slots[1:-1]
                if slot[0][-1] > _TINY_PIECE_RATIO * capacity
            ]
        for pattern in _fill_slots(slots, int(count), remaining):
            initial_bins.put(pattern)
    for free_space, pattern in initial_bins.tightest_first():
        for filled_pattern in _fill_remaining_capacity(pattern, free_space, remaining):
            final_bins.put(filled_pattern)
    for length in reversed(np.flatnonzero(remaining).tolist()):
        final_bins.place(length, int(remaining[length]))
    return [pattern for _, pattern in final_bins.tightest_first()]


def _consume_pieces(
    contents: PatternContents, max_count: int, remaining: np.ndarray
) -> int:
    """Subtract `contents` from `remaining` up to `max_count` times and return how many times."""
    count = min(
        max_count, *(int(remaining[length]) // copies for length, copies in contents)
    )
    for length, copies in contents:
        remaining[length] -= count * copies
    return count


def _fill_slots(
    slots: list[tuple[list[int], int]], count: int, remaining: np.ndarray
) -> Iterator[PackingPattern]:
    """Fill `count` sequences with the longest `remaining` pieces of each slot's size class."""
    while count:
        contents = ()
        for lengths, copies in slots:
            for length in reversed(lengths):
                if n_taken := min(copies, int(remaining[length])):
                    contents = (*contents, (length, n_taken))
                    copies = copies - n_taken
        if not contents:
            return
        count -= (n_filled := _consume_pieces(contents, count, remaining))
        yield PackingPattern(contents, n_filled)


def _fill_remaining_capacity(
    pattern: PackingPattern, free_space: int, remaining: np.ndarray
) -> Iterator[PackingPattern]:
    """Fill `free_space` exactly where possible, with one piece or else the most abundant pair."""
    contents, count = pattern
    short_lengths = np.arange((free_space + 1) // 2)
    while count and free_space:
        short_length = (
            0
            if remaining[free_space]
            else int(
                np.minimum(
                    remaining[short_lengths], remaining[free_space - short_lengths]
                ).argmax()
            )
        )
        filler = tuple(
            (length, 1)
            for length in (free_space - short_length, short_length)
            if length
        )
        if not (n_filled := _consume_pieces(filler, count, remaining)):
            break
        count -= n_filled
        yield PackingPattern(contents + filler, n_filled)
    yield PackingPattern(contents, count)


class _BestFitIndex:
    """Patterns indexed by free space, for best-fit packing of whole groups of sequences."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._by_room: dict[int, list[PackingPattern]] = defaultdict(list)
        self._rooms: list[int] = []

    def put(self, pattern: PackingPattern) -> None:
        if pattern.count and pattern.contents:
            free_space = self._capacity - sum(
                length * copies for length, copies in pattern.contents
            )
            if not self._by_room[free_space]:
                insort(self._rooms, free_space)
            self._by_room[free_space].append(pattern)

    def place(self, length: int, n_pieces: int) -> None:
        """Place each piece where it leaves the least free space, or else in a new sequence."""
        while n_pieces:
            free_space, (contents, available) = self._take_tightest(length, n_pieces)
            copies = min(free_space // length, n_pieces)
            count = min(available, n_pieces // copies)
            self.put(PackingPattern(contents, available - count))
            self.put(PackingPattern((*contents, (length, copies)), count))
            n_pieces -= count * copies

    def _take_tightest(self, length: int, n_pieces: int) -> tuple[int, PackingPattern]:
        index = bisect_left(self._rooms, length)
        if index == len(self._rooms):
            return self._capacity, PackingPattern((), n_pieces)
        free_space = self._rooms[index]
        if len(self._by_room[free_space]) == 1:
            del self._rooms[index]
        return free_space, self._by_room[free_space].pop()

    def tightest_first(self) -> list[tuple[int, PackingPattern]]:
        return [
            (free_space, pattern)
            for free_space in self._rooms
            for pattern in self._by_room[free_space]
        ]
