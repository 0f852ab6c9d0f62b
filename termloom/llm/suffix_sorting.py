"""Sampling and sorting suffixes inside a task.

A *window* is a string of the minimum match length. Its *anchor* is the position in it whose next
bytes hash lowest, so equal windows have their anchors at the same offset. A suffix array that
holds only the suffixes starting at anchors therefore misses no repeated window (Grabowski and
Raniszewski, "Sampling the suffix array with minimizers", 2015). The windows of one anchor cover
`n_behind` bytes before it and `n_ahead` bytes from it on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from termloom.llm.arrays import (
    HASH_MULTIPLIER,
    flatten,
    run_start_mask,
    unflatten,
    append_columns,
)
from termloom.llm.documents import DOC_KEY

_MAX_DEPTH = 64
_WINDOW_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 12
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class SamplingConfig:
    """The sampling that finds every repeat of `length` bytes."""

    length: int

    @property
    def depth(self) -> int:
        """The leading bytes of a suffix that a stored array keeps and is sorted by."""
        return min(_MAX_DEPTH, (self.length + 1) // 2)

    @property
    def offsets(self) -> int:
        """The number of places in a window where its anchor can be."""
        return self.length - self.depth + 1


def build_suffix_array(
    slab: pa.RecordBatch, sampling: SamplingConfig
) -> Iterator[pa.RecordBatch]:
    """The sampled suffixes of the texts (`KEY`, content) in sorted order.

    Neighbours with the same `prefix` are `matched`, and only the first of them keeps it, so a
    string that is everywhere leaves the slab once. Periodic stretches, which have an anchor in
    every period, are settled here and come as `certain` rows.
    """
    data, bounds = flatten(slab["content"])
    anchors, starts, ends = _select_anchors(data, sampling)
    owners = np.searchsorted(bounds, anchors, "right") - 1
    starts, ends = np.maximum(starts, bounds[owners]), np.minimum(
        ends, bounds[owners + 1]
    )
    fits = ends - starts >= sampling.length
    if not fits.any():
        return
    anchors, starts, ends = anchors[fits], starts[fits], ends[fits]

    def rows(anchors, starts, ends, prefixes, matched, certain) -> pa.RecordBatch:
        owners = np.searchsorted(bounds, anchors, "right") - 1
        return append_columns(
            slab.select(DOC_KEY).take(owners),
            position=anchors - bounds[owners],
            n_behind=anchors - starts,
            n_ahead=ends - anchors,
            prefix=prefixes,
            matched=matched,
            certain=np.full(len(anchors), certain),
        )

    echoes = _redundant_anchor_mask(data, anchors, starts, ends)
    edges = np.flatnonzero(np.diff(echoes, append=False))
    first, last = edges[::2], edges[1::2]
    nothing = pa.nulls(len(first), pa.binary())
    yield rows(
        starts[first],
        starts[first],
        ends[last],
        nothing,
        np.ones(len(first), bool),
        True,
    )

    anchors, starts, ends = anchors[~echoes], starts[~echoes], ends[~echoes]
    leading = sliding_window_view(data, sampling.depth)[anchors]
    prefixes = unflatten(leading.ravel(), np.arange(len(anchors) + 1) * sampling.depth)
    order, shared = _sort_with_lcp(prefixes)
    follows = shared == sampling.depth
    matched = follows | np.append(follows[1:], False)
    prefixes = prefixes.take(pa.array(order, mask=follows))
    yield rows(anchors[order], starts[order], ends[order], prefixes, matched, False)


def _select_anchors(
    data: np.ndarray, sampling: SamplingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each anchor, where its first window starts and where its last one ends."""
    n_windows = len(data) - sampling.length + 1
    if n_windows <= 0:
        return (np.empty(0, np.int64),) * 3
    grams = np.ndarray(len(data), "<u8", np.pad(data, (0, 7)), strides=1)
    unused_bits = np.uint64(8 * max(0, 8 - sampling.depth))
    anchors, starts = [], []
    for base in range(0, n_windows, _WINDOW_BATCH_SIZE):
        end = min(base + _WINDOW_BATCH_SIZE, n_windows) + sampling.offsets - 1
        hashes = ~((grams[base:end] << unused_bits) * HASH_MULTIPLIER)
        lowest = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < sampling.offsets:
            step = min(width, sampling.offsets - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width = width + step
        changes = np.flatnonzero(run_start_mask(lowest))
        anchors.append(base + (lowest[changes] & _LOW_32_BITS_MASK).astype(np.int64))
        starts.append(base + changes)
    anchors = np.concatenate(anchors)
    starts = np.concatenate(starts)
    is_new = run_start_mask(anchors)
    anchors, starts = anchors[is_new], starts[is_new]
    return anchors, starts, np.append(starts[1:], n_windows) + sampling.length - 1


def _redundant_anchor_mask(data, anchors, starts, ends) -> np.ndarray:
    """Whether each anchor's windows overlap those of the anchor before it and repeat them all."""
    sizes = ends - starts
    alike = (sizes[1:] == sizes[:-1]) & (data[anchors[1:]] == data[anchors[:-1]])
    later = np.flatnonzero(alike & (starts[1:] < ends[:-1])) + 1
    echoes = np.zeros(len(anchors), bool)
    echoes[later] = (
        _lcp(data, starts[later - 1], starts[later], sizes[later]) == sizes[later]
    )
    return echoes


def _lcp(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """The length of the common prefix of each pair of suffixes of `data`, up to its limit."""
    width = int(limits.max(initial=0)) + 1
    suffixes = sliding_window_view(np.pad(data, (0, width)), width)
    shared = np.empty(len(left), np.int64)
    for base in range(0, len(left), _PAIR_BATCH_SIZE):
        part = slice(base, base + _PAIR_BATCH_SIZE)
        differs = suffixes[left[part]] != suffixes[right[part]]
        differs[:, -1] = True
        shared[part] = differs.argmax(axis=1)
    return np.minimum(shared, limits)


def _sort_with_lcp(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order of `strings`, and what each shares with its predecessor (-1 if none)."""
    order = pc.sort_indices(strings).to_numpy().astype(np.int64)
    data, bounds = flatten(strings)
    starts = bounds[order]
    sizes = np.diff(bounds)[order]
    shared = _lcp(data, starts[:-1], starts[1:], np.minimum(sizes[:-1], sizes[1:]))
    return order, np.append(-1, shared)


def _reverse_strings(strings: pa.Array) -> pa.Array:
    data, bounds = flatten(strings)
    return unflatten(data[::-1], bounds[-1] - bounds[::-1])[::-1]


class _SortedStrings:
    """Strings in sorted order, where those that start alike are neighbours."""

    def __init__(self, strings: pa.Array):
        order, self._shared = _sort_with_lcp(strings)
        self._ranks = np.argsort(order)
        self.longest_shared = np.maximum(self._shared, np.append(self._shared[1:], -1))[
            self._ranks
        ]

    def classes(self, rows: np.ndarray, length: int) -> np.ndarray:
        """Numbers for `rows` that are equal where the first `length` bytes are."""
        return np.cumsum(self._shared < length)[self._ranks[rows]]


def rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by `tile` so that no tile is divided."""
    rest = []
    for batch in batches:
        if len(batch):
            batch = pa.concat_batches([*rest, batch])
            last = np.flatnonzero(run_start_mask(batch["tile"].to_numpy()))[-1]
            rest = [batch.slice(last)]
            if last:
                yield batch.slice(0, last)
    yield from rest


def extend_matches(batch: pa.RecordBatch, sampling: SamplingConfig) -> pa.RecordBatch:
    """The bytes from `start` to `end` that each anchor's repeated windows cover, if any.

    The suffixes (`ahead`) are sorted to their full length, and so are the texts before them
    (`behind`), read backwards. A window repeats if another one is in its class in both orders.
    Of the rows from `crowded` groups, one of each kind keeps its bytes to meet the other tiles.
    """
    ahead = _SortedStrings(batch["ahead"])
    behind = _SortedStrings(_reverse_strings(batch["behind"]))
    n_rows = len(batch)
    least = np.full(n_rows, sampling.offsets)
    most = np.full(n_rows, -1)
    lowest = sampling.length - ahead.longest_shared
    highest = behind.longest_shared
    for offset in range(sampling.offsets):
        rows = np.flatnonzero((lowest <= offset) & (offset <= highest))
        if len(rows) > 1:
            windows = ahead.classes(rows, sampling.length - offset) * (n_rows + 1)
            windows += behind.classes(rows, offset)
            _, kinds, counts = np.unique(
                windows, return_inverse=True, return_counts=True
            )
            rows = rows[counts[kinds] > 1]
            least[rows], most[rows] = np.minimum(least[rows], offset), offset

    codes = [
        batch[side].dictionary_encode().indices.to_numpy()
        for side in ("ahead", "behind")
    ]
    crowded = np.flatnonzero(batch["crowded"].to_numpy(zero_copy_only=False))
    kinds = codes[0][crowded].astype(np.int64) * n_rows + codes[1][crowded]
    goes_on = np.zeros(n_rows, bool)
    goes_on[crowded[np.unique(kinds, return_index=True)[1]]] = True

    positions = batch["position"].to_numpy()
    repeats = most >= 0
    witnesses = pa.array(np.arange(n_rows), mask=~goes_on)
    return append_columns(
        batch.select([*DOC_KEY, "position"]),
        behind=batch["behind"].take(witnesses),
        ahead=batch["ahead"].take(witnesses),
        start=pa.array(positions - most, mask=~repeats),
        end=pa.array(positions - least + sampling.length, mask=~repeats),
    ).filter(pa.array(repeats | goes_on))
