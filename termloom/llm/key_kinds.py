"""Comparison, hashing and serialization for the two key types that `key_counts` shuffles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termloom.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    flatten,
    concat_ranges,
    run_start_mask,
    unflatten,
)
from termloom.llm.packets import pack_parts, unpack_parts


class NumberKeys:
    """Composite keys of 64-bit integers, stored as an array with one row per column in `names`."""

    def __init__(self, names: Sequence[str]):
        self.names = list(names)
        self.schema = ", ".join(f"{name} long" for name in names)

    def size(self, keys: np.ndarray) -> int:
        return keys.shape[1]

    def keys_in(self, batch: pa.RecordBatch) -> np.ndarray:
        return np.stack([batch[name].to_numpy() for name in self.names])

    def columns(self, keys: np.ndarray, indices: np.ndarray) -> dict:
        return dict(zip(self.names, keys.take(indices, axis=1)))

    def hashes(self, keys: np.ndarray) -> np.ndarray:
        hashed = keys[0].view(np.uint64) * HASH_MULTIPLIER
        for component in keys[1:]:
            hashed ^= hashed >> 32
            hashed += component.view(np.uint64)
            hashed *= HASH_MULTIPLIER
        return hashed

    def counted(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys and their counts."""
        _, is_run_start, distinct_keys = _sort_keys(keys)
        return distinct_keys, np.diff(
            np.flatnonzero(is_run_start), append=len(is_run_start)
        )

    def encoded(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode `keys`, returning the codes and the sorted distinct keys."""
        order, is_run_start, distinct_keys = _sort_keys(keys)
        is_run_start[:1] = False
        codes = np.empty(len(order), np.min_scalar_type(len(order)))
        codes[order] = np.cumsum(is_run_start, dtype=codes.dtype)
        return codes, distinct_keys

    def places(self, keys: np.ndarray, known_keys: np.ndarray) -> np.ndarray:
        """Return the index of each key in the distinct `known_keys`, or -1 if it is missing."""
        codes, distinct_keys = self.encoded(np.hstack([known_keys, keys]))
        indices = np.full(self.size(distinct_keys), -1)
        indices[codes[: self.size(known_keys)]] = np.arange(self.size(known_keys))
        return indices[codes[self.size(known_keys) :]]

    def packed(
        self, keys: np.ndarray, values, order: np.ndarray, offsets: np.ndarray
    ) -> dict:
        """Serialize `keys` and their `values` in `order`, split into packets at `offsets`."""
        packets = pack_parts([row[order] for row in (*keys, *values)], offsets)
        return {"packet": packets, "letters": pa.nulls(len(packets), pa.binary())}

    def unpacked(self, packets: pa.Table, n_values: int) -> tuple:
        """Deserialize `packets` into their keys, their values and the packet offsets."""
        rows, offsets = unpack_parts(packets["packet"], len(self.names) + n_values)
        return rows[: len(self.names)], rows[len(self.names) :], offsets


class WordKeys:
    """Word keys, stored as a binary array. See `NumberKeys` for the method documentation."""

    names, schema = ["word"], "word binary"

    def size(self, keys: pa.Array) -> int:
        return len(keys)

    def keys_in(self, batch: pa.RecordBatch) -> pa.Array:
        return batch["word"]

    def columns(self, keys: pa.Array, indices: np.ndarray) -> dict:
        return {"word": keys.take(indices)}

    def hashes(self, keys: pa.Array) -> np.ndarray:
        word_bytes, offsets = flatten(keys)
        hashed = concat_ranges(np.ones(len(keys), np.int64), np.diff(offsets)).view(
            np.uint64
        )
        hashed <<= 8
        hashed |= word_bytes
        hashed *= HASH_MULTIPLIER
        hashed ^= hashed >> 32
        return (
            np.diff(lengths_to_offsets(hashed.view(np.int64))[offsets]).view(np.uint64)
            * HASH_MULTIPLIER
        )

    def encoded(self, keys: pa.Array) -> tuple[np.ndarray, pa.Array]:
        encoded = keys.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def places(self, keys: pa.Array, known_keys: pa.Array) -> np.ndarray:
        return pc.index_in(keys, known_keys).fill_null(-1).to_numpy()

    def packed(
        self, keys: pa.Array, values, order: np.ndarray, offsets: np.ndarray
    ) -> dict:
        word_bytes, word_offsets = flatten(keys.take(order))
        packets = pack_parts(
            [np.diff(word_offsets), *(row[order] for row in values)], offsets
        )
        return {
            "packet": packets,
            "letters": unflatten(word_bytes, word_offsets[offsets]),
        }

    def unpacked(self, packets: pa.Table, n_values: int) -> tuple:
        rows, offsets = unpack_parts(packets["packet"], 1 + n_values)
        word_bytes = np.frombuffer(b"".join(packets["letters"].to_pylist()), np.uint8)
        return unflatten(word_bytes, lengths_to_offsets(rows[0])), rows[1:], offsets


KeyKind = NumberKeys | WordKeys
Keys = np.ndarray | pa.Array


def _sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order, a mask of first occurrences in that order, and the distinct keys.

    NumPy's `sort` is many times faster than `argsort`, so this runs a radix sort over wide digits,
    packing each key's position into the low bits of the digit.
    """
    order = positions = np.arange(keys.shape[1])
    position_bits = len(positions).bit_length()
    for digit in _radix_digits(keys, 63 - position_bits):
        packed = (digit if order is positions else digit[order]) << position_bits
        packed |= positions
        packed.sort()
        packed &= (1 << position_bits) - 1
        order = packed if order is positions else order[packed]
    sorted_keys = keys.take(order, axis=1)
    is_run_start = np.logical_or.reduce(
        [run_start_mask(component) for component in sorted_keys]
    )
    return order, is_run_start, sorted_keys.take(np.flatnonzero(is_run_start), axis=1)


def _radix_digits(keys: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Yield the keys' significant bits as digits of up to `max_bits`, least significant first."""
    digit, used_bits = None, 0
    for component in keys[::-1]:
        n_bits = int(component.view(np.uint64).max(initial=1)).bit_length()
        for shift in range(0, n_bits, max_bits):
            width = min(max_bits, n_bits - shift)
            chunk = (
                component
                if n_bits <= max_bits
                else component >> shift & (1 << width) - 1
            )
            if used_bits + width > max_bits:
                yield digit
                used_bits = 0
            digit = chunk << used_bits | digit if used_bits else chunk
            used_bits = used_bits + width
    yield digit
