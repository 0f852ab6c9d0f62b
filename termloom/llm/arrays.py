"""NumPy views over batches of texts, for vectorized processing within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLAB_BYTES = 2 << 20
# Fibonacci hashing: 2**64 divided by the golden ratio. Multiplying mixes each bit into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_into_slabs(
    batches: Iterable[pa.RecordBatch], slab_bytes: int = SLAB_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding at most `slab_bytes` of `content` plus one more text."""
    for batch in batches:
        lengths = pc.binary_length(batch["content"]).fill_null(0).to_numpy()
        starts = np.cumsum(lengths) - lengths
        split_indices = np.flatnonzero(run_start_mask(starts // slab_bytes))
        for start, end in pairwise([*split_indices, len(batch)]):
            yield batch.slice(start, end - start)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of `flatten`."""
    buffers = [
        None,
        *(pa.py_buffer(np.ascontiguousarray(array)) for array in (offsets, data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def append_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    """Return `batch` with `columns` appended."""
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)


class Words:
    """UTF-8 texts split into words on ASCII whitespace (space and U+0009 to U+000D).

    Word i is `data[starts[i]:ends[i]]`. Text t spans bytes `text_bounds[t]:text_bounds[t + 1]`
    and words `bounds[t]:bounds[t + 1]`. Any byte in `detached` starts a new word when it follows
    an ASCII letter.
    """

    def __init__(
        self, texts: pa.Array, lower_ascii: bool = False, detached: bytes = b""
    ):
        data, self.text_bounds = flatten(texts)
        if lower_ascii:
            data = data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)
        self.data = data
        self.in_word = (data != ord(" ")) & (data - np.uint8(9) > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[self.text_bounds] = False
        if detached:
            split_indices = np.flatnonzero(
                np.isin(np.arange(256), list(detached))[data]
            )
            continues_word[
                split_indices[(data[split_indices - 1] | 32) - np.uint8(ord("a")) < 26]
            ] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """Index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def listed(self) -> pa.Array:
        """Return all words, in order, as an Arrow array."""
        return unflatten(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.listed().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    @cached_property
    def spaced_bounds(self) -> np.ndarray:
        """Byte offsets of the words when each is followed by a single space."""
        return lengths_to_offsets(self.ends - self.starts + 1)

    def phrases(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> Iterator[bytes]:
        """Yield the words in each `[start, end)` index range, joined by single spaces."""
        offsets = self.spaced_bounds
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        buffer = np.full(offsets[-1], ord(" "), np.uint8)
        buffer[is_word_byte] = self.data[self.in_word]
        text = buffer.tobytes()
        spans = zip(
            memoryview(offsets[start_indices]), memoryview(offsets[end_indices] - 1)
        )
        return (text[start:end] for start, end in spans)
