"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termloom.llm.arrays import (
    Words,
    lengths_to_offsets,
    concat_ranges,
    split_into_slabs,
    unflatten,
)
from termloom.llm.documents import text_bytes
from termloom.llm.vocabulary_files import ID_TYPE, broadcast_file

_WORD_CACHE_SIZE = 2_000_000
# Per-word encoding is enabled only if it gives the same ids for this text as whole-text encoding.
_PROBE_TEXT = " It's the\tquick  (brown) foxes,\r\nisn't it?! 1,024.5 naïve élan... 漢字。 zzyzxq -- end\n"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Return `doc_id`, `piece`, `start`, `length` and `ids` for each piece of each document.

    Each text is encoded without special tokens and followed by `end_id`, so an empty document
    yields a single one-token piece. Only documents longer than `capacity` are split, into full
    pieces and a remainder. `start` is the piece's token offset in the document, and `ids` holds
    its token ids as little-endian unsigned 32-bit integers.

    Null text is treated as empty, null ids stay null, and duplicate rows yield duplicate pieces.
    Other columns are ignored; empty input returns no rows.
    """
    tokenizer_broadcast = broadcast_file(docs.sparkSession, tokenizer_path)

    def tokenize_partition(batches):
        # Workers reuse broadcasts across tasks, so storing the encoder here keeps its word cache.
        if not hasattr(tokenizer_broadcast, "encoder"):
            tokenizer_broadcast.encoder = CachingEncoder(
                Tokenizer.from_buffer(tokenizer_broadcast.value)
            )
        for batch in split_into_slabs(batches, 4 << 20):
            ids, offsets = tokenizer_broadcast.encoder.encode(batch["content"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
            piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": unflatten(
                        ids.view(np.uint8),
                        lengths_to_offsets(lengths) * ID_TYPE.itemsize,
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes())
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class CachingEncoder:
    """Text encoder that caches token ids per word if the tokenizer encodes words independently."""

    def __init__(self, tokenizer: Tokenizer, cached_words: int = _WORD_CACHE_SIZE):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._cached_words = cached_words
        added_tokens = " ".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._marks = "".join(set(string.punctuation) - set(added_tokens)).encode()
        self._forget()
        probe = f"{_PROBE_TEXT} {added_tokens}"
        per_word_ids, _ = self._encode_words(pa.array([probe.encode()]))
        self.by_words = per_word_ids.tolist() == self._ids(probe)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the UTF-8 `texts` and the offsets of each text."""
        if self.by_words:
            return self._encode_words(texts)
        ids = [
            np.array(self._ids(t.as_py().decode(errors="replace")), ID_TYPE)
            for t in texts
        ]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, word: bytes) -> list[int]:
        if word.isalpha() and word.islower():
            return [token.id for token in self._tokenizer.model.tokenize(word.decode())]
        return self._ids(word.decode(errors="replace"))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts, detached=self._marks)
        codes, distinct_words = words.encoded()
        cache_indices = self._entries(distinct_words)
        starts = self._bounds[cache_indices][codes]
        lengths = np.diff(self._bounds)[cache_indices][codes]
        return (
            self._known_ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._known_ids, self._bounds = np.empty(0, ID_TYPE), np.zeros(1, np.int64)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, adding any that are missing."""
        if max(len(self._known), self._known.nbytes // 32) > self._cached_words:
            self._forget()
        match_indices = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        ids = [self._word_ids(word) for word in words.take(misses).to_pylist()]
        end_offsets = (
            self._bounds[-1]
            + lengths_to_offsets([len(word_ids) for word_ids in ids])[1:]
        )
        self._known = pa.concat_arrays([self._known, words.take(misses)])
        self._known_ids = np.append(
            self._known_ids, np.fromiter(chain.from_iterable(ids), ID_TYPE)
        )
        self._bounds = np.append(self._bounds, end_offsets)
        return cache_indices
