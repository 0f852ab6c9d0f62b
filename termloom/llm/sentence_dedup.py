"""Passage deduplication by hashing sliding spans of sentences and sliding windows of words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.arrays import Words, run_start_mask, split_into_slabs, append_columns
from termloom.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    key,
    save,
    text_bytes,
    temp_workspace,
)
from termloom.llm.spans import (
    cut_text,
    merge_overlapping_spans,
    collect_spans_per_document,
)
from termloom.llm.word_windows import window_start_indices, with_candidate_windows

# A word ends a sentence if it ends with a terminator, optionally followed by one closing mark.
_SENTENCE_TERMINATORS = list(b".!?")
_CLOSING_MARKS = list(b"\"')]")

# Hashes are partitioned and joined in this many sequential passes to reduce peak disk usage.
_PASSES = 3

_HASH_COLUMNS = ["hash_high", "hash_low"]
_LOCATION_COLUMNS = [*DOC_KEY, "start", "end"]
_LOCATION_SCHEMA = f"{DOC_KEY_SCHEMA}, start long, end long"
_SPAN_SCHEMA = f"{_LOCATION_SCHEMA}, hash_high long, hash_low long, beaten boolean"


@dataclass(frozen=True)
class SpanRule:
    """Length settings for the spans that start or end at each sentence.

    A span normally covers `sentences` sentences. It is extended until it reaches `min_bytes`,
    since a few short sentences can repeat by chance, and stops early once it reaches
    `ample_bytes`. A passage that starts and ends mid-sentence may contain no such span, so each
    window of `window_words` words also counts as a span.
    """

    sentences: int = 3
    min_bytes: int = 100
    ample_bytes: int = 200
    window_words: int = 50


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove from `text` every word that falls in a later occurrence of a repeated span.

    Sentences end at a line feed, or at a terminator followed by whitespace. Spans are compared by
    a 128-bit hash of their words. Occurrences are ordered by document id, then by offset; repeats
    within a text also count. Each word is removed with its trailing whitespace, and `removed`
    lists the deleted byte ranges. Every row is returned, and null texts stay null. Duplicate rows
    are treated as one document and all get the same result. Null ids sort last, long texts are
    not truncated, and empty input gives empty output. Other columns are preserved, except an
    existing `removed` column.
    """

    def hash_sentences(batches):
        for slab in split_into_slabs(batches, 4 << 20):
            words = Words(slab["content"])
            yield _hash_spans(slab, words, *_sentence_spans(words, rule))

    def hash_windows(batches):
        for slab in split_into_slabs(batches):
            words = Words(slab["content"])
            starts = window_start_indices(slab, words)
            yield _hash_spans(slab, words, starts, starts + rule.window_words)

    with temp_workspace(docs.sparkSession) as workspace:
        texts = docs.select(*key(), text_bytes())
        candidates = with_candidate_windows(texts, rule.window_words, workspace)
        windows = candidates.mapInArrow(hash_windows, _SPAN_SCHEMA)
        spans = save(
            texts.mapInArrow(hash_sentences, _SPAN_SCHEMA).union(windows), workspace
        )
        # Only each slab's first occurrence of a span is shuffled, so no hash becomes a hot key.
        local_firsts = spans.where("NOT beaten").drop("beaten")
        duplicates = spans.where("beaten").select(*_LOCATION_COLUMNS)
        for pass_index in range(_PASSES):
            pass_spans = local_firsts.where(
                F.pmod("hash_low", F.lit(_PASSES)) == pass_index
            )
            duplicates = duplicates.union(
                save(_find_duplicate_spans(pass_spans), workspace)
            )
        return cut_text(
            docs, collect_spans_per_document(_merge_overlapping_repeats(duplicates))
        )


def _merge_overlapping_repeats(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping duplicate spans, since a repeated passage yields about one per word."""
    sorted_spans = duplicates.repartition(*DOC_KEY).sortWithinPartitions("doc")
    return sorted_spans.mapInArrow(
        lambda batches: map(merge_overlapping_spans, batches), _LOCATION_SCHEMA
    )


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return the locations of all spans except the first occurrence of each hash."""
    spans = spans.repartition(*_HASH_COLUMNS)
    location = F.struct(*_LOCATION_COLUMNS)
    first_occurrences = spans.groupBy(*_HASH_COLUMNS).agg(
        F.min(location).alias("first"), F.count("*").alias("n")
    )
    repeated = spans.join(
        first_occurrences.where("n > 1").hint("shuffle_hash"), _HASH_COLUMNS
    )
    return (
        repeated.where(location != F.col("first"))
        .select(*_LOCATION_COLUMNS)
        .sortWithinPartitions(*_LOCATION_COLUMNS)
    )


def _sentence_spans(words: Words, rule: SpanRule) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end word indices of each span of whole sentences."""
    bounds = _sentence_bounds(words)
    starts, ends = (
        bounds[indices] for indices in _sliding_spans(words.spaced_bounds[bounds], rule)
    )
    in_same_doc = words.owners[starts] == words.owners[ends - 1]
    return starts[in_same_doc], ends[in_same_doc]


def _hash_spans(
    slab: pa.RecordBatch, words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Hash the given spans and deduplicate them within the slab.

    Spans with an earlier occurrence in the slab are flagged as `beaten`. These known duplicates
    need no hash, and are merged where they overlap.
    """
    doc_indices = words.owners[starts]
    digests = b"".join(map(xxhash.xxh3_128_digest, words.phrases(starts, ends)))
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    next_starts = np.append(words.starts, len(words.data))[ends]
    spans = append_columns(
        slab.select(DOC_KEY).take(doc_indices),
        start=words.starts[starts] - words.text_bounds[doc_indices],
        end=np.minimum(next_starts, words.text_bounds[doc_indices + 1])
        - words.text_bounds[doc_indices],
        hash_high=high,
        hash_low=low,
    )
    locations = np.stack(
        [spans[name].to_numpy() for name in ("start", "variant", "doc")]
    )
    order = np.lexsort([*locations, low, high])
    is_first = run_start_mask(high[order]) | run_start_mask(low[order])
    first_indices = np.empty(len(order), np.int64)
    first_indices[order] = order[is_first][np.cumsum(is_first) - 1]
    local_firsts = spans.filter(first_indices == np.arange(len(order)))
    duplicates = merge_overlapping_spans(
        spans.filter((locations != locations[:, first_indices]).any(axis=0))
    )
    zero_hashes = np.zeros(len(duplicates), np.int64)
    rows = pa.concat_batches(
        [
            local_firsts,
            append_columns(duplicates, hash_high=zero_hashes, hash_low=zero_hashes),
        ]
    )
    return append_columns(rows, beaten=np.arange(len(rows)) >= len(local_firsts))


def _sentence_bounds(words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_byte = words.data[words.ends - 1]
    prev_byte = words.data[np.maximum(words.ends - 2, words.starts)]
    is_start = np.zeros(len(last_byte) + 1, bool)
    is_start[1:] = np.isin(
        np.where(np.isin(last_byte, _CLOSING_MARKS), prev_byte, last_byte),
        _SENTENCE_TERMINATORS,
    )
    is_start[np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))] = (
        True
    )
    is_start[words.bounds] = True
    return np.flatnonzero(is_start)


def _sliding_spans(bounds: np.ndarray, rule: SpanRule) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the spans that start or end at each sentence.

    `bounds` holds the byte offsets of the sentences, each including one trailing space.
    """
    n = len(bounds) - 1

    def find_span_ends(offsets: np.ndarray) -> np.ndarray:
        min_ends, max_ends = (
            np.searchsorted(offsets, offsets[:-1] + size + 1)
            for size in (rule.min_bytes, rule.ample_bytes)
        )
        return np.minimum(np.maximum(np.arange(n) + rule.sentences, min_ends), max_ends)

    starts = np.concatenate(
        [np.arange(n), n - find_span_ends(bounds[-1] - bounds[::-1])]
    )
    ends = np.concatenate([find_span_ends(bounds), n - np.arange(n)])
    in_bounds = (starts >= 0) & (ends <= n)
    encoded_spans = np.sort(starts[in_bounds] * (n + 1) + ends[in_bounds])
    return np.divmod(encoded_spans[run_start_mask(encoded_spans)], n + 1)
