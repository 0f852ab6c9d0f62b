"""Prefilter word windows to duplicate candidates, with no false negatives.

A window's *anchor* is its half-length n-gram with the minimum hash, taking the leftmost on ties
(Schleimer et al., "Winnowing", 2003). Identical windows have the same anchor at the same offset,
so a window whose anchor is selected at only one position is unique. Adjacent windows usually
share an anchor, so there are far fewer anchors than words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.arrays import (
    HASH_MULTIPLIER,
    Words,
    concat_ranges,
    run_start_mask,
    split_into_slabs,
    append_columns,
)
from termloom.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    hash_join_on_doc_key,
    save,
    temp_workspace,
)
from termloom.storage import Folder

_ANCHOR_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, first long, n long, anchor long, leads boolean, alone boolean"
)


def with_candidate_windows(
    texts: DataFrame, window_size: int, work_dir: Folder
) -> DataFrame:
    """Return the `texts` (`DOC_KEY`, content) that may contain a duplicate window.

    Adds a `windows` column listing the candidate windows of `window_size` words.
    """

    def find_anchors(batches):
        return (
            _compute_anchors(batch, window_size) for batch in split_into_slabs(batches)
        )

    with temp_workspace(texts.sparkSession) as temp_dir:
        anchors = save(texts.mapInArrow(find_anchors, _ANCHOR_SCHEMA), temp_dir)
        # Each batch contributes an anchor at most once, so there are no hot keys.
        shared = anchors.where("leads").groupBy("anchor").count().where("count > 1")
        cross_batch = anchors.where("alone").join(
            shared.hint("shuffle_hash"), "anchor", "left_semi"
        )
        candidates = anchors.where("NOT alone").unionByName(cross_batch)
        windows = F.collect_set(F.struct("first", "n")).alias("windows")
        return hash_join_on_doc_key(
            texts, save(candidates.groupBy(*DOC_KEY).agg(windows), work_dir)
        )


def window_start_indices(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    """Return the start index in `words` of each candidate in the batch's `windows` column."""
    doc_indices = pc.list_parent_indices(batch["windows"]).to_numpy()
    starts, lengths = (
        field.to_numpy() for field in batch["windows"].flatten().flatten()
    )
    return concat_ranges(words.bounds[doc_indices] + starts, lengths)


def _compute_anchors(batch: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Return each `anchor` in a batch with the `n` windows that select it, starting at word `first`.

    `leads` flags one occurrence of each distinct anchor in the batch. `alone` flags anchors that
    occur only once in the batch.
    """
    words = Words(batch["content"])
    codes, vocabulary = words.encoded()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64
    )
    hashes = np.append(hashes[codes], np.zeros(window_size, np.uint64))
    ngram_size = (window_size + 1) // 2
    ngram_hashes = np.zeros(len(hashes) - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= HASH_MULTIPLIER
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]

    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - window_size + 1, 0)
    )
    anchor_positions = _sliding_argmin(ngram_hashes, window_size - ngram_size + 1)[
        window_starts
    ]
    run_starts = np.flatnonzero(run_start_mask(anchor_positions))
    anchors = ngram_hashes[anchor_positions[run_starts]].view(np.int64)
    doc_indices = words.owners[window_starts[run_starts]]
    unique = np.unique_all(anchors)
    return append_columns(
        batch.select(DOC_KEY).take(doc_indices),
        first=window_starts[run_starts] - words.bounds[doc_indices],
        n=np.diff(run_starts, append=len(window_starts)),
        anchor=anchors,
        leads=unique.indices[unique.inverse_indices] == np.arange(len(anchors)),
        alone=unique.counts[unique.inverse_indices] == 1,
    )


def _sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `window_size` values."""
    indices, span = np.arange(len(values)), 1
    while span < window_size:
        step = min(span, window_size - span)
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        span = span + step
    return indices
