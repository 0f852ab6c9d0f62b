"""Merge byte spans and remove them from documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.arrays import run_start_mask, append_columns
from termloom.llm.documents import (
    DOC_KEY,
    hash_join_on_doc_key,
    save,
    unwrap_rows,
    wrap_rows,
)

_SPANS_TYPE = "array<struct<start:long,end:long>>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

Span = tuple[int, int]


def merge_overlapping_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans in a batch of (`DOC_KEY`, start, end) rows."""
    columns = [spans[name].to_numpy() for name in (*DOC_KEY, "start", "end")]
    order = np.lexsort(columns[2::-1])
    doc_ids, variants, starts, ends = (column[order] for column in columns)
    # Shift each document past the previous ones, so a single running maximum works for all of them.
    shifts = np.cumsum(run_start_mask(doc_ids) | run_start_mask(variants)) * (
        ends.max(initial=0) + 1
    )
    is_new_span = np.ones(len(order), bool)
    is_new_span[1:] = (starts + shifts)[1:] > np.maximum.accumulate(ends + shifts)[:-1]
    first_rows = np.flatnonzero(is_new_span)
    keys = spans.select(DOC_KEY).take(order[first_rows])
    return append_columns(
        keys, start=starts[first_rows], end=np.maximum.reduceat(ends, first_rows)
    )


def collect_spans_per_document(spans: DataFrame) -> DataFrame:
    """Aggregate (`DOC_KEY`, start, end) rows into a sorted `spans` array per document and save."""
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    return save(spans.groupBy(*DOC_KEY).agg(sorted_spans.alias("spans")))


def remove_byte_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add `kept`, the UTF-8 bytes outside `spans`, and `removed`, the merged byte ranges."""
    rows = _remove_spans(docs, spans, whole_characters=False)
    kept = F.coalesce("cut.kept", F.col("row.text").cast("binary"), F.lit(b""))
    return unwrap_rows(rows, {"kept": kept, "removed": F.col("removed")})


def cut_text(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove `spans` from `text` and add `removed`, the merged byte ranges that were deleted.

    A character is removed only if all of its bytes are covered. Null text stays null.
    """
    rows = _remove_spans(docs, spans, whole_characters=True)
    text = F.coalesce(F.col("cut.kept").cast("string"), "row.text")
    return unwrap_rows(rows, {"text": text, "removed": F.col("removed")})


def _remove_spans(
    docs: DataFrame, spans: DataFrame, whole_characters: bool
) -> DataFrame:
    @F.arrow_udf(f"kept binary, removed {_SPANS_TYPE}")
    def remove_udf(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        kept, removed = [], []
        for content, doc_spans in zip(contents.to_pylist(), span_lists):
            ranges = _merged(
                (span["start"], span["end"]) for span in doc_spans.as_py() or ()
            )
            ranges = (
                list(_align_to_char_boundaries(content, ranges))
                if whole_characters
                else ranges
            )
            kept.append(_delete_byte_ranges(content, ranges) if ranges else None)
            removed.append(ranges)
        columns = [pa.array(kept, pa.binary()), pa.array(removed, _ARROW_SPANS_TYPE)]
        return pa.StructArray.from_arrays(columns, ["kept", "removed"])

    affected_bytes = F.when(
        F.col("spans").isNotNull(), F.col("row.text").cast("binary")
    )
    rows = hash_join_on_doc_key(wrap_rows(docs), spans, "left").withColumn(
        "cut", remove_udf(affected_bytes, "spans")
    )
    return rows.withColumn("removed", F.col("cut.removed"))


def _merged(sorted_spans: Iterable[Span]) -> list[Span]:
    ranges = []
    for start, end in sorted_spans:
        if ranges and start <= ranges[-1][1]:
            ranges[-1] = (ranges[-1][0], max(end, ranges[-1][1]))
        else:
            ranges.append((start, end))
    return ranges


def _align_to_char_boundaries(content: bytes, ranges: Iterable[Span]) -> Iterator[Span]:
    def is_continuation_byte(position: int) -> bool:
        return position < len(content) and content[position] & 0xC0 == 0x80

    for start, end in ranges:
        while start < end and is_continuation_byte(start):
            start += 1
        while start < end and is_continuation_byte(end):
            end -= 1
        if start < end:
            yield start, end


def _delete_byte_ranges(content: bytes, ranges: list[Span]) -> bytes:
    starts, ends = zip(*ranges)
    return b"".join(
        content[start:end] for start, end in zip((0, *ends), (*starts, None))
    )
