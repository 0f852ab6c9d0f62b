"""Reassemble the original files from an archive of downloaded chunks."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.runtime import collect_bounded
from termloom.sinks.manifest import MAX_FILES
from termloom.sinks.text_files import StagedFiles, stage_files
from termloom.storage import Folder


def unpack_chunks(
    chunks_df: DataFrame, folder: Folder
) -> AbstractContextManager[StagedFiles]:
    """Stage the files of a chunk table under their `file_path`, for the caller to publish.

    All bytes are preserved, including invalid ones. Chunk boundaries are line boundaries, so a
    line feed is appended to each non-empty chunk that does not already end with one.
    """
    folder.create()
    chunk_size = F.length("content")
    ends_in_line_feed = F.substring("content", -1, 1) == F.lit(b"\n")
    line = F.substring("content", 1, chunk_size - ends_in_line_feed.cast("int")).cast(
        "string"
    )
    lines_df = chunks_df.where(chunk_size > 0).select(
        F.col("file_path").alias("path"), "chunk_id", line.alias("line")
    )
    max_sizes_df = chunks_df.groupBy("file_path").agg(F.max(chunk_size).alias("size"))
    empty_files = collect_bounded(
        max_sizes_df.where("size = 0"), MAX_FILES, "empty files"
    )
    return stage_files(
        lines_df, ["chunk_id"], folder, empty=[row.file_path for row in empty_files]
    )
