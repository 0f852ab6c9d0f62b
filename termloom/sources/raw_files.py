"""A permissive reader for delimited source files, each with its own delimiter and header.

Files are decoded as UTF-8, replacing invalid bytes with U+FFFD and stripping a leading byte order
mark (BOM). Lines end at CRLF, CR or LF, and empty ones are skipped. The first line is the header.
The delimiter is a tab if the header contains one, otherwise a comma. Quotes are treated literally.

Spark's CSV reader requires one delimiter and column order for all files in a scan. Here headers
are joined to the lines as data, so a single query plan can read any number of layouts.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.operators.joins import LookupTable
from termloom.operators.ordering import top_k_per_group
from termloom.runtime import local_table, materialize, ensure_min_partitions
from termloom.sources.text_lines import (
    with_line_positions,
    number_lines,
    materialize_lines,
    read_lines,
)
from termloom.storage import Folder

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A block spans 2**12 consecutive chunk ids. The ids are unique, which bounds the block size.
_BLOCK_BITS = 12

# Bytes to read from the start of a file on each successive attempt to find its header.
_HEADER_READ_SIZES = (1 << 12, 1 << 20)
_READER_THREADS = 16

# Success markers and checksum files that Hadoop writes alongside the data files.
_MARKER_FILE_PATTERN = re.compile(r"(\A|/)(_SUCCESS|\.[^/]*\.crc)\Z")


def _non_empty_lines(text: Column) -> Column:
    return F.array_remove(F.split(F.replace(text, F.lit("\r"), F.lit("\n")), "\n"), "")


def _line_position_columns(chunk_id: Column, line_index: Column) -> list[Column]:
    """Return the `block` and `position` columns for the line at `line_index` in a chunk."""
    chunk_offset = chunk_id.bitwiseAND(2**_BLOCK_BITS - 1)
    return [
        F.shiftright(chunk_id, _BLOCK_BITS).alias("block"),
        (F.shiftleft(chunk_offset, 32) + line_index).alias("position"),
    ]


def _decode_chunk() -> Column:
    return F.make_valid_utf8(F.col("content").cast("string"))


def _header_candidates(chunks_df: DataFrame) -> DataFrame:
    """Return the first line, or null, of each chunk that could contain its file's header.

    The header is in the first chunk that has a line, or in the second if the first contains only
    the BOM. U+FEFF is treated as a BOM only at the very start of the file.
    """
    text, chunk_id = F.col("text"), F.col("chunk_id")
    head_text = F.regexp_extract(
        _decode_chunk(), rf"\A{_BYTE_ORDER_MARK}?[\r\n]*[^\r\n]*", 0
    )
    chunk_heads_df = chunks_df.select(
        "file_path", chunk_id, head_text.alias("text")
    ).withColumns({"has_bytes": text != "", "has_line": text.rlike(r"[^\r\n]")})
    candidates_df = top_k_per_group(
        chunk_heads_df, ["file_path", "has_bytes", "has_line"], [chunk_id], 2, "nth"
    )
    first_chunk_id = F.min(F.when(F.col("has_bytes"), chunk_id)).over(
        Window.partitionBy("file_path")
    )
    has_bom = (chunk_id == F.col("start")) & text.startswith(_BYTE_ORDER_MARK)
    lines = _non_empty_lines(F.when(has_bom, F.substr(text, F.lit(2))).otherwise(text))
    line_index = F.size(_non_empty_lines(text)) - F.size(lines)
    return candidates_df.withColumn("start", first_chunk_id).select(
        "file_path",
        *_line_position_columns(chunk_id, line_index),
        F.get(lines, 0).alias("line"),
    )


def _read_first_line(folder: Folder, path: str) -> str:
    """Return a file's first non-empty line, or "" if it has none, reading only the file's start."""
    for size in _HEADER_READ_SIZES:
        head_bytes = folder.read_start(path, size)
        text = (
            head_bytes.decode(errors="replace")
            .removeprefix(_BYTE_ORDER_MARK)
            .lstrip("\r\n")
        )
        line, *rest = re.split(r"[\r\n]", text, maxsplit=1)
        if rest or len(head_bytes) < size:
            return line
    raise OSError(f"{path} has no header in its first {size} bytes")


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Parse each file's first non-empty line into the schema of `RawFiles.headers`."""
    positioned_line = F.struct(F.struct("block", "position").alias("header_at"), "line")
    first_lines_df = lines_df.groupBy("file_path").agg(
        F.min(F.when(lines_df.line != "", positioned_line)).alias("first")
    )
    header = F.col("first.line")
    delimiter = F.when(header.contains("\t"), "\t").otherwise(",")
    column_names = F.coalesce(F.split(header, delimiter), F.array()).alias("names")
    return first_lines_df.select(
        "file_path", delimiter.alias("delimiter"), column_names, "first.header_at"
    )


@dataclass(frozen=True)
class RawFiles:
    """A batch of raw delimited files.

    `lines` has `file_path`, `block`, `position` and `line`. `headers` has one row per file, even
    an empty one: `file_path`, `delimiter`, `names` and `header_at` (its block and position). It is
    materialized on first use; `header_plan` is the lazy form, for callers that materialize their
    own version.
    """

    lines: DataFrame
    header_plan: DataFrame

    @cached_property
    def headers(self) -> DataFrame:
        return materialize(self.header_plan)

    @classmethod
    def from_chunks(cls, chunks_df: DataFrame) -> RawFiles:
        """Read files archived as rows of `chunk_id`, `file_path` and `content` (whole lines)."""
        exploded_lines = F.posexplode(_non_empty_lines(_decode_chunk())).alias(
            "index", "line"
        )
        lines_df = ensure_min_partitions(chunks_df).select(
            "file_path", "chunk_id", exploded_lines
        )
        lines_df = lines_df.select(
            "file_path",
            *_line_position_columns(F.col("chunk_id"), F.col("index")),
            "line",
        )
        return cls(lines_df, _parse_headers(_header_candidates(chunks_df)))

    @classmethod
    def from_folder(
        cls,
        folder: Folder,
        paths: Iterable[str] | None = None,
        unopened: Iterable[str] = (),
    ) -> RawFiles:
        """Read `paths`, or all files under `folder`. Lines are materialized to allow numbering.

        Files in `unopened` are not read, and are listed as if they were empty.
        """
        if paths is None:
            paths = (
                path
                for path in folder.files(hidden=True)
                if not _MARKER_FILE_PATTERN.search(path)
            )
        paths = list(paths)
        lines_df = materialize_lines(read_lines(folder, paths))
        paths_df = local_table(
            folder.spark, zip([*paths, *unopened]), "file_path string"
        )
        lines_and_paths_df = lines_df.unionByName(paths_df, allowMissingColumns=True)
        return cls(
            lines_df.where(lines_df.line != ""), _parse_headers(lines_and_paths_df)
        )

    @classmethod
    def for_one_pass(cls, folder: Folder, paths: Collection[str]) -> RawFiles:
        """Read the given files for a job that scans them once and needs no line numbers."""
        with ThreadPoolExecutor(_READER_THREADS) as pool:
            first_lines = list(
                pool.map(
                    lambda path: (path, 0, 0, _read_first_line(folder, path)), paths
                )
            )
        schema = "file_path string, block bigint, position bigint, line string"
        lines_df = with_line_positions(read_lines(folder, paths).where("line != ''"))
        return cls(
            lines_df, _parse_headers(local_table(folder.spark, first_lines, schema))
        )

    def data_lines(self, headers_df: DataFrame | None = None) -> DataFrame:
        """Return the lines after each header, with their `fields` and the header's columns.

        `headers_df`, a materialized DataFrame derived from `self.headers`, filters the files.
        """
        lookup = LookupTable(self.headers if headers_df is None else headers_df)
        return (
            lookup.join(self.lines, ["file_path"])
            .where(F.struct("block", "position") > F.col("header_at"))
            .withColumn("fields", F.split("line", F.col("delimiter")))
        )

    def cells(self) -> DataFrame:
        """Return `file_path`, `row_no` (header is 0) and `cells`, cut or padded to header width."""
        column_count = F.size("names")
        padded_fields = F.concat(
            "fields", F.array_repeat(F.lit(""), column_count - F.size("fields"))
        )
        data_rows_df = self.data_lines().withColumn(
            "cells", F.slice(padded_fields, 1, column_count)
        )
        header_rows_df = self.headers.where(column_count > 0).select(
            "file_path", F.lit(0), "names"
        )
        return (
            number_lines(data_rows_df, "row_no")
            .select("file_path", "row_no", "cells")
            .union(header_rows_df)
        )
