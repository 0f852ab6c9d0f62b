"""Read text files in splits, tagging each line with its file path and position."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.operators.ordering import with_row_numbers
from termloom.runtime import local_table, materialize, new_scratch_path
from termloom.storage import Folder, is_hidden


def escape_glob(uri: str) -> str:
    """Escape glob characters in `uri`, since Spark's readers expand wildcards."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri)


def relative_path(file_uri: Column | str, folder: Folder) -> Column:
    """Convert a percent-encoded file URI, as Spark reports it, to a path relative to `folder`."""

    def strip_scheme_and_authority(uri: Column) -> Column:
        return F.regexp_replace(uri, "^[^/]*:(//[^/]*)?", "")

    decoded_uri = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))
    return F.substr(
        strip_scheme_and_authority(decoded_uri),
        F.length(strip_scheme_and_authority(F.lit(folder.uri))) + 2,
    )


def with_file_metadata(text_df: DataFrame, folder: Folder) -> DataFrame:
    """Project a text scan to `file_path`, `block` (the split's offset) and `line`."""
    return text_df.select(
        relative_path("_metadata.file_path", folder).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.make_valid_utf8("value").alias("line"),
    )


def read_lines(
    folder: Folder, paths: Iterable[str], line_sep: str | None = None
) -> DataFrame:
    """Read the given files of `folder` using `with_file_metadata`. No other file is opened.

    Spark skips names that start with `_` or `.`, so those files are read through aliases.
    """

    def scan_files(root: Folder, names: Sequence[str]) -> DataFrame:
        if not names:
            return local_table(
                root.spark, [], "file_path string, block bigint, line string"
            )
        reader = root.spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        uris = [escape_glob(root / name) for name in names]
        return with_file_metadata(
            reader.text(uris, lineSep=line_sep, recursiveFileLookup=True), root
        )

    paths = sorted(paths)
    lines_df = scan_files(folder, [path for path in paths if not is_hidden(path)])
    if aliases := {
        path: "v" + path.replace("/", "/v") for path in paths if is_hidden(path)
    }:
        alias_folder = Folder(folder.spark, new_scratch_path(folder.spark, "aliases"))
        for path, alias in aliases.items():
            folder.mirror(path, alias_folder, alias)
        original_path = F.regexp_replace("file_path", "(^|/)v", "$1")
        lines_df = lines_df.union(
            scan_files(alias_folder, [*aliases.values()]).withColumn(
                "file_path", original_path
            )
        )
    return lines_df


def with_line_positions(lines_df: DataFrame) -> DataFrame:
    """Add each line's 0-based `position` in its block to the output of `with_file_metadata`.

    Nothing is materialized. Two scans may be split differently, so positions are stable only for
    the lines at the start of a file.
    """

    @F.arrow_udf("bigint")
    def compute_positions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_block, last_position = None, 0
        for blocks in (batch.to_numpy() for batch in batches):
            indices = np.arange(len(blocks))
            block_starts = np.maximum.accumulate(
                np.where(blocks != np.roll(blocks, 1), indices, 0)
            )
            positions = indices - block_starts
            if blocks[0] == last_block:
                positions[block_starts == 0] += last_position + 1
            last_block = blocks[-1]
            last_position = positions[-1]
            yield pa.array(positions)

    block_hash = F.xxhash64("file_path", "block")
    return lines_df.withColumn(
        "position", compute_positions.asNondeterministic()(block_hash)
    )


def materialize_lines(lines_df: DataFrame) -> DataFrame:
    """Materialize `with_file_metadata` output as `file_path`, `block`, `position` and `line`.

    `position` increases within a block. It depends on how this scan was split, so the lines are
    materialized rather than rescanned; later steps then also see a consistent file snapshot.
    """
    return materialize(lines_df.withColumn("position", F.monotonically_increasing_id()))


def read_lf_lines(folder: Folder, suffix: str) -> DataFrame:
    """Read and materialize the files under `folder` that end in `suffix`, splitting on LF only."""
    paths = [path for path in folder.files(hidden=True) if path.endswith(suffix)]
    return materialize_lines(read_lines(folder, paths, "\n"))


def number_lines(
    lines_df: DataFrame, output_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based line numbers as `output_col`, partitioned by file and the `per` columns."""
    return with_row_numbers(lines_df, ["file_path", *per], ["position"], output_col)
