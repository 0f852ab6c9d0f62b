"""Write sorted text files with exact names, parallelizing large files across tasks.

Lines are range-partitioned and written as ordered part files in a hidden staging folder. The
parts of each file are then merged: tasks copy them to their offsets on a mounted file system, and
HDFS concatenates their blocks. On a store that supports neither, the sorted parts are streamed
into the file sequentially, so very large mapping sets publish faster there when sharded.
"""

from __future__ import annotations

import os
import shutil
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.runtime import local_table
from termloom.storage import Folder, is_safe_relative_path

_CONCURRENT_FILE_CONCATS = 16
# The partition value that Spark writes for an empty path.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class StagedFiles:
    """Complete files not yet visible in `folder`. `uris` maps each final path to its staged URI."""

    folder: Folder
    uris: dict[str, str]

    def publish(self, paths: Iterable[str]) -> None:
        """Rename files into place one at a time, so readers never see a partial file.

        On failure, newly created files are rolled back; overwritten files are not restored.
        """
        created_paths = []
        try:
            for path in paths:
                is_new = not self.folder.exists(path)
                self.folder.move_in(self.uris[path], path)
                created_paths += [path] * is_new
        except Exception:
            for path in created_paths:
                staged_name = self.uris[path].removeprefix(self.folder / "")
                self.folder.move_in(self.folder / path, staged_name)
            raise


@contextmanager
def stage_files(
    rows: DataFrame,
    order: Sequence[str],
    folder: Folder,
    line: Column | str = "line",
    empty: Sequence[str] = (),
) -> Iterator[StagedFiles]:
    """Stage each row's `line`, LF-terminated, in the file `path`, sorted by the `order` columns.

    `line` is evaluated after the sort. `empty` lists additional zero-byte files to create.
    """
    # Ties may come in any order, so salt with the input partition id to let a range split them.
    rows = rows.withColumn("origin", F.spark_partition_id())
    with folder.staging() as staging:
        (
            rows.repartitionByRange("path", *order, "origin")
            .sortWithinPartitions("path", *order)
            .select("path", line)
            .write.partitionBy("path")
            .options(maxRecordsPerFile=0, compression="none")
            .text(staging.uri, lineSep="\n")
        )
        uris = {
            unquote(partition.removeprefix("path=")): staging / name
            for partition, name in _assemble(staging).items()
        }
        for index, path in enumerate(empty):
            staging.write_text(f"empty-{index}", "")
            uris[path] = staging / f"empty-{index}"
        if unsafe_paths := [
            path
            for path in uris
            if not is_safe_relative_path(path) or path == _NULL_PARTITION_VALUE
        ]:
            raise ValueError(f"files must stay inside their folder: {unsafe_paths}")
        yield StagedFiles(folder, dict(sorted(uris.items())))


def _parse_task_number(part: str) -> int:
    return int(part.rpartition("/")[2].split("-")[1])


def _assemble(staging: Folder) -> dict[str, str]:
    """Merge the part files in each partition folder, and return the merged paths by partition."""
    part_sizes = {part: state.size for part, state in staging.files().items()}
    parts_by_partition = defaultdict(list)
    for part in sorted(part_sizes, key=_parse_task_number):
        parts_by_partition[part.rpartition("/")[0]].append(part)

    merged_paths, copies, parts_to_concat = {}, [], {}
    for partition, parts in parts_by_partition.items():
        merged_paths[partition] = merged_path = (
            parts[0] if len(parts) == 1 else f"{partition}/whole"
        )
        if len(parts) > 1 and staging.is_mounted:
            offsets = accumulate((part_sizes[part] for part in parts), initial=0)
            copies += [
                (part, merged_path, offset) for part, offset in zip(parts, offsets)
            ]
        elif len(parts) > 1:
            parts_to_concat[merged_path] = parts
    with ThreadPoolExecutor(_CONCURRENT_FILE_CONCATS) as pool:
        list(pool.map(staging.concat, parts_to_concat.values(), parts_to_concat))
    if copies:
        _copy_to_offsets(staging, copies)
    return merged_paths


def _copy_to_offsets(staging: Folder, copies: list[tuple[str, str, int]]) -> None:
    """Copy each part to its offset in the merged file on the executors. Retries are idempotent."""
    root = staging.uri.removeprefix("file:")

    def copy_parts(batches):
        for batch in batches:
            for row in batch.to_pylist():
                descriptor = os.open(
                    f"{root}/{row['whole']}", os.O_WRONLY | os.O_CREAT, 0o644
                )
                with open(descriptor, "wb") as merged_file, open(
                    f"{root}/{row['part']}", "rb"
                ) as part_file:
                    merged_file.seek(row["offset"])
                    shutil.copyfileobj(part_file, merged_file)
            yield batch

    copies_df = local_table(
        staging.spark, copies, "part string, whole string, offset bigint"
    )
    copies_df.mapInArrow(copy_parts, copies_df.schema).write.format("noop").mode(
        "append"
    ).save()
