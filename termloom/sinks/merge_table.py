"""A Parquet table with exactly-once batch upserts whose cost scales with the batch size."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from termloom.runtime import local_table
from termloom.storage import Folder


class _Segment(NamedTuple):
    """A data directory holding one batch (`tier` 0) or compacted segments from the tier below."""

    name: str
    tier: int


class _Commit(NamedTuple):
    """A snapshot of the full table state after a batch."""

    segments: list[_Segment] = []
    last_numbered: int = -1
    named: list[str] = []

    def has(self, batch_id: str | int) -> bool:
        return (
            batch_id in self.named
            if isinstance(batch_id, str)
            else batch_id <= self.last_numbered
        )


class MergeTable:
    """A merge-on-read Parquet table that supports batch upserts.

    `merge_fn` reduces rows with the table's schema to one row per key. Its result must not
    depend on how the rows are grouped, since each batch is merged independently, written as its
    own segment and merged with the other segments on read. Without `merge_fn` the table is
    append-only. Whenever a tier reaches `fan_in` segments they are compacted into one, so the
    segment count grows logarithmically. Compacted segments are partitioned by `part`, an integer
    derived from the key, which allows partition pruning on read.

    A batch becomes visible only once a commit file references its segment, so an interrupted run
    leaves the table unchanged. Superseded segments are retained for readers of older commits
    until the writer that created them compacts again. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        part: Column | None = None,
        fan_in: int = 10,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._commits = Folder(spark, f"{path}/commits")
        self._segments = Folder(spark, f"{path}/segments")
        self._empty = local_table(spark, [], schema)
        self._merge = merge_fn
        self._part = part
        self._fan_in = fan_in
        self._written: set[_Segment] = set()

    def n_batches(self) -> int:
        """Count the committed batches by searching commit numbers, to avoid listing every commit."""

        def is_commit_missing(version: int) -> bool:
            return not self._commits.exists(f"{version}.json")

        upper_bound = 1
        while not is_commit_missing(upper_bound - 1):
            upper_bound *= 2
        if upper_bound == 1 and not all(
            name.endswith(".json") for name in self._commits.names()
        ):
            raise ValueError(
                f"{self._commits.uri} has an older layout: load into a new folder"
            )
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_commit_missing
        )

    def has(self, batch_id: str | int) -> bool:
        """Return whether the batch has already been committed."""
        return self._last_commit()[1].has(batch_id)

    def upsert(self, df: DataFrame, batch_id: str | int) -> bool:
        """Upsert a batch idempotently; return False if it was already committed, otherwise True.

        `batch_id` is either a name or an integer greater than all previous integer IDs.
        """
        next_version, last_commit = self._last_commit()
        if last_commit.has(batch_id):
            return False
        df, segments, tier = (
            df.select(self._empty.columns),
            list(last_commit.segments),
            0,
        )
        while (
            len(
                tier_segments := [
                    segment for segment in segments if segment.tier == tier
                ]
            )
            >= self._fan_in - 1
        ):
            df, segments, tier = (
                df.union(self._scan(tier_segments)),
                segments[: -len(tier_segments)],
                tier + 1,
            )
        commit = last_commit._replace(segments=[*segments, self._write(df, tier)])
        if isinstance(batch_id, str):
            commit = commit._replace(named=[*last_commit.named, batch_id])
        else:
            commit = commit._replace(last_numbered=batch_id)
        self._commits.write_text(f"{next_version}.json", json.dumps(commit))
        for stale_segment in (
            self._written - {*last_commit.segments, *commit.segments} if tier else ()
        ):
            self._segments.child(stale_segment.name).discard()
            self._written.remove(stale_segment)
        return True

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
        parts: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table as of the latest commit.

        `key_filter` runs before the merge and must keep or drop all rows of a key together.
        `parts` lists the partitions that may contain those keys.
        """
        segments = self._last_commit()[1].segments
        df = self._scan(segments, parts)
        if key_filter:
            df = key_filter(df)
        if self._merge and len(segments) > 1:
            df = self._merge(df)
        return df.select(self._empty.columns)

    def _last_commit(self) -> tuple[int, _Commit]:
        if not (commit_count := self.n_batches()):
            return 0, _Commit()
        segments, *batch_state = json.loads(
            self._commits.read_text(f"{commit_count - 1}.json")
        )
        return commit_count, _Commit(
            [_Segment(*segment) for segment in segments], *batch_state
        )

    def _write(self, df: DataFrame, tier: int) -> _Segment:
        segment = _Segment(uuid.uuid4().hex, tier)
        df = (self._merge(df) if self._merge else df).to(self._empty.schema)
        writer = df.write
        if tier and self._part is not None:
            partitioned_df = df.withColumn("part", self._part).hint("rebalance", "part")
            writer = partitioned_df.write.partitionBy("part")
        writer.parquet(self._segments / segment.name)
        self._written.add(segment)
        return segment

    def _scan(
        self, segments: list[_Segment], parts: Collection[int] | None = None
    ) -> DataFrame:
        folders = []
        for name, tier in segments:
            if tier and parts is not None and self._part is not None:
                partition_dirs = {f"part={part}" for part in parts}.intersection(
                    self._segments.names(name)
                )
                folders += [f"{name}/{part}" for part in partition_dirs]
            else:
                folders.append(name)
        if not folders:
            return self._empty
        reader = self._empty.sparkSession.read.schema(self._empty.schema)
        uris = [self._segments / name for name in folders]
        return reader.parquet(*uris, recursiveFileLookup=True)
