"""Exact substring deduplication using a log-structured index of suffix arrays.

Each batch of documents gets a sparse suffix array (see `suffix_sorting`), which is merge-scanned
against the arrays of all earlier batches. Arrays of similar size are then merged, so there are
O(log n) arrays and each suffix is rewritten O(log n) times (Bentley and Saxe, 1980). All arrays
share the same bucketing and sort order, so scans and merges are sort-merge joins without a
shuffle. Finally, matches are extended byte by byte, so the result is exact and unaffected by
hash collisions.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termloom.llm.arrays import split_into_slabs, append_columns
from termloom.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    eager_shuffle_cleanup,
    hash_join_on_doc_key,
    key,
    save,
    text_bytes,
    temp_workspace,
)
from termloom.llm.spans import cut_text, collect_spans_per_document
from termloom.llm.suffix_sorting import (
    SamplingConfig,
    extend_matches,
    build_suffix_array,
    rebatch_by_tile,
)
from termloom.operators.joins import LookupTable
from termloom.runtime import shuffle_partitions
from termloom.storage import Folder

MIN_LENGTH = 400

_EXTENT_COLUMNS = ["position", "n_behind", "n_ahead"]
_LOCATION_SCHEMA = f"{DOC_KEY_SCHEMA}, position long, n_behind long, n_ahead long"
_SAMPLE_SCHEMA = f"{_LOCATION_SCHEMA}, prefix binary, matched boolean, certain boolean"
_LEVEL_SCHEMA = (
    f"prefix binary, place struct<{_LOCATION_SCHEMA}>, leads boolean, matched boolean"
)
_CONTEXT_SCHEMA = f"{DOC_KEY_SCHEMA}, position long, behind binary, ahead binary"

# Two levels are merged unless the older one is at least this many times as large as the newer.
_LEVEL_RATIO = 1.5
# Each pass splits an oversized group into this many narrower bands.
_FAN_OUT = 8


def repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    batches: int = 4,
    tile_rows: int = 256,
) -> DataFrame:
    """Return the byte spans covered by substrings of `min_length` bytes that occur more than once.

    Occurrences may be in the same document and may overlap, but never cross document boundaries.
    Every occurrence is reported, including the first, and duplicate rows count as separate
    occurrences. Documents are added to a temporary `SuffixIndex` in `batches` batches; neither
    `batches` nor `tile_rows` affects the result. Pass the result to `spans.cut_text` or
    `spans.remove_byte_spans`.

    Null and empty texts produce no spans, and long texts are searched in full. Rows with a null id
    are treated like any other document. Other columns are ignored, and empty input returns no rows.
    """
    with temp_workspace(docs.sparkSession) as workspace:
        index = SuffixIndex(docs.sparkSession, workspace.uri, min_length)
        index.add(docs, batches)
        return index.repeated_spans(docs, tile_rows)


def remove_repeated_strings(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the `repeated_spans` from `text` and list them in `removed`. No rows are dropped."""
    return cut_text(docs, repeated_spans(docs, min_length))


class IndexLevel(NamedTuple):
    """A stored suffix array, described by its folder name in the index and its suffix count."""

    name: str
    size: int


class SuffixIndex:
    """An incremental index of suffix arrays and their matches, stored in the folder `path`.

    An existing index is reopened with its original `shards` value. Concurrent writers are not
    supported. New data is committed only when the manifest is updated, so a failed `add` is safe
    to retry. Folders that the manifest no longer references can be expired.
    """

    _MANIFEST = "manifest.json"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_length: int = MIN_LENGTH,
        shards: int | None = None,
    ):
        if min_length < 1:
            raise ValueError("min_length must be positive")
        self.spark = spark
        self.folder = Folder(spark, path)
        self.sampling = SamplingConfig(min_length)
        has_manifest = self.folder.exists(self._MANIFEST)
        manifest = (
            json.loads(self.folder.read_text(self._MANIFEST)) if has_manifest else {}
        )
        if manifest.get("min_length", min_length) != min_length:
            raise ValueError(
                f"the index is for matches of {manifest['min_length']} bytes"
            )
        self.shards = manifest.get("shards", shards or shuffle_partitions(spark))
        self.levels = [IndexLevel(*level) for level in manifest.get("levels", [])]
        self._matches = manifest.get("matches", [])

    def add(self, docs: DataFrame, batches: int = 1) -> None:
        """Add `docs` to the index, split into `batches` batches of roughly equal size."""
        sampling = self.sampling

        def sample_suffixes(arrow_batches):
            for slab in split_into_slabs(arrow_batches, 8 << 20):
                yield from build_suffix_array(slab, sampling)

        sampled = docs.select(*key(), text_bytes()).mapInArrow(
            sample_suffixes, _SAMPLE_SCHEMA
        )
        sampled = sampled.withColumn(
            "batch", F.pmod(F.xxhash64(*DOC_KEY), F.lit(batches))
        )
        with self.folder.staging() as staging_dir:
            sampled.write.parquet(
                staging_dir / "sampled", partitionBy="batch", compression="zstd"
            )
            sampled = self.spark.read.schema(sampled.schema).parquet(
                staging_dir / "sampled"
            )
            matches = [self._store_matches(sampled.where("matched"))]
            levels = list(self.levels)
            for batch in range(batches):
                new_level = self._build_level(sampled.where(F.col("batch") == batch))
                if new_level.size:
                    matches.append(self._merge_scan(new_level, levels))
                    while levels and levels[-1].size < _LEVEL_RATIO * new_level.size:
                        new_level = self._merge(levels.pop(), new_level)
                    levels.append(new_level)
        manifest = {
            "min_length": sampling.length,
            "shards": self.shards,
            "levels": levels,
            "matches": self._matches + matches,
        }
        self.folder.write_text(self._MANIFEST, json.dumps(manifest))
        self.levels, self._matches = levels, manifest["matches"]

    def repeated_spans(self, docs: DataFrame, tile_rows: int = 256) -> DataFrame:
        """Return the repeated spans in `docs`, all of which must already be indexed.

        The index does not store document text, so the bytes around each match are read from `docs`.
        """
        matches = self.spark.read.schema(
            f"{_LOCATION_SCHEMA}, certain boolean"
        ).parquet(*[self.folder / name for name in self._matches])
        periodic_spans = matches.where("certain").selectExpr(
            *DOC_KEY, "position AS start", "position + n_ahead AS end"
        )
        with temp_workspace(self.spark) as workspace:
            contexts = save(
                _extract_anchor_contexts(docs, matches.where("NOT certain"), workspace),
                workspace,
            )
            extended_spans = _find_repeated_spans(
                contexts, self.sampling, tile_rows, workspace
            )
            return collect_spans_per_document(
                reduce(DataFrame.union, extended_spans, periodic_spans)
            )

    def _build_level(self, sampled: DataFrame) -> IndexLevel:
        """Merge per-task sorted runs into a level, flagging each prefix's first row as `leads`."""
        prefix_window = Window.partitionBy("prefix").orderBy(*DOC_KEY, "position")
        is_first = F.lag("position").over(prefix_window).isNull()
        is_matched = ~is_first | F.lead("position").over(prefix_window).isNotNull()
        suffixes = sampled.where("prefix IS NOT NULL").repartition(
            self.shards, "prefix"
        )
        return self._store_level(
            suffixes.select(
                "prefix", F.struct(*DOC_KEY, *_EXTENT_COLUMNS), is_first, is_matched
            )
        )

    def _merge_scan(self, new_level: IndexLevel, levels: list[IndexLevel]) -> str:
        """Write both sides of every match within `new_level` or between it and any of `levels`."""
        with self._opened(new_level, *levels) as (new_df, *old_dfs):
            match_dfs = [new_df.where("matched").select("place")]
            for old_df in old_dfs:
                joined = _side_by_side(old_df, new_df, "inner")
                match_dfs.append(joined.select(F.explode(F.array("old", "new"))))
            locations = reduce(DataFrame.union, match_dfs)
            return self._store_matches(
                locations.select("place.*", F.lit(False).alias("certain"))
            )

    def _merge(self, older: IndexLevel, newer: IndexLevel) -> IndexLevel:
        """Merge two levels, keeping one suffix per prefix as their matches are already stored."""
        with self._opened(older, newer) as (old_df, new_df):
            joined = _side_by_side(old_df, new_df, "full")
            merged = self._store_level(
                joined.select(
                    "prefix", F.coalesce("old", "new"), F.lit(True), F.lit(False)
                )
            )
        # Levels missing from the manifest were created by this `add` call and have no readers.
        for level in {older, newer}.difference(self.levels):
            self.folder.child(level.name).discard()
        return merged

    def _store_level(self, suffixes: DataFrame) -> IndexLevel:
        name = f"level-{uuid.uuid4().hex}"
        with self._as_table(name) as table, eager_shuffle_cleanup(self.spark):
            suffixes.write.insertInto(table)
            return IndexLevel(name, self.spark.table(table).count())

    def _store_matches(self, matches: DataFrame) -> str:
        name = f"matches-{uuid.uuid4().hex}"
        matches.select(*DOC_KEY, *_EXTENT_COLUMNS, "certain").write.parquet(
            self.folder / name
        )
        return name

    @contextmanager
    def _opened(self, *levels: IndexLevel) -> Iterator[list[DataFrame]]:
        with ExitStack() as stack:
            tables = [
                stack.enter_context(self._as_table(level.name)) for level in levels
            ]
            yield [self.spark.table(table) for table in tables]

    @contextmanager
    def _as_table(self, name: str) -> Iterator[str]:
        """Register a level as an external table so Spark knows its bucketing and sort order."""
        table = f"suffix_array_{uuid.uuid4().hex}"
        self.folder.child(name).create()
        location = (self.folder / name).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table} ({_LEVEL_SCHEMA}) USING parquet OPTIONS (compression 'zstd') "
            f"CLUSTERED BY (prefix) SORTED BY (prefix) INTO {self.shards} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")


def _side_by_side(old: DataFrame, new: DataFrame, how: str) -> DataFrame:
    """Sort-merge join two suffix arrays on `prefix`, returning its `old` and `new` locations."""
    old = old.where("leads").selectExpr("prefix", "place AS old")
    new = new.where("leads").selectExpr("prefix", "place AS new")
    return old.join(new.hint("merge"), "prefix", how)


def _extract_anchor_contexts(
    docs: DataFrame, matches: DataFrame, workspace: Folder
) -> DataFrame:
    """Return the bytes before (`behind`) and starting at (`ahead`) each matched anchor."""

    def slice_contexts(batches):
        for slab in split_into_slabs(batches):
            contents, extent_lists = slab["content"].to_pylist(), slab["wanted"]
            doc_indices = extent_lists.value_parent_indices()
            positions, *sizes = extent_lists.flatten().flatten()
            locations = list(
                zip(*[array.to_pylist() for array in (doc_indices, positions, *sizes)])
            )
            yield append_columns(
                slab.select(DOC_KEY).take(doc_indices),
                position=positions,
                behind=pa.array(
                    [contents[row][pos - n : pos] for row, pos, n, _ in locations]
                ),
                ahead=pa.array(
                    [contents[row][pos : pos + n] for row, pos, _, n in locations]
                ),
            )

    extents_by_doc = matches.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set(F.struct(*_EXTENT_COLUMNS))).alias("wanted")
    )
    texts = hash_join_on_doc_key(
        docs.select(*key(), text_bytes()), save(extents_by_doc, workspace)
    )
    return texts.mapInArrow(slice_contexts, _CONTEXT_SCHEMA)


def _find_repeated_spans(
    contexts: DataFrame, sampling: SamplingConfig, tile_rows: int, workspace: Folder
) -> Iterator[DataFrame]:
    """Yield one DataFrame per pass of the (`DOC_KEY`, start, end) spans of repeated windows.

    Anchors that may share a window are grouped and compared within one tile. Groups with more than
    `tile_rows` rows are salted across several tiles. The distinct rows of each such tile go into
    the next pass, where groups must share more bytes, until they share an entire window.
    """
    if tile_rows < 2:
        raise ValueError("a tile must hold at least two rows")

    def compare_tiles(batches):
        return (extend_matches(batch, sampling) for batch in rebatch_by_tile(batches))

    for iteration in count():
        grouped = _group_anchors_by_band(contexts, sampling, iteration)
        tile_counts = grouped.groupBy("group").agg(
            F.ceil(F.count("*") / tile_rows).alias("tiles")
        )
        skewed_groups = LookupTable(save(tile_counts.where("tiles > 1"), workspace))
        salt = F.xxhash64(*DOC_KEY, "position", F.spark_partition_id())
        tiled = skewed_groups.join(
            grouped.withColumn("salt", salt), ["group"], "left"
        ).select(
            *DOC_KEY,
            "position",
            "behind",
            "ahead",
            F.col("tiles").isNotNull().alias("crowded"),
            F.xxhash64("group", F.pmod("salt", "tiles")).alias("tile"),
        )
        tiled = tiled.repartition("tile").sortWithinPartitions("tile")
        compared = save(
            tiled.mapInArrow(compare_tiles, f"{_CONTEXT_SCHEMA}, start long, end long"),
            workspace,
        )
        yield compared.where("start IS NOT NULL").select(*DOC_KEY, "start", "end")
        if not skewed_groups.n_rows:
            return
        contexts = compared.where("ahead IS NOT NULL")


def _group_anchors_by_band(
    contexts: DataFrame, sampling: SamplingConfig, iteration: int
) -> DataFrame:
    """Split each anchor's windows into offset bands and hash each band's shared bytes as `group`."""
    band_width = math.ceil(sampling.offsets / _FAN_OUT**iteration)
    min_offset = sampling.length - F.length("ahead")
    max_offset = F.length("behind")
    bands = F.sequence(
        min_offset - min_offset % band_width, max_offset, F.lit(band_width)
    )
    band_start = F.col("low")
    band_end = F.least(band_start + band_width, F.lit(sampling.offsets)) - 1

    def slice_behind(offset):
        return F.substring("behind", max_offset - offset + 1, offset)

    def slice_ahead(offset):
        return F.substring("ahead", F.lit(1), sampling.length - offset)

    return contexts.withColumn("low", F.explode(bands)).select(
        *DOC_KEY,
        "position",
        slice_behind(F.least(max_offset, band_end)).alias("behind"),
        slice_ahead(F.greatest(min_offset, band_start)).alias("ahead"),
        F.xxhash64(
            F.lit(iteration),
            band_start,
            slice_behind(band_start),
            slice_ahead(band_end),
        ).alias("group"),
    )
