"""Near-duplicate detection by tiled comparison of SimHash fingerprints.

A tile holds distinct fingerprints with the same population count (popcount). Fingerprints within a
given Hamming distance differ in popcount by at most that distance, so only tiles that close are
compared, exactly, using XOR and bit count. To avoid quadratic work on a large corpus, fingerprints
are assigned to overlapping LSH buckets (the `lane` column) such that every close pair shares a
bucket, and each bucket is tiled independently. The tiles of a normal bucket form one block that is
processed by a single task. In an oversized bucket, each tile is its own block, and the pairwise
comparisons are distributed across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.llm.arrays import Words, concat_ranges, split_into_slabs, append_columns
from termloom.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    key,
    save,
    text_bytes,
    unwrap_rows,
    temp_workspace,
    wrap_rows,
)
from termloom.operators.graph import connected_components
from termloom.operators.joins import LookupTable, skew_join
from termloom.runtime import shuffle_partitions
from termloom.storage import Folder

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

_BITS = 64
_SEED = 42
_COMPARISON_BATCH_SIZE = 1 << 16


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `DOC_KEY`, `doc_id` and a signed 64-bit SimHash `fingerprint` for each document.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Shingles
    are runs of `shingle_words` words, with A-Z lowercased and repeats included. A shorter text is
    a single shingle, and a text without words has fingerprint zero.
    """

    def fingerprint_batches(batches):
        for slab in split_into_slabs(batches):
            simhashes = _compute_simhashes(
                Words(slab["content"], lower_ascii=True), shingle_words
            )
            yield append_columns(slab.drop_columns("content"), fingerprint=simhashes)

    texts = docs.select(
        *key(), F.col("doc_id").cast("long").alias("doc_id"), text_bytes()
    )
    return texts.mapInArrow(
        fingerprint_batches, f"{DOC_KEY_SCHEMA}, doc_id long, fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
    block_size: int = 1 << 14,
    bucket_size: int = 1 << 13,
) -> DataFrame:
    """Return the output of `compute_fingerprints` with `component_id` and `kept` added.

    Fingerprints within Hamming distance `radius` are connected. `component_id` is the smallest id
    in the connected component, and is null only if all its ids are null. `kept` marks the document
    with that id, including its duplicate rows. `block_size` and `bucket_size` do not affect the
    result.

    Null and empty texts have fingerprint zero, which is matched like any other, and long texts
    are not truncated. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 <= radius < _BITS:
        raise ValueError(f"the radius must be from 0 to {_BITS - 1}")
    fingerprints = save(compute_fingerprints(docs, shingle_words))
    with temp_workspace(docs.sparkSession) as workspace:
        first_doc = F.min(F.struct(*DOC_KEY, "doc_id")).alias("first")
        distinct = save(
            fingerprints.groupBy("fingerprint").agg(first_doc, F.count("*").alias("n")),
            workspace,
        )
        blocks = _build_blocks(
            distinct.select("fingerprint"), radius, block_size, bucket_size, workspace
        )
        edges = save(_build_edges(blocks, radius, workspace), workspace)
        components = connected_components(edges).toDF("fingerprint", "component")
        members = save(
            distinct.join(components, "fingerprint", "left")
            .where("n > 1 OR component IS NOT NULL")
            .selectExpr(
                "fingerprint", "first", "coalesce(component, fingerprint) AS component"
            ),
            workspace,
        )
        canonical_docs = save(
            members.groupBy("component").agg(F.min("first").alias("leader")), workspace
        )
        canonical_lookup = save(
            LookupTable(canonical_docs)
            .join(members, ["component"])
            .select("fingerprint", "leader")
        )
    canonical_doc = F.coalesce("leader", F.struct(*DOC_KEY, "doc_id"))
    return (
        LookupTable(canonical_lookup)
        .join(fingerprints, ["fingerprint"], "left")
        .select(
            *fingerprints.columns,
            canonical_doc["doc_id"].alias("component_id"),
            (canonical_doc.dropFields("doc_id") == F.struct(*DOC_KEY)).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: the one with the smallest id."""
    canonical_docs = find_near_duplicates(docs, shingle_words, radius).where("kept")
    canonical_docs = save(canonical_docs.select(*DOC_KEY).distinct())
    return unwrap_rows(
        wrap_rows(docs).dropDuplicates(DOC_KEY).join(canonical_docs, DOC_KEY)
    )


def _compute_simhashes(words: Words, shingle_words: int) -> np.ndarray:
    n_texts = len(words.counts)
    n_shingles = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    doc_indices = np.repeat(np.arange(n_texts), n_shingles)
    shingles = words.phrases(
        starts, np.minimum(starts + shingle_words, words.bounds[doc_indices + 1])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )
    # Build a per-text histogram of each hash byte, then convert the histograms to per-bit counts.
    byte_to_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    bit_counts = [
        np.bincount(doc_indices * 256 + byte, minlength=n_texts * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None]).view("<i8")


def _lsh_bucket_keys(n_fingerprints: int, radius: int, bucket_size: int) -> Column:
    """Return a fingerprint's LSH bucket keys. Two fingerprints within `radius` share at least one.

    When split into `radius + k` bands, two such fingerprints match in at least k of them. Each
    combination of k bands buckets all fingerprints once, so bucketing only pays off when there
    are more buckets than combinations.
    """
    n_buckets = math.ceil(n_fingerprints / bucket_size)
    n_matching = 1
    while (
        2 ** (_BITS * n_matching / (radius + n_matching)) < n_buckets
        and radius + n_matching < _BITS
    ):
        n_matching += 1
    n_bands = radius + n_matching
    if n_buckets <= math.comb(n_bands, n_matching):
        return F.array(F.lit(0).cast("long"))
    band_bounds = [_BITS * band // n_bands for band in range(n_bands + 1)]
    masks = [(1 << end) - (1 << start) for start, end in pairwise(band_bounds)]
    bucket_keys = []
    for index, selected_masks in enumerate(combinations(masks, n_matching)):
        mask = F.lit(int(np.uint64(sum(selected_masks)).astype(np.int64)))
        bucket = F.pmod(
            F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), F.lit(n_buckets)
        )
        bucket_keys.append(bucket + index * n_buckets)
    return F.array(*bucket_keys)


def _build_blocks(
    fingerprints: DataFrame,
    radius: int,
    block_size: int,
    bucket_size: int,
    workspace: Folder,
) -> DataFrame:
    """Group fingerprints into one `prints` array per `block`, of up to roughly `block_size` each.

    A block is a whole LSH bucket (`lane`) or, for an oversized bucket, one of its tiles with
    popcount `ones`.
    """
    bucket = F.explode(
        _lsh_bucket_keys(fingerprints.count(), radius, bucket_size)
    ).alias("lane")
    bucketed = fingerprints.select(
        "fingerprint", bucket, F.bit_count("fingerprint").alias("ones")
    )
    oversized_buckets = (
        bucketed.groupBy("lane", "ones")
        .count()
        .withColumn("in_lane", F.sum("count").over(Window.partitionBy("lane")))
        .where(F.col("in_lane") > block_size)
        .select("lane", "ones", F.ceil(F.col("count") / block_size).alias("n_tiles"))
    )
    blocks = (
        LookupTable(save(oversized_buckets, workspace))
        .join(bucketed, ["lane", "ones"], "left")
        .withColumn("ones", F.when(F.col("n_tiles").isNotNull(), F.col("ones")))
        .groupBy("lane", "ones", F.pmod(F.xxhash64("fingerprint", "lane"), "n_tiles"))
        .agg(F.collect_list("fingerprint").alias("prints"))
        .select("lane", "ones", "prints")
    )
    return save(blocks.withColumn("block", F.array_min("prints")), workspace)


def _build_edges(blocks: DataFrame, radius: int, workspace: Folder) -> DataFrame:
    """Build edges (a, b) with the same connected components as the graph of all close pairs."""
    comparisons = blocks.select(F.array("prints").alias("sides"))
    tiles = blocks.where("ones IS NOT NULL")
    if not tiles.isEmpty():
        comparisons = comparisons.union(_candidate_tile_pairs(tiles, radius, workspace))

    def compare_blocks(batches):
        for batch in batches:
            for sides in batch["sides"]:
                edges = _spanning_forest_edges(
                    [side.values.to_numpy() for side in sides], radius
                )
                if len(edges):
                    yield edges

    # Comparisons are small but CPU-heavy, so their partitions must not be coalesced by size.
    comparisons = comparisons.repartition(
        shuffle_partitions(blocks.sparkSession), "sides"
    )
    return comparisons.mapInArrow(compare_blocks, "a long, b long")


def _candidate_tile_pairs(
    tiles: DataFrame, radius: int, workspace: Folder
) -> DataFrame:
    """Return the fingerprints of each pair of same-bucket tiles with popcounts within `radius`."""
    candidate_popcounts = F.explode(F.sequence("ones", F.col("ones") + radius))
    left_tiles = tiles.select(
        "lane",
        F.col("block").alias("left"),
        F.col("ones").alias("left_ones"),
        candidate_popcounts.alias("ones"),
    )
    right_tiles = tiles.select("lane", "ones", F.col("block").alias("right"))
    pairs = skew_join(left_tiles, right_tiles, ["lane", "ones"])
    pairs = save(pairs.where("left_ones < ones OR left < right"), workspace)
    for side in ("left", "right"):
        tile_fingerprints = tiles.selectExpr(
            "lane", f"block AS {side}", f"prints AS {side}_prints"
        )
        pairs = pairs.join(tile_fingerprints, ["lane", side])
    return pairs.select(F.array("left_prints", "right_prints"))


def _spanning_forest_edges(blocks: list[np.ndarray], radius: int) -> pa.RecordBatch:
    """Build a spanning forest over the close pairs within one block or between two blocks.

    The result has fewer edges than there are fingerprints, however many pairs are close.
    """
    blocks = [block.view(np.uint64) for block in blocks]
    blocks = [
        block[np.argsort(np.bitwise_count(block), kind="stable")] for block in blocks
    ]
    nodes = np.concatenate(blocks).view(np.int64)
    roots = np.arange(len(nodes))
    for a, b in _find_close_pairs(blocks[0], blocks[-1], radius):
        b += len(nodes) - len(blocks[-1])
        while (roots[a] != roots[b]).any():
            np.minimum.at(
                roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of close pairs within one block or between two, each sorted by popcount."""
    left_offsets, right_offsets = (
        np.searchsorted(np.bitwise_count(block), np.arange(_BITS + 2)).tolist()
        for block in (left, right)
    )
    for popcount, (left_start, left_end) in enumerate(pairwise(left_offsets)):
        right_start = right_offsets[max(popcount - radius, 0)]
        right_end = right_offsets[min(popcount + radius, _BITS) + 1]
        if right_start == right_end:
            continue
        batch_rows = max(1, _COMPARISON_BATCH_SIZE // (right_end - right_start))
        for batch_start in range(left_start, left_end, batch_rows):
            right_start = batch_start if left is right else right_start
            distances = np.bitwise_count(
                left[batch_start:left_end][:batch_rows, None]
                ^ right[right_start:right_end]
            )
            if len(matches := np.flatnonzero(distances <= radius)):
                rows, columns = np.divmod(matches, right_end - right_start)
                yield batch_start + rows, right_start + columns
