"""Candidate generation for exact similarity joins, by recursively splitting oversized blocks."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import LookupTable, skew_join
from termloom.runtime import materialize, get_tuning_value

# Approximate number of comparisons in a join that cost as much as shuffling one extra row.
COMPARISONS_PER_ROW = 8

# Even with `rederive`, rows are materialized after this many splits.
_SPLITS_PER_PLAN = 4

Splitter = Callable[[DataFrame], DataFrame]


def candidate_pairs(
    probes: DataFrame,
    entries: DataFrame,
    split_probes: Splitter,
    split_entries: Splitter,
    comparisons_per_row: float = COMPARISONS_PER_ROW,
    match_unsplittable: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    rederive: bool = False,
) -> DataFrame:
    """Return candidate (`probe`, `entry`) struct pairs that include every true match.

    Input rows have a `block` key and an `item` struct. A splitter expands each row into finer
    blocks, such that a true match that shared a block still shares one. It adds `fanout`, the
    number of rows another split would produce from the row, or null if an entry cannot be split.

    A block is joined only once that is cheaper than splitting it, so text common to many items
    costs a few extra passes instead of an all-pairs comparison of those items.
    `match_unsplittable`, if given, pairs the probes with the entries that cannot be split further.

    Use `rederive` with splitters that do not shuffle. As long as the oversized blocks can be
    broadcast, their rows are then recomputed from the input on each use instead of materialized.
    """
    rows_per_task = get_tuning_value(probes.sparkSession, "termloom.rowsPerTask")
    pair_dfs = []
    for n_splits in count(1):
        probes = split_probes(probes)
        entries = split_entries(entries)
        if match_unsplittable:
            pair_dfs.append(match_unsplittable(probes, entries.where("fanout IS NULL")))
            entries = entries.where("fanout IS NOT NULL")
        block_sizes = materialize(
            _find_oversized_blocks(probes, entries, comparisons_per_row, rows_per_task)
        )
        blocks_to_split = LookupTable(
            block_sizes.where("is_crowded").select("block", "is_crowded")
        )
        if not blocks_to_split.n_rows:
            return reduce(
                DataFrame.union,
                [*pair_dfs, _join_candidate_pairs(probes, entries, block_sizes)],
            )
        flagged_entries = blocks_to_split.join(entries, ["block"], "left")
        needs_split = F.col("is_crowded").isNotNull() & F.col("fanout").isNotNull()
        pair_dfs.append(
            _join_candidate_pairs(
                probes, flagged_entries.where(~needs_split), block_sizes
            )
        )
        probes = blocks_to_split.join(probes, ["block"], "left_semi")
        entries = flagged_entries.where(needs_split).drop("is_crowded")
        if not (rederive and blocks_to_split.is_small and n_splits % _SPLITS_PER_PLAN):
            probes = materialize(probes)
            entries = materialize(entries)


def _find_oversized_blocks(
    probes: DataFrame,
    entries: DataFrame,
    comparisons_per_row: float,
    rows_per_task: int,
) -> DataFrame:
    """Return the blocks to split or tile, with the row counts to be compared in this pass."""
    is_probe = F.col("is_probe")
    combined = probes.select("block", "fanout", F.lit(True).alias("is_probe")).union(
        entries.select("block", "fanout", F.lit(False))
    )
    block_stats = combined.groupBy("block").agg(
        F.count_if(is_probe).alias("n_left"),
        F.count_if(~is_probe).alias("n_entries"),
        F.count_if(~is_probe & F.col("fanout").isNotNull()).alias("n_splittable"),
        F.sum("fanout").alias("rows_if_split"),
    )
    n_left = F.col("n_left").cast("double")
    needs_split = n_left * F.col("n_splittable") > comparisons_per_row * F.col(
        "rows_if_split"
    )
    needs_tiling = (
        F.greatest(n_left, F.lit(1)) * F.greatest("n_entries", F.lit(1)) > rows_per_task
    )
    n_deferred = F.when(needs_split, F.col("n_splittable")).otherwise(0)
    return block_stats.where(needs_split | needs_tiling).select(
        "block",
        needs_split.alias("is_crowded"),
        "n_left",
        (F.col("n_entries") - n_deferred).alias("n_right"),
    )


def _join_candidate_pairs(
    probes: DataFrame, entries: DataFrame, block_sizes: DataFrame
) -> DataFrame:
    left = probes.select("block", F.col("item").alias("probe"))
    right = entries.select("block", F.col("item").alias("entry"))
    return skew_join(left, right, ["block"], block_sizes).select("probe", "entry")
