"""Running sums, row numbers and top-k rows for groups that are too large for one task.

Each group is split into consecutive blocks in sort order. Window functions run within a block,
and a second, small window over the per-block aggregates propagates values across blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.operators.joins import lookup_join
from termloom.runtime import materialize


def assign_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by `order_by` into similar-sized blocks; add the partition id as `block`."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("block", F.spark_partition_id())
    )


def with_running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add the named inclusive running sums per group, ordered by `block`, then `order_by`."""
    preceding_blocks = (
        Window.partitionBy(*group_by)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*group_by, "block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_offsets = (
        df.groupBy(*group_by, "block")
        .agg(*[F.sum(value).alias(name) for name, value in sums.items()])
        .withColumns(
            {
                name: F.coalesce(F.sum(name).over(preceding_blocks), F.lit(0))
                for name in sums
            }
        )
    )
    return lookup_join(df, block_offsets, [*group_by, "block"]).withColumns(
        {
            name: F.col(name) + F.sum(value).over(running_window)
            for name, value in sums.items()
        }
    )


def with_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers per group, ordered by `block`, then `order_by`."""
    return with_running_sums(df, group_by, order_by, {output_col: F.lit(1)})


def with_suffix_min(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the minimum non-null `value` over the current and all following rows of each group."""
    following_blocks = (
        Window.partitionBy(*group_by)
        .orderBy(F.desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    suffix_window = (
        Window.partitionBy(*group_by, "block")
        .orderBy(*map(F.desc, order_by))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    following_mins = (
        df.groupBy(*group_by, "block")
        .agg(F.min(value).alias(output_col))
        .withColumn(output_col, F.min(output_col).over(following_blocks))
        .where(F.col(output_col).isNotNull())
    )
    return lookup_join(df, following_mins, [*group_by, "block"], "left").withColumn(
        output_col, F.least(output_col, F.min(value).over(suffix_window))
    )


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows per group, ranked from 1. Spark applies the limit pre-shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)
