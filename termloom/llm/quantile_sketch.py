"""Mergeable quantile sketches of non-negative values (Masson et al., "DDSketch", 2019).

A sketch counts values in buckets of geometrically increasing width and is stored as rows of
(group columns, bucket, n). Merging sums the counts, so it is exact and order-independent, and a
group has at most a few thousand rows regardless of how many values it summarizes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
# Smaller values are treated as zero.
MIN_MAGNITUDE = 1e-6

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per group from the non-null values of `value_col`."""
    bucket = F.ceil(
        F.log(F.greatest(F.col(value_col) / MIN_MAGNITUDE, F.lit(1.0)))
        / math.log(_GAMMA)
    )
    non_null = df.where(F.col(value_col).isNotNull())
    return non_null.groupBy(*group_cols, bucket.alias("bucket")).agg(
        F.count("*").alias("n")
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches by `group_cols`, to roll up finer groups or combine several batches."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the value count `n` and an estimate of each named quantile for every group."""

    def estimate_quantile(q: float) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            updated = entry.withField("n", acc["n"] + entry["n"])
            return F.when(acc["n"] < q * F.col("n"), updated).otherwise(acc)

        remaining = F.slice("buckets", 2, F.size("buckets"))
        bucket = F.aggregate(remaining, F.get("buckets", 0), accumulate)["bucket"]
        estimate = MIN_MAGNITUDE * F.pow(F.lit(_GAMMA), bucket) * 2 / (1 + _GAMMA)
        return F.when(bucket > 0, estimate).otherwise(0.0)

    buckets = F.sort_array(F.collect_list(F.struct("bucket", "n"))).alias("buckets")
    return (
        sketches.groupBy(*group_cols)
        .agg(buckets, F.sum("n").alias("n"))
        .select(
            *group_cols,
            "n",
            *[estimate_quantile(q).alias(name) for name, q in quantiles.items()],
        )
    )
