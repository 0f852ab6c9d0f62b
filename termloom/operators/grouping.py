"""Aggregation helpers for wide string keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Run `groupBy(keys).agg(...)` for string or set aggregates, which Spark computes by sorting.

    A hash of the keys is the first sort column, so most comparisons are decided by one integer
    instead of scanning labels with a common prefix.
    """
    return (
        df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def sorted_set(column: Column | str) -> Column:
    """Collect the distinct non-null values in ascending order, sorting strings by code point."""
    return F.sort_array(F.collect_set(column))


def most_supported(value: str, support: Column | str) -> Column:
    """Aggregate to the `value` with the highest `support`, breaking ties by smallest value."""
    return F.min(F.struct(F.negative(support).alias("rank"), value))[value]


def count_distinct_low_cardinality(column: Column | str) -> Column:
    """Count the distinct values of a low-cardinality column, such as the source.

    Unlike `count_distinct`, this needs no extra shuffle.
    """
    return F.size(F.collect_set(column)).cast("long")
