"""Tests for the join and ordering operators that spread hot keys and large groups across tasks."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from termloom.operators.joins import convert_distinct, LookupTable, skew_join
from termloom.operators.ordering import (
    assign_range_blocks,
    with_suffix_min,
    with_running_sums,
    top_k_per_group,
)
from termloom.runtime import collect_bounded, local_table
from tests.helpers import assert_same_rows, get_physical_plan, settings


def get_largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where 75% of rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 4 > 0 THEN 0 WHEN id % 5 > 0 THEN id END AS key"
    return spark.range(400).selectExpr(key_expr, "id AS fact")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_scale, facts, how):
    lookup_df = spark.range(100).selectExpr("id div 2 AS key", "id AS value")
    assert_same_rows(
        LookupTable(lookup_df).join(facts, ["key"], how),
        facts.join(lookup_df, "key", how),
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, facts):
    lookup_df = spark.range(10).selectExpr("id AS key", "repeat('x', 1000) AS value")
    assert "BroadcastHashJoin" in get_physical_plan(
        LookupTable(lookup_df).join(facts, ["key"])
    )
    with settings(spark, {"termloom.broadcastBytes": "10000"}):
        assert "Broadcast" not in get_physical_plan(
            LookupTable(lookup_df).join(facts, ["key"])
        )


def test_lookup_join_spreads_hot_key_across_partitions(spark, as_if_huge, facts):
    lookup_df = spark.range(400).selectExpr("id AS key")
    assert get_largest_partition_fraction(facts.join(lookup_df, "key")) > 0.75
    assert (
        get_largest_partition_fraction(LookupTable(lookup_df).join(facts, ["key"]))
        < 0.5
    )


def test_skew_join_spreads_hot_key_across_partitions(spark, as_if_huge, facts):
    right_df = facts.where("fact < 40").withColumnRenamed("fact", "other")
    joined_df = skew_join(facts, right_df, ["key"])
    assert_same_rows(joined_df, facts.join(right_df, "key"))
    assert get_largest_partition_fraction(joined_df) < 0.5


def test_running_sums_and_suffix_min_span_range_blocks(spark, as_if_huge):
    rng = random.Random(0)
    groups = {"hot": [rng.randrange(999) for _ in range(300)], "cold": [5, 1, 7]}
    rows = [
        (name, position, value)
        for name, values in groups.items()
        for position, value in enumerate(values)
    ]
    blocks_df = assign_range_blocks(
        local_table(spark, rows, "name string, place int, value int"), ["name", "place"]
    )
    assert blocks_df.where("name = 'hot'").select("block").distinct().count() > 2

    running_sums_df = with_running_sums(
        blocks_df, ["name"], ["place"], {"total": F.col("value")}
    )
    assert_same_rows(
        running_sums_df.select("name", "place", "total"),
        [
            (name, *indexed_total)
            for name, values in groups.items()
            for indexed_total in enumerate(accumulate(values))
        ],
    )
    suffix_min_df = with_suffix_min(
        blocks_df, ["name"], ["place"], F.col("value"), "lowest"
    )
    assert_same_rows(
        suffix_min_df.select("name", "place", "lowest"),
        [(name, position, min(groups[name][position:])) for name, position, _ in rows],
    )


def test_top_k_applies_partial_limit_before_shuffle(facts):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_k_per_group(facts, ["key"], ["fact"], 3, "place")
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")


def test_each_distinct_value_is_converted_once_across_columns_and_partitions(
    spark, either_scale
):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf
    def to_upper(value):
        call_count.add(1)
        return value.upper()

    df = spark.range(0, 600, 1, 4).selectExpr(
        "concat('v', id % 5) AS a", "if(id < 9, 'v1', null) AS b"
    )
    converted_df = convert_distinct(
        df, ["a", "b"], to_upper, lambda value: value != "v0"
    )
    assert_same_rows(
        converted_df, df.selectExpr("if(a = 'v0', a, upper(a))", "upper(b)")
    )
    assert call_count.value == 4
