"""Single-pass estimates from mergeable sketches. Only sketches are shuffled, not input rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.dates import utc_day
from termloom.functions.text import has_text, trim
from termloom.operators.clean import parse_curation_date, explode_tags_outer
from termloom.runtime import materialize
from termloom.settings import Source

# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14

# Per-task sketches are pre-merged into this many groups so that no single task receives them all.
_MERGE_GROUPS = 64

# The quantile sketch has a relative rank error of 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "merge_group", F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
    )


def estimate_distinct_counts(annotations: DataFrame) -> DataFrame:
    """Estimate distinct labels, URIs and studies with HyperLogLog, per source and in total."""
    sketch_inputs = {
        "approx_labels": F.when(has_text("property_value"), trim("property_value")),
        "approx_uris": F.col("uri"),
        "approx_studies": F.when(has_text("study"), trim("study")),
    }
    sketches = (
        _with_merge_group(explode_tags_outer(annotations))
        .groupBy("source_name", "merge_group")
        .agg(
            F.count_if("opens_row").alias("n_rows"),
            *[
                F.hll_sketch_agg(value, _HLL_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ],
        )
    )
    estimates = [
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ],
    ]
    sketches = materialize(sketches)
    by_source = sketches.groupBy(F.lit("source").alias("grain"), "source_name").agg(
        *estimates
    )
    return by_source.union(sketches.select(F.lit("total"), F.lit(""), *estimates))


def find_frequent_labels(annotations: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return all labels on at least 1 / `one_in` of labelled rows, and none below half that rate.

    Each merge group keeps the top-k items of a frequent-items sketch. The sketch size and top-k
    cutoff each contribute an error of less than 1/8 of the threshold. Labels are reported if their
    estimated count is at least 3/4 of the threshold.
    """
    top_k = F.expr(f"approx_top_k(label, {8 * one_in}, {21 * one_in})")
    top_k_by_group = materialize(
        _with_merge_group(annotations.where(has_text("property_value")))
        .withColumn("label", trim("property_value"))
        .groupBy("merge_group")
        .agg(F.count("*").alias("n_rows"), top_k.alias("top"))
    )
    (n_rows,) = top_k_by_group.select(F.sum("n_rows")).first()
    return (
        top_k_by_group.select(F.inline("top"))
        .groupBy(F.col("item").alias("label"))
        .agg(F.sum("count").alias("approx_rows"))
        .where(F.col("approx_rows") * (4 * one_in) >= (n_rows or 0) * 3)
    )


def estimate_submission_lag(
    annotations: DataFrame, sources: Sequence[Source]
) -> DataFrame:
    """Estimate the p50, p90 and p99 lag in days from curation to submission for each source."""
    with_date = annotations.withColumn("date", trim("annotation_date"))
    lag = F.datediff(
        utc_day("submitted_at"), parse_curation_date(F.col("date"), sources)
    ).cast("long")
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "lag", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        with_date.select("source_name", lag.alias("lag"))
        .groupBy("source_name")
        .agg(F.count("lag").alias("n_rows"), quantiles.alias("days"))
        .where(F.col("n_rows") > 0)
        .select(
            "source_name",
            "n_rows",
            *[
                F.get("days", index).alias(f"p{percentile}_days")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )
