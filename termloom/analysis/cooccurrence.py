"""Co-occurrence of terms annotated on the same samples.

Small samples are aggregated in one shuffle and exploded into pairs within their partition. Larger
samples are first pruned of terms that appear in no other sample.

Oversized samples skip pair expansion, since nearly all of their pairs would occur only once. A pair
that occurs at least twice must then appear either in an expanded sample or in the intersection of
two skipped samples. These intersections are computed with a self-join on the term and expanded
instead. Any number of samples can be skipped, each only if that is cheaper than expanding it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.analysis.terms import join_term_attributes
from termloom.operators.grouping import sorted_set
from termloom.operators.joins import LookupTable, lookup_join, skew_join, pairs_within
from termloom.runtime import materialize, materialize_as_parquet, get_tuning_value

_PAIR_COLUMNS = ["object_a", "object_b"]
_SAMPLE_KEY = ["source_name", "study", "bioentity"]
_SMALL_SAMPLE_ROWS = 32


def find_cooccurring_pairs(resolved: DataFrame) -> DataFrame:
    """Return term pairs found in at least two samples, with `n_both`, `n_a`, `n_b` and `lift`."""
    small_samples, sample_terms = _split_samples_by_size(
        resolved.where("study != '' AND bioentity != ''")
    )
    n_samples = small_samples.count() + sample_terms.select("sample").distinct().count()
    occurrences = sample_terms.select("object_id").union(
        small_samples.select(F.explode("terms"))
    )
    term_counts = LookupTable.of(
        occurrences.groupBy("object_id").agg(F.count("*").alias("n")).where("n > 1")
    )
    small_sample_pairs = small_samples.selectExpr(
        "terms", "posexplode(terms) AS (at, a)"
    ).selectExpr("a", "explode(slice(terms, at + 2, size(terms))) AS b", "1")
    pair_counts = _count_pairs(
        materialize(term_counts.join(sample_terms, ["object_id"], "left_semi")),
        small_sample_pairs,
    )
    pairs = materialize(pair_counts.where("n_both > 1"))
    return (
        join_term_attributes(pairs, term_counts)
        .withColumn(
            "lift", F.expr(f"double(n_both) * {n_samples} / (double(n_a) * n_b)")
        )
        .select(*_PAIR_COLUMNS, "n_both", "n_a", "n_b", "lift")
    )


def _split_samples_by_size(annotations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return sorted `terms` per small sample, and distinct `sample`, `object_id` for the rest."""
    # The hash only routes a sample to the small or large path. Colliding samples stay separate.
    rows = materialize_as_parquet(annotations.select(*_SAMPLE_KEY, "object_id"))
    rows = rows.withColumn("hash", F.xxhash64(*_SAMPLE_KEY))
    sizes = rows.groupBy("hash").count()
    large_hashes = LookupTable.of(
        sizes.where(F.col("count") > _SMALL_SAMPLE_ROWS).select("hash")
    )
    small_groups = large_hashes.join(rows, ["hash"], "left_anti").groupBy(_SAMPLE_KEY)
    sample_id = F.sha1(F.to_json(F.struct(*_SAMPLE_KEY))).alias("sample")
    return (
        materialize_as_parquet(
            small_groups.agg(sorted_set("object_id").alias("terms")).select("terms")
        ),
        materialize(
            large_hashes.join(rows, ["hash"], "left_semi")
            .select(sample_id, "object_id")
            .distinct()
        ),
    )


def _count_pairs(sample_terms: DataFrame, other_pairs: DataFrame) -> DataFrame:
    """Compute `n_both` for a candidate set that includes every pair occurring at least twice.

    `other_pairs` holds the pairs from all other samples, as two term columns and a count.
    """

    def sum_pair_counts(weighted_pairs: DataFrame) -> DataFrame:
        return (
            weighted_pairs.toDF(*_PAIR_COLUMNS, "n_both")
            .groupBy(_PAIR_COLUMNS)
            .agg(F.sum("n_both").alias("n_both"))
        )

    def expand_pairs(baskets: DataFrame, weight: int) -> DataFrame:
        return pairs_within(baskets, "sample", "object_id").select(
            "a", "b", F.lit(weight)
        )

    max_sample_size = math.isqrt(
        get_tuning_value(sample_terms.sparkSession, "termloom.rowsPerTask")
    )
    sizes = sample_terms.groupBy("sample").agg(
        F.count("*").cast("double").alias("size")
    )
    oversized = LookupTable.of(sizes.where(F.col("size") > max_sample_size))
    if not oversized.n_rows:
        return sum_pair_counts(expand_pairs(sample_terms, 1).union(other_pairs))

    skipped, intersections = _plan_oversized_samples(sample_terms, oversized)
    terms_to_expand = skipped.join(sample_terms, ["sample"], "left_anti")
    pairs = materialize(
        sum_pair_counts(
            expand_pairs(terms_to_expand, 1)
            .union(other_pairs)
            .union(expand_pairs(intersections, 0))
        )
    )
    skipped_occurrences = _find_pair_occurrences(
        pairs, materialize(skipped.join(sample_terms, ["sample"], "left_semi"))
    )
    return sum_pair_counts(
        pairs.union(skipped_occurrences.select(*_PAIR_COLUMNS, F.lit(1)))
    )


def _plan_oversized_samples(
    sample_terms: DataFrame, oversized: LookupTable
) -> tuple[LookupTable, DataFrame]:
    """Return the samples to skip, and each pairwise intersection as a synthetic `sample`."""

    def filter_cheaper_to_skip(costs: DataFrame, samples: LookupTable) -> LookupTable:
        total_costs = costs.groupBy("sample").agg(F.sum("cost").alias("cost"))
        samples_with_cost = samples.rows.join(total_costs, "sample", "left")
        return LookupTable.of(
            samples_with_cost.where("coalesce(cost, 0) < size * size").drop("cost")
        )

    sample_terms = materialize(oversized.join(sample_terms, ["sample"], "left_semi"))
    join_costs = sample_terms.groupBy("object_id").agg((F.count("*") - 1).alias("cost"))
    candidates = filter_cheaper_to_skip(
        lookup_join(sample_terms, join_costs, ["object_id"]), oversized
    )
    shared_terms = materialize(
        pairs_within(
            candidates.join(sample_terms, ["sample"], "left_semi"),
            "object_id",
            "sample",
        )
    )
    expansion_costs = shared_terms.groupBy("a", "b").agg(
        F.pow(F.count("*"), 2).alias("cost")
    )
    skipped = filter_cheaper_to_skip(
        expansion_costs.select(F.explode(F.array("a", "b")).alias("sample"), "cost"),
        candidates,
    )
    for side in "ab":
        shared_terms = skipped.join(
            shared_terms.withColumn("sample", F.col(side)), ["sample"], "left_semi"
        )
    return skipped, shared_terms.select(F.concat("a", "b").alias("sample"), "object_id")


def _find_pair_occurrences(pairs: DataFrame, sample_terms: DataFrame) -> DataFrame:
    """Return a row per pair and sample containing both terms, joining on the rarer term first."""
    term_counts = LookupTable.of(
        sample_terms.groupBy("object_id").agg(F.count("*").alias("n"))
    )
    oriented_pairs = join_term_attributes(pairs, term_counts).selectExpr(
        *_PAIR_COLUMNS,
        "if(n_a <= n_b, object_a, object_b) AS rarer",
        "if(n_a <= n_b, object_b, object_a) AS object_id",
    )
    candidates = skew_join(
        oriented_pairs, sample_terms.withColumnRenamed("object_id", "rarer"), ["rarer"]
    )
    return LookupTable(sample_terms).join(
        candidates, ["sample", "object_id"], "left_semi"
    )
