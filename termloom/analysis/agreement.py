"""Agreement metrics between sources.

Both metrics depend only on a label's support pattern (the set of sources supporting each of its
terms), not on the label or term values. Labels are therefore pre-aggregated by pattern, and the
remaining computation runs once per pattern.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.analysis.labels import get_label_term_sources
from termloom.operators.grouping import sorted_set
from termloom.runtime import collect_bounded, local_table, materialize
from termloom.settings import MAX_SOURCES


def _explode_source_pairs(patterns: DataFrame, sources: Column | str) -> DataFrame:
    return (
        patterns.withColumn("source_a", F.explode(sources))
        .withColumn("source_b", F.explode(sources))
        .where("source_a < source_b")
    )


def pairwise_agreement(published: DataFrame) -> DataFrame:
    """Compute shared label counts by term agreement, and Jaccard similarity, per source pair."""
    label_term_sources = materialize(
        get_label_term_sources(published).drop("object_id")
    )
    patterns = (
        label_term_sources.groupBy("label")
        .agg(sorted_set("sources").alias("camps"))
        .groupBy("camps")
        .agg(F.count("*").alias("n_labels"))
    )

    def count_labels_if(condition: str) -> Column:
        return F.expr(f"sum(if({condition}, n_labels, 0))")

    has_a = "array_contains(camp, source_a)"
    has_b = "array_contains(camp, source_b)"
    label_counts = (
        _explode_source_pairs(patterns, F.array_distinct(F.flatten("camps")))
        .groupBy("source_a", "source_b")
        .agg(
            F.sum("n_labels").alias("shared_labels"),
            count_labels_if(f"forall(camps, camp -> {has_a} = {has_b})").alias(
                "same_terms"
            ),
            count_labels_if(f"NOT exists(camps, camp -> {has_a} AND {has_b})").alias(
                "disjoint_terms"
            ),
        )
    )
    source_set_counts = label_term_sources.groupBy("sources").agg(
        F.count("*").alias("n_links")
    )
    intersection_counts = (
        _explode_source_pairs(source_set_counts, "sources")
        .groupBy("source_a", "source_b")
        .agg(F.sum("n_links").alias("n_both"))
    )
    source_counts = (
        source_set_counts.select(F.explode("sources").alias("source"), "n_links")
        .groupBy("source")
        .sum()
    )
    return (
        label_counts.join(intersection_counts, ["source_a", "source_b"], "left")
        .fillna(0)
        .join(source_counts.toDF("source_a", "n_a"), "source_a")
        .join(source_counts.toDF("source_b", "n_b"), "source_b")
        .selectExpr(
            "source_a",
            "source_b",
            "shared_labels",
            "same_terms",
            "shared_labels - same_terms - disjoint_terms AS partly_same",
            "disjoint_terms",
            "n_both / (n_a + n_b - n_both) AS jaccard",
        )
    )


def trust_scores(published: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each source's `trust`: the mean belief in its claims on multi-source labels.

    A claim is a source's mapping of a label to a term. Its belief is the total trust of the sources
    that make it, normalized over all claims for that label. Trust is initialized to 1, then belief
    and trust are updated alternately. Each iteration scans the support patterns once, with the
    current trust scores passed as a literal.
    """
    patterns = materialize(
        get_label_term_sources(published)
        .groupBy("label", "sources")
        .agg(F.count("*").alias("n_terms"))
        .groupBy("label")
        .agg(sorted_set(F.struct("sources", "n_terms")).alias("camps"))
        .where(F.size(F.array_distinct(F.flatten("camps.sources"))) > 1)
        .groupBy("camps")
        .agg(F.count("*").alias("n_labels"))
    )
    scores = []
    for _ in range(iterations):
        trust_by_source = {row.source_name: row.trust for row in scores}
        scores = collect_bounded(
            _update_trust_scores(patterns, trust_by_source), MAX_SOURCES, "sources"
        )
    return local_table(
        published.sparkSession,
        scores,
        "source_name string, n_claims bigint, trust double",
    )


def _update_trust_scores(
    patterns: DataFrame, trust_by_source: dict[str, float]
) -> DataFrame:
    support_expr = "camp.n_terms * aggregate(camp.sources, 0D, (sum, name) -> sum + nvl(trust[name], 1))"
    return (
        patterns.withColumn(
            "trust",
            F.from_json(F.lit(json.dumps(trust_by_source)), "map<string, double>"),
        )
        .selectExpr(
            "camps", "n_labels", f"transform(camps, camp -> {support_expr}) AS backing"
        )
        .selectExpr("*", "aggregate(backing, 0D, (sum, part) -> sum + part) AS total")
        .selectExpr(
            "n_labels", "total", "inline(arrays_zip(camps, backing)) AS (camp, backing)"
        )
        .selectExpr(
            "explode(camp.sources) AS source_name",
            "n_labels * camp.n_terms AS claims",
            "n_labels * backing / total AS belief",
        )
        .groupBy("source_name")
        .agg(
            F.sum("claims").alias("n_claims"),
            (F.sum("belief") / F.sum("claims")).alias("trust"),
        )
    )
