"""Label analysis across sources: ambiguity, consensus terms and spelling variants."""

from __future__ import annotations

import string
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.curies import extract_prefix
from termloom.functions.dates import is_iso_day
from termloom.functions.text import (
    has_text,
    normalize_label,
    empty_to_null,
    normal_form,
)
from termloom.operators.edit_distance import one_edit_edges
from termloom.operators.graph import connected_components
from termloom.operators.grouping import (
    count_distinct_low_cardinality,
    most_supported,
    sorted_set,
)
from termloom.operators.joins import LookupTable, lookup_join, skew_join
from termloom.operators.set_similarity import find_similar_sets, with_trigrams
from termloom.runtime import materialize, materialize_as_parquet, with_row_ids


def with_normalized_label(published: DataFrame) -> DataFrame:
    """Add `label`, the trimmed lower-case `subject_label`, and drop rows where it is empty."""
    labelled = published.where(has_text("subject_label"))
    return labelled.withColumn("label", normalize_label("subject_label"))


def get_label_term_pairs(published: DataFrame) -> DataFrame:
    """Return the distinct (`label`, `object_id`) pairs."""
    return with_normalized_label(published).select("label", "object_id").distinct()


def get_label_term_sources(published: DataFrame) -> DataFrame:
    """Return the distinct (`label`, `object_id`) pairs with their sorted `sources`."""
    return (
        with_normalized_label(published)
        .groupBy("label", "object_id")
        .agg(sorted_set("source_name").alias("sources"))
    )


def find_ambiguous_labels(published: DataFrame) -> DataFrame:
    """Find labels that map to multiple terms with the same prefix.

    `within_source` is true if a single source maps the label to more than one of those terms.
    """
    prefixed_mappings = with_normalized_label(published).where(
        F.col("object_id").contains(":")
    )
    n_sources = count_distinct_low_cardinality("source_name")
    return (
        prefixed_mappings.select("label", "object_id", "source_name")
        .distinct()
        .groupBy("label", extract_prefix("object_id").alias("prefix"))
        .agg(
            sorted_set("object_id").alias("object_ids"),
            n_sources.alias("n_sources"),
            (F.count("*") > n_sources).alias("within_source"),
        )
        .where(F.size("object_ids") > 1)
    )


def compute_consensus_terms(published: DataFrame) -> DataFrame:
    """Select each label's term by vote, counting one vote per source for each term it maps to."""
    # Aggregate terms by vote count first, so a label has no more rows than there are sources.
    vote_tiers = (
        get_label_term_sources(published)
        .groupBy("label", F.size("sources").cast("long").alias("votes"))
        .agg(F.min("object_id").alias("object_id"), F.count("*").alias("n_terms"))
        .groupBy("label")
        .agg(
            F.reverse(sorted_set(F.struct("votes", "object_id", "n_terms"))).alias(
                "tiers"
            ),
            F.sum(F.col("votes") * F.col("n_terms")).alias("all_votes"),
        )
    )
    best = F.get("tiers", 0)
    second = F.get("tiers", 1)
    runner_up = F.when(best.n_terms > 1, best.votes).otherwise(
        F.coalesce(second.votes, F.lit(0))
    )
    return vote_tiers.select(
        "label",
        best.object_id.alias("object_id"),
        best.votes.alias("votes"),
        runner_up.alias("runner_up_votes"),
        (best.votes / F.col("all_votes")).alias("vote_share"),
    )


def build_lookup_table(mappings: DataFrame) -> DataFrame:
    """Build one row per label and term across sources, with provenance and earliest valid date."""
    date = F.col("mapping_date")
    return mappings.groupBy("subject_label", "object_id").agg(
        sorted_set(empty_to_null("source_name")).alias("source_names"),
        sorted_set(empty_to_null("subject_category")).alias("categories"),
        sorted_set(empty_to_null("object_label")).alias("object_labels"),
        F.min(F.when(is_iso_day(date), date)).alias("first_date"),
    )


def find_spelling_variants(mappings: DataFrame) -> DataFrame:
    """Find labels that share a normal form, and flag whether they all map to the same terms."""
    spelling = F.when(F.col("normal_form") != "", F.col("subject_label"))
    variant_groups = (
        mappings.select("subject_label", "object_id")
        .distinct()
        .withColumn("normal_form", normal_form(F.col("subject_label")))
        .groupBy("normal_form")
        .agg(
            sorted_set(spelling).alias("spellings"),
            F.countDistinct("object_id").alias("n_terms"),
            F.count("*").alias("n_links"),
        )
    )
    has_same_terms = F.col("n_links") == F.size("spellings") * F.col("n_terms")
    return variant_groups.where(F.size("spellings") > 1).select(
        "normal_form", "spellings", "n_terms", has_same_terms.alias("same_terms")
    )


def find_typo_clusters(published: DataFrame) -> DataFrame:
    """Cluster labels connected by single-character edits that do not change their digits.

    Each cluster's `main_label` is the label published by the most sources.
    """
    n_sources = count_distinct_low_cardinality("source_name").alias("n_sources")
    labels = with_row_ids(
        with_normalized_label(published).groupBy("label").agg(n_sources)
    )
    edges = one_edit_edges(
        labels.withColumnRenamed("label", "text"), fixed=string.digits
    )
    members = materialize(
        labels.join(connected_components(edges).toDF("id", "cluster"), "id")
    )
    clusters = members.groupBy("cluster").agg(
        most_supported("label", "n_sources").alias("main_label"),
        F.count("*").alias("cluster_size"),
    )
    return lookup_join(members, clusters, ["cluster"]).select(
        "label", "main_label", "cluster_size"
    )


def find_similar_label_pairs(
    published: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find all label pairs with a trigram Jaccard similarity of at least `threshold`.

    `share_term` is true if the two labels map to a common term.
    """
    label_terms = materialize_as_parquet(get_label_term_pairs(published))
    label_lookup = LookupTable(with_row_ids(label_terms.select("label").distinct()))
    pairs = materialize(
        find_similar_sets(
            with_trigrams(label_lookup.rows, "label", "elements"), threshold
        )
    )
    for side in "ab":
        labelled_pairs = label_lookup.join(
            pairs.withColumnRenamed(f"id_{side}", "id"), ["id"]
        )
        pairs = materialize(labelled_pairs.withColumnRenamed("label", side).drop("id"))

    shared_term_pairs = (
        skew_join(pairs, label_terms.toDF("a", "object_id"), ["a"])
        .join(label_terms.toDF("b", "object_id"), ["b", "object_id"], "left_semi")
        .select("a", "b", F.lit(True).alias("shares"))
        .distinct()
    )
    return pairs.join(shared_term_pairs, ["a", "b"], "left").select(
        F.least("a", "b").alias("label_a"),
        F.greatest("a", "b").alias("label_b"),
        "jaccard",
        F.col("shares").isNotNull().alias("share_term"),
    )
