"""Ontology term analysis: synonyms, name conflicts and relationships through shared labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.analysis.labels import get_label_term_pairs
from termloom.functions.curies import extract_prefix
from termloom.operators.graph import connected_components, nearest_seeds
from termloom.operators.grouping import (
    count_distinct_low_cardinality,
    most_supported,
    sorted_set,
)
from termloom.operators.joins import LookupTable, lookup_join, skew_join
from termloom.runtime import materialize


def synonyms(published: DataFrame) -> DataFrame:
    """Return each term's most common label by source count, with its other labels as synonyms."""
    labels = (
        published.where(F.col("subject_label") != "")
        .groupBy("subject_label", "object_id")
        .agg(F.collect_set("source_name").alias("sources"))
    )
    terms = (
        labels.withColumn("source_name", F.explode("sources"))
        .groupBy("object_id")
        .agg(
            most_supported("subject_label", F.size("sources")).alias("usual_label"),
            sorted_set("subject_label").alias("labels"),
            count_distinct_low_cardinality("source_name").alias("n_sources"),
        )
    )
    other_labels = F.array_remove("labels", F.col("usual_label"))
    return terms.select(
        "object_id", "usual_label", other_labels.alias("synonyms"), "n_sources"
    )


def find_name_conflicts(mappings: DataFrame) -> DataFrame:
    """Find terms with multiple `object_label` values, and report the most frequent one.

    Empty values and `|`-separated lists of names are ignored.
    """
    object_label = F.col("object_label")
    terms = (
        mappings.groupBy("object_id", "object_label")
        .agg(
            F.count_if((object_label != "") & ~object_label.contains("|")).alias(
                "n_rows"
            )
        )
        .where("n_rows > 0")
        .groupBy("object_id")
        .agg(
            most_supported("object_label", "n_rows").alias("usual_label"),
            sorted_set(object_label).alias("labels"),
            F.sum("n_rows").alias("n_mappings"),
            (F.sum("n_rows") - F.max("n_rows")).alias("n_deviating"),
        )
    )
    other_labels = F.array_remove("labels", F.col("usual_label"))
    return terms.where(F.size("labels") > 1).select(
        "object_id",
        "usual_label",
        other_labels.alias("other_labels"),
        "n_mappings",
        "n_deviating",
    )


def join_term_attributes(pairs: DataFrame, terms: LookupTable) -> DataFrame:
    """Add the columns of `terms` for `object_a` and `object_b`, with suffixes `_a` and `_b`."""
    for side in "ab":
        joined = terms.join(
            pairs.withColumn("object_id", F.col(f"object_{side}")), ["object_id"]
        )
        rename_map = {name: f"{name}_{side}" for name in terms.rows.columns}
        pairs = joined.drop("object_id").withColumnsRenamed(rename_map)
    return pairs


def build_crosswalk(published: DataFrame) -> DataFrame:
    """Pair terms from different ontologies that share labels, and count the shared labels.

    Terms are replicated across their label's other ontologies and joined on label and ontology.
    Every joined row therefore contributes to the result: the join never produces pairs within
    one ontology, however many terms a label has.
    """
    label_terms = get_label_term_pairs(
        published.where(F.col("object_id").contains(":"))
    )
    label_terms = materialize(
        label_terms.withColumn("ontology", F.lower(extract_prefix("object_id")))
    )
    ontologies = label_terms.groupBy("label").agg(
        F.collect_set("ontology").alias("ontologies")
    )
    replicated_terms = (
        lookup_join(label_terms, ontologies.where(F.size("ontologies") > 1), ["label"])
        .selectExpr(
            "label",
            "object_id AS visitor",
            "ontology AS home",
            "explode(ontologies) AS ontology",
        )
        .where("home < ontology")
    )
    pairs = (
        skew_join(replicated_terms, label_terms, ["label", "ontology"])
        .groupBy(
            F.least("visitor", "object_id").alias("object_a"),
            F.greatest("visitor", "object_id").alias("object_b"),
        )
        .agg(F.count("*").alias("shared_labels"), F.min("label").alias("example_label"))
    )
    label_counts = LookupTable.of(
        label_terms.groupBy("object_id").agg(F.count("*").alias("n"))
    )
    return join_term_attributes(pairs, label_counts).selectExpr(
        "object_a",
        "object_b",
        "shared_labels",
        "shared_labels / (n_a + n_b - shared_labels) AS jaccard",
        "example_label",
    )


def components(published: DataFrame) -> DataFrame:
    """Assign each term to its connected component in the bipartite label-term graph.

    The `component_id` is the smallest `object_id` in the component.
    """
    edges = get_label_term_pairs(published).selectExpr(
        "concat('T', object_id) AS a", "concat('L', label) AS b"
    )
    nodes = materialize(
        connected_components(edges).selectExpr(
            "component", "if(startswith(node, 'T'), substr(node, 2), null) AS object_id"
        )
    )
    component_stats = nodes.groupBy("component").agg(
        F.min("object_id").alias("component_id"),
        F.count("object_id").alias("n_terms"),
        F.count_if(F.isnull("object_id")).alias("n_labels"),
    )
    terms = nodes.where(F.isnotnull("object_id"))
    return lookup_join(terms, component_stats, ["component"]).drop("component")


def find_nearest_targets(published: DataFrame, target_prefix: str) -> DataFrame:
    """For each term, find the `target_prefix` term that is the fewest shared-label hops away."""
    memberships = materialize(get_label_term_pairs(published).toDF("via", "node"))
    targets = memberships.where(F.col("node").startswith(f"{target_prefix}:"))
    return nearest_seeds(memberships, targets).toDF("object_id", "target_id", "hops")
