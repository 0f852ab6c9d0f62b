"""Jobs that analyze relationships between labels, terms and sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.analysis import agreement, cooccurrence, labels, terms
from termloom.tables import Tables


def ambiguous_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published labels that map to multiple terms in the same ontology."""
    return labels.find_ambiguous_labels(Tables(spark, data_dir).published)


def consensus_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one term for each published label by voting across sources."""
    return labels.compute_consensus_terms(Tables(spark, data_dir).published)


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels in a build that differ only in case, punctuation, whitespace or Unicode form."""
    return labels.find_spelling_variants(Tables(spark, data_dir).resolved())


def label_typo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster published labels that are typos of one another, and select a canonical spelling."""
    return labels.find_typo_clusters(Tables(spark, data_dir).published)


def similar_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate published labels, and show which pairs share no term."""
    return labels.find_similar_label_pairs(Tables(spark, data_dir).published)


def term_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invert the published mapping sets into a lexicon of the labels mapped to each term."""
    return terms.synonyms(Tables(spark, data_dir).published)


def term_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms with conflicting names in the trait sources, and select the most common name."""
    return terms.find_name_conflicts(Tables(spark, data_dir).trait_mappings())


def ontology_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose mappings between ontologies from the labels that their terms share."""
    return terms.build_crosswalk(Tables(spark, data_dir).published)


def term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of terms that co-occur on the same samples."""
    return cooccurrence.find_cooccurring_pairs(Tables(spark, data_dir).resolved())


def mapping_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of terms linked by labels: equivalents or chained bad mappings."""
    return terms.components(Tables(spark, data_dir).published)


def nearest_target_terms(
    spark: SparkSession, data_dir: str, target_prefix: str = "XFAQ"
) -> DataFrame:
    """Map terms to the target ontology by the shortest path through shared labels."""
    return terms.find_nearest_targets(Tables(spark, data_dir).published, target_prefix)


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure mapping set overlap and disagreement for each pair of sources."""
    return agreement.pairwise_agreement(Tables(spark, data_dir).published)


def source_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each source by its agreement with other trusted sources."""
    return agreement.trust_scores(Tables(spark, data_dir).published)
