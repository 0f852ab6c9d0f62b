"""Curation jobs: evidence for existing mappings, and term suggestions for untagged values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.analysis import history, untagged, usage
from termloom.tables import Tables


def mapping_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, studies and samples supporting each mapping, which the files omit."""
    return usage.summarize_mapping_evidence(Tables(spark, data_dir).resolved())


def mapping_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity periods for each label's terms, for point-in-time lookups by source."""
    return history.build_label_versions(Tables(spark, data_dir).resolved())


def curator_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each curator's contributions and how many of them others confirm."""
    return usage.summarize_curator_activity(Tables(spark, data_dir).resolved())


def top_terms_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most widely used terms in each category."""
    return usage.get_top_terms(Tables(spark, data_dir).resolved())


def annotate_untagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a term for each untagged record whose value matches a published label."""
    tables = Tables(spark, data_dir)
    return untagged.propose_tags(tables["annotations"], tables.published)


def fuzzy_match_untagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose terms for untagged values within a small edit distance of a published label."""
    tables = Tables(spark, data_dir)
    return untagged.find_fuzzy_matches(tables["annotations"], tables.published)


def find_labels_in_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published labels inside longer untagged values, such as notes."""
    tables = Tables(spark, data_dir)
    return untagged.find_contained_labels(tables["annotations"], tables.published)


def curation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source's top fifty unmapped labels, ranked by the number of studies affected."""
    tables = Tables(spark, data_dir)
    return untagged.rank_unmapped_labels(tables["annotations"], tables.published)


def study_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each study's coverage by usable terms, and how much more label lookup could tag."""
    tables = Tables(spark, data_dir)
    return untagged.coverage(tables.annotations, tables.uri_registry, tables.published)
