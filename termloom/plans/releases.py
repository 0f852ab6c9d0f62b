"""Jobs that validate the published release and analyze the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.analysis import releases, usage
from termloom.runtime import new_scratch_path, store
from termloom.tables import Tables


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mappings that a rebuild would add, remove or change."""
    tables = Tables(spark, data_dir)
    return releases.diff_mappings(tables.published, tables.mappings())


def remapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels that remain in a mapping set but map to different terms after a rebuild."""
    tables = Tables(spark, data_dir)
    return releases.diff_labels(tables.published, tables.resolved())


def validate_published_mappings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a report of the published rows that violate the mapping format's rules."""
    tables = Tables(spark, data_dir)
    violations_df = releases.violations(tables.published, tables["published_files"])
    return store(violations_df, out_dir or new_scratch_path(spark, "violations"))


def plan_shard_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's file sizes for several shard counts, to help choose one."""
    return releases.estimate_shard_sizes(Tables(spark, data_dir).mappings())


def prefix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mappings, labels and terms by source and ontology, with subtotals."""
    return usage.compute_prefix_totals(Tables(spark, data_dir).mappings())


def mapping_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly growth of each source's mapping set."""
    return usage.compute_monthly_growth(Tables(spark, data_dir).mappings())
