"""Jobs that profile and validate the raw files and annotations before or alongside a build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.analysis import estimates, inputs
from termloom.operators.layouts import check_headers
from termloom.runtime import new_scratch_path
from termloom.sinks.reports import write_by_source
from termloom.tables import Tables


def scan_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw files as numbered rows of string cells, regardless of delimiter or bad lines."""
    return Tables(spark, data_dir).raw_files().cells()


def check_source_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the raw files to their sources, and validate each header against its layout."""
    tables = Tables(spark, data_dir)
    delimiter = (
        F.when(F.col("delimiter") == "\t", "tab").otherwise("comma").alias("delimiter")
    )
    results = check_headers(tables.raw_files().headers, tables.sources)
    return results.select(
        "file_path", "source_name", delimiter, "missing_columns", "verdict"
    )


def audit_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw file's short, long, misquoted and badly encoded lines."""
    return inputs.audit_malformed_lines(Tables(spark, data_dir).raw_files())


def parse_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the annotations into one cleaned row per label and URI, with record provenance."""
    parsed = Tables(spark, data_dir).parsed()
    return parsed.select(
        "record_id",
        "source_name",
        "subject_label",
        "subject_category",
        "uri",
        "study",
        "bioentity",
        "author_label",
        "mapping_date",
        "submitted_at",
    )


def unescape_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the HTML-decoded form of each label and term name that contains an ampersand."""
    tables = Tables(spark, data_dir)
    labels = tables["annotations"].selectExpr("property_value AS raw_label")
    trait_labels = tables["trait_annotations"].selectExpr(
        "stack(2, reported_trait, term_label)"
    )
    return inputs.decode_labels(labels.union(trait_labels))


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each source's distinct dates to ISO format, and flag those that fail to parse."""
    tables = Tables(spark, data_dir)
    return inputs.convert_dates(tables["annotations"], tables.sources)


def detect_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the known date formats against each source to find incorrect or missing settings."""
    tables = Tables(spark, data_dir)
    return inputs.evaluate_date_formats(tables.annotations, tables.sources)


def profile_annotation_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and quality of the seven annotation columns for each source."""
    return inputs.profile_columns(Tables(spark, data_dir).annotations)


def quarantine_annotations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write rejected records and their reasons, partitioned by source, for the sources to fix."""
    tables = Tables(spark, data_dir)
    rejected = inputs.find_rejected_records(tables.annotations, tables.uri_registry)
    return write_by_source(rejected, out_dir or new_scratch_path(spark, "quarantine"))


def source_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's rows at every build stage to show where rows are dropped."""
    tables = Tables(spark, data_dir)
    return inputs.count_rows_by_stage(tables.annotations, tables.registry)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct label, URI and study counts per source, for sizing a build."""
    return estimates.estimate_distinct_counts(Tables(spark, data_dir).annotations)


def approx_frequent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that occur in at least 0.1% of rows, where a wrong term has the most impact."""
    return estimates.find_frequent_labels(Tables(spark, data_dir)["annotations"])


def approx_submission_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag in days between curation and submission for each source."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_submission_lag(tables.annotations, tables.sources)
