"""The input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "annotations": (
        "record_id bigint, source_name string, study string, bioentity string, "
        "property_type string, property_value string, semantic_tag string, annotator string, "
        "annotation_date string, submitted_at timestamp"
    ),
    "trait_annotations": (
        "source_name string, reported_trait string, term_label string, term_uri string, "
        "remark string"
    ),
    "source_chunks": "chunk_id bigint, file_path string, content binary",
    "published_mappings": (
        "source_name string, set_path string, subject_label string, subject_category string, "
        "predicate_id string, object_id string, object_label string, "
        "mapping_justification string, author_label string, mapping_date string"
    ),
    "published_files": (
        "set_path string, written_at timestamp, "
        "curie_map array<struct<prefix: string, expansion: string>>"
    ),
    "source_configs": (
        "source_name string, config_order int, import_url string, subject_source string, "
        "description string, date_format string, "
        "column_map array<struct<input_name: string, role_name: string>>, "
        "object_label_column string, split boolean, split_count int"
    ),
    "uri_prefixes": "uri_prefix string, prefix string",
    "uri_prefixes_next": "uri_prefix string, prefix string",
    "curie_prefixes": "prefix string, preferred_prefix string, canonical_uri_prefix string",
}


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the Parquet data at `path` with the declared schema of the table `name`."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)
