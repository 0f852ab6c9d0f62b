"""Data quality reports on the raw input and how a build transforms it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.dates import parse_day
from termloom.functions.text import decode_entities, has_text, null_to_empty, trim
from termloom.operators.clean import (
    parse_curation_date,
    explode_tags_outer,
    is_complete,
    parse,
)
from termloom.operators.consolidate import count_stages
from termloom.operators.resolve import PrefixRegistry
from termloom.runtime import parameter_table
from termloom.settings import STANDARD_CELLS, Source
from termloom.sources.raw_files import RawFiles
from termloom.standard import STANDARD_KEY

# Date formats that sources are known to use, in order of preference.
KNOWN_DATE_FORMATS = ("%Y-%m-%d %H:%M:%S", "%d/%m/%y %H:%M", "%d/%m/%Y %H:%M")


def decode_labels(labels: DataFrame) -> DataFrame:
    """Return the decoded `label` and `occurrences` of each trimmed `raw_label` containing `&`."""
    return (
        labels.where(F.col("raw_label").contains("&"))
        .groupBy(trim("raw_label").alias("raw_label"))
        .agg(F.count("*").alias("occurrences"))
        .select(
            "raw_label",
            decode_entities(F.col("raw_label")).alias("label"),
            "occurrences",
        )
    )


def convert_dates(annotations: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Parse each source's distinct trimmed dates using its configured date format."""
    return (
        annotations.groupBy("source_name", trim("annotation_date").alias("raw_date"))
        .agg(F.count("*").alias("occurrences"))
        .withColumn(
            "day", parse_curation_date(F.col("raw_date"), sources).cast("string")
        )
        .select(
            "source_name",
            "raw_date",
            F.coalesce("day", "raw_date").alias("mapping_date"),
            F.col("day").isNotNull().alias("parsed"),
            "occurrences",
        )
    )


def evaluate_date_formats(
    annotations: DataFrame,
    sources: Sequence[Source],
    candidate_formats: Sequence[str] = KNOWN_DATE_FORMATS,
) -> DataFrame:
    """Count the dates each candidate format parses per source. Ties go to the earlier format."""
    parsed_counts = [
        F.count(parse_day(F.col("date"), date_format))
        for date_format in candidate_formats
    ]
    configured_formats = parameter_table(
        annotations.sparkSession,
        [(source.name, source.date_format) for source in sources],
        "source_name string, date_format string",
    )
    best_position = F.array_position("parsed", F.array_max("parsed"))
    return (
        annotations.where(has_text("annotation_date"))
        .select("source_name", trim("annotation_date").alias("date"))
        .groupBy("source_name")
        .agg(F.count("*").alias("n_dates"), F.array(parsed_counts).alias("parsed"))
        .join(configured_formats, "source_name", "left")
        .select(
            "*",
            F.posexplode(F.lit(list(candidate_formats))).alias("index", "candidate"),
        )
        .select(
            "source_name",
            "candidate",
            "n_dates",
            F.get("parsed", "index").alias("n_parsed"),
            F.equal_null("candidate", "date_format").alias("is_configured"),
            ((F.col("index") + 1 == best_position) & (F.array_max("parsed") > 0)).alias(
                "is_best"
            ),
        )
    )


def profile_columns(annotations: DataFrame) -> DataFrame:
    """Compute null, blank, padded and distinct counts and the max length per source and column."""
    cell, n_rows = F.col("cell"), F.col("n_rows")
    value_counts = (
        annotations.unpivot("source_name", list(STANDARD_CELLS), "column_name", "cell")
        .withColumn("value", trim(cell))
        .groupBy("source_name", "column_name", "value")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(cell.isNull()).alias("n_null"),
            F.count_if(cell != F.col("value")).alias("n_trimmed"),
            F.max(F.length(null_to_empty(cell))).alias("max_length"),
        )
    )
    is_empty = F.col("value") == ""
    return value_counts.groupBy("source_name", "column_name").agg(
        F.sum(n_rows).alias("n_rows"),
        F.sum("n_null").alias("n_null"),
        F.sum(F.when(is_empty, n_rows - F.col("n_null")).otherwise(0)).alias("n_blank"),
        F.sum(F.when(is_empty, 0).otherwise(F.col("n_trimmed"))).alias("n_padded"),
        F.count_if(~is_empty).alias("n_distinct"),
        F.max("max_length").cast("long").alias("max_length"),
    )


def find_rejected_records(
    annotations: DataFrame, registry: PrefixRegistry
) -> DataFrame:
    """Return the records a build fully or partially rejects, with the `reason` and raw values.

    The reasons are `no_label`, `no_tag`, `empty_tag_list` and `unresolved_uri` (one row per URI).
    """
    rejection_reason = (
        F.when(~has_text("property_value"), "no_label")
        .when(~has_text("semantic_tag"), "no_tag")
        .when(~has_text(F.replace("semantic_tag", F.lit("|"))), "empty_tag_list")
    )
    records = annotations.withColumns(
        {"defect": rejection_reason, "raw_tag": F.col("semantic_tag")}
    )
    is_valid = F.col("defect").isNull()
    return (
        registry.resolve(explode_tags_outer(records))
        .where(~is_valid | (F.col("uri").isNotNull() & F.col("prefix").isNull()))
        .select(
            "record_id",
            F.coalesce("defect", F.lit("unresolved_uri")).alias("reason"),
            F.when(is_valid, F.col("uri")).otherwise("").alias("uri"),
            "source_name",
            "property_value",
            F.col("raw_tag").alias("semantic_tag"),
        )
        .distinct()
    )


def count_rows_by_stage(annotations: DataFrame, registry: PrefixRegistry) -> DataFrame:
    """Count each source's rows at every stage of a build, from input to mappings."""
    input_counts = annotations.groupBy("source_name").agg(
        F.count("*").alias("input_rows"),
        F.count_if(is_complete()).alias("complete_rows"),
    )
    resolved = registry.resolve(parse(annotations))
    key_counts = resolved.groupBy(*STANDARD_KEY).agg(F.count("*").alias("n_rows"))
    return input_counts.join(count_stages(key_counts), "source_name", "left").fillna(0)


def audit_malformed_lines(files: RawFiles) -> DataFrame:
    """Count the lines per file that the permissive reader pads, truncates, misaligns or repairs."""
    line = F.col("line")
    field_count_diff = F.size("fields") - F.size("names")
    has_unbalanced_quote = line.contains('"') & F.exists(
        "fields", lambda field: F.regexp_count(field, F.lit('"')) % 2 == 1
    )
    line_counts = (
        files.data_lines()
        .groupBy("file_path")
        .agg(
            F.count("*").alias("data_lines"),
            F.count_if(field_count_diff < 0).alias("short_lines"),
            F.count_if(field_count_diff > 0).alias("long_lines"),
            F.count_if(has_unbalanced_quote).alias("split_quote_lines"),
            F.count_if(line.contains("\N{REPLACEMENT CHARACTER}")).alias(
                "bad_text_lines"
            ),
        )
    )
    header_field_counts = files.headers.select(
        "file_path", F.size("names").cast("long").alias("header_fields")
    )
    return header_field_counts.join(line_counts, "file_path", "left").fillna(0)
