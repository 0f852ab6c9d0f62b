"""Jobs that run individual build stages so their output can be inspected.

Use them to debug an unexpected mapping or to reuse an intermediate result elsewhere. The
end-to-end jobs call the same operators.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.analysis.identifiers import count_uris
from termloom.analysis.releases import fill_missing_columns
from termloom.functions.curies import is_builtin, extract_local_id, extract_prefix
from termloom.functions.text import decode_entities, has_ampersand
from termloom.operators import clean
from termloom.operators.consolidate import (
    EXAMPLES_PER_SOURCE,
    add_constants,
    consolidate,
    select_mapping_columns,
)
from termloom.operators.joins import convert_distinct
from termloom.operators.ordering import (
    assign_range_blocks,
    with_row_numbers,
    top_k_per_group,
)
from termloom.operators.render import with_sort_cells, assign_files, with_headers
from termloom.settings import Catalogue, Layout, Source
from termloom.sources.raw_files import RawFiles
from termloom.sources.text_lines import number_lines
from termloom.storage import Folder
from termloom.tables import Tables
from termloom.workflows.from_files import Delivery


def scan_auto_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected delimiter and the resulting column names for each raw file."""
    return (
        Tables(spark, data_dir)
        .raw_files()
        .headers.select("file_path", "delimiter", "names")
    )


def scan_mixed_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw file's numbered data lines, split on CRLF, CR and LF but not yet parsed."""
    lines_df = Tables(spark, data_dir).raw_files().data_lines()
    return number_lines(lines_df, "row_no").select("file_path", "row_no", "line")


def scan_tolerant(
    spark: SparkSession, data_dir: str, input_dir: str | None = None
) -> DataFrame:
    """Read a directory of delimited files as string fields; defaults to the unpacked downloads."""
    input_dir = input_dir or Tables(spark, data_dir).unpacked_files()
    return RawFiles.from_folder(Folder(spark, input_dir)).cells()


def _project_raw_files(tables: Tables, standard: bool) -> DataFrame:
    sources = [
        source
        for source in tables.sources
        if (source.layout == Layout.standard()) == standard
    ]
    return Delivery(tables.raw_files(), sources).rows()


def project_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns of standard-layout sources, with nulls for columns missing from a file."""
    return _project_raw_files(Tables(spark, data_dir), standard=True).drop(
        "object_label"
    )


def project_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select columns from each source's files according to its column map."""
    return _project_raw_files(Tables(spark, data_dir), standard=False).drop(
        "annotator", "annotation_date"
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace nulls in the published mappings with empty strings, for comparison with a build."""
    return fill_missing_columns(Tables(spark, data_dir).published)


def filter_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the annotations that have both a label and a tag."""
    return clean.drop_incomplete_rows(Tables(spark, data_dir)["annotations"])


def trim_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim Unicode whitespace from the fields of all annotations."""
    return clean.trim_cells(Tables(spark, data_dir)["annotations"])


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each annotation's tag into one row per URI, keeping duplicates."""
    uris_df = clean.explode_tags(Tables(spark, data_dir)["annotations"])
    return uris_df.select("record_id", "source_name", "uri")


def map_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode both labels of every trait annotation, calling the decoder on distinct values only."""
    traits_df = Tables(spark, data_dir).traits
    label_columns = ["property_value", "object_label"]
    return convert_distinct(
        clean.trim_cells(traits_df), label_columns, decode_entities, has_ampersand
    )


def attach_object_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each parsed row's URI to a CURIE, dropping unresolved rows."""
    resolved_df = Tables(spark, data_dir).resolved()
    return resolved_df.select(
        "record_id", "source_name", "subject_label", "uri", "object_id"
    )


def prefer_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resolved URI's CURIE with both its registered and its preferred prefix."""
    tables = Tables(spark, data_dir)
    registered_df = tables.uri_registry.attach_ids(
        tables.parsed().select("uri").distinct()
    )
    preferred_df = tables.registry.resolve(
        registered_df.selectExpr("uri", "object_id AS registered_id")
    )
    return preferred_df.select("uri", "registered_id", "object_id")


def unresolved_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parsed rows that a build skips because their URI does not resolve."""
    tables = Tables(spark, data_dir)
    unresolved_df = tables.registry.unresolved(tables.parsed())
    return unresolved_df.select("record_id", "source_name", "subject_label", "uri")


def unresolved_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unresolved rows per source."""
    unresolved_df = unresolved_rows(spark, data_dir)
    return unresolved_df.groupBy("source_name").agg(F.count("*").alias("skipped_rows"))


def unresolved_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source's first five unresolved URIs in sort order, with their row counts."""
    uri_counts_df = count_uris(unresolved_rows(spark, data_dir))
    return top_k_per_group(
        uri_counts_df, ["source_name"], ["uri"], EXAMPLES_PER_SOURCE, "place"
    )


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmerged resolved rows, without provenance columns that prevent deduplication."""
    return select_mapping_columns(Tables(spark, data_dir).resolved())


def add_mapping_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the constant predicate and justification columns to the unmerged rows."""
    return add_constants(conform_columns(spark, data_dir))


def merge_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate mappings and collect the authors of each, ignoring dates."""
    return consolidate(Tables(spark, data_dir).resolved().drop("mapping_date"))


def earliest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate mappings and keep the earliest date of each, ignoring authors."""
    return consolidate(Tables(spark, data_dir).resolved().drop("author_label"))


def distinct_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate mappings, ignoring both authors and dates."""
    return consolidate(
        Tables(spark, data_dir).resolved().drop("author_label", "mapping_date")
    )


def consolidate_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping sets with authors and dates merged, as a lazy plan that writes nothing."""
    return Tables(spark, data_dir).mappings()


def build_mapping_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publishable mappings of the configured sources, with their prefix expansions."""
    tables = Tables(spark, data_dir)
    build = tables.build(tables.sources)
    return build.publishable.select(*build.mappings.columns, "expansion")


def project_sssom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mappings of all layouts in file column order, with nulls for missing columns."""
    return select_mapping_columns(Tables(spark, data_dir).all_mappings())


def split_curies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each published CURIE into a prefix and a local ID at its first colon."""
    ids_df = Tables(spark, data_dir).published.select("object_id").distinct()
    return ids_df.withColumns(
        {
            "prefix": extract_prefix("object_id"),
            "local_id": extract_local_id("object_id"),
        }
    )


def exclude_builtin_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the prefixes that each source must declare; built-in prefixes need no declaration."""
    prefixes_df = (
        Tables(spark, data_dir).resolved().select("source_name", "prefix").distinct()
    )
    return prefixes_df.where(~is_builtin("prefix"))


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a bucket and an output file to each mapping of the sharded sources."""
    tables = Tables(spark, data_dir)
    sharded_sources = tables.sharded_sources
    return assign_files(tables.build(sharded_sources).mappings, sharded_sources)


def _number_sorted_mappings(
    df: DataFrame, group_col: str, set_orders: Mapping[str, Sequence[str]]
) -> DataFrame:
    keyed_df, _ = with_sort_cells(df, set_orders)
    numbered_df = with_row_numbers(
        assign_range_blocks(keyed_df, [group_col, "cells"]),
        [group_col],
        ["cells"],
        "row_no",
    )
    return numbered_df.select(
        group_col, "row_no", "subject_label", "subject_category", "object_id"
    )


def sort_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each mapping a row number within its source's sorted mapping set."""
    build = Tables(spark, data_dir).build()
    unsharded_orders = build.set_orders([Source(name) for name in build.totals])
    return _number_sorted_mappings(
        build.mappings.withColumn("bucket", F.lit(None)),
        "source_name",
        unsharded_orders,
    )


def sort_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each mapping of a sharded source a row number within its shard."""
    return _number_sorted_mappings(assign_shards(spark, data_dir), "set_path", {})


def build_curie_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the prefixes and expansions that each file of the next release would declare."""
    return (
        Tables(spark, data_dir).next_files().select("set_path", F.inline("curie_map"))
    )


def render_set_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the metadata header of each file in the next release as a single string."""
    tables = Tables(spark, data_dir)
    files_df = with_headers(tables.next_files(), tables.sources, Catalogue().base_url)
    return files_df.select("set_path", F.array_join("header", "\n").alias("metadata"))
