"""Assign mappings to output files, and render the files' headers and rows as text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.curies import is_builtin, extract_prefix
from termloom.functions.quoting import quote_cell, quote_header_value
from termloom.functions.shards import shard_index, set_path, shard_hash
from termloom.functions.text import empty_to_null
from termloom.operators.grouping import sorted_set
from termloom.runtime import parameter_table
from termloom.settings import Layout, Source
from termloom.standard import MAPPING_COLUMNS, SUBJECT_TYPE

# Sort orders for unsharded sets and shards. Both cover a full key, so output is deterministic.
SET_ORDER = ("subject_label", "subject_category", "object_label", "object_id")
SHARD_ORDER = (
    "subject_label",
    "object_id",
    "author_label",
    "mapping_date",
    "subject_category",
    "object_label",
)


def set_order(layout: Layout, decoded: Sequence[str]) -> tuple[str, ...]:
    """Return the established sort order of an unsharded source's file, which keeps diffs stable.

    This is `SET_ORDER`, with label and category ordered as in the column map. Label columns that
    were `decoded` (because a raw value contained an ampersand) move to just before the id.
    """
    label, category, term_label, term_id = SET_ORDER
    leading = [category, label] if layout.lists_category_first else [label, category]
    return (
        *(name for name in [*leading, term_label] if name not in decoded),
        *decoded,
        term_id,
    )


def assign_files(mappings: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Return the mappings of `sources` with `set_path` and, for sharded sources, `bucket`."""
    shard_counts = parameter_table(
        mappings.sparkSession,
        [(source.name, source.shard_count) for source in sources],
        "source_name string, shard_count int",
    )
    return (
        mappings.join(shard_counts, "source_name")
        .withColumn(
            "bucket",
            shard_index(shard_hash("subject_label", "object_id"), "shard_count"),
        )
        .withColumn("set_path", set_path("source_name", F.col("bucket")))
        .drop("shard_count")
    )


def summarize_files(mappings: DataFrame) -> DataFrame:
    """Return the `source_name`, `curie_map`, `columns` and `mappings` count for each `set_path`.

    A file declares only the prefixes it uses, each with the minimum `expansion` across the whole
    source so that shards are consistent. `columns` omits columns that are all null in the file.
    """
    columns = [name for name in MAPPING_COLUMNS if name in mappings.columns]
    source_expansion = F.min("expansion").over(
        Window.partitionBy("source_name", "prefix")
    )
    prefix_counts = (
        mappings.groupBy(
            "set_path",
            "source_name",
            extract_prefix("object_id").alias("prefix"),
            "expansion",
        )
        .agg(*[F.count(name).alias(name) for name in columns])
        .withColumn("expansion", source_expansion)
    )
    is_declared = ~is_builtin("prefix") & F.col("expansion").isNotNull()
    entries = sorted_set(F.when(is_declared, F.struct("prefix", "expansion")))
    # Deduplicate by prefix. Duplicates only occur in files that contain multiple sources.
    curie_map = F.filter(
        entries, lambda entry, i: ~entry.prefix.eqNullSafe(F.get(entries, i - 1).prefix)
    )
    populated_cols = F.array_compact(
        F.array([F.when(F.sum(name) > 0, name) for name in columns])
    )
    return prefix_counts.groupBy("set_path").agg(
        F.min("source_name").alias("source_name"),
        curie_map.alias("curie_map"),
        populated_cols.alias("columns"),
        F.sum("object_id").alias("mappings"),
    )


def with_headers(
    files: DataFrame, sources: Sequence[Source], base_url: str
) -> DataFrame:
    """Add `header`, the lines of the commented YAML block, to the output of `summarize_files`."""
    source_metadata = parameter_table(
        files.sparkSession,
        [
            (source.name, source.description, source.subject_source)
            for source in sources
        ],
        "source_name string, description string, subject_source string",
    )

    def format_prefix_entry(entry: Column) -> Column:
        return F.concat(
            F.lit("#  "), entry.prefix, F.lit(": "), quote_header_value(entry.expansion)
        )

    def format_optional_field(key: str, value_col: str) -> Column:
        return F.concat(
            F.lit(f"#{key}: "), quote_header_value(empty_to_null(value_col))
        )

    lines = F.concat(
        F.array(F.when(F.size("curie_map") > 0, "#curie_map:")),
        F.transform("curie_map", format_prefix_entry),
        F.array(
            F.concat(F.lit(f"#mapping_set_id: {base_url}/"), "set_path"),
            format_optional_field("mapping_set_description", "description"),
            F.lit(f"#subject_type: {SUBJECT_TYPE}"),
            format_optional_field("subject_source", "subject_source"),
        ),
    )
    files_with_metadata = files.join(source_metadata, "source_name", "left")
    return files_with_metadata.select(
        *files.columns, F.array_compact(lines).alias("header")
    )


def explode_header_lines(files: DataFrame) -> DataFrame:
    """Explode each file's `header` into rows of `set_path`, `line_no` and `line`."""
    lines = files.select("set_path", F.posexplode("header").alias("index", "line"))
    return lines.select(
        "set_path", (F.col("index").cast("long") + 1).alias("line_no"), "line"
    )


def with_sort_cells(
    mappings: DataFrame, set_orders: Mapping[str, Sequence[str]]
) -> tuple[DataFrame, list[list[str]]]:
    """Add `cells`, an array of each mapping's values in the sort-column order of its file.

    Also return the column orders, which the added `arrangement` column indexes. Unsharded sources
    use their entry in `set_orders`, defaulting to `SET_ORDER`.
    """
    columns = [name for name in MAPPING_COLUMNS if name in mappings.columns]
    sources_by_order = defaultdict(list)
    for source, order in set_orders.items():
        sources_by_order[tuple(order)].append(source)
    order_index = F.when(F.col("bucket").isNotNull(), 1)
    for index, sources in enumerate(sources_by_order.values(), start=2):
        order_index = order_index.when(F.col("source_name").isin(sources), index)
    col_orders = [
        [name for name in dict.fromkeys([*order, *columns]) if name in columns]
        for order in (SET_ORDER, SHARD_ORDER, *sources_by_order)
    ]
    cells = [
        F.when(F.col("arrangement") == i, F.array(cols))
        for i, cols in enumerate(col_orders)
    ]
    indexed = mappings.withColumn("arrangement", order_index.otherwise(0))
    return indexed.withColumn("cells", F.coalesce(*cells)), col_orders


def build_file_lines(
    mappings: DataFrame, files: DataFrame, set_orders: Mapping[str, Sequence[str]]
) -> tuple[DataFrame, Column]:
    """Return all file content as (`path`, `section`, `cells`) rows, and a line-rendering column.

    `section` sorts header lines and column names first. The cells also serve as the sort key, so
    each value is shuffled only once and the line is rendered after the sort.
    """
    with_cells, col_orders = with_sort_cells(mappings, set_orders)
    data_rows = with_cells.select(
        F.col("set_path").alias("path"),
        F.lit(2**31 - 1).alias("section"),
        "cells",
        "arrangement",
    )
    header_lines = F.array_append("header", F.array_join("columns", "\t"))
    header_rows = files.select("set_path", F.posexplode(header_lines)).select(
        "set_path", "pos", F.array("col"), F.lit(None)
    )

    def render_cell(name: str) -> Column:
        positions = F.lit([columns.index(name) for columns in col_orders])
        return quote_cell(F.get("cells", F.get(positions, "arrangement")))

    tsv_row = F.concat_ws(
        "\t", *[render_cell(c) for c in MAPPING_COLUMNS if c in mappings.columns]
    )
    line = F.when(F.col("arrangement").isNull(), F.get("cells", 0)).otherwise(tsv_row)
    return data_rows.union(header_rows), line.alias("line")
