"""Match raw files to their sources and normalize their lines to a common schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import null_to_empty
from termloom.runtime import parameter_table
from termloom.settings import Source

# The columns that a build reads from each file.
COMMON_CELLS = (
    "property_value",
    "semantic_tag",
    "property_type",
    "annotator",
    "annotation_date",
    "object_label",
)


def check_headers(headers: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Validate `RawFiles.headers`, returning one row per file and source expecting that file name.

    Adds `source_name` (empty if no source matches), `missing_columns`, `verdict` (`ok`,
    `bad_header` or `unknown_file`) and `cell_at`, each column's 1-based field position or null.
    """
    layouts = parameter_table(
        headers.sparkSession,
        [
            (
                source.file_name,
                source.name,
                source.layout.required,
                source.layout.is_valid,
                [source.layout.columns.get(column) for column in COMMON_CELLS],
            )
            for source in sources
        ],
        "file_name string, source_name string, required array<string>, is_valid boolean, "
        "cell_names array<string>",
    )
    files = headers.withColumn("file_name", F.substring_index("file_path", "/", -1))
    missing = F.coalesce(F.array_except("required", "names"), F.array())
    status = (
        F.when(F.col("source_name").isNull(), "unknown_file")
        .when(F.col("is_valid") & (F.size(missing) == 0), "ok")
        .otherwise("bad_header")
    )
    positions = [
        F.nullifzero(F.array_position("names", F.get("cell_names", index)))
        .cast("int")
        .alias(column)
        for index, column in enumerate(COMMON_CELLS)
    ]
    return files.join(layouts, "file_name", "left").select(
        *headers.columns,
        null_to_empty("source_name").alias("source_name"),
        missing.alias("missing_columns"),
        status.alias("verdict"),
        F.struct(*positions).alias("cell_at"),
    )


def extract_common_cells(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select `source_name` and the raw `COMMON_CELLS` from data lines joined to `check_headers`.

    A value is empty if its line has too few fields, and null if its file has no such column.
    """
    columns = []
    for name in COMMON_CELLS:
        position = F.col("cell_at")[name]
        columns.append(
            F.when(
                position.isNotNull(),
                null_to_empty(F.try_element_at("fields", position)),
            ).alias(name)
        )
    return lines.select("source_name", *keep, *columns)
