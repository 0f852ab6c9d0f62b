"""Read published SSSOM/TSV files back into a DataFrame.

Cells may contain line feeds, and Spark's multiline CSV reader would read each file in one task.
Instead, files are read in splits, and a running count of quotes identifies record boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.curies import extract_local_id, extract_prefix
from termloom.functions.quoting import split_record, unquote_cell, unquote_header_value
from termloom.operators.joins import LookupTable, lookup_join
from termloom.operators.ordering import with_running_sums
from termloom.runtime import materialize
from termloom.sources.text_lines import read_lf_lines
from termloom.standard import FILE_SUFFIX, MAPPING_COLUMNS
from termloom.storage import Folder

# Maps header keys to output column names.
_METADATA_COLUMNS = {
    "mapping_set_id": "mapping_set_id",
    "mapping_set_description": "description",
    "subject_source": "subject_source",
}
_PREFIX_DECLARATION_PATTERN = r"(?s)\A#  (.*?): (.*)"


def read_mapping_folder(folder: Folder) -> DataFrame:
    """Read the mapping files under `folder`, returning one row per mapping.

    The result has `set_path`, `row_no`, the mapping columns (null where a file lacks one), the
    file's `mapping_set_id`, `description` and `subject_source`, and `object_uri` expanded with the
    file's own prefix map. Only the leading `#` lines of a file are metadata. Raises `ValueError`
    if the column header that follows them lacks `subject_label` or `object_id`.
    """
    lines_df = read_lf_lines(folder, FILE_SUFFIX).withColumn(
        "at", F.struct("block", "position")
    )
    is_comment = F.col("line").startswith("#")
    column_headers = LookupTable.of(
        lines_df.where(~is_comment)
        .groupBy("file_path")
        .agg(
            F.min("at").alias("names_at"),
            F.split(F.min_by("line", "at"), "\t").alias("names"),
        )
    )
    missing_columns = F.array_except(F.lit(["subject_label", "object_id"]), "names")
    if malformed := column_headers.rows.where(F.size(missing_columns) > 0).first():
        raise ValueError(
            f"{malformed.file_path} lacks the columns subject_label and object_id"
        )
    lines_df = column_headers.join(lines_df, ["file_path"])
    header_df = materialize(
        lines_df.where(F.col("at") < F.col("names_at")).select(
            "file_path", "at", "line"
        )
    )
    records_df = _assemble_records(lines_df.where(F.col("at") > F.col("names_at")))

    files_df = column_headers.rows.join(_metadata(header_df), "file_path", "left")
    mappings_df = lookup_join(records_df, files_df, ["file_path"]).select(
        "file_path",
        "row_no",
        *map(_extract_cell, MAPPING_COLUMNS),
        *_METADATA_COLUMNS.values(),
    )
    expanded_df = lookup_join(
        mappings_df.withColumn("prefix", extract_prefix("object_id")),
        _parse_prefix_declarations(header_df),
        ["file_path", "prefix"],
        "left",
    )
    return expanded_df.select(
        F.col("file_path").alias("set_path"),
        *mappings_df.columns[1:],
        F.concat("expansion", extract_local_id("object_id")).alias("object_uri"),
    )


def _assemble_records(body_df: DataFrame) -> DataFrame:
    """Group lines into records. A line starts a record if an even number of quotes precedes it."""
    line = F.col("line")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    lines_df = body_df.select(
        "file_path", "block", "position", "line", quote_count.alias("quotes")
    )
    lines_df = with_running_sums(
        lines_df, ["file_path"], ["position"], {"quotes_so_far": F.col("quotes")}
    )
    is_record_start = (F.col("quotes_so_far") - F.col("quotes")) % 2 == 0
    lines_df = lines_df.where(~is_record_start | (line != ""))
    lines_df = with_running_sums(
        lines_df, ["file_path"], ["position"], {"row_no": is_record_start.cast("int")}
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "position", "line")))
    return (
        lines_df.groupBy("row_no", "file_path")
        .agg(F.array_join(sorted_lines["line"], "\n").alias("record"))
        .select("file_path", "row_no", split_record(F.col("record")).alias("cells"))
    )


def _extract_cell(name: str) -> Column:
    index = F.array_position("names", name).cast("int") - 1
    return unquote_cell(F.get("cells", index)).alias(name)


def _metadata(header_df: DataFrame) -> DataFrame:
    def extract_value(key: str) -> Column:
        key_prefix = f"#{key}: "
        value = F.when(
            F.col("line").startswith(key_prefix),
            F.substr("line", F.lit(len(key_prefix) + 1)),
        )
        return unquote_header_value(F.min(value))

    return header_df.groupBy("file_path").agg(
        *[extract_value(key).alias(name) for key, name in _METADATA_COLUMNS.items()]
    )


def _parse_prefix_declarations(header_df: DataFrame) -> DataFrame:
    expansion = unquote_header_value(
        F.regexp_extract("line", _PREFIX_DECLARATION_PATTERN, 2)
    )
    return (
        header_df.where(F.col("line").rlike(_PREFIX_DECLARATION_PATTERN))
        .groupBy(
            "file_path",
            F.regexp_extract("line", _PREFIX_DECLARATION_PATTERN, 1).alias("prefix"),
        )
        .agg(F.min_by(expansion, "at").alias("expansion"))
    )
