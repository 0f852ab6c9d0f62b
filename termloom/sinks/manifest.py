"""Build and write the YAML manifest that lists the mapping files of a release."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from termloom.runtime import collect_bounded, parameter_table
from termloom.settings import Catalogue, Source
from termloom.standard import FILE_SUFFIX
from termloom.storage import Folder

MANIFEST_NAME = "mappings.yml"
SETS_FOLDER = "mappings"
MAX_FILES = 1_000_000

_ENTRY_FIELDS = ("mapping_set_id", "local_name", "mapping_set_group")

# Strings that safely round-trip as plain YAML scalars. All other values are quoted.
_PLAIN_YAML_SCALAR = re.compile(
    r"(?!(?:true|false|null|yes|no|on|off|y|n)\Z)[a-z](?:[ :]?[\w./-])*", re.I | re.A
)


def build_manifest_entries(
    files_df: DataFrame, sources: Sequence[Source], base_url: str
) -> DataFrame:
    """Build manifest entries, with each source's `config_order`, from a `set_path` file listing.

    A sharded source matches all mapping files directly in its directory, including obsolete
    shards. An unsharded source matches the single top-level file named after it.
    """
    source_locations_df = parameter_table(
        files_df.sparkSession,
        [
            (
                source.name + (FILE_SUFFIX if source.shard_count is None else "/"),
                source.name,
                source.order,
            )
            for source in sources
        ],
        "location string, source_name string, config_order int",
    )
    path = F.col("set_path")
    parent_dir = F.regexp_extract(path, r"(?s)\A.*/", 0)
    file_locations_df = files_df.where(path.endswith(FILE_SUFFIX)).select(
        path, F.when(path.contains("/"), parent_dir).otherwise(path).alias("location")
    )
    return file_locations_df.join(source_locations_df, "location").select(
        "config_order",
        F.concat(F.lit(f"{base_url}/"), path).alias("mapping_set_id"),
        F.concat(F.lit(f"{SETS_FOLDER}/"), path).alias("local_name"),
        F.col("source_name").alias("mapping_set_group"),
    )


def write_manifest(entries_df: DataFrame, catalogue: Catalogue, folder: Folder) -> None:
    """Write catalogue metadata, then the `build_manifest_entries` rows by source order and path."""
    rows = collect_bounded(entries_df, MAX_FILES, "mapping files")
    rows.sort(key=lambda row: (row.config_order, row.local_name))
    lines = [
        _format_yaml_line("mapping_registry_id", catalogue.registry_id),
        _format_yaml_line("mapping_registry_title", catalogue.title),
        _format_yaml_line("mapping_registry_description", catalogue.description),
        _format_yaml_line("homepage", catalogue.homepage),
        _format_yaml_line("issue_tracker", catalogue.issue_tracker),
        "mapping_set_references:\n" if rows else "mapping_set_references: []\n",
        *map(_format_entry, rows),
    ]
    folder.write_text(MANIFEST_NAME, "".join(lines))


def _format_entry(row: Row) -> str:
    return "- " + "  ".join(
        _format_yaml_line(name, row[name]) for name in _ENTRY_FIELDS
    )


def _format_yaml_line(key: str, value: str) -> str:
    return f"{key}: {value if _PLAIN_YAML_SCALAR.fullmatch(value) else json.dumps(value, ensure_ascii=False)}\n"
