"""A release folder: mapping files under `mappings/`, and the manifest `mappings.yml`."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from termloom.operators.render import summarize_files, build_file_lines, with_headers
from termloom.runtime import collect_bounded, local_table, materialize
from termloom.settings import Catalogue, Source
from termloom.sinks.manifest import (
    MANIFEST_NAME,
    MAX_FILES,
    SETS_FOLDER,
    build_manifest_entries,
    write_manifest,
)
from termloom.sinks.text_files import StagedFiles, stage_files
from termloom.sources.mapping_files import read_mapping_folder
from termloom.sources.text_lines import number_lines, read_lf_lines
from termloom.standard import FILE_SUFFIX
from termloom.storage import Folder


class Release:
    """Writes and reads one release. Files for which a run has no rows are left unchanged.

    `set_order` overrides the sort columns of all unsharded files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalogue: Catalogue = Catalogue(),
        set_order: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.sets = self.root.child(SETS_FOLDER)
        self.catalogue = catalogue
        self.set_order = set_order
        self.sets.create()

    @contextmanager
    def stage(
        self,
        assigned_df: DataFrame,
        sources: Sequence[Source],
        set_orders: Mapping[str, Sequence[str]] | None = None,
        curie_maps: DataFrame | None = None,
    ) -> Iterator[tuple[StagedFiles, list[Row]]]:
        """Write the output of `assign_files` to a staging folder, for the caller to publish.

        Also yields each file's `set_path`, `source_name` and number of `mappings`. A file listed
        in `curie_maps` (set_path, curie_map) declares that map, whichever prefixes its rows use.
        """
        files_df = summarize_files(assigned_df)
        if curie_maps is not None:
            overrides_df = curie_maps.selectExpr("set_path", "curie_map AS given")
            files_df = files_df.join(overrides_df, "set_path", "left")
            files_df = files_df.withColumn(
                "curie_map", F.coalesce("given", "curie_map")
            ).drop("given")
        files_df = materialize(with_headers(files_df, sources, self.catalogue.base_url))
        summary_df = files_df.select("set_path", "source_name", "mappings")
        file_summaries = sorted(collect_bounded(summary_df, MAX_FILES, "mapping files"))
        if self.set_order:
            set_orders = {file.source_name: self.set_order for file in file_summaries}
        rows_df, line_expr = build_file_lines(assigned_df, files_df, set_orders or {})
        with stage_files(rows_df, ["section", "cells"], self.sets, line_expr) as staged:
            yield staged, file_summaries

    def publish(
        self, assigned_df: DataFrame, sources: Sequence[Source], **stage_options
    ) -> list[Row]:
        """Stage and publish the output of `assign_files`, overwriting each affected file."""
        with self.stage(assigned_df, sources, **stage_options) as (
            staged,
            file_summaries,
        ):
            staged.publish(staged.uris)
        return file_summaries

    def paths(self) -> list[str]:
        """List the current mapping files, including hidden ones."""
        return [
            path for path in self.sets.files(hidden=True) if path.endswith(FILE_SUFFIX)
        ]

    @property
    def has_manifest(self) -> bool:
        """Whether the manifest exists, meaning that a run has completed this release."""
        return self.root.exists(MANIFEST_NAME)

    def write_manifest(self, sources: Sequence[Source]) -> None:
        """Write the manifest for the current files of `sources`."""
        files_df = local_table(self.spark, zip(self.paths()), "set_path string")
        write_manifest(
            build_manifest_entries(files_df, sources, self.catalogue.base_url),
            self.catalogue,
            self.root,
        )

    def mappings(self) -> DataFrame:
        """Return a snapshot of the current mappings, unaffected by later file overwrites."""
        return read_mapping_folder(self.sets)

    def lines(self) -> DataFrame:
        """Return the raw lines of the mapping files as `set_path`, `line_no` and `line`."""
        lines_df = number_lines(read_lf_lines(self.sets, FILE_SUFFIX), "line_no")
        return lines_df.select(F.col("file_path").alias("set_path"), "line_no", "line")
