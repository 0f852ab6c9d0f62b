"""Build and publish a release from raw files, processing all sources in a single pass.

If a pass fails, the sources are bisected to isolate the ones that caused the failure.
"""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from termloom.faults import HANDLED_ERRORS, format_error_chain, isolate_failures
from termloom.operators.clean import MAPPING_NAMES
from termloom.operators.consolidate import Build
from termloom.operators.grouping import sorted_set
from termloom.operators.layouts import COMMON_CELLS, check_headers, extract_common_cells
from termloom.operators.render import assign_files
from termloom.operators.resolve import PrefixRegistry
from termloom.runtime import collect_bounded, local_table, materialize, scratch_scope
from termloom.settings import MAX_SOURCES, Catalogue, Source
from termloom.sinks.release import Release
from termloom.sinks.reports import log_unresolved
from termloom.sources.raw_files import RawFiles
from termloom.sources.schemas import read_table
from termloom.storage import Folder

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = (
    "source_name string, status string, failed_at string, parsed_rows bigint, "
    "unresolved_rows bigint, mappings bigint, files_written bigint, manifest_written boolean"
)


def _collect_source_errors(
    action: Callable[[Sequence[Source]], object], sources: Sequence[Source]
) -> dict:
    """Run `action` on as many `sources` as possible and return any errors by source name."""
    return {source.name: error for source, error in isolate_failures(action, sources)}


class Delivery:
    """Raw files matched to their sources, with all headers validated before the build.

    `usable` lists the sources to build. `skipped` maps every other source to its status: `missing`,
    `failed` or, in `strict` mode, `not_run` because an earlier source failed. `failed_at` maps each
    failed source to the failing step: `read` (for those in `read_errors`), `header` or `write`.
    """

    def __init__(
        self,
        files: RawFiles,
        sources: Sequence[Source],
        strict: bool = False,
        read_errors: Mapping[str, Exception] | None = None,
    ):
        self._files = files
        self._sources = list(sources)
        self._strict = strict
        self._checked = materialize(check_headers(files.header_plan, sources))
        self._findings = self._findings_by_source()
        self.skipped: dict[str, str] = {}
        self.failed_at: dict[str, str] = {}
        for source in sources:
            if source.name not in self.skipped:
                self._examine(source, (read_errors or {}).get(source.name))

    @property
    def usable(self) -> list[Source]:
        return [source for source in self._sources if source.name not in self.skipped]

    @property
    def was_cut_short(self) -> bool:
        return self._strict and bool(self.failed_at)

    def _findings_by_source(self) -> dict[str, Row]:
        checks_df = (
            self._checked.where(F.col("verdict") != "unknown_file")
            .withColumn("missing_column", F.explode_outer("missing_columns"))
            .groupBy("source_name")
            .agg(
                F.min(F.when(F.col("verdict") != "ok", F.col("file_path"))).alias(
                    "bad_file"
                ),
                sorted_set("missing_column").alias("missing"),
                *[F.count(f"cell_at.{cell}").alias(cell) for cell in COMMON_CELLS],
            )
        )
        return {
            row.source_name: row
            for row in collect_bounded(checks_df, MAX_SOURCES, "sources")
        }

    def _examine(self, source: Source, read_error: Exception | None) -> None:
        header_check = self._findings.get(source.name)
        if read_error:
            self._fail(
                source, "read", f"failed to read, {format_error_chain(read_error)}"
            )
        elif header_check is None:
            log.warning(
                "%s: skipped, no file is named %s", source.name, source.file_name
            )
            self.skipped[source.name] = "missing"
        elif header_check.bad_file is not None:
            reason = (
                f"missing columns {header_check.missing}"
                if header_check.missing
                else "bad column map"
            )
            self._fail(source, "header", f"failed at {header_check.bad_file}, {reason}")

    def _fail(self, source: Source, step: str, message: str) -> None:
        log.error("%s: %s", source.name, message)
        if self._strict:
            remaining_sources = self._sources[self._sources.index(source) + 1 :]
            self.skipped.update({other.name: "not_run" for other in remaining_sources})
            self.failed_at.clear()
        self.skipped[source.name], self.failed_at[source.name] = "failed", step

    def rows(self) -> DataFrame:
        """Return the data lines of the usable sources as raw cells in the common layout."""
        is_usable = F.col("source_name").isin([source.name for source in self.usable])
        accepted_df = self._checked.where(is_usable & (F.col("verdict") == "ok"))
        return extract_common_cells(self._files.data_lines(accepted_df))

    def build(self, registry: PrefixRegistry) -> Build:
        """Build the mapping sets of the usable sources."""
        return Build.of(self.rows(), self.usable, registry)

    def publish(self, build: Build, release: Release) -> Counter:
        """Write the mapping files of the usable sources and return the file count per source.

        A source's files include only the optional columns present in at least one of its inputs.
        A source whose files cannot be written is marked as failed.
        """
        mappings_df, masked_cols = build.publishable, {}
        for cell in COMMON_CELLS:
            if (column := MAPPING_NAMES.get(cell, cell)) in mappings_df.columns:
                sources_with_column = [
                    name for name, check in self._findings.items() if check[cell]
                ]
                masked_cols[column] = F.when(
                    F.col("source_name").isin(sources_with_column), F.col(column)
                )
        mappings_df, staged_by_source, paths_by_source = (
            mappings_df.withColumns(masked_cols),
            {},
            defaultdict(list),
        )

        def stage_files(sources: Sequence[Source]) -> None:
            assigned_df = assign_files(mappings_df, sources)
            set_orders = build.set_orders(sources)
            staged, listing = stack.enter_context(
                release.stage(assigned_df, sources, set_orders)
            )
            for file in listing:
                staged_by_source[file.source_name] = staged
                paths_by_source[file.source_name].append(file.set_path)

        def publish_staged_files(sources: Sequence[Source]) -> None:
            for name in staged_by_source.keys() & {source.name for source in sources}:
                staged_by_source[name].publish(paths_by_source[name])

        with ExitStack() as stack:
            errors = _collect_source_errors(stage_files, self.usable)
            for source in self.usable:
                if source.name not in self.skipped:
                    errors |= _collect_source_errors(publish_staged_files, [source])
                    if error := errors.get(source.name):
                        self._fail(
                            source,
                            "write",
                            f"failed to write, {format_error_chain(error)}",
                        )
        return Counter(
            {source.name: len(paths_by_source[source.name]) for source in self.usable}
        )


def _build_from_folder(
    folder: Folder, sources: Sequence[Source], registry: PrefixRegistry, strict: bool
) -> tuple[Delivery, Build]:
    """Build from the files in `folder` that match `sources`, skipping unreadable sources."""
    if not folder.exists():
        raise FileNotFoundError(f"there is no input folder {folder.uri}")
    listing = folder.files(hidden=True)

    def read_source_files(selected_sources: Sequence[Source]) -> RawFiles:
        file_names = {source.file_name for source in selected_sources}
        paths = [path for path in listing if path.rpartition("/")[2] in file_names]
        return RawFiles.for_one_pass(folder, paths)

    def build_readable_sources(
        read_errors: Mapping[str, Exception],
    ) -> tuple[Delivery, Build]:
        files = read_source_files(
            [source for source in sources if source.name not in read_errors]
        )
        delivery = Delivery(files, sources, strict, read_errors)
        return delivery, delivery.build(registry)

    try:
        return build_readable_sources({})
    except HANDLED_ERRORS:
        read_errors = _collect_source_errors(
            lambda subset: read_source_files(subset).lines.count(), sources
        )
        if not read_errors:
            raise
    return build_readable_sources(read_errors)


def build_release(
    spark: SparkSession,
    sources: Sequence[Source],
    registry: PrefixRegistry,
    input_dir: str,
    output_dir: str,
    *,
    input_format: str = "text",
    strict: bool = False,
    catalogue: Catalogue = Catalogue(),
    set_order: Sequence[str] | None = None,
) -> DataFrame:
    """Build and publish every source that has files in `input_dir`, then write the manifest.

    `input_dir` is a folder of files (`text`) or a Parquet archive of downloaded chunks (`chunks`).
    Missing and empty sources produce no output. A source that cannot be read, has an invalid header
    or cannot be written is logged and skipped. With `strict`, it aborts the run instead, and only
    the preceding sources are published, without a manifest. Returns one `SUMMARY_SCHEMA` row per
    source.
    """
    if input_format not in ("text", "chunks"):
        raise ValueError(
            f"input_format must be 'text' or 'chunks', not {input_format!r}"
        )
    release = Release(spark, output_dir, catalogue, set_order)
    with scratch_scope(spark):
        if input_format == "text":
            folder = Folder(spark, input_dir)
            delivery, build = _build_from_folder(folder, sources, registry, strict)
        else:
            chunks_df = read_table(spark, "source_chunks", input_dir)
            delivery = Delivery(RawFiles.from_chunks(chunks_df), sources, strict)
            build = delivery.build(registry)
        log_unresolved(build.unresolved_report)
        totals = build.totals
        file_counts = delivery.publish(build, release)
    is_finished = not delivery.was_cut_short
    if is_finished:
        release.write_manifest(sources)

    summary_rows = []
    for name in (source.name for source in sources):
        status = delivery.skipped.get(name) or (
            "built" if file_counts[name] else "empty"
        )
        if status == "empty":
            log.warning("%s: no mappings, nothing written", name)
        stats = None if name in delivery.skipped else totals.get(name)
        counts = (
            (stats.parsed_rows, stats.unresolved_rows, stats.mappings)
            if stats
            else (0, 0, 0)
        )
        failed_at = delivery.failed_at.get(name, "")
        summary_rows.append(
            (name, status, failed_at, *counts, file_counts[name], is_finished)
        )
    return local_table(spark, summary_rows, SUMMARY_SCHEMA)
