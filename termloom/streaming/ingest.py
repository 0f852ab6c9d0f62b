"""Exactly-once ingestion of raw files and annotation records."""

from __future__ import annotations

import logging
from collections.abc import Sequence, Set

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.faults import (
    HANDLED_ERRORS,
    format_error_chain,
    is_corruption_error,
    isolate_failures,
)
from termloom.operators.layouts import COMMON_CELLS, check_headers, extract_common_cells
from termloom.runtime import collect_bounded, materialize, scratch_scope
from termloom.settings import Source
from termloom.sinks.manifest import MAX_FILES
from termloom.sources.arrivals import IngestLog
from termloom.sources.raw_files import RawFiles
from termloom.sources.schemas import SCHEMAS
from termloom.sources.text_lines import number_lines, read_lines
from termloom.storage import Folder, is_hidden
from termloom.streaming.job import StreamJob

log = logging.getLogger(__name__)


def deduplicate_records(stream: DataFrame) -> DataFrame:
    """Deduplicate by `record_id`, however late duplicates arrive. Only the ids are kept as state.

    Spark's streaming deduplication has no map-side combine, so duplicates within each Arrow batch
    are dropped first. This keeps a heavily duplicated record from skewing the task for its id.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.take(
                np.unique(batch["record_id"].to_numpy(), return_index=True)[1]
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        ["record_id"]
    )


class RecordStore(StreamJob):
    """Append each annotation record to a table exactly once."""

    def __init__(self, spark: SparkSession, work_dir: str):
        super().__init__(spark, work_dir)
        self.records = self.table("records", SCHEMAS["annotations"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_records(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.store_stateful(self.records, batch, batch_id)

    def result(self) -> DataFrame:
        return self.records.read()


class FileIngest(StreamJob):
    """Append the lines of files with valid headers in the common layout, and quarantine the rest.

    A file that matches no source is quarantined as `unknown_file` without being opened. A corrupt
    file is quarantined as `unreadable`, and none of its lines are stored. Any other read error,
    such as a storage outage, stops the stream, and a restart retries the same files.

    Spark's file source skips empty files and names that start with `_` or `.`, so the job also
    lists the streamed folder, `landing_dir`, for empty files and hidden files that match a source.
    Files must be complete when they land, and are not reprocessed.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        sources: Sequence[Source],
        landing_dir: str,
    ):
        super().__init__(spark, work_dir)
        self.sources = sources
        self.landing = Folder(spark, landing_dir)
        self._file_names = {source.file_name for source in sources}
        self._listed = IngestLog(Folder(spark, f"{work_dir}/listed"))
        cells_ddl = ", ".join(f"{cell} string" for cell in COMMON_CELLS)
        self.lines = self.table(
            "lines", f"source_name string, file_path string, row_no bigint, {cells_ddl}"
        )
        self.quarantine = self.table(
            "quarantine",
            "file_path string, source_name string, verdict string, missing_columns array<string>",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        file_rows = collect_bounded(batch, MAX_FILES, "files in a batch")
        self._store({row.file_path for row in file_rows}, batch_id)
        self._take_listed_files()

    def catch_up(self, stream: DataFrame) -> None:
        super().catch_up(stream)
        with scratch_scope(self.spark):
            self._take_listed_files()

    def _take_listed_files(self) -> None:
        """Ingest the empty and hidden files that Spark's file source skips.

        The log entry is written ahead of the data, so a restart stores the same files or none.
        """

        def store_last_entry() -> None:
            for entry in self._listed.entries()[-1:]:
                if not self.lines.has(entry):
                    paths = self._listed.listing().keys() - self._listed.listing(back=1)
                    self._store(paths, entry)

        store_last_entry()
        seen_files = self._listed.listing()
        new_files = {
            path: state
            for path, state in self.landing.files(hidden=True).items()
            if path not in seen_files
            and (self._is_named(path) if is_hidden(path) else not state.size)
        }
        if new_files:
            self._listed.record(seen_files | new_files)
            store_last_entry()

    def _is_named(self, path: str) -> bool:
        return path.rpartition("/")[2] in self._file_names

    def _read(self, paths: Set[str]) -> tuple[RawFiles, list[str]]:
        """Return the raw files and the corrupt paths. Unknown and corrupt files have no lines."""

        def open_files(paths_to_open: Set[str]) -> RawFiles:
            return RawFiles.from_folder(
                self.landing, paths_to_open, unopened=paths - paths_to_open
            )

        known_paths = set(filter(self._is_named, paths))
        try:
            return open_files(known_paths), []
        except HANDLED_ERRORS as error:
            if not is_corruption_error(error):
                raise
        errors = dict(
            isolate_failures(
                lambda subset: read_lines(self.landing, subset).count(),
                sorted(known_paths),
            )
        )
        corrupt_paths = [
            path for path, error in errors.items() if is_corruption_error(error)
        ]
        for path in corrupt_paths:
            log.error("%s: quarantined, %s", path, format_error_chain(errors[path]))
        return open_files(known_paths.difference(corrupt_paths)), corrupt_paths

    def _store(self, paths: Set[str], batch_id: int | str) -> None:
        files, corrupt_paths = self._read(paths)
        checked_df = check_headers(files.header_plan, self.sources)
        is_readable = ~F.col("file_path").isin(corrupt_paths)
        validation_cols = {
            "verdict": F.when(is_readable, F.col("verdict")).otherwise("unreadable"),
            "missing_columns": F.when(is_readable, F.col("missing_columns")).otherwise(
                F.array()
            ),
        }
        checked_df = materialize(checked_df.withColumns(validation_cols))
        is_accepted = F.col("verdict") == "ok"
        self.quarantine.upsert(checked_df.where(~is_accepted), batch_id)
        lines_df = extract_common_cells(
            files.data_lines(checked_df.where(is_accepted)),
            ["file_path", "block", "position"],
        )
        self.lines.upsert(
            number_lines(lines_df, "row_no", per=["source_name"]), batch_id
        )

    def result(self) -> DataFrame:
        return self.lines.read()
