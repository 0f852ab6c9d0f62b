"""Resumable release publishing: an interrupted run continues without redoing completed sources."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import batched
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.consolidate import Build
from termloom.operators.render import assign_files
from termloom.operators.resolve import PrefixRegistry
from termloom.runtime import local_table
from termloom.settings import Source
from termloom.sinks.release import Release


class RunStopped(Exception):
    """Raised when a run is stopped on request. Run it again to complete the release."""


class ResumableBuild:
    """Publishes sources in order, checkpointing each one under `progress/` in the release.

    Files are written in batches of `wave_size` sources, which bounds the work lost on interruption.
    """

    def __init__(
        self,
        release: Release,
        sources: Sequence[Source],
        registry: PrefixRegistry,
        wave_size: int = 32,
    ):
        self._release = release
        self._sources = sources
        self._registry = registry
        self._wave_size = wave_size
        self._progress = release.root.child("progress")

    def _finished(self) -> list[dict]:
        names = self._progress.names("sources")
        return [
            json.loads(self._progress.read_text(f"sources/{name}")) for name in names
        ]

    def run(
        self,
        annotations: DataFrame,
        should_stop: Callable[[Source], bool] = lambda source: False,
    ) -> None:
        """Publish the pending sources, then write the manifest.

        `should_stop` is called after each file, with the source currently being written.
        """
        run_number = len(self._progress.names("runs")) + 1
        self._progress.write_text(
            f"runs/{run_number}", self._release.spark.sparkContext.applicationId
        )
        completed = {record["source"] for record in self._finished()}
        pending = [source for source in self._sources if source.name not in completed]
        if pending:
            rows = annotations.where(
                F.col("source_name").isin([source.name for source in pending])
            )
            build = Build.of(rows, pending, self._registry)
            for batch in batched(pending, self._wave_size):
                self._publish(build, batch, run_number, should_stop)
        self._release.write_manifest(self._sources)

    def _publish(
        self,
        build: Build,
        batch: Sequence[Source],
        run_number: int,
        should_stop: Callable[[Source], bool],
    ) -> None:
        assigned = assign_files(build.publishable, batch)
        with self._release.stage(assigned, batch, build.set_orders(batch)) as (
            staged,
            listing,
        ):
            for source in batch:
                row_counts = {
                    row.set_path: row.mappings
                    for row in listing
                    if row.source_name == source.name
                }
                for path in row_counts:
                    staged.publish([path])
                    if should_stop(source):
                        raise RunStopped(f"stopped while writing {source.name}")
                record = {"source": source.name, "run": run_number, "files": row_counts}
                checkpoint_path = f"sources/done-{quote(source.name, safe='')}.json"
                self._progress.write_text(checkpoint_path, json.dumps(record))

    def files(self) -> DataFrame:
        """List the files of completed sources with their row count, size and run number."""
        file_stats = self._release.sets.files(hidden=True)
        return local_table(
            self._release.spark,
            [
                (
                    path,
                    record["source"],
                    n_mappings,
                    file_stats[path].size,
                    record["run"],
                )
                for record in self._finished()
                for path, n_mappings in record["files"].items()
            ],
            "set_path string, source_name string, mappings bigint, file_bytes bigint, "
            "written_by_run int",
        )
