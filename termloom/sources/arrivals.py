"""Track which files of an incremental input have been ingested."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termloom.sources.schemas import SCHEMAS
from termloom.sources.text_lines import escape_glob
from termloom.storage import FileState, Folder

_LISTING_FILE = "files.json"

Listing = dict[str, FileState]


class IngestLog:
    """A log of numbered subfolders in `folder`, each with an input's file listing after a batch."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def entries(self) -> list[str]:
        """Return the entry names, oldest first."""
        return self.folder.names()

    def listing(self, back: int = 0) -> Listing:
        """Return the file listing `back` entries before the latest, or an empty one if absent."""
        entries = self.entries()
        if back >= len(entries):
            return {}
        raw_listing = json.loads(
            self.folder.read_text(f"{entries[-1 - back]}/{_LISTING_FILE}")
        )
        return {path: FileState(*state) for path, state in raw_listing.items()}

    def record(self, files: Listing, staged_folder: Folder | None = None) -> None:
        """Atomically commit a new entry, including the contents of `staged_folder` if given."""
        with self.folder.staging() as staging:
            entry = staged_folder or staging.child("entry")
            entry.write_text(_LISTING_FILE, json.dumps(files))
            self.folder.move_in(entry.uri, f"{len(self.entries()):010d}")


class IncrementalInputTable:
    """The input table `name` at `path`, a Parquet file or folder, with its current `files`."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        parent, _, self._name = Folder(spark, path).uri.rpartition("/")
        self._parent = Folder(spark, f"{parent}/")
        self.schema = StructType.fromDDL(SCHEMAS[name])
        if not self._parent.exists(self._name):
            raise FileNotFoundError(f"there is no table at {path}")
        self.files = self._parent.files(self._name)

    def news(self, previous_listing: Listing) -> Listing:
        """Return files added or modified since `previous_listing`, even with old timestamps."""
        return {
            path: state
            for path, state in self.files.items()
            if previous_listing.get(path) != state
        }

    def read(self, paths: Iterable[str]) -> DataFrame:
        """Read the given files of the table."""
        paths, reader = list(paths), self._parent.spark.read.schema(self.schema)
        if paths != [self._name]:
            reader = reader.option("basePath", self._parent / self._name)
        df = reader.parquet(*[escape_glob(self._parent / path) for path in paths])
        return df.select(self.schema.names)
