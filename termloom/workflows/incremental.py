"""Persistent mapping tables that support incremental upserts without a full rebuild."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.analysis.releases import fill_missing_columns
from termloom.functions.dates import utc_quarter
from termloom.functions.text import null_to_empty, trim
from termloom.operators.clean import parse
from termloom.operators.consolidate import earliest_date, joined_authors
from termloom.operators.grouping import aggregate_by
from termloom.operators.resolve import PrefixRegistry
from termloom.runtime import get_checkpoint_root, ensure_min_partitions
from termloom.settings import Source
from termloom.sinks.merge_table import MergeTable
from termloom.sources.arrivals import IncrementalInputTable, IngestLog
from termloom.standard import MAPPING_KEY, STANDARD_KEY
from termloom.storage import Folder


class MappingArchive:
    """Archive of every mapping ever published, with all its authors and its earliest date."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "source_name string, subject_label string, subject_category string, object_id string, "
            "object_label string, author_label string, mapping_date string, origin string"
        )
        # Each batch is a full build, so compact batches as early as possible.
        self._table = MergeTable(spark, path, schema, self._merge, fan_in=2)

    def seed(self, published: DataFrame) -> None:
        """Seed the archive from an existing release, with origin `published`. Applied only once."""
        self._table.upsert(
            fill_missing_columns(published).withColumn("origin", F.lit("published")),
            "seed",
        )

    def add(self, mappings: DataFrame) -> None:
        """Upsert a build's mappings with origin `new`, or `both` for keys already published."""
        rows = fill_missing_columns(mappings).withColumn("origin", F.lit("new"))
        self._table.upsert(rows, f"build{self._table.n_batches()}")

    def read(self) -> DataFrame:
        """Return the archive with one row per mapping."""
        return self._table.read()

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        """Aggregate by mapping key, exploding author lists so that the merge is idempotent."""
        exploded = rows.withColumn("name", F.explode(F.split("author_label", ";")))
        return aggregate_by(
            exploded,
            MAPPING_KEY,
            joined_authors(trim("name")),
            earliest_date(),
            F.expr("if(min(origin) = max(origin), min(origin), 'both')").alias(
                "origin"
            ),
        )


class IncrementalSets:
    """Mapping sets loaded incrementally by period, always equal to a full build of the same data.

    A concatenated author list cannot be merged again, because an author value may itself contain
    a semicolon. The table therefore stores one row per mapping and author value, with the period
    in which it first appeared and its earliest date. This also determines when the mapping last
    changed. The merge is order-independent and idempotent, so late-arriving rows can be added to
    a period at any time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sources: Sequence[Source],
        registry: PrefixRegistry,
    ):
        schema = (
            "source_name string, subject_label string, subject_category string, object_id string, "
            "author_label string, period string, earliest struct<date: string, period: string>"
        )
        self._table = MergeTable(spark, path, schema, self._merge)
        self._loaded = IngestLog(Folder(spark, f"{path}/loaded"))
        self._sources = sources
        self._registry = registry

    def catch_up(self, table_path: str) -> list[str]:
        """Call `load` on the new or modified files of a table, without reading any other file."""
        table = IncrementalInputTable(
            self._loaded.folder.spark, "annotations", table_path
        )
        if not (new_files := table.news(self._loaded.listing())):
            return []
        load_id = hashlib.sha256(repr(sorted(new_files.items())).encode()).hexdigest()[
            :16
        ]
        quarters = self.load(
            ensure_min_partitions(table.read(new_files).drop("origin")), load_id
        )
        self._loaded.record(table.files)
        return quarters

    def load(self, annotations: DataFrame, load_id: str) -> list[str]:
        """Upsert one batch per UTC quarter of submission, in order; return the quarters applied.

        The annotations are scanned once, to partition them by quarter. Batches already applied
        under the same `load_id` are skipped.
        """
        spark = annotations.sparkSession
        pending = self._as_cells(
            annotations.withColumn("period", utc_quarter("submitted_at"))
        )
        with Folder(spark, get_checkpoint_root(spark)).staging() as staging:
            pending.write.partitionBy("period").parquet(staging / "quarters")
            staged = spark.read.schema(pending.schema).parquet(staging / "quarters")
            periods = (
                folder.removeprefix("period=") for folder in staging.names("quarters")
            )
            return [
                period
                for period in periods
                if self._table.upsert(
                    staged.where(staged.period == period), f"{period} of {load_id}"
                )
            ]

    def _as_cells(self, annotations: DataFrame) -> DataFrame:
        """Convert annotations with a `period` column to unmerged rows in the table's schema."""
        date = F.col("mapping_date")
        earliest = F.when(date != "", F.struct(date.alias("date"), "period")).alias(
            "earliest"
        )
        resolved = self._registry.attach_ids(parse(annotations, self._sources))
        return resolved.select(*STANDARD_KEY, "author_label", "period", earliest)

    def read(self) -> DataFrame:
        """Return the mappings, with the periods in which each was inserted and last updated."""
        earliest = F.min("earliest")
        last_author_period = F.max(F.when(F.col("author_label") != "", F.col("period")))
        last_changed_period = F.greatest(
            F.min("period"), last_author_period, earliest["period"]
        )
        return aggregate_by(
            self._table.read(),
            STANDARD_KEY,
            joined_authors("author_label"),
            null_to_empty(earliest["date"]).alias("mapping_date"),
            F.min("period").alias("first_batch"),
            last_changed_period.alias("last_changed_batch"),
        )

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        min_aggs = [F.min(name).alias(name) for name in ("period", "earliest")]
        return aggregate_by(rows, [*STANDARD_KEY, "author_label"], *min_aggs)
