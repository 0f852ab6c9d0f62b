"""Backfills that replay the stored input through a streaming job in several batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.runtime import new_scratch_path
from termloom.streaming.activity import (
    CurationSessions,
    SourceHealth,
    UntaggedFollowUps,
)
from termloom.streaming.feeds import backfill_annotations, backfill_files
from termloom.streaming.ingest import FileIngest, RecordStore
from termloom.streaming.mappings import (
    LabelConflictAlerts,
    LiveMappingSets,
    NewMappingFeed,
)
from termloom.tables import Tables


def _resolve_work_dir(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or new_scratch_path(spark, "stream")


def stream_ingest_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest raw files as they arrive: append valid files to one table and quarantine the rest."""
    tables = Tables(spark, data_dir)
    work_dir = _resolve_work_dir(spark, out_dir)
    job = FileIngest(spark, work_dir, tables.sources, f"{work_dir}/landing")
    return backfill_files(job, tables["source_chunks"])


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store annotation records, deduplicating those that the feed redelivers."""
    job = RecordStore(spark, _resolve_work_dir(spark, out_dir))
    return backfill_annotations(job, Tables(spark, data_dir).path_of("annotations"))


def stream_build_mappings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the mapping sets incrementally as annotations arrive, instead of rebuilding daily."""
    tables = Tables(spark, data_dir)
    job = LiveMappingSets(
        spark, _resolve_work_dir(spark, out_dir), tables.sources, tables.registry
    )
    return backfill_annotations(job, tables.path_of("annotations"))


def stream_new_mappings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a feed of incoming mappings that are not in the published release."""
    tables = Tables(spark, data_dir)
    job = NewMappingFeed(
        spark, _resolve_work_dir(spark, out_dir), tables.registry, tables.published
    )
    return backfill_annotations(job, tables.path_of("annotations"))


def stream_label_conflicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a source maps a label to a second term in the same ontology."""
    tables = Tables(spark, data_dir)
    job = LabelConflictAlerts(spark, _resolve_work_dir(spark, out_dir), tables.registry)
    return backfill_annotations(job, tables.path_of("annotations"))


def stream_source_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor each source's volume and rejected records per daily build window."""
    tables = Tables(spark, data_dir)
    job = SourceHealth(spark, _resolve_work_dir(spark, out_dir), tables.uri_registry)
    return backfill_annotations(job, tables.path_of("annotations"))


def stream_curation_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each curator's submissions so that a bad session can be reviewed as a unit."""
    job = CurationSessions(spark, _resolve_work_dir(spark, out_dir))
    return backfill_annotations(job, Tables(spark, data_dir).path_of("annotations"))


def stream_untagged_followup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each untagged record to the first same-value tagged record in the following week."""
    job = UntaggedFollowUps(spark, _resolve_work_dir(spark, out_dir))
    return backfill_annotations(job, Tables(spark, data_dir).path_of("annotations"))
