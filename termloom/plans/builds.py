"""Jobs that build mapping sets and store them as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.analysis.labels import build_lookup_table
from termloom.operators.clean import parse
from termloom.operators.consolidate import Build
from termloom.runtime import new_scratch_path, store
from termloom.sinks.reports import log_unresolved, write_by_source
from termloom.tables import Tables
from termloom.workflows.from_files import Delivery
from termloom.workflows.incremental import IncrementalSets, MappingArchive


def _write_build(spark: SparkSession, build: Build, out_dir: str | None) -> DataFrame:
    """Write `mapping_sets/`, partitioned by source, and a skipped-row report to `unresolved/`."""
    out_dir = out_dir or new_scratch_path(spark, "build")
    log_unresolved(store(build.unresolved_report, f"{out_dir}/unresolved"))
    return write_by_source(build.mappings, f"{out_dir}/mapping_sets")


def build_mapping_sets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each source's set of label-to-term mappings, with their authors and dates."""
    return _write_build(spark, Tables(spark, data_dir).build(), out_dir)


def build_mapped_layout_sets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build mapping sets for the trait sources, which have term labels but no authors or dates."""
    tables = Tables(spark, data_dir)
    return _write_build(
        spark, Build(tables.registry.resolve(parse(tables.traits))), out_dir
    )


def build_sets_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build mapping sets from the raw files, skipping any source with an invalid header."""
    tables = Tables(spark, data_dir)
    delivery = Delivery(tables.raw_files(), tables.sources)
    return _write_build(spark, delivery.build(tables.registry), out_dir)


def merge_mapping_sets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the newly built mappings of all sources into one lookup table, with provenance."""
    merged = build_lookup_table(Tables(spark, data_dir).all_mappings())
    return store(merged, out_dir or new_scratch_path(spark, "lookup"))


def upsert_published_mappings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a new build into the mapping archive, which is seeded with the published mappings."""
    tables = Tables(spark, data_dir)
    archive = MappingArchive(spark, out_dir or new_scratch_path(spark, "archive"))
    archive.seed(tables.published)
    archive.add(tables.all_mappings())
    return archive.read()


def incremental_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the annotations in quarterly batches, producing the same table as a full build.

    A rerun with the same `out_dir` resumes after the last applied batch and merges late-arriving
    files into their quarters.
    """
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "incremental")
    mapping_sets = IncrementalSets(spark, out_dir, tables.sources, tables.registry)
    mapping_sets.catch_up(tables.path_of("annotations"))
    return mapping_sets.read()
