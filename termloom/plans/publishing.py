"""Jobs that write releases of SSSOM/TSV files, or read them back."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termloom.operators.ordering import with_row_numbers
from termloom.operators.render import assign_files, explode_header_lines, with_headers
from termloom.runtime import new_scratch_path
from termloom.settings import Catalogue, Source
from termloom.sinks.manifest import build_manifest_entries, write_manifest
from termloom.sinks.release import Release
from termloom.storage import Folder
from termloom.tables import Tables
from termloom.workflows import republish
from termloom.workflows.from_files import Delivery, build_release
from termloom.workflows.resumable import ResumableBuild, RunStopped

log = logging.getLogger(__name__)


def _release(spark: SparkSession, out_dir: str | None) -> Release:
    return Release(spark, out_dir or new_scratch_path(spark, "release"))


def _publish_from_annotations(
    tables: Tables, sources: Sequence[Source], out_dir: str | None
) -> Release:
    release = _release(tables.spark, out_dir)
    build = tables.build(sources)
    assigned_df = assign_files(build.publishable, sources)
    release.publish(assigned_df, sources, set_orders=build.set_orders(sources))
    return release


def _publish_from_raw_files(
    tables: Tables, sources: Sequence[Source], out_dir: str | None
) -> Release:
    release = _release(tables.spark, out_dir)
    delivery = Delivery(tables.raw_files(), sources)
    delivery.publish(delivery.build(tables.registry), release)
    return release


def build_all_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every source from its downloaded files, skipping sources that fail."""
    tables = Tables(spark, data_dir)
    summary_df = build_release(
        spark,
        tables.sources,
        tables.registry,
        tables.path_of("source_chunks"),
        out_dir or new_scratch_path(spark, "release"),
        input_format="chunks",
    )
    return summary_df.drop("failed_at", "manifest_written")


def build_local_sources_strict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    input_dir: str | None = None,
) -> DataFrame:
    """Publish from a directory of delimited files, stopping at the first source that fails.

    If `input_dir` is not given, the downloaded chunks are unpacked and used as input.
    """
    tables = Tables(spark, data_dir)
    input_dir = input_dir or tables.unpacked_files()
    out_dir = out_dir or new_scratch_path(spark, "release")
    summary_df = build_release(
        spark, tables.sources, tables.registry, input_dir, out_dir, strict=True
    )
    return summary_df.drop("failed_at", "parsed_rows", "unresolved_rows")


def publish_mapping_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one sorted file per unsharded source from its raw files; return the written lines."""
    tables = Tables(spark, data_dir)
    return _publish_from_raw_files(tables, tables.unsharded_sources, out_dir).lines()


def publish_sharded_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sharded sources' annotations as hash shards; return the written lines."""
    tables = Tables(spark, data_dir)
    return _publish_from_annotations(tables, tables.sharded_sources, out_dir).lines()


def write_sssom(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one sorted file per unsharded source from the annotations; return the written lines."""
    tables = Tables(spark, data_dir)
    return _publish_from_annotations(tables, tables.unsharded_sources, out_dir).lines()


def write_sssom_sharded(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sharded sources' raw files as hash shards; return the written lines."""
    tables = Tables(spark, data_dir)
    return _publish_from_raw_files(tables, tables.sharded_sources, out_dir).lines()


def read_mapping_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the shards and read them back as a consumer would, using only the written files."""
    tables = Tables(spark, data_dir)
    mappings_df = _publish_from_annotations(
        tables, tables.sharded_sources, out_dir
    ).mappings()
    return mappings_df.select(
        "set_path",
        "row_no",
        "subject_label",
        "subject_category",
        "object_id",
        "author_label",
        "mapping_date",
        "description",
        "object_uri",
    )


def render_set_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the metadata header of every file in the next release, one row per line."""
    tables = Tables(spark, data_dir)
    return explode_header_lines(
        with_headers(tables.next_files(), tables.sources, Catalogue().base_url)
    )


def registry_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catalogue: Catalogue = Catalogue(),
) -> DataFrame:
    """Write the manifest from the published file listing; return its entries in order."""
    tables = Tables(spark, data_dir)
    entries_df = build_manifest_entries(
        tables["published_files"], tables.sources, catalogue.base_url
    )
    write_manifest(
        entries_df,
        catalogue,
        Folder(spark, out_dir or new_scratch_path(spark, "manifest")),
    )
    source_blocks_df = entries_df.withColumnRenamed("config_order", "block")
    numbered_df = with_row_numbers(source_blocks_df, [], ["local_name"], "entry_no")
    return numbered_df.select(
        "entry_no", "mapping_set_id", "local_name", "mapping_set_group"
    )


def daily_rebuild(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild a working copy of the published release and report which files changed.

    The copy is created once. Later runs with the same `out_dir` start from the last run's output.
    """
    tables = Tables(spark, data_dir)
    release = _release(spark, out_dir)
    previous_df = None if release.has_manifest or release.paths() else tables.published
    if not release.has_manifest:
        republish.export_release(
            tables.published, tables["published_files"], tables.sources, release
        )
    return republish.rebuild(tables.build(), tables.sources, release, previous_df)


def reshard_published_sets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the published release with the current shard settings; report where rows moved."""
    tables = Tables(spark, data_dir)
    release = _release(spark, out_dir)
    return republish.reshard(
        tables.published, tables["published_files"], tables.sources, release
    )


def resume_interrupted_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stop_after: int = 8
) -> DataFrame:
    """Test recovery by interrupting a build during the first source past `stop_after` and resuming.

    Returns the release's files along with the run that wrote each one.
    """
    tables = Tables(spark, data_dir)
    build = ResumableBuild(_release(spark, out_dir), tables.sources, tables.registry)
    try:
        build.run(
            tables.annotations, should_stop=lambda source: source.order > stop_after
        )
    except RunStopped as error:
        log.warning("%s; restarting", error)
        build.run(tables.annotations)
    return build.files()
