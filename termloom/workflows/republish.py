"""Workflows that export, rebuild or reshard an existing release."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.analysis.releases import diff_files
from termloom.functions.curies import extract_prefix
from termloom.functions.text import null_to_empty
from termloom.operators.consolidate import Build
from termloom.operators.grouping import sorted_set
from termloom.operators.joins import lookup_join
from termloom.operators.render import assign_files
from termloom.runtime import materialize, parameter_table
from termloom.settings import Source
from termloom.sinks.release import Release
from termloom.standard import MAPPING_COLUMNS

_OPTIONAL_COLUMNS = ("subject_category", "object_label", "author_label", "mapping_date")


def _to_file_assignments(published: DataFrame) -> DataFrame:
    """Convert published rows to the file assignment schema, keeping their current paths."""
    bucket = F.when(F.col("set_path").contains("/"), 0).alias("bucket")
    expansion = F.lit(None).cast("string").alias("expansion")
    return published.select(
        "source_name", "set_path", bucket, expansion, *MAPPING_COLUMNS
    )


def _with_previous_expansions(
    rows: DataFrame, published: DataFrame, files: DataFrame
) -> DataFrame:
    """Add the minimum non-empty `expansion` that the source's old files declare for each prefix."""
    expansions = (
        published.select("source_name", "set_path")
        .distinct()
        .join(files, "set_path")
        .select("source_name", F.inline("curie_map"))
        .where("expansion != ''")
        .groupBy("source_name", "prefix")
        .agg(F.min("expansion").alias("expansion"))
    )
    with_prefix = rows.withColumn("prefix", extract_prefix("object_id"))
    return lookup_join(with_prefix, expansions, ["source_name", "prefix"], "left").drop(
        "prefix"
    )


def _fill_nulls_per_file(assigned: DataFrame) -> DataFrame:
    """Replace nulls with "" in each optional column that has a non-null value in the same file."""
    fill_values = assigned.groupBy("set_path").agg(
        F.struct(
            [F.when(F.count(name) > 0, "").alias(name) for name in _OPTIONAL_COLUMNS]
        ).alias("blank")
    )
    filled_cols = {
        name: F.coalesce(name, f"blank.{name}") for name in _OPTIONAL_COLUMNS
    }
    return (
        lookup_join(assigned, fill_values, ["set_path"])
        .withColumns(filled_cols)
        .drop("blank")
    )


def export_release(
    published: DataFrame, files: DataFrame, sources: Sequence[Source], release: Release
) -> None:
    """Write a release's files and manifest from its mappings table and file listing.

    Each file declares its prefix map from the listing. Existing files are newer than the table,
    so they are not overwritten.
    """
    existing_paths = parameter_table(
        release.spark, zip(release.paths()), "set_path string"
    )
    missing_rows = _to_file_assignments(published).join(
        existing_paths, "set_path", "left_anti"
    )
    release.publish(_fill_nulls_per_file(missing_rows), sources, curie_maps=files)
    release.write_manifest(sources)


def rebuild(
    build: Build,
    sources: Sequence[Source],
    release: Release,
    previous: DataFrame | None = None,
) -> DataFrame:
    """Publish `build` over an existing release and return a per-file diff.

    Files that receive rows are fully overwritten; all others are left unchanged. Pass the
    release's current rows as `previous` if available; otherwise they are read from its files first.
    """
    previous = release.mappings() if previous is None else previous
    assigned = assign_files(build.publishable, sources)
    release.publish(assigned, sources, set_orders=build.set_orders(sources))
    release.write_manifest(sources)
    return diff_files(previous, assigned)


def reshard(
    published: DataFrame, files: DataFrame, sources: Sequence[Source], release: Release
) -> DataFrame:
    """Write published rows to an empty release, using the sharding configured in `sources`.

    Rows that differ only in their old path are deduplicated. Unconfigured sources keep their files
    and prefix maps. Obsolete shards are never written, so they need no cleanup. Returns the old
    and new paths for each label and term of a configured source.
    """
    if release.paths():
        raise ValueError(
            f"{release.sets.uri} holds files already; reshard into a new folder"
        )
    rows = _to_file_assignments(published)
    is_configured = F.col("source_name").isin([source.name for source in sources])
    required_cols = [name for name in MAPPING_COLUMNS if name not in _OPTIONAL_COLUMNS]
    deduplicated = (
        rows.where(is_configured)
        .groupBy(
            *required_cols,
            "source_name",
            F.array(*map(null_to_empty, _OPTIONAL_COLUMNS)).alias("cells"),
        )
        .agg(
            *[F.max(name).alias(name) for name in _OPTIONAL_COLUMNS],
            F.collect_set("set_path").alias("old_paths"),
            F.count("*").alias("n_rows"),
        )
    )
    resharded = materialize(assign_files(deduplicated.drop("cells"), sources))
    unchanged = rows.where(~is_configured)
    assigned = (
        _with_previous_expansions(resharded, published, files)
        .select(rows.columns)
        .union(unchanged)
    )
    unchanged_maps = files.join(
        unchanged.select("set_path").distinct(), "set_path", "left_semi"
    )
    release.publish(_fill_nulls_per_file(assigned), sources, curie_maps=unchanged_maps)
    release.write_manifest(sources)

    is_first = F.col("index") == 0
    return (
        resharded.select("*", F.posexplode("old_paths").alias("index", "old_path"))
        .groupBy(
            "source_name",
            "subject_label",
            "object_id",
            F.col("set_path").alias("new_path"),
        )
        .agg(
            sorted_set("old_path").alias("old_paths"),
            F.sum(F.when(is_first, F.col("n_rows"))).alias("rows_before"),
            F.count_if(is_first).alias("rows_after"),
        )
    )
