"""Access to a folder of Parquet input tables, each stored as `NAME.parquet`."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from termloom.operators.clean import parse, project_layout
from termloom.operators.consolidate import Build, consolidate
from termloom.operators.render import assign_files, summarize_files
from termloom.operators.resolve import PrefixRegistry
from termloom.runtime import new_scratch_path, ensure_min_partitions
from termloom.settings import Layout, Source, sources_from_table
from termloom.sinks.archive import unpack_chunks
from termloom.sources.raw_files import RawFiles
from termloom.sources.schemas import read_table
from termloom.storage import Folder

TRAIT_LAYOUT = Layout.of(
    [("reported_trait", "PROPERTY_VALUE"), ("term_uri", "SEMANTIC_TAG")], "term_label"
)


class Tables:
    """The input tables in a folder, and the intermediate build stages shared by most jobs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir)

    def path_of(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, name, self.path_of(name))

    @cached_property
    def sources(self) -> list[Source]:
        """The configured sources, in build order."""
        return sources_from_table(self["source_configs"])

    @property
    def sharded_sources(self) -> list[Source]:
        return [source for source in self.sources if source.shard_count]

    @property
    def unsharded_sources(self) -> list[Source]:
        return [source for source in self.sources if not source.shard_count]

    @cached_property
    def registry(self) -> PrefixRegistry:
        return PrefixRegistry(self["uri_prefixes"], self["curie_prefixes"])

    @cached_property
    def uri_registry(self) -> PrefixRegistry:
        """The registry without preferred CURIE prefixes, for jobs that only check URI resolution."""
        return PrefixRegistry(self["uri_prefixes"])

    @cached_property
    def annotations(self) -> DataFrame:
        """The annotations, with enough partitions to parallelize expensive per-row work."""
        return ensure_min_partitions(self["annotations"])

    @property
    def traits(self) -> DataFrame:
        """The `trait_annotations` table projected to the common layout."""
        return project_layout(self["trait_annotations"], TRAIT_LAYOUT)

    @property
    def published(self) -> DataFrame:
        return self["published_mappings"]

    def raw_files(self) -> RawFiles:
        """Return the downloaded files with their headers parsed."""
        return RawFiles.from_chunks(self["source_chunks"])

    def unpacked_files(self) -> str:
        """Reassemble the downloaded chunks into files in a scratch folder and return its URI."""
        folder = Folder(self.spark, new_scratch_path(self.spark, "delivery"))
        with unpack_chunks(self["source_chunks"], folder) as staged:
            staged.publish(staged.uris)
        return folder.uri

    def parsed(self) -> DataFrame:
        """Return the cleaned annotations, one row per label and URI."""
        return parse(self.annotations, self.sources)

    def resolved(self) -> DataFrame:
        """Return the parsed rows whose URI resolves, with their `object_id`."""
        return self.registry.attach_ids(self.parsed())

    def mappings(self) -> DataFrame:
        """Return the mapping sets of the annotations, without materializing them."""
        return consolidate(self.resolved())

    def trait_mappings(self) -> DataFrame:
        """Return the mapping sets of the trait annotations, without materializing them."""
        return consolidate(self.registry.attach_ids(parse(self.traits)))

    def all_mappings(self) -> DataFrame:
        """Union the mapping sets of both layouts, filling missing columns with null."""
        return self.mappings().unionByName(
            self.trait_mappings(), allowMissingColumns=True
        )

    def next_files(self) -> DataFrame:
        """Return the files the annotations would be published to, with their prefix maps.

        The result does not depend on deduplication, so that shuffle is skipped.
        """
        return summarize_files(assign_files(self.resolved(), self.sources)).drop(
            "mappings"
        )

    def build(self, selected_sources: Sequence[Source] | None = None) -> Build:
        """Build the mapping sets and rejected rows for `selected_sources`, or for all annotations."""
        df = self.annotations
        if selected_sources is not None:
            df = df.where(
                df.source_name.isin([source.name for source in selected_sources])
            )
        return Build.of(df, self.sources, self.registry)
