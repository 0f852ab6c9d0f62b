"""Jobs for URIs, CURIEs and the prefix registry."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.analysis import identifiers
from termloom.operators.consolidate import summarize_unresolved
from termloom.operators.resolve import PrefixRegistry
from termloom.runtime import materialize
from termloom.tables import Tables

log = logging.getLogger(__name__)

# Maximum number of prefixes without an expansion to log; the result includes all of them.
_LOGGED_PREFIXES = 100


def _uri_counts(tables: Tables) -> DataFrame:
    return identifiers.count_uris(tables.parsed())


def compress_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table from each URI in use to its CURIE, using the preferred prefix."""
    tables = Tables(spark, data_dir)
    return identifiers.build_uri_dictionary(tables.annotations, tables.registry)


def unresolved_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per source that a build skips for unresolved URIs, with five examples."""
    tables = Tables(spark, data_dir)
    return summarize_unresolved(
        materialize(tables.registry.unresolved(_uri_counts(tables)))
    )


def unknown_namespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unresolved URIs by namespace, to show which new registry entries would resolve most."""
    tables = Tables(spark, data_dir)
    return identifiers.find_unknown_namespaces(
        tables.registry.unresolved(_uri_counts(tables))
    )


def observed_expansions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the expansion that each source uses for each prefix, and where it uses several."""
    tables = Tables(spark, data_dir)
    return identifiers.get_source_expansions(
        tables.registry.attach_ids(_uri_counts(tables))
    )


def uri_round_trip_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find curated URIs that fail a CURIE round trip because a prefix has only one expansion."""
    tables = Tables(spark, data_dir)
    return identifiers.find_round_trip_failures(
        tables.registry.attach_ids(_uri_counts(tables))
    )


def registry_upgrade_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the URIs whose resolution would be gained, lost or changed under the next registry."""
    tables = Tables(spark, data_dir)
    next_registry = PrefixRegistry(
        tables["uri_prefixes_next"], tables["curie_prefixes"]
    )
    return identifiers.compute_upgrade_impact(
        _uri_counts(tables), tables.registry, next_registry
    )


def build_curie_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prefix map for each published file, and warn about prefixes with no expansion."""
    tables = Tables(spark, data_dir)
    observed = observed_expansions(spark, data_dir)
    maps = materialize(
        identifiers.curie_maps(tables.published, observed, tables["curie_prefixes"])
    )
    missing = maps.where("origin = 'missing'").groupBy("prefix").count()
    top_missing = missing.orderBy(F.desc("count"), "prefix").take(_LOGGED_PREFIXES)
    for prefix, n_files in top_missing:
        log.warning(
            "no expansion for the prefix %r, which %d files use", prefix, n_files
        )
    if len(top_missing) == _LOGGED_PREFIXES:
        log.warning("%d prefixes in all have no expansion", missing.count())
    return maps


def expand_curies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand published CURIEs to URIs using each file's header, falling back to the registry."""
    tables = Tables(spark, data_dir)
    files = tables["published_files"]
    vocabularies = tables["curie_prefixes"]
    return identifiers.expand_ids(tables.published, files, vocabularies)


def standardize_curies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the published release's CURIEs to the registry's current preferred prefixes."""
    tables = Tables(spark, data_dir)
    return identifiers.standardize_ids(tables.published, tables["curie_prefixes"])
