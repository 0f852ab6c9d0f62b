"""Validation of URIs, CURIEs and prefix maps against the prefix registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.curies import (
    is_builtin,
    is_well_formed,
    extract_local_id,
    extract_prefix,
)
from termloom.functions.text import empty_to_null
from termloom.operators.clean import explode_tags
from termloom.operators.grouping import count_distinct_low_cardinality
from termloom.operators.joins import LookupTable, lookup_join
from termloom.operators.resolve import PrefixRegistry, preferred_prefix
from termloom.runtime import materialize


def count_uris(parsed: DataFrame) -> DataFrame:
    """Count rows per `source_name` and `uri`, so the reports below aggregate before resolving."""
    return parsed.groupBy("source_name", "uri").agg(F.count("*").alias("n_rows"))


def build_uri_dictionary(annotations: DataFrame, registry: PrefixRegistry) -> DataFrame:
    """Return each distinct URI with its CURIE (null if unresolved) and its `occurrences`."""
    uri_counts = (
        explode_tags(annotations).groupBy("uri").agg(F.count("*").alias("occurrences"))
    )
    return registry.resolve(uri_counts).select(
        "uri", "prefix", "local_id", "object_id", "occurrences"
    )


def get_source_expansions(resolved_counts: DataFrame) -> DataFrame:
    """Return the minimum URI prefix used per source and prefix, which its files declare."""
    expansion_counts = resolved_counts.groupBy(
        "source_name", "prefix", "expansion"
    ).agg(F.sum("n_rows").alias("count"))
    return expansion_counts.groupBy("source_name", "prefix").agg(
        F.min("expansion").alias("expansion"),
        F.count("*").alias("n_expansions"),
        F.sum("count").alias("n_rows"),
    )


def find_unknown_namespaces(unresolved_counts: DataFrame) -> DataFrame:
    """Group unresolved URIs by namespace: the text up to the last `/`, `#`, `_`, `:` or `=`."""
    namespace = F.regexp_extract("uri", r"(?s)\A.*[/#_:=]", 0)
    return unresolved_counts.groupBy(namespace.alias("namespace")).agg(
        F.sum("n_rows").alias("skipped_rows"),
        F.countDistinct("uri").alias("distinct_uris"),
        count_distinct_low_cardinality("source_name").alias("n_sources"),
        F.min("uri").alias("example_uri"),
    )


def compute_upgrade_impact(
    uri_counts: DataFrame, old_registry: PrefixRegistry, new_registry: PrefixRegistry
) -> DataFrame:
    """Return the URIs whose CURIE is `gained`, `lost` or `renamed` by a registry upgrade."""
    old_resolved = old_registry.resolve(uri_counts).select(
        *uri_counts.columns, F.col("object_id").alias("old_object_id")
    )
    change_type = (
        F.when(F.col("old_object_id").isNull(), "gained")
        .when(F.col("object_id").isNull(), "lost")
        .otherwise("renamed")
    )
    return (
        new_registry.resolve(old_resolved)
        .where(~F.equal_null("old_object_id", "object_id"))
        .select(
            "source_name",
            "uri",
            "old_object_id",
            F.col("object_id").alias("new_object_id"),
            change_type.alias("change"),
            F.col("n_rows").alias("affected_rows"),
        )
    )


def find_round_trip_failures(resolved_counts: DataFrame) -> DataFrame:
    """Return the URIs that do not round-trip when expanded using the published header."""
    uris = materialize(resolved_counts)
    declared_expansions = get_source_expansions(uris).select(
        "source_name", "prefix", "expansion"
    )
    return (
        lookup_join(
            uris.drop("expansion"), declared_expansions, ["source_name", "prefix"]
        )
        .select(
            "source_name",
            "uri",
            "object_id",
            F.concat("expansion", "local_id").alias("expanded_uri"),
            F.col("n_rows").alias("affected_rows"),
        )
        .where("expanded_uri != uri")
    )


def _with_canonical_expansions(df: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Add registry expansions for `prefix` (`canonical`) and its lowercase (`canonical_lower`)."""
    registry = LookupTable(
        vocabularies.select(
            F.col("prefix").alias("key"),
            empty_to_null("canonical_uri_prefix").alias("found"),
        )
    )
    for column_name, join_key in (
        ("canonical", F.col("prefix")),
        ("canonical_lower", F.lower("prefix")),
    ):
        joined = registry.join(df.withColumn("key", join_key), ["key"], "left")
        df = joined.withColumnRenamed("found", column_name).drop("key")
    return df


def curie_maps(
    published: DataFrame, expansions: DataFrame, vocabularies: DataFrame
) -> DataFrame:
    """Return each file's prefixes with their `expansion` and `origin`, excluding built-in prefixes.

    The source's own expansion (`observed`) takes precedence, followed by a registry lookup of the
    exact prefix (`registry`), then of the lowercased prefix (`registry_lower`). If none is found,
    the origin is `missing`.
    """
    used_prefixes = (
        published.select(
            "source_name", "set_path", extract_prefix("object_id").alias("prefix")
        )
        .distinct()
        .where(~is_builtin("prefix"))
        .join(expansions, ["source_name", "prefix"], "left")
    )
    observed = empty_to_null("expansion")
    origin = (
        F.when(observed.isNotNull(), "observed")
        .when(F.col("canonical").isNotNull(), "registry")
        .when(F.col("canonical_lower").isNotNull(), "registry_lower")
        .otherwise("missing")
    )
    return _with_canonical_expansions(used_prefixes, vocabularies).select(
        "source_name",
        "set_path",
        "prefix",
        F.coalesce(observed, "canonical", "canonical_lower").alias("expansion"),
        origin.alias("origin"),
    )


def with_declared_expansion(published: DataFrame, files: DataFrame) -> DataFrame:
    """Add `prefix` and the first non-empty `expansion` that the row's file declares for it."""
    declared_expansions = (
        files.select("set_path", F.posexplode("curie_map").alias("position", "entry"))
        .where("entry.expansion != ''")
        .groupBy("set_path", "entry.prefix")
        .agg(F.min_by("entry.expansion", "position").alias("expansion"))
    )
    with_prefix = published.withColumn("prefix", extract_prefix("object_id"))
    return lookup_join(with_prefix, declared_expansions, ["set_path", "prefix"], "left")


def expand_ids(
    published: DataFrame, files: DataFrame, vocabularies: DataFrame
) -> DataFrame:
    """Expand each file's CURIEs to full URIs via its `header`, falling back to the `registry`.

    The `origin` is `missing` for CURIEs that cannot be expanded.
    """
    ids = with_declared_expansion(
        published.select("set_path", "object_id").distinct(), files
    )
    expansion = F.coalesce("expansion", "canonical", "canonical_lower")
    origin = (
        F.when(F.col("object_uri").isNull(), "missing")
        .when(F.col("expansion").isNotNull(), "header")
        .otherwise("registry")
    )
    return (
        _with_canonical_expansions(ids, vocabularies)
        .withColumn("object_uri", F.concat(expansion, extract_local_id("object_id")))
        .select("set_path", "object_id", "object_uri", origin.alias("origin"))
    )


def standardize_ids(published: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Normalize each published ID to use its preferred prefix.

    The `status` is `ok`, `respelled`, `unknown` or `malformed`.
    """
    ids = published.groupBy("object_id").agg(F.count("*").alias("n_rows"))
    ids = ids.withColumn("prefix", F.lower(extract_prefix("object_id")))
    preferred_prefixes = LookupTable(
        vocabularies.select("prefix", preferred_prefix().alias("spelling"))
    )
    normalized_id = F.concat("spelling", F.lit(":"), extract_local_id("object_id"))
    status = (
        F.when(~is_well_formed("object_id"), "malformed")
        .when(F.col("spelling").isNull(), "unknown")
        .when(F.col("standard_id") == F.col("object_id"), "ok")
        .otherwise("respelled")
    )
    return (
        preferred_prefixes.join(ids, ["prefix"], "left")
        .withColumn("standard_id", F.when(is_well_formed("object_id"), normalized_id))
        .select("object_id", "standard_id", status.alias("status"), "n_rows")
    )
