"""Merge resolved annotations into mapping sets. Rows are never merged across sources."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from termloom.functions.text import empty_to_null, null_to_empty
from termloom.operators.clean import parse
from termloom.operators.grouping import aggregate_by, sorted_set
from termloom.operators.ordering import top_k_per_group
from termloom.operators.render import set_order
from termloom.operators.resolve import PrefixRegistry
from termloom.runtime import collect_bounded, materialize
from termloom.settings import MAX_SOURCES, Source
from termloom.standard import JUSTIFICATION, MAPPING_COLUMNS, MAPPING_KEY, PREDICATE

EXAMPLES_PER_SOURCE = 5

# Label column -> (raw column, bit flag set when the raw value contains an ampersand).
_AMPERSAND_BITS = {
    "subject_label": ("property_value", 1),
    "object_label": ("object_label", 2),
}


def mapping_key_columns(rows: DataFrame) -> list[str]:
    """Return the mapping key columns present in `rows`."""
    return [name for name in MAPPING_KEY if name in rows.columns]


def joined_authors(column: Column | str) -> Column:
    """Aggregate the distinct non-empty authors into a sorted, semicolon-delimited string."""
    return F.array_join(sorted_set(empty_to_null(column)), ";").alias("author_label")


def earliest_date() -> Column:
    """Aggregate to the minimum non-empty date, compared as strings to include unparsed dates."""
    return null_to_empty(F.min(empty_to_null("mapping_date"))).alias("mapping_date")


def _merge_aggregates(rows: DataFrame) -> list[Column]:
    aggregates = {
        "author_label": joined_authors("author_label"),
        "mapping_date": earliest_date(),
    }
    return [aggregate for name, aggregate in aggregates.items() if name in rows.columns]


def add_constants(rows: DataFrame) -> DataFrame:
    """Add the constant predicate and justification columns shared by all mappings."""
    return rows.withColumns(
        {
            "predicate_id": F.lit(PREDICATE),
            "mapping_justification": F.lit(JUSTIFICATION),
        }
    )


def select_mapping_columns(rows: DataFrame) -> DataFrame:
    """Select `source_name` and the mapping columns that are present, in file order."""
    return rows.select(
        "source_name", *[name for name in MAPPING_COLUMNS if name in rows.columns]
    )


def consolidate(resolved: DataFrame) -> DataFrame:
    """Deduplicate to one row per mapping, with all its authors and its earliest date.

    This is the only shuffle in a build. Partial aggregation runs first, so even a hot key that
    covers most of the input shuffles just one row per task.
    """
    key = mapping_key_columns(resolved)
    aggregates = _merge_aggregates(resolved)
    mappings = (
        aggregate_by(resolved, key, *aggregates)
        if aggregates
        else resolved.select(key).distinct()
    )
    return select_mapping_columns(add_constants(mappings))


def summarize_unresolved(uri_counts: DataFrame) -> DataFrame:
    """Summarize (`source_name`, `uri`, `n_rows`) per source, with the smallest URIs as examples."""
    totals = uri_counts.groupBy("source_name").agg(
        F.sum("n_rows").alias("skipped_rows"), F.count("*").alias("distinct_uris")
    )
    examples = (
        top_k_per_group(
            uri_counts, ["source_name"], ["uri"], EXAMPLES_PER_SOURCE, "place"
        )
        .groupBy("source_name")
        .agg(sorted_set("uri").alias("examples"))
    )
    return totals.join(examples, "source_name")


def count_stages(row_counts: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Count `parsed_rows`, `resolved_rows`, `unresolved_rows` and `mappings` per source.

    `row_counts` holds `n_rows` per mapping, with rejected rows under a null `object_id`.
    Any `extra_aggregates` are computed in the same aggregation.
    """
    is_resolved = F.isnotnull("object_id")
    n_rows = F.col("n_rows")
    return row_counts.groupBy("source_name").agg(
        F.sum(n_rows).alias("parsed_rows"),
        F.sum(F.when(is_resolved, n_rows).otherwise(0)).alias("resolved_rows"),
        F.sum(F.when(is_resolved, 0).otherwise(n_rows)).alias("unresolved_rows"),
        F.count_if(is_resolved).alias("mappings"),
        *extra_aggregates,
    )


class Build:
    """Mapping sets, prefix expansions and rejected rows, computed in one pass over the input.

    `rows` is the output of `PrefixRegistry.resolve`, including unresolved rows. A single
    aggregation groups them by mapping, or by URI if unresolved, and the result is materialized.
    """

    def __init__(self, rows: DataFrame):
        is_resolved = F.col("prefix").isNotNull()
        mapping_columns = {
            name: F.when(is_resolved, rows[name])
            for name in MAPPING_COLUMNS
            if name in rows.columns
        }
        ampersands = F.col("ampersands") if "ampersands" in rows.columns else F.lit(0)
        aggregated = aggregate_by(
            rows.withColumns(
                {**mapping_columns, "uri": F.when(~is_resolved, rows.uri)}
            ),
            [*mapping_key_columns(rows), "uri"],
            *_merge_aggregates(rows),
            F.min("expansion").alias("expansion"),
            F.count_if(~F.col("uri").eqNullSafe("")).alias("n_rows"),
            F.bit_or(ampersands).alias("ampersands"),
        )
        self._tally = materialize(aggregated)

    @classmethod
    def of(
        cls, raw: DataFrame, sources: Sequence[Source], registry: PrefixRegistry
    ) -> Build:
        """Create a build from raw rows, recording the ampersand flags that `set_orders` needs.

        A row contributes its flags even if its tag has no URI; it is grouped under an empty URI.
        """
        flags = [
            F.when(F.col(raw_column).contains("&"), bit).otherwise(0)
            for raw_column, bit in _AMPERSAND_BITS.values()
            if raw_column in raw.columns
        ]
        flagged_df = raw.withColumn("ampersands", sum(flags))
        return cls(
            registry.resolve(parse(flagged_df, sources, keep=F.col("ampersands") > 0))
        )

    @property
    def publishable(self) -> DataFrame:
        """The mappings, each with the smallest prefix `expansion` used by its URIs."""
        mappings = self._tally.where(F.col("uri").isNull())
        return add_constants(mappings.drop("uri", "n_rows", "ampersands"))

    @property
    def mappings(self) -> DataFrame:
        """The mapping sets, as returned by `consolidate`."""
        return select_mapping_columns(self.publishable)

    @property
    def unresolved_report(self) -> DataFrame:
        """Per source, the rows skipped for unresolved URIs, with examples."""
        return summarize_unresolved(self._tally.where(F.col("uri") != ""))

    @property
    def counts(self) -> DataFrame:
        """Per-source row counts at each stage, as returned by `count_stages`."""
        return count_stages(self._tally)

    @cached_property
    def totals(self) -> dict[str, Row]:
        """The `counts` keyed by source name, plus the `ampersands` bitmask of its labels."""
        counts = count_stages(self._tally, F.bit_or("ampersands").alias("ampersands"))
        return {
            row.source_name: row
            for row in collect_bounded(counts, MAX_SOURCES, "sources")
        }

    def set_orders(self, sources: Sequence[Source]) -> dict[str, tuple[str, ...]]:
        """Return the sort columns for the output file of each unsharded source."""
        sort_columns = {}
        for source in sources:
            if source.shard_count is None and source.name in self.totals:
                bitmask = self.totals[source.name].ampersands
                decoded_columns = [
                    label
                    for label, (_, bit) in _AMPERSAND_BITS.items()
                    if bitmask & bit
                ]
                sort_columns[source.name] = set_order(source.layout, decoded_columns)
        return sort_columns
