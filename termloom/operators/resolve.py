"""Compress term URIs to CURIEs by longest-prefix match against the registered URI prefixes.

Matching operates on UTF-8 bytes, which Spark can measure and slice without scanning the string.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import WHITE_SPACE, empty_to_null
from termloom.operators.joins import LookupTable, lookup_join
from termloom.runtime import collect_bounded, local_table, materialize, get_tuning_value

# The four ASCII information separators are trimmed from URIs along with whitespace.
_URI_PADDING = WHITE_SPACE + "\x1c\x1d\x1e\x1f"

MAX_INDEXED_PREFIXES = 200_000
_STEM_OVERHEAD_BYTES = 64


def preferred_prefix() -> Column:
    """Return the prefix to use in CURIEs: `preferred_prefix` if non-empty, else `prefix`."""
    return F.coalesce(empty_to_null("preferred_prefix"), "prefix")


def _build_search_stems(
    prefixes: Mapping[bytes, str], lengths: list[int]
) -> list[tuple]:
    """Build rows of (stem, length of its longest matching URI prefix, that match's CURIE prefix).

    Stems are the URI prefixes themselves plus markers: truncated prefixes that direct a binary
    search over `lengths` towards longer matches (Waldvogel et al., SIGCOMM 1997).
    """
    rank_by_length = {length: rank for rank, length in enumerate(lengths, start=1)}
    stems = set()
    for uri_prefix in prefixes:
        rank = rank_by_length[len(uri_prefix)]
        while rank:
            stems.add(uri_prefix[: lengths[rank - 1]])
            rank &= rank - 1
    rows = []
    for stem in sorted(stems):
        candidates = (
            stem[:length] for length in reversed(lengths[: rank_by_length[len(stem)]])
        )
        longest = next(
            (candidate for candidate in candidates if candidate in prefixes), None
        )
        rows.append(
            (stem, None if longest is None else len(longest), prefixes.get(longest))
        )
    return rows


class PrefixRegistry:
    """Registry of vocabularies and their URI prefixes, used to resolve term URIs.

    `uri_prefixes` has a unique `uri_prefix` and its vocabulary's `prefix`. `vocabularies` has a
    unique `prefix` and its `preferred_prefix`; if it is omitted, prefixes are used as is.
    """

    def __init__(self, uri_prefixes: DataFrame, vocabularies: DataFrame | None = None):
        self._spark = uri_prefixes.sparkSession
        if vocabularies is not None:
            uri_prefixes = uri_prefixes.join(vocabularies, "prefix", "left")
        curie_prefix = F.col("prefix") if vocabularies is None else preferred_prefix()
        self._prefixes = uri_prefixes.select(
            F.col("uri_prefix").cast("binary").alias("_stem"),
            curie_prefix.alias("_prefix"),
        )

    def resolve(self, df: DataFrame) -> DataFrame:
        """Add `expansion`, `prefix`, `local_id` and `object_id` for `uri`, or nulls if unmatched.

        Matching is case-sensitive and uses the longest URI prefix that leaves a non-empty local id.
        """
        trimmed = df.withColumn(
            "_uri", F.btrim("uri", F.lit(_URI_PADDING)).cast("binary")
        )
        # Exclude the last byte from matching to guarantee a non-empty local id.
        keyed = trimmed.selectExpr(
            "*",
            "if(length(_uri) > 0, substr(_uri, 1, length(_uri) - 1), null) AS _head",
        )
        match_fn = (
            self._match_by_dictionary if self._index is None else self._match_in_place
        )
        return match_fn(keyed).selectExpr(
            *[f"`{name}`" for name in df.columns],
            "string(substr(_uri, 1, _matched)) AS expansion",
            "_prefix AS prefix",
            "string(substr(_uri, _matched + 1)) AS local_id",
            "concat(_prefix, ':', string(substr(_uri, _matched + 1))) AS object_id",
        )

    def attach_ids(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `uri` resolves, with the columns added by `resolve`."""
        return self.resolve(df).where("prefix IS NOT NULL")

    def unresolved(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `uri` does not resolve."""
        return self.resolve(df).where("prefix IS NULL").select(df.columns)

    @cached_property
    def _index(self) -> tuple[list[int], DataFrame] | None:
        """The prefix lengths and search stems, or None if they are too large to broadcast."""
        prefix_rows = self._prefixes.limit(MAX_INDEXED_PREFIXES + 1).collect()
        if len(prefix_rows) > MAX_INDEXED_PREFIXES:
            return None
        prefixes = {bytes(stem): prefix for stem, prefix in prefix_rows}
        lengths = sorted(set(map(len, prefixes))) or [0]
        stems = _build_search_stems(prefixes, lengths)
        estimated_bytes = sum(
            len(stem) + len(prefix or "") + _STEM_OVERHEAD_BYTES
            for stem, _, prefix in stems
        )
        if estimated_bytes > get_tuning_value(self._spark, "termloom.broadcastBytes"):
            return None
        schema = "_stem binary NOT NULL, _stem_matched int, _stem_prefix string"
        return lengths, F.broadcast(local_table(self._spark, stems, schema))

    def _match_in_place(self, df: DataFrame) -> DataFrame:
        """Binary-search the prefix lengths with a few joins to one broadcast table (no shuffle).

        Each probe looks up the URI truncated to one length. The next probe tries a longer length
        after a hit and a shorter one after a miss. The last hit holds the longest match.
        """
        lengths, stems = self._index
        lengths_sql = ", ".join(map(str, lengths))
        rank, probes = "0", []
        for bit in reversed(range(len(lengths).bit_length())):
            probe, step = f"probe{bit}", 1 << bit
            length = f"element_at(array({lengths_sql}), least({rank} + {step}, {len(lengths)}))"
            df = df.join(
                stems.alias(probe),
                F.expr(f"substr(_head, 1, {length}) = {probe}._stem"),
                "left",
            )
            rank += f" + if({probe}._stem IS NULL, 0, {step})"
            probes.insert(0, probe)

        def get_last_hit(column: str) -> Column:
            return F.coalesce(*[f"{probe}._stem{column}" for probe in probes]).alias(
                column
            )

        return df.select("*", get_last_hit("_matched"), get_last_hit("_prefix"))

    def _match_by_dictionary(self, df: DataFrame) -> DataFrame:
        """Match each distinct URI once and join the result back. Works for any registry size."""
        df = materialize(df)
        distinct_lengths = self._prefixes.select(F.length("_stem")).distinct()
        lengths = collect_bounded(
            distinct_lengths, MAX_INDEXED_PREFIXES, "URI prefix lengths"
        )
        candidate_prefixes = (
            df.select("_head")
            .distinct()
            .withColumn("_matched", F.explode(F.lit([length for (length,) in lengths])))
            .where("_matched <= length(_head)")
            .selectExpr("*", "substr(_head, 1, _matched) AS _stem")
        )
        longest_matches = (
            LookupTable(self._prefixes)
            .join(candidate_prefixes, ["_stem"])
            .groupBy("_head")
            .agg(
                F.max("_matched").alias("_matched"),
                F.max_by("_prefix", "_matched").alias("_prefix"),
            )
        )
        return lookup_join(df, longest_matches, ["_head"], "left")
