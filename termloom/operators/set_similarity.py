"""Exact set-similarity self-join on Jaccard similarity.

With elements sorted by ascending frequency, two similar sets can each skip only a bounded number
of elements before their first common element, and likewise before each later one (prefix
filtering; Xiao et al., WWW 2008). The blocking key is such a sequence of common elements, and an
oversized block is split by extending its key with one more element.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.operators.blocking import candidate_pairs
from termloom.operators.joins import LookupTable, lookup_join
from termloom.runtime import materialize

# Comparisons here are cheap integer arithmetic, so blocks can be larger than usual.
_COMPARISONS_PER_ROW = 32


def with_trigrams(rows: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """Add the distinct character trigrams, packed as longs. Drop texts under three code points."""
    pack = "shiftleft(_codes[i], 42) | shiftleft(_codes[i + 1], 21) | _codes[i + 2]"
    return (
        rows.where(F.length(text_col) >= 3)
        .withColumn(
            "_codes",
            F.transform(F.split(text_col, ""), lambda char: F.ascii(char).cast("long")),
        )
        .withColumn(
            output_col,
            F.expr(
                f"array_distinct(transform(sequence(0, size(_codes) - 3), i -> {pack}))"
            ),
        )
        .drop("_codes")
    )


def find_similar_sets(
    sets: DataFrame,
    threshold: Fraction,
    comparisons_per_row: float = _COMPARISONS_PER_ROW,
) -> DataFrame:
    """Return `id_a`, `id_b` and `jaccard` for each unordered pair at or above `threshold`.

    `sets` has a unique, materialized `id` and a non-empty array of distinct `elements`.
    """
    sorted_sets = LookupTable.of(_sort_elements_by_frequency(sets))
    size = F.col("item.size")
    # Keep `elements` on each row until comparison, so that splitting a block needs no join.
    items = sorted_sets.rows.select(
        "elements",
        F.struct(
            "id",
            F.size("elements").alias("size"),
            "sketch",
            F.lit(0).alias("matched"),
            F.lit(0).alias("skipped"),
        ).alias("item"),
    )
    # The larger set of a pair is the probe side; it probes every size bucket that can hold a match.
    min_match_size = _ceil_fraction(size, threshold)
    probes = items.select(
        "item",
        "elements",
        min_match_size.alias("needed"),
        F.explode(F.sequence(_size_bucket(min_match_size), _size_bucket(size))).alias(
            "block"
        ),
    )
    entries = items.select(
        "item",
        "elements",
        _ceil_fraction(size, 2 * threshold / (1 + threshold)).alias("needed"),
        _size_bucket(size).alias("block"),
    )
    pairs = candidate_pairs(
        probes,
        entries,
        _explode_next_match,
        _explode_next_match,
        comparisons_per_row,
        rederive=True,
    )
    candidates = pairs.where(_may_reach_threshold(threshold)).selectExpr(
        "probe.id", "entry.id AS id_b"
    )
    return _verify_candidates(
        materialize(candidates.distinct()), sorted_sets, threshold
    )


def _verify_candidates(
    candidates: DataFrame, sets: LookupTable, threshold: Fraction
) -> DataFrame:
    """Return the candidate pairs (id, id_b) whose exact Jaccard similarity meets `threshold`."""
    with_elements_a = sets.join(candidates, ["id"]).selectExpr(
        "id AS id_a", "elements AS elements_a", "id_b AS id"
    )
    overlaps = sets.join(with_elements_a, ["id"]).select(
        "id_a",
        F.col("id").alias("id_b"),
        F.size(F.array_intersect("elements_a", "elements")).alias("common"),
        (F.size("elements_a") + F.size("elements")).alias("total"),
    )
    union_size = F.col("total") - F.col("common")
    return overlaps.where(
        F.col("common") >= _ceil_fraction(union_size, threshold)
    ).select("id_a", "id_b", (F.col("common") / union_size).alias("jaccard"))


def _ceil_fraction(n: Column, fraction: Fraction) -> Column:
    """Compute `ceil(n * fraction)` using exact integer arithmetic."""
    scaled = n.cast("long") * fraction.numerator + (fraction.denominator - 1)
    return F.call_function("div", scaled, F.lit(fraction.denominator)).cast("int")


def _size_bucket(size: Column) -> Column:
    return F.length(F.bin(size))


def _sort_elements_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's `elements` by ascending frequency, and add a 64-bit `sketch` of them."""
    # A plain explode adds a non-empty filter, which would evaluate derived sets a second time.
    exploded = sets.select("id", F.explode_outer("elements").alias("element"))
    with_counts = lookup_join(
        exploded, exploded.groupBy("element").count(), ["element"]
    )
    return with_counts.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("count", "element")))["element"].alias(
            "elements"
        ),
        F.expr("bit_xor(shiftleft(1L, int(xxhash64(element) & 63)))").alias("sketch"),
    )


def _explode_next_match(rows: DataFrame) -> DataFrame:
    """Emit one row per possible next common element, extending the blocking key with it."""
    max_skipped = "item.size - greatest(needed, item.matched + 1)"
    return (
        rows.where("item.matched + item.skipped < item.size")
        .selectExpr("*", f"explode(sequence(item.skipped, {max_skipped})) AS skipped")
        .selectExpr(
            "xxhash64(block, elements[item.matched + skipped]) AS block",
            "struct(item.id, item.size, item.sketch, item.matched + 1 AS matched, skipped) AS item",
            "elements",
            "needed",
            "if(item.matched + 1 < needed, item.size - needed - skipped + 1, null) AS fanout",
        )
    )


def _may_reach_threshold(threshold: Fraction) -> Column:
    """Build a pre-filter from necessary conditions that do not require the full sets."""
    probe, entry = F.col("probe"), F.col("entry")
    total_size = probe["size"] + entry["size"]
    min_overlap = _ceil_fraction(total_size, threshold / (1 + threshold))
    is_ordered = F.expr("(entry.size, entry.id) < (probe.size, probe.id)")
    return (
        (
            F.bit_count(probe.sketch.bitwiseXOR(entry.sketch))
            <= total_size - 2 * min_overlap
        )
        & is_ordered
        & (
            F.least(probe["size"] - probe.skipped, entry["size"] - entry.skipped)
            >= min_overlap
        )
    )
