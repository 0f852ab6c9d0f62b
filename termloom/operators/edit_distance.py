"""Exact joins on Levenshtein distance over code points, for texts of any length."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.operators.blocking import COMPARISONS_PER_ROW, candidate_pairs
from termloom.operators.joins import lookup_join

# Each split divides the remaining text into this many segments.
_NUM_SEGMENTS = 4

# Window size in characters for single-edit detection; text outside the window is hashed.
_WINDOW = 32


def _segment_masks(with_length_changes: bool) -> list[tuple[int, ...]]:
    """Enumerate the masks that remove two segments, as four bounds and two length deltas.

    Two edits affect at most two segments, so some mask leaves the same text in both strings.
    Adjacent segments are merged into one gap, which also covers two edits in one segment.
    """
    masks = []
    for first, second in combinations(range(_NUM_SEGMENTS), 2):
        if second == first + 1:
            masks += [
                (first, first, first, second + 1, 0, delta) for delta in range(-2, 3)
            ]
        else:
            delta_pairs = product(range(-1, 2), repeat=2)
            masks += [
                (first, first + 1, second, second + 1, *deltas)
                for deltas in delta_pairs
            ]
    return (
        masks if with_length_changes else [mask for mask in masks if mask[4:] == (0, 0)]
    )


def _apply_segment_masks(
    rows: DataFrame, masks: Sequence[tuple[int, ...]]
) -> DataFrame:
    """For each row and mask, hash the unmasked text into `block` and keep the masked as `rest`.

    `width` is the length of `rest` for the texts in this block that have no length change.
    """
    masks_sql = ", ".join(f"struct{mask}" for mask in masks)
    return (
        rows.selectExpr("block", "item", "rest", "length(rest) AS n")
        .selectExpr(
            "*",
            f"inline(array({masks_sql})) AS (from_1, to_1, from_2, to_2, grown_1, grown_2)",
        )
        .selectExpr("*", "n - grown_1 - grown_2 AS original")
        .selectExpr(
            "*",
            f"int(from_1 * original div {_NUM_SEGMENTS}) AS a",
            f"int(to_1 * original div {_NUM_SEGMENTS}) + grown_1 AS b",
            f"int(from_2 * original div {_NUM_SEGMENTS}) + grown_1 AS c",
            f"int(to_2 * original div {_NUM_SEGMENTS}) + grown_1 + grown_2 AS d",
        )
        .where("original >= 0 AND a <= b AND c <= d")
        .selectExpr(
            "xxhash64(block, original, from_1, to_2, left(rest, a), substr(rest, b + 1, c - b),"
            " substr(rest, d + 1)) AS block",
            "item",
            "concat(substr(rest, a + 1, b - a), substr(rest, c + 1, d - c)) AS rest",
            f"if(b - a + d - c > 2, {len(masks)}, null) AS fanout",
            "b - a + d - c - grown_1 - grown_2 AS width",
        )
    )


def _nearest_candidates_per_pattern(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Pair probes with only the entries that can be nearest, in blocks with two masked characters.

    Entries in such a block differ only in those characters. Any character the probe does not
    match costs one edit, so among entries that agree on the matched characters, the smallest is
    as near as any other. A pattern lists the matched characters, using '' as a wildcard.
    """

    def explode_chars_sql(*positions: int) -> str:
        chars_sql = ", ".join(f"substr(rest, {position}, 1)" for position in positions)
        return f"explode(array_distinct(array('', {chars_sql})))"

    def build_patterns(
        rows: DataFrame, first_positions: Sequence[int], second_positions: Sequence[int]
    ) -> DataFrame:
        return (
            rows.selectExpr(
                "block",
                "item",
                "rest",
                f"{explode_chars_sql(*first_positions)} AS first",
            )
            .selectExpr(
                "block",
                "item",
                "first",
                f"{explode_chars_sql(*second_positions)} AS second",
            )
            .selectExpr(
                "xxhash64(block, length(first), first, second) AS pattern", "item"
            )
        )

    min_entries = (
        build_patterns(entries, [1], [2])
        .groupBy("pattern")
        .agg(F.min("item").alias("entry"))
    )
    probe_patterns = build_patterns(probes.where("width <= 2"), [1, 2, 3], [1, 2, 3, 4])
    return lookup_join(probe_patterns, min_entries, ["pattern"]).selectExpr(
        "item AS probe", "entry"
    )


def nearest_within_two_edits(
    queries: DataFrame,
    targets: DataFrame,
    comparisons_per_row: float = COMPARISONS_PER_ROW,
) -> DataFrame:
    """Return each `query` that has a `target` within two edits, with the nearest and its `distance`.

    Both inputs need a `text` column. They are scanned several times, so materialize them first.
    Ties go to the smallest target; most other tied targets are never compared.
    """

    def to_single_block(texts: DataFrame) -> DataFrame:
        return texts.selectExpr("0L AS block", "struct(text) AS item", "text AS rest")

    pairs = candidate_pairs(
        to_single_block(queries),
        to_single_block(targets),
        lambda rows: _apply_segment_masks(
            rows, _segment_masks(with_length_changes=True)
        ),
        lambda rows: _apply_segment_masks(
            rows, _segment_masks(with_length_changes=False)
        ),
        comparisons_per_row,
        _nearest_candidates_per_pattern,
    )
    return (
        pairs.selectExpr("probe.text AS query", "entry.text AS target")
        .withColumn("distance", F.levenshtein("query", "target", 2))
        .where(F.col("distance") >= 0)
        .groupBy("query")
        .agg(F.min(F.struct("distance", "target")).alias("nearest"))
        .select("query", "nearest.target", "nearest.distance")
    )


def one_edit_edges(texts: DataFrame, fixed: str = "") -> DataFrame:
    """Return `id` edges (a, b) that connect all distinct `text` values one edit apart.

    An edit may not insert, delete or replace any of the `fixed` characters. Texts that differ
    at only one position are linked to a single representative instead of pairwise, so the edge
    count stays linear in the input size.
    """

    def context_hash_sql(width: int) -> str:
        """Return SQL that hashes the text outside a window, keeping keys short for long texts."""
        context_sql = f"concat(left(text, start), substr(text, start + {width} + 1))"
        return f"unhex(md5(nullif({context_sql}, ''))) AS context"

    windows = texts.selectExpr(
        "id", "text", f"explode(sequence(0, length(text), {_WINDOW})) AS start"
    )
    deletion_variants = (
        windows.where("start < length(text)")
        .selectExpr(
            "id",
            "start",
            context_hash_sql(_WINDOW),
            f"substr(text, start + 1, {_WINDOW}) AS window",
        )
        .selectExpr("*", "explode(sequence(1, length(window))) AS at")
        .where(~F.lit(fixed).contains(F.expr("substr(window, at, 1)")))
        .selectExpr(
            "concat(left(window, at - 1), substr(window, at + 1)) AS core",
            "start",
            "context",
            "at",
            "id",
        )
    )
    originals = windows.selectExpr(
        f"substr(text, start + 1, {_WINDOW - 1})",
        "start",
        context_hash_sql(_WINDOW - 1),
        "null",
        "id",
    )
    # A key has at most one row per position and alphabet character, so window partitions are bounded.
    key = ["core", "start", "context"]
    shorter_text_id = F.min(F.when(F.col("at").isNull(), F.col("id"))).over(
        Window.partitionBy(*key)
    )
    representative_id = F.min("id").over(Window.partitionBy(*key, "at"))
    return (
        deletion_variants.union(originals)
        .withColumn("shorter_text", shorter_text_id)
        .select(
            F.col("id").alias("a"),
            F.coalesce("shorter_text", representative_id).alias("b"),
        )
        .where("a != b")
    )
