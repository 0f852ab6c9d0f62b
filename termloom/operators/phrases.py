"""Match phrases from a large dictionary against tokenised texts using equi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import LookupTable, lookup_join

# A phrase's anchor is a hash of its first N tokens, where N is the largest of these that fits.
_ANCHOR_WIDTHS = [1, 2, 4, 8]


def find_phrases(texts: DataFrame, phrases: LookupTable) -> DataFrame:
    """Return `text_id`, `phrase`, `first_token` and `occurrences` for each phrase found in a text.

    `texts` has a unique `text_id` and its `tokens`; `phrases` has a unique `phrase` of
    space-separated tokens. Anchors only select the candidate span lengths at each position.
    The full phrase is always compared, so there is no length limit on either side.
    """
    width = F.array_max(
        F.filter(F.lit(_ANCHOR_WIDTHS), lambda w: w <= F.size("tokens"))
    )
    anchors = (
        phrases.rows.select(F.split("phrase", " ").alias("tokens"))
        .groupBy(F.xxhash64(width, F.slice("tokens", 1, width)).alias("anchor"))
        .agg(F.collect_set(F.size("tokens")).alias("lengths"))
    )
    text_anchors = (
        texts.where(F.size("tokens") > 0)
        .selectExpr("*", "explode(sequence(1, size(tokens))) AS start")
        .withColumn("width", F.explode(F.lit(_ANCHOR_WIDTHS)))
        .where("start + width - 1 <= size(tokens)")
        .selectExpr(
            "text_id", "start", "xxhash64(width, slice(tokens, start, width)) AS anchor"
        )
    )
    # Aggregate to one row per text before joining back, to avoid shuffling tokens once per match.
    anchor_matches = (
        lookup_join(text_anchors, anchors, ["anchor"])
        .groupBy("text_id")
        .agg(F.collect_list(F.struct("start", "lengths")).alias("hits"))
    )
    candidate_spans = (
        texts.join(anchor_matches, "text_id")
        .selectExpr("text_id", "tokens", "inline(hits)")
        .selectExpr("text_id", "tokens", "start", "explode(lengths) AS length")
        .where("start + length - 1 <= size(tokens)")
        .selectExpr(
            "text_id",
            "start",
            "array_join(slice(tokens, start, length), ' ') AS phrase",
        )
    )
    return (
        phrases.join(candidate_spans, ["phrase"], "left_semi")
        .groupBy("text_id", "phrase")
        .agg(
            F.min("start").cast("long").alias("first_token"),
            F.count("*").alias("occurrences"),
        )
    )
