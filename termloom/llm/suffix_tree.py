"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996), one table per level.

Level k holds the frequent n-grams of k + 1 tokens. Each n-gram is both a *context* and a
transition from its leading tokens to its last token. It is keyed by the `id` values of two n-grams
in the previous level: the `context` it starts with and the `suffix` it ends with.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.arrays import Words, lengths_to_offsets, split_into_slabs

# End-of-text marker. It cannot collide with a word, because words are never empty.
END_TOKEN = b""

NGRAM_KEY = ["context", "suffix"]

# Texts are tokenized in chunks small enough to fit in the CPU cache.
_PIECE_BYTES = 128 << 10


@dataclass(frozen=True)
class TreeConfig:
    """Pruning and smoothing parameters for a suffix tree.

    An n-gram is frequent if it occurs at least `min_count` times, regardless of corpus size. For a
    smaller tree, set `min_probability` to also require a minimum fraction of the token count. A
    context of up to `depth` tokens is retained if its count times the Kullback-Leibler divergence
    of its distribution from that of its suffix is at least `min_divergence` nats per transition.
    Each transition's count is reduced by `discount` and mixed with `prior` pseudo-counts from the
    suffix's distribution, which also allocates the remaining probability mass to all other tokens.
    """

    depth: int = 3
    min_probability: float = 0.0
    min_count: int = 3
    min_divergence: float = 0.5
    discount: float = 1.0
    prior: float = 10.0

    def __post_init__(self):
        if not 0 <= self.discount < self.min_count or self.prior <= 0:
            raise ValueError(
                "the discount must be below min_count, and the prior positive"
            )


class Tokens:
    """Dictionary-encoded tokens for a batch of texts.

    Each text becomes its lowercased words followed by `END_TOKEN`. `codes` index into `distinct`.
    """

    def __init__(self, texts: pa.Array):
        words, counts = [], []
        for chunk in split_into_slabs(
            [pa.record_batch({"content": texts})], _PIECE_BYTES
        ):
            chunk_words = Words(chunk["content"], lower_ascii=True)
            words.append(chunk_words.listed())
            counts.append(chunk_words.counts)
        encoded = pa.concat_arrays(words).dictionary_encode()
        bounds = lengths_to_offsets(np.concatenate(counts))
        self.codes = np.insert(
            encoded.indices.to_numpy(), bounds[1:], len(encoded.dictionary)
        )
        self.distinct = pa.concat_arrays([encoded.dictionary, pa.array([END_TOKEN])])
        self.bounds = bounds + np.arange(len(bounds))


def compute_transitions(
    level: DataFrame, previous_level: DataFrame, config: TreeConfig
) -> DataFrame:
    """Add each n-gram's context count `n` and its `inherited` and `smoothed` probabilities."""
    contexts = previous_level.selectExpr("id AS context", "count AS n")
    suffixes = previous_level.selectExpr("id AS suffix", "probability AS inherited")
    smoothed_count = (
        F.col("count") - config.discount + config.prior * F.col("inherited")
    )
    joined = _left_join_without_broadcast(
        _left_join_without_broadcast(level, contexts, "context"), suffixes, "suffix"
    )
    return joined.withColumn("smoothed", smoothed_count / (F.col("n") + config.prior))


def select_retained_contexts(transitions: DataFrame, config: TreeConfig) -> DataFrame:
    """Return each `context` in the output of `compute_transitions` that passes the divergence test.

    `log_factor` is the log10 backoff weight, which scales the suffix's distribution for tokens that
    have no transition from the context.
    """
    smoothed = F.col("smoothed")
    inherited = F.col("inherited")
    totals = transitions.groupBy("context", "n").agg(
        (1 - _fixed_point_sum(smoothed, 62)).alias("rest"),
        (1 - _fixed_point_sum(inherited, 62)).alias("inherited_rest"),
        _fixed_point_sum(smoothed * F.log(smoothed / inherited), 53).alias(
            "divergence"
        ),
        F.count("*").alias("n_transitions"),
    )
    backoff_weight = F.col("rest") / F.col("inherited_rest")
    divergence = F.col("divergence") + F.col("rest") * F.log(backoff_weight)
    is_retained = F.col("n") * divergence >= config.min_divergence * F.col(
        "n_transitions"
    )
    return totals.where(is_retained).select(
        "context", F.log10(backoff_weight).alias("log_factor")
    )


def estimate_probabilities(
    transitions: DataFrame, retained_contexts: DataFrame
) -> DataFrame:
    """Return each transition's `probability` and its log10 `gain` over backing off to the suffix.

    Contexts missing from `retained_contexts` use their suffix's distribution unchanged.
    """
    smoothed, inherited, log_factor = map(
        F.col, ("smoothed", "inherited", "log_factor")
    )
    return _left_join_without_broadcast(
        transitions, retained_contexts, "context"
    ).select(
        *NGRAM_KEY,
        "id",
        "count",
        F.when(log_factor.isNull(), inherited).otherwise(smoothed).alias("probability"),
        F.coalesce(F.log10(smoothed / inherited) - log_factor, F.lit(0.0)).alias(
            "gain"
        ),
    )


def with_back_off(level: DataFrame, retained_contexts: DataFrame) -> DataFrame:
    """Add to each n-gram's `gain` the log10 backoff weight it applies as the next token's context.

    A text's log10 probability is then its unigram score plus the gains of all its n-grams.
    """
    joined = _left_join_without_broadcast(
        level, retained_contexts.withColumnRenamed("context", "id"), "id"
    )
    return joined.withColumn("gain", F.expr("gain + coalesce(log_factor, 0)")).drop(
        "log_factor"
    )


def _left_join_without_broadcast(
    left: DataFrame, right: DataFrame, on: str
) -> DataFrame:
    """Left join with a sort-merge hint, since levels are far larger in memory than on disk."""
    return left.join(right.hint("merge"), on, "left")


def _fixed_point_sum(values: Column, fraction_bits: int) -> Column:
    """Sum in fixed-point arithmetic so that the result does not depend on row order."""
    return F.sum(F.rint(values * 2.0**fraction_bits).cast("long")) / 2.0**fraction_bits
