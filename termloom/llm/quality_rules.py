"""Quality rules whose thresholds adapt to each language and source.

Each metric is summarized by a quantile sketch per group. A document fails a rule if it is an
outlier within its group, so source code is not held to the symbol ratio of prose, and a group
without outliers loses no rows. Groups that are too small fall back to the merged sketch of a
coarser group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm import quantile_sketch
from termloom.llm.arrays import split_into_slabs, append_columns
from termloom.llm.documents import (
    DOC_KEY,
    key,
    save,
    text_bytes,
    unwrap_rows,
    wrap_rows,
)
from termloom.llm.text_signals import SIGNALS, measure
from termloom.operators.joins import LookupTable

# Texts this short or this repetitive fail regardless of their group.
BASE_FAILURE_SQL = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


class QualityRule(NamedTuple):
    """A SQL metric over the signals, and the minimum margin from its central range to a threshold."""

    name: str
    measure: str
    min_margin: float
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "try_divide(word_chars, n_words)", 1.0, two_sided=True),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.1),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.2),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.3),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.2),
)


@dataclass(frozen=True)
class ThresholdConfig:
    """Settings for computing per-group outlier thresholds.

    The central range runs from the `tail` quantile to the `1 - tail` quantile. Each threshold lies
    beyond its quantile by `reach` times that quantile's distance from the median. A group with
    fewer than `min_documents` is rolled up by repeatedly dropping its last grouping column, as far
    as the whole corpus.
    """

    group: Sequence[str] = ("lang", "source")
    rules: Sequence[QualityRule] = RULES
    tail: float = 0.2
    reach: float = 5.0
    min_documents: int = 50

    def columns(self, depth: int | None = None) -> list[str]:
        """Return the aliases of the first `depth` grouping columns in signals and sketches."""
        return [f"group_{name}" for name in self.group[:depth]]


def compute_signals(
    docs: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Return `DOC_KEY`, `doc_id`, the grouping columns and the `text_signals` counts per document."""

    def measure_batches(batches):
        for slab in split_into_slabs(batches, 1 << 20):
            yield append_columns(
                slab.drop_columns("content"), **measure(slab["content"])
            )

    group_cols = [
        F.col(name).alias(alias) for name, alias in zip(config.group, config.columns())
    ]
    texts = docs.select(*key(), "doc_id", *group_cols, text_bytes())
    output_template = texts.drop("content").withColumns(
        dict.fromkeys(SIGNALS, F.lit(None).cast("long"))
    )
    return texts.mapInArrow(measure_batches, output_template.schema)


def build_sketches(
    signals: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Build one quantile sketch per group and `rule` from the output of `compute_signals`."""
    metrics = F.create_map(
        *[
            part
            for rule in config.rules
            for part in (F.lit(rule.name), F.expr(rule.measure))
        ]
    )
    metric_rows = signals.select(
        *config.columns(), F.explode(metrics).alias("rule", "value")
    )
    return quantile_sketch.sketch(metric_rows, [*config.columns(), "rule"], "value")


def compute_thresholds(
    sketches: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Compute `limits`, a map from rule to `low` and `high`, for each `group` in `sketches`."""
    group_rules = sketches.select(*config.columns(), "rule").distinct()
    quantiles = {"lower": config.tail, "median": 0.5, "upper": 1 - config.tail}
    candidates = []
    for depth in range(len(config.group) + 1):
        group_cols = [*config.columns(depth), "rule"]
        scope = F.struct(*group_cols).alias("scope")
        scope_limits = (
            quantile_sketch.estimate_quantiles(
                quantile_sketch.merge(sketches, group_cols), group_cols, quantiles
            )
            .where(F.col("n") >= (config.min_documents if depth else 0))
            .select(
                scope, F.lit(depth).alias("depth"), _rule_limits(config).alias("limits")
            )
        )
        group_scopes = group_rules.select(_group_key(config), "rule", scope)
        candidates.append(group_scopes.join(scope_limits, "scope").drop("scope"))
    return (
        reduce(DataFrame.union, candidates)
        .groupBy("group", "rule")
        .agg(F.max_by("limits", "depth").alias("narrowest"))
        .groupBy("group")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("rule", "narrowest"))).alias(
                "limits"
            )
        )
    )


def evaluate_rules(
    docs: DataFrame,
    config: ThresholdConfig = ThresholdConfig(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return the signals of each row, along with `base_failed`, `failed_rules` and `kept`.

    A null language or source forms its own group. A text without words fails the base rule and
    has null metrics, so it does not affect the thresholds. Thresholds are inclusive. If given,
    `earlier` holds sketches of previous batches, which also contribute to the thresholds.

    A null text has no words, and long texts are not truncated. Duplicate rows are each counted
    and returned. Other columns are ignored, and empty input gives empty output.
    """
    signals = save(compute_signals(docs, config))
    sketches = build_sketches(signals, config)
    sketches = save(sketches if earlier is None else sketches.unionByName(earlier))
    thresholds = LookupTable(save(compute_thresholds(sketches, config)))

    def name_if_failed(rule: QualityRule) -> Column:
        limits = F.try_element_at("limits", F.lit(rule.name))
        return F.when(
            ~F.expr(rule.measure).between(limits["low"], limits["high"]), rule.name
        )

    evaluated = thresholds.join(
        signals.select("*", _group_key(config)), ["group"], "left"
    ).select(
        *signals.columns,
        F.expr(BASE_FAILURE_SQL).alias("base_failed"),
        F.array_compact(F.array(*map(name_if_failed, config.rules))).alias(
            "failed_rules"
        ),
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def filter_by_quality(
    docs: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_rules`, with all their columns."""
    rejected = save(
        evaluate_rules(docs, config)
        .where("NOT kept")
        .select(*DOC_KEY, _group_key(config))
        .distinct()
    )
    group_cols = [
        F.col(name).alias(alias) for name, alias in zip(config.group, config.columns())
    ]
    wrapped = wrap_rows(docs, F.struct(*group_cols).alias("group"))
    return unwrap_rows(wrapped.join(rejected, [*DOC_KEY, "group"], "left_anti"))


def _group_key(config: ThresholdConfig) -> Column:
    """Combine the grouping columns into a struct for use as a null-safe join key."""
    return F.struct(*config.columns()).alias("group")


def _rule_limits(config: ThresholdConfig) -> Column:
    lower, median, upper = map(F.col, ("lower", "median", "upper"))
    sketch_error = 2 * quantile_sketch.RELATIVE_ERROR * upper

    def limits_for(rule: QualityRule) -> Column:
        lower_margin, upper_margin = (
            F.greatest(config.reach * spread, F.lit(rule.min_margin), sketch_error)
            for spread in (median - lower, upper - median)
        )
        low = lower - lower_margin if rule.two_sided else F.lit(0.0)
        limits = F.struct(low.alias("low"), (upper + upper_margin).alias("high"))
        return F.when(F.col("rule") == rule.name, limits)

    return F.coalesce(*map(limits_for, config.rules))
