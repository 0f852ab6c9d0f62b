import math
import random

import pytest

from termloom.llm import quantile_sketch
from termloom.llm.quality_rules import (
    evaluate_rules,
    filter_by_quality,
    compute_signals,
    build_sketches,
)
from termloom.runtime import local_table
from tests.helpers import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import generate_edge_case_rows, generate_prose, table


def test_edge_case_signals_match_brute_force(docs, either_scale):
    evaluated_df = evaluate_rules(docs)
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert_same_rows(
        evaluated_df.select("doc_id", *signal_columns),
        [
            (row[0], *brute_force.compute_quality_signals(row[1]))
            for row in generate_edge_case_rows()
        ],
    )
    outcomes = set(collect_rows(evaluated_df.select("base_failed", "kept")))
    assert outcomes == {(True, False), (False, False), (False, True)}


def test_merged_sketches_estimate_global_quantiles(spark):
    rng = random.Random(0)
    values = sorted([0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(2700)])
    rows = [("all", rng.randrange(7), value) for value in [*values, None]]
    input_df = local_table(spark, rows, "whole string, part int, value double")
    partial_sketches = quantile_sketch.sketch(input_df, ["whole", "part"], "value")
    merged_sketch = quantile_sketch.merge(partial_sketches, ["whole"])
    assert_same_rows(
        merged_sketch, quantile_sketch.sketch(input_df, ["whole"], "value")
    )
    quantiles = {"low": 0.05, "middle": 0.5, "high": 0.99, "top": 1.0}
    [(_, n, *estimates)] = collect_rows(
        quantile_sketch.estimate_quantiles(merged_sketch, ["whole"], quantiles)
    )
    exact = [values[math.ceil(q * len(values)) - 1] for q in quantiles.values()]
    assert n == len(values) and estimates == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR
    )


def generate_text_with_symbols(rng):
    return " ".join(
        word + "*" * (rng.random() < 0.5) for word in generate_prose(rng, 100).split()
    )


@pytest.fixture(scope="module")
def two_sources():
    """Return rows from a large "news" source of plain prose and a symbol-heavy null source."""
    rng = random.Random(0)
    rows = [(n, generate_prose(rng, 100), "en", "news") for n in range(300)]
    return rows + [
        (n, generate_text_with_symbols(rng), "en", None) for n in range(300, 360)
    ]


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark, two_sources):
    rng = random.Random(1)
    outliers = [
        (900, generate_text_with_symbols(rng), "en", "news"),
        (901, generate_text_with_symbols(rng), "en", "tiny"),
        (902, generate_text_with_symbols(rng), None, None),
        (903, generate_prose(rng, 100).upper(), "en", None),
        (904, "too short", "en", "news"),
    ]
    assert_same_rows(
        filter_by_quality(table(spark, two_sources + outliers)), two_sources
    )


def test_thresholds_include_sketches_from_previous_batches(spark, two_sources):
    rng = random.Random(2)
    new_df = table(
        spark,
        [
            (1, generate_text_with_symbols(rng), "en", "news"),
            (2, generate_text_with_symbols(rng), "en", None),
        ],
    )
    evaluated_df = evaluate_rules(
        new_df, earlier=build_sketches(compute_signals(table(spark, two_sources)))
    )
    assert_same_rows(
        evaluated_df.select("doc_id", "failed_rules"), [(1, ["symbols"]), (2, [])]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_returns_no_rows(spark, rows):
    assert not collect_rows(filter_by_quality(table(spark, rows)))
