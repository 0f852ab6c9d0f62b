"""Tests that sketch-based jobs match exact results within their error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from termloom.analysis.estimates import find_frequent_labels
from termloom.plans import inputs
from termloom.runtime import local_table
from tests.brute_force.builds import by_source
from tests.brute_force.data import ReferenceData, parse_date, pieces, trim
from tests.helpers import collect_rows, get_sample_data_path, write_tables


@pytest.fixture(params=["odd", "sample"])
def data(request, odd):
    return (
        odd if request.param == "odd" else ReferenceData(get_sample_data_path("sf0.01"))
    )


def assert_frequency_estimates(estimates, labels, one_in):
    exact_counts = Counter(label for label in map(trim, labels) if label)
    threshold = exact_counts.total() / one_in
    assert {label for label, n in exact_counts.items() if n >= threshold} <= dict(
        estimates
    ).keys()
    for label, estimate in estimates:
        assert exact_counts[label] >= threshold / 2
        assert abs(estimate - exact_counts[label]) <= threshold / 2


def test_distinct_counts_are_within_five_percent(spark, data):
    groups = {
        ("source", source): rows for source, rows in by_source(data.annotations).items()
    }
    groups["total", ""] = data.annotations
    for grain, source, n_rows, *estimates in collect_rows(
        inputs.approx_distinct_counts(spark, data.folder)
    ):
        rows = groups.pop((grain, source))
        distinct_sets = (
            {trim(row.property_value) for row in rows},
            {uri for row in rows for uri in pieces(row.semantic_tag)},
            {trim(row.study) for row in rows},
        )
        assert n_rows == len(rows)
        assert estimates == pytest.approx(
            [len(values - {""}) for values in distinct_sets], rel=0.05, abs=2
        )
    assert not groups


def test_frequent_labels_are_within_error_bounds(spark, data):
    estimates = collect_rows(inputs.approx_frequent_labels(spark, data.folder))
    assert_frequency_estimates(
        estimates, [row.property_value for row in data.annotations], 1000
    )


def test_frequent_labels_when_sketch_capacity_is_exceeded(spark):
    labels = [f"rare {n}" for n in range(60_000)] + [
        f"common {n}" for n in range(40) for _ in range(n * 50)
    ]
    random.Random(0).shuffle(labels)
    labels_df = local_table(spark, zip(labels), "property_value string")
    assert_frequency_estimates(
        collect_rows(find_frequent_labels(labels_df, one_in=100)), labels, 100
    )


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, data):
    stats_by_source = {
        source: stats
        for source, *stats in collect_rows(
            inputs.approx_submission_lag(spark, data.folder)
        )
    }
    for source, rows in by_source(data.annotations).items():
        dated_rows = [
            (row, parse_date(trim(row.annotation_date), data.date_format(source)))
            for row in rows
        ]
        if lags := sorted(
            (row.submitted_at.date() - day).days for row, day in dated_rows if day
        ):
            n_rows, *estimates = stats_by_source.pop(source)
            assert n_rows == len(lags)
            rank_tolerance = 0.005 * n_rows + 1
            for quantile, lag in zip((0.5, 0.9, 0.99), estimates):
                assert lag in lags
                assert (
                    bisect_left(lags, lag) + 1 - rank_tolerance
                    <= quantile * n_rows
                    <= bisect_right(lags, lag) + rank_tolerance
                )
    assert not stats_by_source


def test_empty_table_returns_total_row(spark, tmp_path):
    counts_df = inputs.approx_distinct_counts(spark, write_tables(tmp_path))
    assert collect_rows(counts_df) == [("total", "", 0, 0, 0, 0)]
