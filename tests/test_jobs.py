"""Tests that every exact job matches its brute-force reference implementation on edge cases."""

import pytest

from termloom.plans import all_jobs
from tests.brute_force import get_reference_impl
from tests.helpers import assert_same_rows, write_tables

JOBS = all_jobs()

# Approximate and ML jobs. These are tested separately for error bounds and accuracy.
APPROXIMATE_JOBS = {
    "approx_distinct_counts",
    "approx_frequent_labels",
    "approx_submission_lag",
    "predict_label_category",
    "predict_target_ontology",
    "suggest_terms",
    "score_suspect_mappings",
    "cluster_backlog_topics",
}


@pytest.mark.parametrize("name", sorted(JOBS.keys() - APPROXIMATE_JOBS))
def test_job_matches_brute_force(spark, odd, name):
    expected = list(get_reference_impl(name)(odd))
    assert expected
    assert_same_rows(JOBS[name](spark, odd.folder), expected)


@pytest.mark.parametrize(
    "name",
    [
        "publish_mapping_files",
        "read_mapping_files",
        "mapping_history",
        "ontology_crosswalk",
        "term_cooccurrence",
        "annotate_untagged_rows",
        "find_labels_in_text",
    ],
)
def test_large_input_plan_matches_brute_force(spark, odd, as_if_huge, name):
    assert_same_rows(JOBS[name](spark, odd.folder), get_reference_impl(name)(odd))


@pytest.mark.parametrize(
    "name",
    [
        "build_mapping_sets",
        "build_all_sources",
        "incremental_build",
        "mapping_components",
        "stream_build_mappings",
        "approx_frequent_labels",
        "predict_label_category",
        "cluster_backlog_topics",
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert JOBS[name](spark, write_tables(tmp_path)).collect() == []
