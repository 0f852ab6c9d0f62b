import re

from termloom.llm import exact_dedup
from termloom.llm.exact_dedup import find_exact_duplicates
from tests.brute_force.data import group_by
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.brute_force import nulls_last_key
from tests.llm.corpus import generate_edge_case_rows, table


def test_keeps_one_row_per_duplicate_group(docs, either_scale):
    expected = []
    groups = group_by(
        generate_edge_case_rows(),
        lambda row: re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or ""),
    )
    for members in groups.values():
        ids = sorted((row[0] for row in members), key=nulls_last_key)
        expected += [
            (doc_id, ids[0], len(ids), not rank) for rank, doc_id in enumerate(ids)
        ]
    assert_same_rows(find_exact_duplicates(docs), expected)


def test_computes_full_hash_only_when_length_and_prefix_match(spark, monkeypatch):
    original_full_hashes = exact_dedup._full_hashes
    hashed_ids = []

    def spy_full_hashes(*args):
        hashes_df = original_full_hashes(*args)
        hashed_ids.extend(row.doc for row in hashes_df.collect())
        return hashes_df

    monkeypatch.setattr(exact_dedup, "_full_hashes", spy_full_hashes)
    texts = [
        "same start",
        "same\n start",
        "same stars",
        "some start",
        "same start, longer",
    ]
    duplicates_df = find_exact_duplicates(
        table(spark, enumerate(texts)), prefix_chars=4
    )
    assert sorted(hashed_ids) == [0, 1, 2]
    assert_same_rows(
        duplicates_df.select("doc_id", "keep_id"), enumerate([0, 0, 2, 3, 4])
    )


def test_empty_input(no_docs):
    assert not collect_rows(find_exact_duplicates(no_docs))
