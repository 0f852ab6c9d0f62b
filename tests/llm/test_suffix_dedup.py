import random

import pytest

from termloom.llm import suffix_dedup
from termloom.llm.spans import remove_byte_spans
from termloom.llm.suffix_dedup import (
    SuffixIndex,
    remove_repeated_strings,
    repeated_spans,
)
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.brute_force import (
    mark_repeated_bytes,
    find_covered_spans,
    remove_covered_bytes,
    encode_utf8,
)
from tests.llm.corpus import generate_edge_case_rows, generate_prose, table


def assert_matches_brute_force(docs, spans, rows, min_length):
    contents = [encode_utf8(row[1]) for row in rows]
    expected = [
        (row[0], remove_covered_bytes(content, covered), find_covered_spans(covered))
        for row, content, covered in zip(
            rows, contents, mark_repeated_bytes(contents, min_length)
        )
    ]
    assert any(removed_spans for *_, removed_spans in expected)
    assert_same_rows(
        remove_byte_spans(docs, spans).select("doc_id", "kept", "removed"), expected
    )


def test_removes_repeated_bytes_from_edge_case_rows(docs):
    assert_matches_brute_force(
        docs, repeated_spans(docs), generate_edge_case_rows(), 400
    )


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, "aé漢"), (17, "a\0"), (150, "ab")]
)
def test_finds_all_matches_in_skewed_groups(spark, as_if_huge, length, alphabet):
    rng = random.Random(length)

    def random_text(length_limit):
        return "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))

    shared_text = random_text(50) + "".join(rng.choices(alphabet, k=length + 20))
    rows = [
        (
            n,
            random_text(60)
            + shared_text[rng.randrange(30) : -rng.randrange(1, 30)]
            + random_text(60),
        )
        for n in range(150)
    ]
    rows += [
        (200 + n, random_text(9) * rng.randrange(60) + random_text(20))
        for n in range(30)
    ]
    docs = table(spark, rows)
    assert_matches_brute_force(
        docs, repeated_spans(docs, length, batches=1, tile_rows=24), rows, length
    )


def test_incremental_index_matches_across_batches_and_compacts_levels(
    spark, tmp_path, monkeypatch
):
    original_join = suffix_dedup._side_by_side
    plans = []

    def join_spy(*args):
        plans.append(get_physical_plan(joined_df := original_join(*args)))
        return joined_df

    monkeypatch.setattr(suffix_dedup, "_side_by_side", join_spy)
    rng = random.Random(1)
    passages = [generate_prose(rng, 30) for _ in range(4)]
    rows, level_counts = [], []
    for n in range(4):
        batch = [(n, f"{passages[n]} {generate_prose(rng, 3000)} {passages[n - 1]}")]
        index = SuffixIndex(spark, str(tmp_path), min_length=100, shards=2 + n)
        index.add(table(spark, batch))
        rows += batch
        level_counts.append(len(index.levels))
    assert level_counts == [
        1,
        1,
        2,
        1,
    ]  # Levels merge like carries in a binary counter.
    assert plans and all(
        "SortMergeJoin" in plan and "Exchange" not in plan for plan in plans
    )
    docs = table(spark, rows)
    assert_matches_brute_force(docs, index.repeated_spans(docs), rows, 100)
    with pytest.raises(ValueError, match="100 bytes"):
        SuffixIndex(spark, str(tmp_path), min_length=50)


def test_removal_respects_character_and_document_boundaries(spark):
    rows = [(1, "ä0123456789é"), (2, "Ĥ0123456789è"), (3, None)]
    rows += [(4, "abcde"), (5, "fghij"), (6, "abcdefghij")]
    cleaned_df = remove_repeated_strings(table(spark, rows).coalesce(1), min_length=10)
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), [(1, "äé"), (2, "Ĥè"), *rows[2:]]
    )


def test_handles_empty_input(no_docs):
    cleaned_df = remove_repeated_strings(no_docs)
    assert cleaned_df.columns == [*no_docs.columns, "removed"] and not collect_rows(
        cleaned_df
    )
