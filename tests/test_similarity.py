"""Test the similarity joins against brute-force all-pairs comparison."""

import random
import string
from fractions import Fraction
from itertools import combinations

import pytest

from termloom.operators import edit_distance
from termloom.operators.blocking import candidate_pairs
from termloom.operators.edit_distance import nearest_within_two_edits, one_edit_edges
from termloom.operators.set_similarity import find_similar_sets
from termloom.runtime import local_table
from tests.brute_force.published import (
    find_connected_components,
    is_within_edit_distance,
)
from tests.helpers import assert_same_rows, collect_rows, settings

LETTERS = "ab𝛽1"
HAN_CHARACTERS = [chr(0x4E00 + offset) for offset in range(300)]


def generate_near_duplicates(rng, lengths, copies):
    """Return distinct strings within three edits of a random base string of each length."""
    texts = set()
    for length in lengths:
        base_text = "".join(rng.choices(LETTERS, k=length))
        for _ in range(copies):
            text = base_text
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(text) + 1)
                text = (
                    text[:pos]
                    + rng.choice(["", *LETTERS])
                    + text[pos + rng.randrange(2) :]
                )
            texts.add(text)
    return sorted(texts - {""})


@pytest.mark.parametrize("comparisons_per_row", [0.05, 1000])
def test_nearest_within_two_edits_matches_brute_force(spark, comparisons_per_row):
    texts = generate_near_duplicates(
        random.Random(0), [1, 2, 3, 4, 5, 7, 10, 13, 30], copies=40
    )
    rng = random.Random(1)
    texts += sorted(
        {"".join(rng.choices("cdefghij", k=rng.randint(1, 7))) for _ in range(1500)}
    )
    queries, targets = texts, texts[::4]
    dfs = (local_table(spark, zip(side), "text string") for side in (queries, targets))
    expected = []
    for a in queries:
        matches = [
            (2 - is_within_edit_distance(a, b, 1) - (a == b), b)
            for b in targets
            if is_within_edit_distance(a, b, 2)
        ]
        expected += [(a, b, distance) for distance, b in sorted(matches)[:1]]
    assert_same_rows(nearest_within_two_edits(*dfs, comparisons_per_row), expected)


@pytest.fixture
def n_candidates(spark, monkeypatch):
    """Return a function that counts the candidate pairs in a self-join of random strings."""
    candidate_dfs = []

    def spy_candidate_pairs(*args):
        candidate_dfs.append(candidate_pairs(*args))
        return candidate_dfs[-1]

    def count_candidates(n_texts, alphabet, length, suffix):
        rng = random.Random(0)
        texts = [
            "".join(rng.choices(alphabet, k=length)) + suffix for _ in range(n_texts)
        ]
        df = local_table(spark, zip(texts), "text string")
        nearest_within_two_edits(df, df)
        return candidate_dfs[-1].count()

    monkeypatch.setattr(edit_distance, "candidate_pairs", spy_candidate_pairs)
    return count_candidates


def test_blocking_prunes_candidates_with_common_suffix(n_candidates):
    assert (
        1000
        <= n_candidates(1000, string.ascii_lowercase, 8, " syndrome type")
        < 1000**2 / 20
    )


def test_blocking_prunes_candidates_for_short_labels(n_candidates):
    assert 1000 <= n_candidates(1000, HAN_CHARACTERS, 2, "") < 1000**2 / 20


def test_candidates_grow_linearly_when_all_long_labels_are_within_two_edits(
    n_candidates,
):
    n_small, n_large = (
        n_candidates(n, HAN_CHARACTERS, 2, " syndrome type") for n in (1000, 3000)
    )
    assert n_large < 3.3 * n_small


def test_one_edit_edges_yield_same_connected_components_as_brute_force(spark):
    texts = generate_near_duplicates(
        random.Random(1), [1, 3, 31, 32, 33, 63, 64, 65, 100], copies=60
    )
    digit_counts = [text.count("1") for text in texts]
    pairs = {
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if digit_counts[a] == digit_counts[b]
        and is_within_edit_distance(texts[a], texts[b], 1)
    }
    edges = collect_rows(
        one_edit_edges(local_table(spark, enumerate(texts), "id int, text string"), "1")
    )
    assert {tuple(sorted(edge)) for edge in edges} <= pairs
    assert sorted(map(sorted, find_connected_components(edges))) == sorted(
        map(sorted, find_connected_components(pairs))
    )


def test_edge_count_is_linear_for_texts_differing_at_one_position(spark):
    texts = [f"type {chr(0x4E00 + offset)}" for offset in range(500)]
    assert (
        one_edit_edges(
            local_table(spark, enumerate(texts), "id int, text string")
        ).count()
        == 499
    )


@pytest.mark.parametrize(
    ("threshold", "comparisons_per_row"), [(Fraction(4, 5), 1), (Fraction(1, 2), 1000)]
)
def test_find_similar_sets_matches_brute_force(spark, threshold, comparisons_per_row):
    rng = random.Random(2)
    sets = [
        set(rng.sample(range(size + size // 3), size))
        for size in rng.choices(range(1, 12), k=250)
    ]
    sets_df = local_table(
        spark, enumerate(map(list, sets)), "id int, elements array<int>"
    )
    actual_df = find_similar_sets(sets_df, threshold, comparisons_per_row)
    scored_pairs = (
        (a, b, Fraction(len(x & y), len(x | y)))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
    )
    assert_same_rows(
        actual_df.selectExpr("least(id_a, id_b)", "greatest(id_a, id_b)", "jaccard"),
        [
            (a, b, float(jaccard))
            for a, b, jaccard in scored_pairs
            if jaccard >= threshold
        ],
    )
