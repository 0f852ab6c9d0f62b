import random

import numpy as np
import pytest

from termloom.llm import simhash
from termloom.llm.documents import temp_workspace
from termloom.llm.simhash import drop_near_duplicates, find_near_duplicates
from termloom.runtime import local_table
from tests.brute_force.published import find_connected_components
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.brute_force import fingerprint, nulls_last_key, find_reachable_docs
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, generate_edge_case_rows


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


@pytest.fixture(scope="module")
def expected():
    """Return each edge-case row with its fingerprint and its component's canonical row."""
    fingerprints = [fingerprint(row[1]) for row in generate_edge_case_rows()]
    result = []
    for row, row_fingerprint in zip(generate_edge_case_rows(), fingerprints):
        component = find_reachable_docs(row_fingerprint, fingerprints, 4)
        members = [
            other
            for other, bits in zip(generate_edge_case_rows(), fingerprints)
            if bits in component
        ]
        result.append(
            (
                row,
                row_fingerprint,
                min(members, key=lambda member: nulls_last_key(member[0])),
            )
        )
    return result


def test_edge_case_fingerprints_and_components_match_brute_force(docs, expected):
    assert any(
        bits != fingerprint(canonical[1]) for _, bits, canonical in expected[:20]
    )
    assert_same_rows(
        find_near_duplicates(docs).select(
            "doc_id", "fingerprint", "component_id", "kept"
        ),
        [
            (row[0], to_signed_int64(bits), canonical[0], row == canonical)
            for row, bits, canonical in expected
        ],
    )


def test_keeps_one_complete_row_per_component(docs, expected, as_if_huge):
    canonical_rows = {canonical for *_, canonical in expected}
    assert_same_rows(
        drop_near_duplicates(docs),
        [(*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES)) for row in canonical_rows],
    )


@pytest.mark.parametrize(
    ("radius", "block_size", "lane_size"),
    [(4, 10, 10**6), (4, 4, 30), (12, 50, 1), (4, 30, 30), (4, 10**6, 10**6)],
)
def test_blocking_preserves_connected_components(spark, radius, block_size, lane_size):
    rng = random.Random(0)
    fingerprints = {0, 2**64 - 1}
    for _ in range(60):
        bits = rng.getrandbits(64)
        for _ in range(6):
            # Favor unset bits: flipping only those maximizes a pair's popcount difference.
            positions = [
                bit for bit in range(64) if rng.random() < 0.2 or not bits >> bit & 1
            ]
            flips = rng.sample(
                positions, min(len(positions), rng.choice([1, radius, radius + 1]))
            )
            fingerprints.add(bits := bits ^ sum(1 << bit for bit in flips))
    input_df = local_table(
        spark, [(to_signed_int64(bits),) for bits in fingerprints], "fingerprint long"
    )
    with temp_workspace(spark) as workspace:
        blocks = simhash._build_blocks(
            input_df, radius, block_size, lane_size, workspace
        )
        actual = find_connected_components(
            collect_rows(simhash._build_edges(blocks, radius, workspace))
        )
    components = {
        frozenset(map(to_signed_int64, find_reachable_docs(bits, fingerprints, radius)))
        for bits in fingerprints
    }
    assert set(map(frozenset, actual)) == {
        members for members in components if len(members) > 1
    }


def test_dense_component_yields_spanning_tree_instead_of_all_pairs():
    fingerprints = np.array([1 << a | 1 << b for a in range(60) for b in range(a)])
    for sides in ([fingerprints], [fingerprints[:700], fingerprints[700:]]):
        assert len(simhash._spanning_forest_edges(sides, 4)) == len(fingerprints) - 1


def test_handles_empty_input(no_docs):
    deduplicated_df = drop_near_duplicates(no_docs)
    assert deduplicated_df.columns == no_docs.columns and not collect_rows(
        deduplicated_df
    )
