import math
import random
from collections import Counter
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from termloom.llm.packing import pack_pieces, assemble_sequences
from termloom.llm.packing_plan import solve_knapsack, plan_packing
from termloom.llm.pieces import CachingEncoder, tokenize_into_pieces
from termloom.llm.queries import WORD_TOKENIZER_FILE
from termloom.runtime import local_table
from tests.brute_force.data import group_by
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import generate_edge_case_rows


def validate_plan_and_count_bins(histogram, capacity):
    plan = plan_packing(histogram, capacity)
    packed_counts = Counter()
    for contents, count in plan:
        assert 0 < sum(length * copies for length, copies in contents) <= capacity
        for length, copies in contents:
            packed_counts[length] += copies * count
    assert packed_counts == histogram
    return sum(pattern.count for pattern in plan)


def test_knapsack_finds_maximum_value_solution():
    rng = np.random.default_rng(0)
    for _ in range(40):
        sizes = np.sort(rng.choice(np.arange(3, 25), 4, replace=False))
        values = rng.random(4)
        candidates = np.array(list(product(range(9), repeat=4)))
        copies = solve_knapsack(sizes, values, 25)
        assert copies @ sizes <= 25
        assert copies @ values == pytest.approx(
            (candidates[candidates @ sizes <= 25] @ values).max()
        )


def test_linear_program_beats_best_fit_decreasing_worst_case():
    # On these lengths, best-fit decreasing uses 11 sequences for every 9 in the optimal packing.
    histogram = {510: 6 * 10**9, 270: 6 * 10**9, 260: 6 * 10**9, 230: 12 * 10**9}
    assert validate_plan_and_count_bins(histogram, 1000) <= 9.1 * 10**9


def test_realistic_lengths_pack_with_minimal_padding():
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(6.4, 1)) % 4096 + 1 for _ in range(30_000)]
    assert validate_plan_and_count_bins(Counter(lengths), 4096) <= math.ceil(
        1.001 * sum(lengths) / 4096
    )


def test_edge_case_histograms_pack_each_piece_exactly_once():
    rng = random.Random(0)
    for capacity in [1, 2, 7, 50] * 8:
        counts = [1, 2, 3, 1000, 10**12]
        validate_plan_and_count_bins(
            {rng.randint(1, capacity): rng.choice(counts) for _ in range(6)}, capacity
        )


@pytest.mark.parametrize(
    ("name", "by_words"), [(WORD_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_caching_encoder_matches_full_text_tokenization(tokenizer_dir, name, by_words):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    rng = random.Random(0)
    encoder = CachingEncoder(tokenizer, cached_words=300)
    assert encoder.by_words == by_words
    fragments = [*"aZ1 \n\v.,'<|>_İΣé漢\0\x1c\x85\xa0̸́", "'s", "the", "<|endoftext|>"]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(100)
        ]
        ids, bounds = encoder.encode(pa.array([text.encode() for text in texts]))
        for text, (start, end) in zip(texts, pairwise(bounds)):
            expected_ids = tokenizer.encode(text, add_special_tokens=False).ids
            assert ids[start:end].tolist() == expected_ids, repr(text)


def test_edge_case_rows_are_split_and_packed_contiguously(
    docs, tokenizer_dir, either_scale
):
    path = f"{tokenizer_dir}/{WORD_TOKENIZER_FILE}"
    capacity = 200
    tokenizer = Tokenizer.from_file(path)
    expected_pieces = []
    for doc_id, text, *_ in generate_edge_case_rows():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = np.array(ids[start : start + capacity], "<u4")
            expected_pieces.append(
                (doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes())
            )
    packed_df = pack_pieces(
        tokenize_into_pieces(docs, path, capacity, end_id=1), capacity
    )
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected_pieces)

    expected_sequences = []
    pieces_by_sequence = group_by(
        packed_df.sort("offset").collect(), lambda piece: piece.sequence_id
    )
    for sequence_id, pieces in pieces_by_sequence.items():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert total <= capacity
        expected_sequences.append(
            (sequence_id, b"".join(piece.ids for piece in pieces), offsets)
        )
    assert_same_rows(assemble_sequences(packed_df), expected_sequences)
    assert sorted(pieces_by_sequence) == list(range(len(expected_sequences)))


def test_preserves_input_columns_that_collide_with_plan_columns(spark):
    schema = "length int, rank string, row string, offset string"
    pieces_df = local_table(spark, [(3, "a", "b", "c")] * 2, schema)
    assert_same_rows(
        pack_pieces(pieces_df, 6), [(3, "a", "b", 0, 0), (3, "a", "b", 3, 0)]
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="lengths"):
        pack_pieces(local_table(spark, [(length,)], "length long"), 10)


def test_handles_empty_input(no_docs, tokenizer_dir):
    assert not collect_rows(
        pack_pieces(
            tokenize_into_pieces(
                no_docs, f"{tokenizer_dir}/{WORD_TOKENIZER_FILE}", 8, 1
            ),
            8,
        )
    )
