import base64
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from termloom.llm.byte_bpe import PreTokenizerConfig, decode, encode
from termloom.llm.queries import BYTE_RANKS_FILE
from termloom.runtime import local_table
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.brute_force import encode_utf8
from tests.llm.corpus import generate_edge_case_rows, table


@pytest.fixture(scope="module")
def rank_file(tokenizer_dir):
    return f"{tokenizer_dir}/{BYTE_RANKS_FILE}"


@pytest.fixture(scope="module")
def library(rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain",
        pat_str=PreTokenizerConfig.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.mark.parametrize("chunk_chars", [PreTokenizerConfig.chunk_chars, 3])
def test_edge_cases_match_tiktoken_and_round_trip(
    docs, rank_file, library, chunk_chars
):
    expected = []
    for doc_id, text, *_ in generate_edge_case_rows():
        ids = library.encode_ordinary(text or "")
        expected.append(
            (doc_id, np.array(ids, "<u4").tobytes(), len(ids), encode_utf8(text))
        )
    decoded_df = decode(
        encode(docs, rank_file, PreTokenizerConfig(chunk_chars=chunk_chars)), rank_file
    )
    assert_same_rows(
        decoded_df.select("doc_id", "ids", "n_tokens", "decoded"), expected
    )


def test_chunking_at_every_safe_boundary_preserves_token_ids(library):
    rng = random.Random(0)
    config = PreTokenizerConfig(chunk_chars=1)
    fragments = [*"ab1٣ \n\t\r.,'_!é漢。\x1c\x85\xa0 ́½", "'s", "'ll", "  "]
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        chunked_ids = [
            token_id
            for chunk in config.chunks(text)
            for token_id in library.encode_ordinary(chunk)
        ]
        assert chunked_ids == library.encode_ordinary(text), repr(text)


def test_long_runs_without_boundaries_round_trip(spark, rank_file):
    rows = [(1, "ab" * 600_000), (2, " " * 1_200_000 + "x")]
    decoded_df = decode(encode(table(spark, rows), rank_file), rank_file)
    assert collect_rows(decoded_df.selectExpr("string(decoded) = text")) == [
        (True,),
        (True,),
    ]


def test_decodes_partial_utf8_character(spark, rank_file, library):
    partial_char_ids = np.array([library.encode_single_token(b"\xe6")], "<u4").tobytes()
    decoded_df = decode(
        local_table(spark, [(partial_char_ids,), (None,)], "ids binary"), rank_file
    )
    assert_same_rows(decoded_df, [(partial_char_ids, b"\xe6"), (None, None)])


def test_empty_input(no_docs, rank_file):
    assert not collect_rows(decode(encode(no_docs, rank_file), rank_file))
